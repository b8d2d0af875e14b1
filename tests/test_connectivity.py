"""Test connected components, holes and distances against a local flood-fill reference."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict, deque

import pytest

from sectionqc.jobs import get_reference_sql
from sectionqc.operators import connectivity
from sectionqc.operators.connectivity import (
    find_connected_components,
    find_enclosed_gaps,
    compute_step_distances,
)
from sectionqc.plans import tissue
from sectionqc.workspace import create_local_dataframe
from tests.support import assert_same_rows, run_duckdb_query

NEIGHBOR_OFFSETS_4 = [(1, 0), (-1, 0), (0, 1), (0, -1)]
NEIGHBOR_OFFSETS_8 = [*NEIGHBOR_OFFSETS_4, (1, 1), (1, -1), (-1, 1), (-1, -1)]


def compute_distances(cells, sources, offsets):
    distances = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        x, y = queue.popleft()
        for neighbor in ((x + dx, y + dy) for dx, dy in offsets):
            if neighbor in cells and neighbor not in distances:
                distances[neighbor] = distances[x, y] + 1
                queue.append(neighbor)
    return distances


def pieces(cells, offsets):
    unvisited = set(cells)
    while unvisited:
        component = set(compute_distances(unvisited, [next(iter(unvisited))], offsets))
        unvisited -= component
        yield component


def find_holes(cells):
    """Return the size of each hole, keyed by its minimum cell.

    Only a connected component can enclose a hole, so each component's bounding box is
    flood-filled separately.
    """
    hole_sizes = {}
    for component in pieces(cells, NEIGHBOR_OFFSETS_8):
        xs, ys = (range(min(axis) - 1, max(axis) + 2) for axis in zip(*component))
        for gap in pieces(
            {(x, y) for x in xs for y in ys} - set(cells), NEIGHBOR_OFFSETS_4
        ):
            if all(x in xs[1:-1] and y in ys[1:-1] for x, y in gap):
                hole_sizes[min(gap)] = len(gap)
    return hole_sizes


def make_square_ring(left, bottom, size):
    span = range(size)
    return {
        (left + x, bottom + y) for x in span for y in span if {x, y} & {0, size - 1}
    }


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(1)
    square = [(x, y) for x in range(-15, 18) for y in range(-15, 18)]
    snake = {
        (x, y)
        for x in range(21)
        for y in range(9)
        if y % 2 == 0 or x == 20 * (y // 2 % 2)
    }
    return {
        **{
            f"noise {p}": {cell for cell in square if rng.random() < p}
            for p in (0.35, 0.6, 0.85)
        },
        "nested": make_square_ring(-30, -30, 70)
        | make_square_ring(-3, -2, 21)
        | make_square_ring(2, 3, 4)
        | {(10**12, -(10**12))},
        "diamond": {(x, y) for x, y in square if abs(x) + abs(y) == 13},
        "leaky": make_square_ring(0, 0, 40) - {(39, 17)},
        "solid": set(square),
        "snake": snake,
        "dot": {(-1, -1)},
    }


def create_grid_df(spark, shapes, value_fn):
    rows = [
        (name, *cell, value_fn(cell))
        for name, cells in shapes.items()
        for cell in cells
    ]
    return create_local_dataframe(
        spark, rows, "experiment_path string, bin_x long, bin_y long, value long"
    )


@pytest.mark.parametrize("edge, task_links", [(256, 10**6), (8, 10**6), (3, 25)])
@pytest.mark.parametrize(
    "moves", [NEIGHBOR_OFFSETS_4, NEIGHBOR_OFFSETS_8], ids=["sides", "corners"]
)
def test_components_are_independent_of_block_size(
    spark, shapes, moves, edge, task_links
):
    bins_df = create_grid_df(spark, shapes, lambda cell: cell[0] % 5)
    components_df = find_connected_components(
        bins_df,
        ["experiment_path"],
        ["value"],
        moves == NEIGHBOR_OFFSETS_8,
        edge,
        task_links,
    )
    expected = [
        (name, *min(component), len(component), sum(x % 5 for x, _ in component))
        for name, cells in shapes.items()
        for component in pieces(cells, moves)
    ]
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize(
    "edge, task_links", [(256, 10**6), (8, 10**6), (5, 10**6), (2, 200)]
)
def test_finds_holes_spanning_multiple_empty_blocks(spark, shapes, edge, task_links):
    holes_df = find_enclosed_gaps(
        create_grid_df(spark, shapes, lambda cell: 0), edge, task_links
    )
    expected = [
        (name, *anchor, size)
        for name, cells in shapes.items()
        for anchor, size in find_holes(cells).items()
    ]
    assert_same_rows(holes_df, expected)


@pytest.mark.parametrize("edge", [512, 16])
@pytest.mark.parametrize(
    "moves", [NEIGHBOR_OFFSETS_4, NEIGHBOR_OFFSETS_8], ids=["sides", "corners"]
)
def test_distances_propagate_across_blocks(spark, shapes, moves, edge):
    sources = {(0, 0), (13, 0), (-14, 14), (14, 14), (30, -30)}
    bins_df = create_grid_df(spark, shapes, lambda cell: int(cell in sources))
    distances_df = compute_step_distances(
        bins_df.selectExpr("*", "value = 1 AS is_source"),
        moves == NEIGHBOR_OFFSETS_8,
        edge,
    )
    expected = []
    for name, cells in shapes.items():
        distances = compute_distances(cells, sources & cells, moves)
        expected += [
            (name, *cell, int(cell in sources), distances.get(cell)) for cell in cells
        ]
    assert_same_rows(distances_df, expected)


def query_cells_by_experiment(sql, data_dir):
    grids = defaultdict(dict)
    for path, x, y, value in run_duckdb_query(sql, data_dir).fetchall():
        grids[path][x, y] = value
    return grids.items()


def test_tissue_fragments(spark, data_dir):
    expected = [
        (
            path,
            *min(fragment),
            100.0 * len(fragment),
            sum(map(cells.get, fragment)),
            len(fragment) / len(cells),
        )
        for path, cells in query_cells_by_experiment(
            get_reference_sql("occupancy_mask"), data_dir
        )
        for fragment in pieces(cells, NEIGHBOR_OFFSETS_8)
    ]
    assert_same_rows(tissue.tissue_fragments(spark, data_dir), expected)


def test_tissue_holes(spark, data_dir):
    expected = [
        (path, *anchor, 100.0 * size)
        for path, cells in query_cells_by_experiment(
            get_reference_sql("occupancy_mask"), data_dir
        )
        for anchor, size in find_holes(cells).items()
    ]
    assert_same_rows(tissue.tissue_holes(spark, data_dir), expected)


def test_defect_regions(spark, data_dir):
    expected = []
    for path, classes in query_cells_by_experiment("FROM mask_bins", data_dir):
        for defect in ("damage", "detachment"):
            for region in pieces(
                [cell for cell in classes if classes[cell] == defect],
                NEIGHBOR_OFFSETS_4,
            ):
                neighbors = [
                    (x + dx, y + dy) for x, y in region for dx, dy in NEIGHBOR_OFFSETS_4
                ]
                border_classes = [
                    classes.get(cell, "background")
                    for cell in neighbors
                    if cell not in region
                ]
                metrics = (
                    100.0 * len(region),
                    10.0 * len(border_classes),
                    "background" in border_classes,
                )
                expected.append((path, *min(region), defect, *metrics))
    assert_same_rows(tissue.defect_regions(spark, data_dir), expected)


def test_hole_detection_memory_is_bounded_for_many_sections(spark, monkeypatch):
    original_fn = connectivity.vacant_pieces

    def call_with_memory_check(*args):
        tracemalloc.start()
        result = original_fn(*args)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak_bytes > 30e6:
            raise ValueError(f"One batch of blocks took {peak_bytes} bytes.")
        return result

    monkeypatch.setattr(connectivity, "vacant_pieces", call_with_memory_check)
    sections = {str(i): make_square_ring(i % 50, 0, 3) for i in range(6000)}
    holes_df = find_enclosed_gaps(create_grid_df(spark, sections, lambda cell: 0))
    assert_same_rows(holes_df, [(name, int(name) % 50 + 1, 1, 1) for name in sections])
