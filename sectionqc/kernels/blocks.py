"""Connected components and distances within blocks of bins, vectorized over a batch of blocks.

A block with edge length ``e`` covers bins 0 to ``e`` on both axes. Its last row and column are a
halo owned by the adjacent blocks. A bin's *cell* is its flat index ``x * stride + y``, and the
blocks of a batch are concatenated into one index space. Padding between columns and blocks
prevents neighbour offsets from wrapping around.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def stride(edge: int) -> int:
    """Return the cell index offset between horizontally adjacent bins."""
    return edge + 3


def slice_batches(
    batches: Iterable[pa.RecordBatch], edge: int, cells_per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``cells_per_slice`` by at most one block.

    A block's size is its number of ``cells`` plus its number of columns, because even an empty
    column produces a run of vacant bins.
    """
    for blocks in batches:
        block_sizes = blocks["cells"].value_lengths().to_numpy() + stride(edge)
        boundaries = (
            np.flatnonzero(
                np.diff(np.cumsum(block_sizes, dtype=np.int64) // cells_per_slice)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(blocks)]):
            yield blocks.slice(start, end - start)


def _side_by_side(cells: pa.ListArray, edge: int) -> np.ndarray:
    """Flatten per-block ``cell`` indices, offsetting each by its block's position in the batch."""
    block_idx = np.repeat(
        np.arange(len(cells)), cells.value_lengths().fill_null(0).to_numpy()
    )
    return block_idx * stride(edge) ** 2 + cells.flatten().field("cell").to_numpy()


def _decode_cell_coordinates(
    cells: np.ndarray, edge: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode batch-wide cell indices into block index, x and y."""
    columns, y = np.divmod(cells, stride(edge))
    return *np.divmod(columns, stride(edge)), y


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    The graph has an undirected edge between each ``src[i]`` and ``dst[i]``.
    """
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def find_component_roots(edges: pa.Table, keys: list[str]) -> pa.Table:
    """Assign a common ``root`` to bins connected by ``a``-``b`` edges within each key group."""
    endpoint_tables = [
        edges.select([*keys, end]).rename_columns([*keys, "node"]) for end in "ab"
    ]
    endpoints = pa.concat_tables(
        endpoint_tables, promote_options="permissive"
    ).combine_chunks()
    node_ids = np.zeros(len(endpoints), np.int64)
    for column in endpoints.flatten().columns:
        codes = (
            node_ids * len(endpoints)
            + column.chunk(0).dictionary_encode().indices.to_numpy()
        )
        _, first_idx, node_ids = np.unique(
            codes, return_index=True, return_inverse=True
        )
    nodes = endpoints.take(first_idx)
    roots = label_components(len(nodes), *np.split(node_ids, 2))
    return nodes.append_column("root", nodes["node"].take(roots))


def _merge_runs_into_components(
    blocks: pa.RecordBatch,
    edge: int,
    runs: tuple[np.ndarray, np.ndarray],
    totals: dict[str, np.ndarray],
    diagonal: bool,
) -> pa.RecordBatch:
    """Merge vertical runs of cells into connected components.

    Each component has an ``anchor`` (its lowest bin), totals and ``ports``. A port is the first bin
    of each contiguous segment of the component along a block border. The adjacent block shares
    that segment, so it computes the same port.
    """
    starts, ends = runs
    first_adjacent = np.searchsorted(ends, starts + stride(edge) - diagonal)
    n_adjacent = (
        np.searchsorted(starts, ends + stride(edge) + diagonal, side="right")
        - first_adjacent
    )
    left = np.repeat(np.arange(len(starts)), n_adjacent)
    right = (
        first_adjacent[left]
        + np.arange(len(left))
        - (np.cumsum(n_adjacent) - n_adjacent)[left]
    )
    roots, component_ids = np.unique(
        label_components(len(starts), left, right), return_inverse=True
    )

    _, x, y = _decode_cell_coordinates(starts, edge)
    segment_starts = [starts[x % edge == 0]]
    for row in (starts[y == 0], ends[y + ends - starts == edge]):
        segment_starts.append(
            row[np.diff(row, prepend=-2 * stride(edge)) != stride(edge)]
        )
    ports = np.unique(np.concatenate(segment_starts))
    port_components = component_ids[np.searchsorted(ends, ports)]
    order = np.argsort(port_components, kind="stable")
    offsets = np.searchsorted(port_components[order], np.arange(len(roots) + 1)).astype(
        np.int32
    )

    def to_bin_coordinates(cells: np.ndarray) -> pa.StructArray:
        block_idx, *local_coords = _decode_cell_coordinates(cells, edge)
        origin = (blocks[f"block_{axis}"].to_numpy()[block_idx] for axis in "xy")
        return pa.StructArray.from_arrays(
            list(map(np.add, origin, local_coords)), ["x", "y"]
        )

    block_keys = blocks.drop_columns("cells").take(
        _decode_cell_coordinates(starts[roots], edge)[0]
    )
    return pa.RecordBatch.from_pydict(
        {
            **dict(zip(block_keys.column_names, block_keys.columns)),
            "anchor": to_bin_coordinates(starts[roots]),
            "ports": pa.ListArray.from_arrays(
                offsets, to_bin_coordinates(ports[order])
            ),
            **{
                name: np.bincount(component_ids, sums).astype(np.int64)
                for name, sums in totals.items()
            },
        }
    )


def find_block_components(
    blocks: pa.RecordBatch, sum_columns: list[str], edge: int, diagonal: bool
) -> pa.RecordBatch:
    """Find the connected components of each block's distinct ``cells``.

    ``sum_columns`` are summed per component, excluding halo bins.
    """
    cells, order = np.unique(_side_by_side(blocks["cells"], edge), return_index=True)
    _, x, y = _decode_cell_coordinates(cells, edge)
    is_owned = (x < edge) & (y < edge)
    values = blocks["cells"].flatten()
    run_offsets = np.flatnonzero(np.diff(cells, prepend=-2) != 1)
    totals = {
        name: np.add.reduceat(
            values.field(name).to_numpy()[order] * is_owned, run_offsets
        )
        for name in sum_columns
    }
    runs = cells[run_offsets], np.maximum.reduceat(cells, run_offsets)
    return _merge_runs_into_components(blocks, edge, runs, totals, diagonal)


def vacant_pieces(blocks: pa.RecordBatch, edge: int) -> pa.RecordBatch:
    """Find the 4-connected components of each block's vacant bins, with their ``n_bins``."""
    columns = np.arange(len(blocks))[:, None] * stride(edge) + np.arange(edge + 1)
    column_starts = columns.ravel() * stride(edge)
    occupied = _side_by_side(blocks["cells"], edge)
    boundaries = np.sort(
        np.concatenate([occupied, column_starts - 1, column_starts + edge + 1])
    )
    gap_idx = np.flatnonzero(
        (np.diff(boundaries) > 1) & (boundaries[:-1] % stride(edge) != edge + 1)
    )
    starts = boundaries[gap_idx] + 1
    ends = boundaries[gap_idx + 1] - 1
    _, x, end_y = _decode_cell_coordinates(ends, edge)
    n_bins = (ends - starts + (end_y < edge)) * (x < edge)
    return _merge_runs_into_components(
        blocks, edge, (starts, ends), {"n_bins": n_bins}, diagonal=False
    )


def walk(
    members: pa.ListArray, offers: pa.ListArray, edge: int, diagonal: bool
) -> pa.ListArray:
    """Compute shortest distances to each block's ``members`` by multi-source breadth-first search.

    Members flagged ``is_source`` are seeded with distance 0, and cells in ``offers`` with their
    candidate distance ``n_steps``. Unreachable members get null.
    """
    cells, inverse_idx = np.unique(_side_by_side(members, edge), return_inverse=True)
    sources = inverse_idx[
        members.flatten().field("is_source").to_numpy(zero_copy_only=False)
    ]
    candidate_distances = offers.flatten().field("n_steps").to_numpy()
    order = np.argsort(candidate_distances)
    seeds = np.concatenate(
        [sources, np.searchsorted(cells, _side_by_side(offers, edge))[order]]
    )
    seed_distances = np.concatenate(
        [np.zeros_like(sources), candidate_distances[order]]
    )
    directions = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    neighbour_offsets = [
        dx * stride(edge) + dy for dx, dy in directions if diagonal or not dx * dy
    ]

    distances = np.full(len(cells), -1, np.int32)
    frontier, level = seeds[:0], 0
    while len(frontier) or len(seeds):
        level = level + 1 if len(frontier) else seed_distances[0]
        n_new_seeds = np.searchsorted(seed_distances, level, side="right")
        frontier = np.concatenate([frontier, seeds[:n_new_seeds]])
        seeds = seeds[n_new_seeds:]
        seed_distances = seed_distances[n_new_seeds:]
        frontier = np.sort(frontier[distances[frontier] < 0])
        frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        distances[frontier] = level
        neighbours = np.add.outer(neighbour_offsets, cells[frontier]).ravel()
        neighbour_idx = np.searchsorted(cells, neighbours) % len(cells)
        frontier = neighbour_idx[cells[neighbour_idx] == neighbours]

    member_distances = distances[inverse_idx]
    offsets = members.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], pa.array(member_distances, mask=member_distances < 0)
    )


def walk_to_borders(
    members: pa.ListArray, offers: pa.ListArray, edge: int, diagonal: bool
) -> pa.ListArray:
    """Run ``walk`` and return ``cell`` and ``n_steps`` for the members on each block's borders."""
    block_idx, x, y = _decode_cell_coordinates(_side_by_side(members, edge), edge)
    border_idx = np.flatnonzero((x % edge == 0) | (y % edge == 0))
    columns = (
        members.flatten().field("cell"),
        walk(members, offers, edge, diagonal).flatten(),
    )
    border_distances = pa.StructArray.from_arrays(columns, ["cell", "n_steps"]).take(
        border_idx
    )
    offsets = np.searchsorted(
        block_idx[border_idx], np.arange(len(members) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, border_distances)
