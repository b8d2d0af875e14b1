"""Connected components and shortest paths on grids of any size.

A grid is partitioned into square blocks that overlap by one bin. Each block is solved
independently and only border data is exchanged, so no task holds a whole section and each
iteration advances by blocks rather than by bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from sectionqc.kernels.blocks import (
    find_block_components,
    slice_batches,
    find_component_roots,
    stride,
    vacant_pieces,
    walk,
    walk_to_borders,
)
from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.schemas import BIN_KEYS
from sectionqc.workspace import checkpoint, checkpoint_and_count

COMPONENT_BLOCK_SIZE = 256
DISTANCE_BLOCK_SIZE = 512

# Maximum number of links between one grid's local components to resolve in a single task.
MAX_LINKS_PER_TASK = 1_000_000

# Approximate limit on the cells and block columns per batch slice when labelling components.
MAX_CELLS_PER_SLICE = 100_000

_POINT_TYPE = "struct<x: long, y: long>"
_BLOCK_KEYS = ["block_x", "block_y"]


def _group_into_blocks(
    bins: DataFrame, keys: Sequence[str], value_columns: Sequence[str], block_size: int
) -> DataFrame:
    """Return one row per block: its origin, and its bins with their ``value_columns`` as ``cells``."""
    # Sections start near (0, 0), so offset the block borders away from it.
    offset = block_size // 8
    for axis in "xy":
        origin = f"bin_{axis} - pmod(bin_{axis} + {offset}, {block_size})"
        origins = f"if({origin} = bin_{axis}, array({origin}, {origin} - {block_size}), array({origin}))"
        bins = bins.withColumn(f"block_{axis}", explode(expr(origins)))
    cell_index = expr(
        f"int((bin_x - block_x) * {stride(block_size)} + bin_y - block_y) AS cell"
    )
    return bins.groupBy(*keys, *_BLOCK_KEYS).agg(
        collect_list(struct(cell_index, *value_columns)).alias("cells")
    )


def _format_string_fields_ddl(keys: Sequence[str]) -> str:
    return ", ".join(f"{key} string" for key in keys)


def _find_local_components(
    blocks: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    keys: Sequence[str],
    sums: Sequence[str],
    block_size: int,
) -> DataFrame:
    sums_ddl = ", ".join(f"{name} long" for name in sums)
    coordinates_ddl = (
        f"block_x long, block_y long, anchor {_POINT_TYPE}, ports array<{_POINT_TYPE}>"
    )
    schema = f"{_format_string_fields_ddl(keys)}, {coordinates_ddl}, {sums_ddl}"
    return checkpoint(
        blocks.mapInArrow(
            lambda batches: map(
                kernel, slice_batches(batches, block_size, MAX_CELLS_PER_SLICE)
            ),
            schema,
        )
    )


def _relabel_with_roots(
    df: DataFrame, roots: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Replace each point in ``column`` that matches a ``node`` in ``roots`` with its ``root``."""
    root_lookup = roots.select(
        *keys, col("node").alias(column), col("root").alias("_root")
    )
    joined = df.join(root_lookup, [*keys, column], "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _find_component_roots(
    links: DataFrame, keys: list[str], max_links_per_task: int
) -> DataFrame | None:
    """Map linked nodes to their component's ``root``, or return None if there are no links.

    While any grid has too many links for one task, every node merges into the neighbour with
    the lowest hash. This shrinks any graph by a constant factor per iteration (randomised
    contraction; Bögeholz, Brand and Todor, 2020).
    """
    root_mappings: list[DataFrame] = []
    for iteration in count():
        links, n_links = checkpoint_and_count(links.filter("a != b").distinct())
        oversized_grids = (
            links.groupBy(*keys).count().filter(col("count") > max_links_per_task)
        )
        if n_links <= max_links_per_task or oversized_grids.isEmpty():
            break
        candidate_roots = "stack(4, a, a, a, b, b, a, b, b) AS (node, root)"
        root_mappings.append(
            checkpoint(
                links.selectExpr(*keys, candidate_roots)
                .groupBy(*keys, "node")
                .agg(min_by("root", xxhash64(lit(iteration), "root")).alias("root"))
            )
        )
        links = _relabel_with_roots(
            _relabel_with_roots(links, root_mappings[-1], keys, "a"),
            root_mappings[-1],
            keys,
            "b",
        )

    if n_links:
        bucket = pmod(xxhash64(*keys), lit(1 + 16 * n_links // max_links_per_task))
        schema = (
            f"{_format_string_fields_ddl(keys)}, node {_POINT_TYPE}, root {_POINT_TYPE}"
        )
        root_mappings.append(
            links.groupBy(bucket).applyInArrow(
                lambda table: find_component_roots(table, keys), schema
            )
        )
    roots = root_mappings.pop() if root_mappings else None
    for mapping in reversed(root_mappings):
        roots = checkpoint(_relabel_with_roots(mapping, roots, keys, "root"))
    return roots


def _merge_local_components(
    local_components: DataFrame,
    keys: list[str],
    sums: Sequence[str],
    max_links_per_task: int,
) -> DataFrame:
    """Merge local components that share a port (border bin) or anchor, keeping the lowest anchor."""
    ports = local_components.select(
        *keys, col("anchor").alias("a"), explode("ports").alias("port")
    )
    links = ports.select(
        *keys, "a", F.min("a").over(Window.partitionBy(*keys, "port")).alias("b")
    )
    roots = _find_component_roots(links, keys, max_links_per_task)
    labelled = local_components.select(
        *keys, "anchor", col("anchor").alias("whole"), *sums
    )
    return (
        (
            labelled
            if roots is None
            else _relabel_with_roots(labelled, roots, keys, "whole")
        )
        .groupBy(*keys, "whole")
        .agg(
            F.min("anchor").alias("anchor"), *(F.sum(name).alias(name) for name in sums)
        )
        .selectExpr(*keys, "anchor.x AS anchor_x", "anchor.y AS anchor_y", *sums)
    )


def find_connected_components(
    bins: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    diagonal: bool,
    block_size: int = COMPONENT_BLOCK_SIZE,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per connected component of distinct bins, grouped by the string ``keys``.

    A component is identified by its lowest bin (``anchor_x``, ``anchor_y``) and has ``n_bins`` and
    the totals of the integer columns ``sums``. ``diagonal`` selects 8- instead of 4-connectivity.
    """
    keys, sums = list(keys), ["n_bins", *sums]
    blocks = _group_into_blocks(
        bins.withColumn("n_bins", lit(1)), keys, sums, block_size
    )
    local_components = _find_local_components(
        blocks,
        lambda batch: find_block_components(batch, sums, block_size, diagonal),
        keys,
        sums,
        block_size,
    )
    return _merge_local_components(local_components, keys, sums, max_links_per_task)


def find_enclosed_gaps(
    bins: DataFrame,
    block_size: int = COMPONENT_BLOCK_SIZE,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return the anchor and ``n_bins`` of each experiment's enclosed, 4-connected empty regions.

    Empty space is never materialised bin by bin. Within a column of blocks, the space between two
    occupied blocks is one rectangle, and the space beyond the outermost blocks is unbounded.
    """
    keys = ["experiment_path"]
    blocks = checkpoint(_group_into_blocks(bins, keys, [], block_size))
    local_gaps = _find_local_components(
        blocks,
        lambda batch: vacant_pieces(batch, block_size),
        keys,
        ["n_bins"],
        block_size,
    )

    # A block's top or bottom row is entirely empty unless the adjacent block exists, so one bin of
    # that row is enough to link the outside space to the block's local components.
    bottom, top, next_bottom = (
        f"struct(block_x AS x, {y} AS y)"
        for y in ("block_y", f"block_y + {block_size}", "next_y")
    )
    gap_height = f"(next_y - block_y - {block_size})"
    gaps_sql = f"""stack(3,
        previous_y IS NULL, {bottom}, array({bottom}), 0L, 1L,
        next_y IS NULL, {top}, array({top}), 0L, 1L,
        {gap_height} > 0, {top}, array({top}, {next_bottom}), {gap_height} * {block_size}, 0L
    ) AS (applies, anchor, ports, n_bins, n_openings)"""
    block_column_window = Window.partitionBy(*keys, "block_x").orderBy("block_y")
    gaps_outside_blocks = (
        blocks.withColumn("previous_y", lag("block_y").over(block_column_window))
        .withColumn("next_y", lead("block_y").over(block_column_window))
        .selectExpr(*keys, gaps_sql)
        .filter("applies")
    )
    all_gaps = local_gaps.unionByName(gaps_outside_blocks, allowMissingColumns=True)
    return (
        _merge_local_components(
            all_gaps, keys, ["n_bins", "n_openings"], max_links_per_task
        )
        .filter("coalesce(n_openings, 0) = 0 AND n_bins > 0")
        .drop("n_openings")
    )


def compute_step_distances(
    bins: DataFrame, diagonal: bool, block_size: int = DISTANCE_BLOCK_SIZE
) -> DataFrame:
    """Replace ``is_source`` with ``n_steps``, the shortest distance to a source through ``bins``.

    The distance is null where no source is reachable. Blocks exchange the distances of their
    shared border bins until convergence. Each iteration checkpoints only those bins and recomputes
    only the blocks that received a shorter distance.
    """
    block_keys = ["experiment_path", *_BLOCK_KEYS]
    value_columns = [name for name in bins.columns if name not in BIN_KEYS]
    blocks = checkpoint(
        _group_into_blocks(bins, ["experiment_path"], value_columns, block_size)
    )
    x = f"(cell div {stride(block_size)})"
    y = f"(cell % {stride(block_size)})"
    bin_coordinates = {"bin_x": expr(f"block_x + {x}"), "bin_y": expr(f"block_y + {y}")}

    def apply_kernel(kernel: Callable[..., pa.Array], element_type: str) -> Column:
        udf = arrow_udf(
            lambda *columns: kernel(*columns, block_size, diagonal),
            f"array<{element_type}>",
        )
        return udf("cells", "offers")

    def with_border_distances(
        target_blocks: DataFrame, border_distances: DataFrame
    ) -> DataFrame:
        distance_list = collect_list(struct("cell", "n_steps")).alias("offers")
        distances_by_block = (
            border_distances.filter("n_steps IS NOT NULL")
            .groupBy(*block_keys)
            .agg(distance_list)
        )
        return target_blocks.join(distances_by_block, block_keys, "left")

    borders = checkpoint(
        blocks.selectExpr(*block_keys, "explode(cells.cell) AS cell")
        .filter(f"{x} % {block_size} = 0 OR {y} % {block_size} = 0")
        .selectExpr("*", "int(null) AS n_steps", "true AS is_news")
    )
    while n_active := (
        active_keys := borders.filter("is_news").select(*block_keys).distinct()
    ).count():
        active_blocks = broadcast_or_salted_join(
            blocks, active_keys, block_keys, _BLOCK_KEYS, "semi", n_active
        )
        borders = checkpoint(
            with_border_distances(active_blocks, borders)
            .select(
                *block_keys,
                inline(
                    apply_kernel(walk_to_borders, "struct<cell: int, n_steps: int>")
                ),
            )
            .unionByName(borders.drop("is_news"))
            .withColumns(bin_coordinates)
            .repartition(*BIN_KEYS)
            .groupBy(*BIN_KEYS, *_BLOCK_KEYS, "cell")
            .agg(F.min("n_steps").alias("known"))
            .withColumn("n_steps", F.min("known").over(Window.partitionBy(*BIN_KEYS)))
            .selectExpr(
                *block_keys, "cell", "n_steps", "NOT n_steps <=> known AS is_news"
            )
        )
    return (
        with_border_distances(blocks, borders)
        .withColumn("n_steps", apply_kernel(walk, "int"))
        .select(*block_keys, inline(arrays_zip("cells", "n_steps")))
        .select(*block_keys, "cells.*", "n_steps")
        .filter(f"{x} < {block_size} AND {y} < {block_size}")
        .withColumns(bin_coordinates)
        .select(*bins.drop("is_source").columns, "n_steps")
    )
