"""Exact link counts for dense vectors, whose links overflow a neighbour list.

The dense vectors of one component form a *cluster* (the ``crowd`` column). A vector can only link
to a cluster if its angle to the centre is at most the cluster's radius plus the threshold angle.
Non-members in that range are *candidates* (the ``guest`` column), even if they belong to another
cluster. The cluster's *core* lies within half the threshold angle of the centre, so any two core
vectors are linked and need no comparison. All other pairs involving a dense vector are compared
tile by tile. Links are only counted, never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sectionqc.llm.frames import bind, bucket_count, broadcast_or_salted_join
from sectionqc.llm.neighbour_lists import normalise_vectors
from sectionqc.workspace import stage_as_parquet

_LINK_COUNT_SCHEMA = "crowd long, node long, n_links long, reach long"
_STRIP_ROWS = 256
# Prevents rounding errors from classifying a vector as core.
_MARGIN = 1e-9
# Prevents rounding errors from pruning a candidate. Small angles are far less precise than cosines.
_ANGLE_MARGIN = 1e-5


def count_links(
    points: DataFrame, dense_nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return partial counts that sum, per ``node``, to all its links with a dense endpoint. Each
    row connects the node to cluster ``crowd`` via ``n_links`` distinct vectors (``reach`` rows).

    ``points`` has ``node``, ``copies`` and ``vector``. ``dense_nodes`` maps each dense ``node`` to
    its cluster id, ``crowd``.
    """
    dense_nodes = stage_as_parquet(dense_nodes.join(points, "node"))
    centres = stage_as_parquet(_compute_centres(dense_nodes))
    dense_nodes = stage_as_parquet(_with_core_flag(dense_nodes, centres, threshold))
    radii = dense_nodes.groupBy("crowd").agg(F.max("angle").alias("radius"))
    nearby = _find_candidate_nodes(
        points, stage_as_parquet(centres.join(radii, "crowd")), threshold, tile_size
    )
    node_clusters = dense_nodes.select("node", col("crowd").alias("home"))
    # Compare each pair of clusters in one direction only, to avoid double-counting their links.
    candidates = nearby.join(node_clusters, "node", "left").filter(
        "home IS NULL OR home < crowd"
    )
    candidates = candidates.drop("home").join(points, "node")
    members = stage_as_parquet(
        dense_nodes.drop("angle")
        .withColumn("guest", lit(False))
        .unionByName(candidates.withColumns({"core": lit(False), "guest": lit(True)}))
    )
    is_core = col("core")
    is_candidate = col("guest")
    sizes = members.groupBy("crowd").agg(
        count_if(is_core).alias("core_nodes"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        ceil(count_if(is_core) / tile_size).alias("core_tiles"),
        ceil(count_if(~is_core & ~is_candidate) / tile_size).alias("rim_tiles"),
        ceil(count_if(is_candidate) / tile_size).alias("guest_tiles"),
    )
    members = broadcast_or_salted_join(members, sizes, "crowd", "node")
    core_counts = members.filter(is_core).select(
        "crowd", "node", col("core_nodes") - 1, col("core_copies") - col("copies")
    )
    return _compare_members(members, threshold).union(core_counts)


def _compute_centres(dense_nodes: DataFrame) -> DataFrame:
    """Compute each cluster's ``centre``. It affects the number of comparisons, not the result."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    scaled = bind(max_abs, lambda scale: transform("vector", lambda x: x / scale))
    coordinates = dense_nodes.select("crowd", posexplode(scaled).alias("axis", "value"))
    means = coordinates.groupBy("crowd", "axis").agg(avg("value").alias("mean"))
    mean = sort_array(collect_list(struct("axis", "mean")))["mean"]
    # Fall back to an arbitrary direction if the mean is the zero vector.
    centre = when(exists(mean, lambda x: x != 0), mean)
    centre = centre.otherwise(array_repeat(lit(1.0), size(mean)))
    return means.groupBy("crowd").agg(centre.alias("centre"))


def _with_core_flag(
    dense_nodes: DataFrame, centres: DataFrame, threshold: float
) -> DataFrame:
    """Add each vector's ``angle`` to its cluster centre and a ``core`` flag."""
    min_core_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN

    def flag_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, unit_centres = (
                normalise_vectors(batch[name])[0] for name in ("vector", "centre")
            )
            cosines = (unit_vectors * unit_centres).sum(axis=1).clip(-1, 1)
            result = batch.drop_columns("centre")
            result = result.append_column("angle", pa.array(np.arccos(cosines)))
            yield result.append_column("core", pa.array(cosines >= min_core_cosine))

    with_centres = broadcast_or_salted_join(
        dense_nodes, centres, "crowd", "node", 8 * size("centre")
    )
    schema = dense_nodes.withColumns({"angle": lit(0.0), "core": lit(True)}).schema
    return with_centres.select(*dense_nodes.columns, "centre").mapInArrow(
        flag_core, schema
    )


def _find_candidate_nodes(
    points: DataFrame, clusters: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Pair each cluster with every ``node`` that the triangle inequality doesn't rule out."""
    max_link_angle = math.acos(threshold) + _ANGLE_MARGIN

    def filter_candidates(node_tile: pa.Table, cluster_tile: pa.Table) -> pa.Table:
        unit_vectors, dimensions = normalise_vectors(
            node_tile["vector"].combine_chunks()
        )
        unit_centres, centre_dimensions = normalise_vectors(
            cluster_tile["centre"].combine_chunks()
        )
        max_angles = cluster_tile["radius"].to_numpy() + max_link_angle
        min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)
        width = min(unit_vectors.shape[1], unit_centres.shape[1])
        in_range = unit_vectors[:, :width] @ unit_centres[:, :width].T >= min_cosines
        node_idx, cluster_idx = np.nonzero(
            in_range & (dimensions[:, None] == centre_dimensions)
        )
        return pa.table(
            {
                "crowd": cluster_tile["crowd"].take(cluster_idx),
                "node": node_tile["node"].take(node_idx),
            }
        )

    n_tiles = {
        "node": bucket_count(points, points.count(), tile_size),
        "crowd": math.ceil(clusters.count() / tile_size),
    }

    def with_tile_pairs(df: DataFrame, key: str, other_key: str) -> DataFrame:
        other_tiles = explode(
            sequence(lit(0).cast("long"), lit(n_tiles[other_key] - 1))
        )
        tiled = df.withColumn(f"{key}_tile", pmod(xxhash64(key), lit(n_tiles[key])))
        return tiled.withColumn(f"{other_key}_tile", other_tiles)

    sides = with_tile_pairs(points, "node", "crowd"), with_tile_pairs(
        clusters, "crowd", "node"
    )
    left, right = (side.groupBy("node_tile", "crowd_tile") for side in sides)
    return left.cogroup(right).applyInArrow(filter_candidates, "crowd long, node long")


def _compare_members(members: DataFrame, threshold: float) -> DataFrame:
    """Compare each cluster's non-core (rim) vectors and candidates against the whole cluster."""

    def compare_tiles(key: tuple, tile_pair: pa.Table) -> pa.Table:
        tile, copies = (tile_pair[name].to_numpy() for name in ("tile", "copies"))
        unit_vectors, _ = normalise_vectors(tile_pair["vector"].combine_chunks())
        low_idx, high_idx = (
            np.flatnonzero(tile == tile_id.as_py()) for tile_id in key[1:]
        )
        weights = np.column_stack([np.ones(len(tile_pair)), copies])
        sums = np.zeros_like(weights)
        for start in range(0, len(low_idx), _STRIP_ROWS):
            strip_idx = low_idx[start : start + _STRIP_ROWS]
            is_link = unit_vectors[strip_idx] @ unit_vectors[high_idx].T >= threshold
            if key[1] == key[2]:
                is_link &= strip_idx[:, None] < high_idx
            sums[strip_idx] += is_link @ weights[high_idx]
            sums[high_idx] += is_link.T @ weights[strip_idx]
        n_links, n_linked_rows = sums.T.astype(np.int64, order="C")
        columns = {
            "crowd": tile_pair["crowd"],
            "node": tile_pair["node"],
            "n_links": n_links,
            "reach": n_linked_rows,
        }
        return pa.table(columns).filter(n_links > 0)

    # Number tiles in core, rim, candidate order so that each pairs with a contiguous tile range.
    is_core = col("core")
    is_candidate = col("guest")
    node_hash = xxhash64("node")
    rim_start = col("core_tiles")
    candidate_start = rim_start + col("rim_tiles")
    n_tiles = candidate_start + col("guest_tiles")
    tile = (
        when(is_core, pmod(node_hash, "core_tiles"))
        .when(is_candidate, candidate_start + pmod(node_hash, "guest_tiles"))
        .otherwise(rim_start + pmod(node_hash, "rim_tiles"))
    )
    first = when(is_core, rim_start).otherwise(0)
    end = when(is_candidate, candidate_start).otherwise(n_tiles)
    assignments = members.filter(first < end).select(
        *("crowd", "node", "copies", "vector"),
        tile.alias("tile"),
        explode(sequence(first, end - 1)).alias("partner"),
    )
    pair_keys = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    return (
        assignments.withColumns(pair_keys)
        .groupBy("crowd", *pair_keys)
        .applyInArrow(compare_tiles, _LINK_COUNT_SCHEMA)
    )
