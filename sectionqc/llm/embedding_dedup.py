"""Find near-duplicate vectors with NN-descent (Dong, Charikar and Li, 2011).

Every distinct vector has a list of its nearest known neighbours, initialised by random projections.
Each iteration compares a vector's neighbours and reverse neighbours within a *comparison group*
(the ``meeting`` column), since a neighbour's neighbour is likely a neighbour. A *link* is an edge
at or above the threshold. A vector whose links fill a maximum-length list is *dense* (the
``crowded`` column): it is excluded from further iterations, and the ``crowds`` module counts its
links without materialising them.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_remove,
    arrays_zip,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    first,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sectionqc.llm.arrays import to_list_array, find_runs, mix64
from sectionqc.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    coalesce_arrays,
    build_records,
    unpack,
)
from sectionqc.llm.components import find_connected_components
from sectionqc.llm.crowds import count_links
from sectionqc.llm.frames import (
    broadcast_if_small,
    bucket_count,
    salted_left_join,
    broadcast_or_salted_join,
    stage_side_table,
    total,
)
from sectionqc.llm.neighbour_lists import (
    EDGE_DTYPE,
    NeighbourListConfig,
    select_top_edges,
    local_join,
    normalise_vectors,
)
from sectionqc.workspace import create_local_dataframe, stage_as_parquet

_LIST_COLUMNS = ("other", "cosine", "copies")
_GRAPH_SCHEMA = (
    "bucket long, node long, n_links long, other array<long>, cosine array<double>,"
    " copies array<long>, leaders array<long>, crowded boolean"
)
_ASSIGNMENTS_PER_SHARD = 30_000
_NODES_PER_SHARD = 5_000


class NNDescentConfig(NamedTuple):
    """Tuning parameters for the NN-descent search.

    Neighbour lists start with ``neighbours`` entries and grow up to ``longest_list``. ``tile_size``
    bounds how many vectors are compared at once. ``projections`` is the number of random partitions
    that initialise the lists; by default it is derived from the threshold and the vector count.
    Recall is estimated by comparing ``audit_vectors`` hash-sampled vectors with all others. If it
    is below ``min_recall``, the search is retried with a new seed, for at most ``attempts`` runs.
    """

    neighbours: int = 6
    longest_list: int = 192
    tile_size: int = 512
    projections: int | None = None
    audit_vectors: int = 2000
    min_recall: float = 0.99
    attempts: int = 8
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id`` in its
    connected component), ``kept`` (whether the row has that id) and the search's
    ``audited_recall``. Similarities are exact, so there are no false positives. Identical vectors
    are deduplicated before the search and count as linked to each other.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors of different dimensions never link. Duplicate rows count once and get the same result.
    A row with a null ``vec_id`` is kept, with no links and a null ``component_id``.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    if not 0 < config.neighbours <= config.longest_list or config.attempts < 1:
        raise ValueError(
            "The search needs an attempt, and 1 to longest_list neighbours."
        )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    vector = when(is_valid, col("embedding"))
    digest = when(
        is_valid, struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    )
    hashed = vectors.select(col("vec_id").cast("long"), vector, digest)
    hashed = stage_as_parquet(hashed.toDF("vec_id", "vector", "digest"))
    points = stage_as_parquet(
        hashed.dropna()
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count_distinct("vec_id").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    node_stats, recall = build_similarity_graph(
        points.drop("digest"), threshold, config
    )
    digest_stats = points.join(node_stats, "node", "left").select(
        "digest",
        (zeroifnull("reach") + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    component_id = coalesce("root", "vec_id")
    return salted_left_join(
        hashed.drop("vector"), digest_stats, "digest", "vec_id"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def build_similarity_graph(
    points: DataFrame, threshold: float, config: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Refine the neighbour lists of distinct ``points`` until an iteration finds no new links.

    Returns a DataFrame and the last recall estimate. Each ``node`` has its ``n_links``, the number
    of rows those links represent (``reach``) and its component's ``root`` (null for the root).
    """
    n_points = points.count()
    n_buckets = bucket_count(points, n_points, _NODES_PER_SHARD)
    list_config = NeighbourListConfig(config.neighbours, config.longest_list, threshold)
    graph = create_local_dataframe(points.sparkSession, [], _GRAPH_SCHEMA)
    for attempt in range(config.attempts):
        seed = config.seed + attempt
        initial_groups = _assign_tiles(
            _assign_by_projection(points, n_points, threshold, config, seed), config
        )
        # Compare within tiles first to detect dense nodes. Only the rest are compared across tiles.
        tile_groups = initial_groups.select(
            xxhash64("meeting", "tile").alias("meeting"), "node"
        )
        graph = _update_neighbour_lists(
            points, graph, tile_groups, list_config, n_buckets
        )
        prev_n_links = -1
        n_links = total(graph, "n_links")
        while n_links > prev_n_links:
            assignments = _assign_by_neighbours(
                graph.filter("NOT crowded"), config.neighbours, n_links
            )
            if prev_n_links < 0:
                assignments = assignments.union(
                    initial_groups.dropna().select("meeting", "node")
                )
            assignments = _assign_tiles(
                _reroute_dense_assignments(assignments, graph), config
            )
            graph = _update_neighbour_lists(
                points, graph, _expand_tile_pairs(assignments), list_config, n_buckets
            )
            prev_n_links = n_links
            n_links = total(graph, "n_links")
        node_stats = _with_all_links(points, graph, threshold, config)
        recall = _estimate_recall(
            points, node_stats, threshold, config.audit_vectors, seed
        )
        if recall >= config.min_recall:
            break
    else:
        warnings.warn(
            f"The search found only {recall:.1%} of the audited links.", stacklevel=2
        )
    return node_stats, recall


def _slice_to_links(column: str) -> Column:
    return F.slice(column, 1, col("n_links").cast("int"))


def _with_all_links(
    points: DataFrame, graph: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Return each node's link counts and root, recounting all links with a dense endpoint."""
    roots = find_connected_components(
        graph.select("node", explode("leaders").alias("root"))
    )
    n_linked_rows = aggregate(
        _slice_to_links("copies"), lit(0).cast("long"), lambda acc, n: acc + n
    )
    sparse = graph.filter("NOT crowded")
    dense = graph.filter("crowded")
    counts = sparse.select("node", "n_links", n_linked_rows.alias("reach"), "crowded")
    if dense.isEmpty():
        return counts.join(roots, "node", "left")

    cluster_id = coalesce("root", "node").alias("crowd")
    dense_nodes = dense.join(roots, "node", "left").select(cluster_id, "node")
    edges = sparse.select("node", inline(arrays_zip(*_LIST_COLUMNS)))
    cluster_lookup = dense_nodes.select("crowd", col("node").alias("other"))
    cluster_edges = broadcast_or_salted_join(edges, cluster_lookup, "other", "node")
    is_link = col("cosine") >= threshold
    # Subtract the listed links from sparse nodes to dense clusters, as the recount includes them.
    corrections = stage_as_parquet(
        cluster_edges.dropna(subset="crowd")
        .groupBy("crowd", "node")
        .agg(
            (-count_if(is_link)).alias("n_links"),
            (-F.sum(col("copies") * is_link.cast("int"))).alias("reach"),
        )
    )
    recounted = count_links(points, dense_nodes, threshold, 4 * config.tile_size).union(
        corrections
    )
    sums = F.sum("n_links").alias("n_links"), F.sum("reach").alias("reach")
    new_links = stage_as_parquet(
        recounted.groupBy("crowd", "node").agg(*sums).filter("n_links > 0")
    )
    roots = find_connected_components(roots.union(new_links.select("node", "crowd")))
    counts = counts.union(new_links.select("node", "n_links", "reach", lit(True)))
    counts = counts.groupBy("node").agg(*sums, bool_and("crowded").alias("crowded"))
    return counts.join(roots, "node", "left")


def _assign_by_projection(
    points: DataFrame,
    n_points: int,
    threshold: float,
    config: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Assign vectors to comparison groups by random-hyperplane locality-sensitive hashing."""
    n_planes = math.ceil(math.log2(max(2 * n_points / config.tile_size, 2)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_planes
    n_projections = config.projections or math.ceil(
        math.log(0.003) / math.log1p(-collision_prob)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, _ = normalise_vectors(batch["vector"])
            shape = unit_vectors.shape[1], n_projections * n_planes
            normals = np.random.default_rng(seed).normal(size=shape)
            cells = (unit_vectors @ normals > 0).reshape(-1, n_planes) @ (
                1 << np.arange(n_planes)
            )
            cells = to_list_array(np.full(len(batch), n_projections), cells)
            yield pa.record_batch({"node": batch["node"], "cells": cells})

    cells = points.mapInArrow(project, "node long, cells array<long>")
    assignments = cells.select("node", posexplode("cells").alias("projection", "cell"))
    return assignments.select(xxhash64("projection", "cell").alias("meeting"), "node")


def _assign_by_neighbours(graph: DataFrame, n_neighbours: int, seed: int) -> DataFrame:
    """Group each vector with its nearest neighbours, and add it to each of their groups.

    A vector with an enlarged list also joins the groups of two random linked nodes and its smallest
    linked node. A tight cluster is thus compared in one member's group instead of once per member.
    """
    node = col("node")
    links = _slice_to_links("other")
    nearest = F.slice("other", 1, n_neighbours)
    hashes = (xxhash64(node, lit(seed), lit(i)) for i in range(2))
    sampled = [
        get(links, pmod(x, greatest("n_links", lit(1))).cast("int")) for x in hashes
    ]
    group_ids = array_compact(concat(nearest, array(node, array_min(links), *sampled)))
    assignments = graph.select(explode(group_ids).alias("meeting"), node)
    return assignments.union(graph.select(node, explode(nearest)))


def _reroute_dense_assignments(assignments: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the distinct assignments of non-dense nodes. Groups keyed by a dense node are re-keyed
    to its smallest leader, so the neighbours of a dense cluster share one group."""
    dense_nodes = broadcast_if_small(
        graph.filter("crowded").select("node", array_min("leaders"))
    )
    assignments = assignments.join(dense_nodes, "node", "left_anti")
    assignments = assignments.join(
        dense_nodes.toDF("meeting", "leader"), "meeting", "left"
    )
    return assignments.select(
        coalesce("leader", "meeting").alias("meeting"), "node"
    ).distinct()


def _assign_tiles(assignments: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Add a tile count (``tiles``) and index (``tile``), both null unless a group is oversized."""
    assignments = stage_as_parquet(assignments)
    sizes = assignments.groupBy("meeting").agg(
        ceil(count("*") / config.tile_size).alias("tiles")
    )
    tiled = assignments.join(
        stage_side_table(sizes.filter("tiles > 2")), "meeting", "left"
    )
    return tiled.withColumn("tile", pmod(xxhash64("meeting", "node"), col("tiles")))


def _expand_tile_pairs(assignments: DataFrame) -> DataFrame:
    """Replace each oversized comparison group with one group per pair of its tiles."""
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), col("tile"))
    paired = assignments.withColumn("partner", explode_outer(other_tiles))
    group_id = xxhash64(
        "meeting", least("tile", "partner"), greatest("tile", "partner")
    )
    return paired.select(group_id.alias("meeting"), "node")


def _update_neighbour_lists(
    points: DataFrame,
    graph: DataFrame,
    assignments: DataFrame,
    list_config: NeighbourListConfig,
    n_buckets: int,
) -> DataFrame:
    """Compare the vectors in each group and merge the best edges into their neighbour lists."""

    def generate_candidates(shard: pa.Table) -> pa.Table:
        top_edges = (
            select_top_edges(edges, list_config)
            for edges in coalesce_arrays(local_join(shard, list_config), 1 << 19)
        )
        blocks = [
            partition_into_blocks(edges, mix64(edges["node"]) % n_buckets)
            for edges in top_edges
        ]
        return pa.Table.from_batches(
            blocks, pa.schema({"bucket": "int64", "block": "binary"})
        )

    def merge_candidates(
        key: tuple, blocks: pa.Table, existing_rows: pa.Table
    ) -> pa.Table:
        edges = _rows_to_edges(existing_rows)
        unpacked = (
            unpack(blocks[row : row + 1], EDGE_DTYPE) for row in range(len(blocks))
        )
        for new_edges in coalesce_arrays(unpacked, 1 << 20):
            edges = select_top_edges(np.concatenate([edges, new_edges]), list_config)
        return _edges_to_rows(key[0].as_py(), edges, list_config)

    min_cosines = graph.select(
        "node", get("cosine", list_config.shortest - 1).alias("floor")
    )
    members = points.join(min_cosines, "node", "left").fillna(-2.0, "floor")
    shard = pmod(
        "meeting",
        lit(bucket_count(points, assignments.count(), _ASSIGNMENTS_PER_SHARD)),
    )
    sharded = assignments.join(members, "node").withColumn("shard", shard)
    candidates = (
        sharded.groupBy("shard")
        .applyInArrow(generate_candidates, BLOCK_SCHEMA)
        .groupBy("bucket")
    )
    return stage_as_parquet(
        candidates.cogroup(graph.groupBy("bucket")).applyInArrow(
            merge_candidates, _GRAPH_SCHEMA
        )
    )


def _rows_to_edges(rows: pa.Table) -> np.ndarray:
    """Convert graph rows to edges, in the order that ``select_top_edges`` returns."""
    nodes = rows["node"].to_numpy()
    leaders = rows["leaders"].combine_chunks()
    columns = {name: rows[name].combine_chunks() for name in _LIST_COLUMNS}
    neighbour_edges = build_records(
        EDGE_DTYPE,
        node=np.repeat(nodes, columns["other"].value_lengths()),
        **{name: column.flatten().to_numpy() for name, column in columns.items()},
    )
    src_nodes = np.repeat(nodes, leaders.value_lengths())
    leader_edges = build_records(
        EDGE_DTYPE, node=src_nodes, other=leaders.flatten().to_numpy(), cosine=-np.inf
    )
    edges = np.concatenate([neighbour_edges, leader_edges])
    return edges.take(np.argsort(edges["node"], kind="stable"))


def _edges_to_rows(
    bucket: int, edges: np.ndarray, list_config: NeighbourListConfig
) -> pa.Table:
    starts, sizes = find_runs(edges["node"])
    is_neighbour = edges["copies"] > 0
    lengths = np.add.reduceat(is_neighbour, starts, dtype=np.int64)
    n_links = np.add.reduceat(
        edges["cosine"] >= list_config.threshold, starts, dtype=np.int64
    )
    return pa.table(
        {
            "bucket": np.full(len(starts), bucket),
            "node": edges["node"][starts],
            "n_links": n_links,
            **{
                name: to_list_array(lengths, edges[name][is_neighbour])
                for name in _LIST_COLUMNS
            },
            "leaders": to_list_array(sizes - lengths, edges["other"][~is_neighbour]),
            "crowded": n_links == list_config.longest,
        }
    )


def _estimate_recall(
    points: DataFrame,
    node_stats: DataFrame,
    threshold: float,
    sample_size: int,
    seed: int,
) -> float:
    """Estimate link recall against brute-force counts for ``sample_size`` sampled vectors.

    Recall is computed separately for dense and non-dense vectors, and the lower value is returned.
    This stops the many links of a dense cluster from masking missed links in small clusters.
    """
    sample = points.orderBy(xxhash64("node", lit(seed))).limit(sample_size).toArrow()
    nodes = sample["node"].to_numpy()
    sc = points.sparkSession.sparkContext
    broadcast_sample = sc.broadcast(
        (nodes, *normalise_vectors(sample["vector"].combine_chunks()))
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_nodes, query_vectors, query_dimensions = broadcast_sample.value
        n_links = np.zeros(len(query_nodes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                block = batch[start : start + 256]
                unit_vectors, dimensions = normalise_vectors(block["vector"])
                width = min(unit_vectors.shape[1], query_vectors.shape[1])
                is_link = (
                    unit_vectors[:, :width] @ query_vectors[:, :width].T >= threshold
                )
                is_link &= dimensions[:, None] == query_dimensions
                is_link &= block["node"].to_numpy()[:, None] != query_nodes
                n_links += is_link.sum(axis=0)
        yield pa.record_batch(
            {"node": query_nodes[n_links > 0], "links": n_links[n_links > 0]}
        )

    true_counts = points.mapInArrow(count_true_links, "node long, links long")
    true_counts = true_counts.groupBy("node").agg(F.sum("links").alias("links"))
    sample_nodes = create_local_dataframe(
        points.sparkSession, [(node,) for node in nodes.tolist()], "node long"
    )
    joined = true_counts.join(
        node_stats.join(broadcast(sample_nodes), "node", "left_semi"), "node", "left"
    )
    recall = F.sum(least(zeroifnull("n_links"), "links")) / F.sum("links")
    group_recalls = (
        joined.groupBy(coalesce("crowded", lit(False))).agg(recall).collect()
    )
    return min((group_recall for _, group_recall in group_recalls), default=1.0)
