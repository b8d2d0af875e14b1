"""Test SimHash and embedding deduplication and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sectionqc.llm import frames
from sectionqc.llm.components import LINK_SCHEMA, find_connected_components
from sectionqc.llm.crowds import count_links
from sectionqc.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from sectionqc.llm.neighbour_lists import (
    NeighbourListConfig,
    select_top_edges,
    local_join,
)
from sectionqc.llm.simhash import (
    bucket_masks,
    deduplicate_by_group,
    group_fingerprints,
    find_near_duplicate_groups,
)
from sectionqc.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    split_words,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, node string, digest int"


def get_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels.tolist()


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_hamming_adjacency(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def test_connected_components_of_path_and_star_graphs_across_buckets(spark):
    nodes = np.random.default_rng(0).permutation(600).tolist()
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:500]),
    ]
    edges += [
        *zip(nodes[500:550], nodes[550:]),
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    adjacency = np.zeros((600, 600), bool)
    adjacency[tuple(zip(*edges))] = True
    actual = find_connected_components(
        create_local_dataframe(spark, edges, LINK_SCHEMA), bucket_links=150
    ).collect()
    expected = enumerate(get_component_labels(adjacency | adjacency.T))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_simhash_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, n, "abCDÉé") for n in (1, 2, 3, 4, 6, 500, 500, 70_000)]
    texts += [apply_random_edits(rng, texts[5], n % 6) for n in range(40)] + [
        texts[6].lower(),
        "A b",
        "a\nB",
    ]
    texts += EDGE_CASE_TEXTS
    docs = make_documents(spark, texts)
    groups_df = find_near_duplicate_groups(docs)
    fingerprints = list(map(plain_fingerprint, texts))
    components = get_component_labels(compute_hamming_adjacency(fingerprints, 3))
    assert sorted(map(tuple, groups_df.collect())) == [
        (doc_id, f"{bits:016x}", root)
        for doc_id, (bits, root) in enumerate(zip(fingerprints, components))
    ]
    assert {
        row.doc_id for row in deduplicate_by_group(docs, groups_df).collect()
    } == set(components)


@pytest.mark.parametrize("radius, tile_size", [(3, 4), (3, 1024), (6, 16)])
def test_tiling_and_bucketing_preserve_components(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    while len(fingerprints) < 1500:
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flipped_bits
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, list(enumerate(signed_fingerprints)), "doc_id long, bits long"
    )
    actual = sorted(group_fingerprints(fingerprints_df, radius, tile_size).collect())
    assert [row.component_id for row in actual] == get_component_labels(
        compute_hamming_adjacency(fingerprints, radius)
    )


@pytest.mark.parametrize("count", [1, 10**5, 10**9, 10**11])
def test_any_three_flipped_bits_are_excluded_by_at_least_one_mask(count):
    rng = random.Random(0)
    masks = bucket_masks(count, 3, 4096)
    assert len(masks) <= 20 and count <= 4096 << (masks[0] % 2**64).bit_count()
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


def test_simhash_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents(spark, ["a b c"] * 4, [None, 3, 3, 4])
    actual = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [None, 3, 3, 3]
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def points():
    """Return random vectors plus similar pairs, a cluster, a chain and duplicates.

    Similarities within the pairs and the cluster fall on both sides of the threshold.
    """
    rng = np.random.default_rng(0)
    base = rng.normal(size=(700, 32))
    pairs = base[:150] + rng.normal(size=(150, 32)) * 0.3
    cluster = base[200] + rng.normal(size=(300, 32)) * 0.22
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * base[201] + np.sin(angles) * base[202]
    duplicates = np.vstack([np.tile(cluster[0], (40, 1)), base[300], 4 * base[301]])
    return rng.permutation(np.vstack([base, pairs, cluster, chain, duplicates])).astype(
        np.float32
    )


def compute_cosine_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def run_near_duplicate_search(spark, vectors, config):
    rows = [(vec_id, vector, "x", 0) for vec_id, vector in enumerate(vectors.tolist())]
    return sorted(
        find_near_duplicate_vectors(
            create_local_dataframe(spark, rows, VECTOR_SCHEMA), 0.95, config
        ).collect()
    )


def test_nn_descent_matches_brute_force(spark, points):
    actual = run_near_duplicate_search(spark, points, NNDescentConfig(tile_size=48))
    adjacency = compute_cosine_adjacency(points)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == get_component_labels(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_nn_descent_recovers_from_poor_initialization_and_reports_accurate_recall(
    spark, points
):
    with pytest.warns(UserWarning, match="audited"):
        actual = run_near_duplicate_search(
            spark,
            points,
            NNDescentConfig(tile_size=48, projections=1, attempts=1, min_recall=1),
        )
    recall = sum(row.n_links for row in actual) / compute_cosine_adjacency(points).sum()
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.1) and recall < 1
    improved = run_near_duplicate_search(
        spark, points, NNDescentConfig(tile_size=48, projections=2, attempts=1)
    )
    assert (
        sum(row.n_links for row in improved)
        >= 0.99 * compute_cosine_adjacency(points).sum()
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_dense_clusters_preserve_all_edges_when_neighbour_lists_overflow(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    axes = np.eye(32)

    def make_cluster(angle, size, noise, plane=0):
        centre = np.cos(angle) * axes[plane] + np.sin(angle) * axes[plane + 1]
        return centre + rng.normal(size=(size, 32)) * noise

    # Both dense clusters fill their neighbour lists internally, but also have edges to each other.
    dense_clusters = [make_cluster(0, 300, 0.002), make_cluster(0.25, 100, 0.002)]
    border_cluster = make_cluster(-0.318, 5, 0.002)
    sparse_cluster = make_cluster(0, 150, 0.032, plane=2)
    duplicates = [
        dense_clusters[0][:3],
        dense_clusters[0][:1],
        border_cluster[:1],
        sparse_cluster[:2],
    ]
    vectors = np.vstack(
        [
            *dense_clusters,
            border_cluster,
            sparse_cluster,
            *duplicates,
            rng.normal(size=(200, 32)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    actual = run_near_duplicate_search(
        spark, vectors, NNDescentConfig(longest_list=12, tile_size=16)
    )
    adjacency = compute_cosine_adjacency(vectors)
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == get_component_labels(adjacency)


def test_dense_clusters_bridged_by_single_pair_form_one_component(spark):
    rng = np.random.default_rng(3)
    # Three clusters on an arc, connected only by the pairs at angles (0.05, 0.35) and (0.45, 0.75).
    angles = np.repeat(
        [0, 0.05, 0.35, 0.4, 0.45, 0.75, 0.8], [200, 1, 1, 200, 1, 1, 200]
    )
    vectors = rng.normal(size=(len(angles), 16)) * 0.001
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = rng.permutation(np.vstack([vectors, vectors[200]])).astype(np.float32)
    actual = run_near_duplicate_search(
        spark, vectors, NNDescentConfig(longest_list=12, tile_size=16)
    )
    assert [row.n_links for row in actual] == compute_cosine_adjacency(vectors).sum(
        axis=1
    ).tolist()
    assert {row.component_id for row in actual} == {0}


def test_edges_with_clustered_endpoint_are_counted_once(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([np.eye(3), -np.eye(3), rng.normal(size=(300, 3))])
    copy_counts = rng.integers(1, 4, len(vectors))
    # The first cluster's vectors sum to zero, and the remaining clusters do not fit in one tile.
    cluster_ids = [0] * 6 + (
        1 + (vectors[6:200] @ vectors[6:66].T).argmax(axis=1)
    ).tolist()
    rows = [
        *zip(range(len(vectors)), copy_counts.tolist(), vectors.tolist()),
        (-1, 1, [1.0, 0.0]),
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "node long, copies long, vector array<double>"
    )
    assignments_df = create_local_dataframe(
        spark, list(enumerate(cluster_ids)), "node long, crowd long"
    )
    counts_df = count_links(vectors_df, assignments_df, 0.95, 8).filter("n_links > 0")
    is_clustered = np.arange(len(vectors)) < len(cluster_ids)
    adjacency = compute_cosine_adjacency(vectors) & (
        is_clustered[:, None] | is_clustered
    )
    assert sorted(counts_df.groupBy("node").sum("n_links", "reach").collect()) == [
        (node, is_neighbour.sum(), copy_counts[is_neighbour].sum())
        for node, is_neighbour in enumerate(adjacency)
        if is_neighbour.any()
    ]


def test_local_join_of_near_duplicates_yields_bounded_lists_and_one_representative():
    vectors = 1 + np.random.default_rng(2).normal(size=(200, 8)) * 0.01
    candidates = {
        "meeting": [0] * 200,
        "node": range(200),
        "copies": [1] * 200,
        "floor": [-2.0] * 200,
    }
    config = NeighbourListConfig(3, 12, 0.95)
    edges = np.concatenate(
        list(local_join(pa.table({**candidates, "vector": list(vectors)}), config))
    )
    assert len(edges) == len(select_top_edges(edges, config)) == 200 * 12 + 199
    assert set(edges["other"][edges["copies"] == 0]) == {0}


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [1.0, 0.0])]
    vectors_df = create_local_dataframe(
        spark, [(*row, "x", 0) for row in rows], VECTOR_SCHEMA
    )
    actual = [
        row[:4]
        for row in find_near_duplicate_vectors(vectors_df).orderBy("vec_id").collect()
    ]
    assert actual == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 1, 20, True), (20, 1, 20, True), (21, 1, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True)],
    ]
    assert find_near_duplicate_vectors(
        create_local_dataframe(spark, [], VECTOR_SCHEMA)
    ).isEmpty()
