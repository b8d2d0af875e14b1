"""NN-descent operations on a single bounded shard: vector comparison and top-k selection."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sectionqc.llm.arrays import slice_by_budget, ragged_indices, find_runs
from sectionqc.llm.blocks import build_records
from sectionqc.llm.components import contract_to_stars

# ``copies`` is the number of rows that ``other`` represents. If it is 0, ``other`` is a component
# root: the smallest node reachable by links in a local join group. Root edges are never pruned.
EDGE_DTYPE = np.dtype(
    [("node", "i8"), ("other", "i8"), ("cosine", "f8"), ("copies", "i8")]
)


class NeighbourListConfig(NamedTuple):
    """Initial and maximum neighbour list sizes, and the minimum cosine similarity for a link."""

    shortest: int
    longest: int
    threshold: float


def normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised, zero-padded float64 vectors and their original dimensions."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def select_top_edges(edges: np.ndarray, config: NeighbourListConfig) -> np.ndarray:
    """Return each node's deduplicated neighbours, nearest first, followed by its distinct roots.

    A list's capacity doubles while it is saturated with links (edges that meet the threshold), so
    it keeps every link and still has room for the nearest unlinked vectors. Links are only dropped
    once a list reaches the maximum size.
    """
    edges = edges.take(
        np.lexsort((edges["copies"] == 0, edges["other"], edges["node"]))
    )
    starts = find_runs(edges["node"], edges["other"], edges["copies"])[0]
    cosines = np.maximum.reduceat(edges["cosine"], starts)
    edges = edges.take(starts)
    edges["cosine"] = cosines
    edges = edges.take(np.lexsort((-cosines, edges["node"])))
    starts, sizes = find_runs(edges["node"])
    link_counts = np.add.reduceat(
        edges["cosine"] >= config.threshold, starts, dtype=np.int64
    )
    capacity = np.full(len(starts), config.shortest)
    while (is_saturated := link_counts >= capacity).any():
        capacity[is_saturated] *= 2
    node_idx, rank = ragged_indices(sizes)
    return edges[
        (rank < np.minimum(capacity, config.longest)[node_idx]) | (edges["copies"] == 0)
    ]


def _top_k_mask(cosines: np.ndarray, k: int) -> np.ndarray | bool:
    """Return a mask of each member's ``k`` highest cosine similarities, including ties."""
    cutoff_idx = cosines.shape[2] - k
    return (
        cutoff_idx <= 0
        or cosines >= np.partition(cosines, cutoff_idx, axis=2)[:, :, cutoff_idx, None]
    )


def local_join(
    memberships: pa.Table, config: NeighbourListConfig
) -> Iterator[np.ndarray]:
    """Compare all pairs in each ``meeting`` group. Yield each member's component root, its links up
    to the maximum list size, and its nearest neighbours above its current similarity ``floor``.
    """
    order = np.lexsort(
        (memberships["node"].to_numpy(), memberships["meeting"].to_numpy())
    )
    memberships = memberships.take(order).combine_chunks().to_batches()[0]
    node, copies, min_cosine = (
        memberships[name].to_numpy() for name in ("node", "copies", "floor")
    )
    starts, sizes = find_runs(memberships["meeting"].to_numpy())
    for size in np.unique(sizes[sizes > 1]):
        group_starts = starts[sizes == size]
        for chunk in slice_by_budget(
            np.full(len(group_starts), size * max(size, 64)), 1 << 19
        ):
            members = group_starts[chunk, None] + np.arange(size)
            unit_vectors, dimensions = normalise_vectors(
                memberships["vector"].take(members.ravel())
            )
            unit_vectors = unit_vectors.reshape(*members.shape, -1)
            dimensions = dimensions.reshape(members.shape)
            cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
            cosines = np.maximum(cosines, cosines.transpose(0, 2, 1))
            cosines[node[members][:, :, None] == node[members][:, None]] = -np.inf
            cosines[dimensions[:, :, None] != dimensions[:, None]] = -np.inf
            is_linked = cosines >= config.threshold
            group_idx, src, dst = np.nonzero(np.triu(is_linked))
            components = contract_to_stars(
                node[members[group_idx, src]], node[members[group_idx, dst]]
            )
            yield build_records(
                EDGE_DTYPE,
                node=components["node"],
                other=components["root"],
                cosine=-np.inf,
            )

            if (
                len(group_idx) > config.longest
                and is_linked.sum(axis=2).max() > config.longest
            ):
                is_linked &= _top_k_mask(cosines, config.longest)
            is_closer = cosines > min_cosine[members][:, :, None]
            is_selected = is_linked | _top_k_mask(cosines, config.shortest) & is_closer
            group_idx, src, dst = np.nonzero(is_selected)
            neighbour_idx = members[group_idx, dst]
            yield build_records(
                EDGE_DTYPE,
                node=node[members[group_idx, src]],
                other=node[neighbour_idx],
                cosine=cosines[is_selected],
                copies=copies[neighbour_idx],
            )
