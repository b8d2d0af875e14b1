"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one bucket of suffixes.

Multikey quicksort orders most suffixes by their first few bytes. Groups still tied at the shallow
depth are sorted with blind tries, which skip each group's common prefix. Both stages are
vectorized across all unresolved groups, one level at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sectionqc.llm.arrays import sliding_uint64_view, sizes_to_offsets, find_runs


class _SuffixGroups(NamedTuple):
    """Suffixes stored contiguously by group, with each group's size and starting rank."""

    suffixes: np.ndarray
    sizes: np.ndarray
    places: np.ndarray

    def only(self, mask: np.ndarray) -> _SuffixGroups:
        members = self.suffixes[np.repeat(mask, self.sizes)]
        return _SuffixGroups(members, self.sizes[mask], self.places[mask])

    def settle(self, ranks: np.ndarray) -> None:
        ranks[self.suffixes] = np.repeat(self.places, self.sizes)


def _concat_groups(parts: list[_SuffixGroups]) -> _SuffixGroups:
    return _SuffixGroups(*map(np.concatenate, zip(*parts)))


def suffix_ranks(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int, shallow: int
) -> np.ndarray:
    """Rank suffixes by their first ``depth`` bytes. Ties share the lowest rank.

    ``suffixes`` are distinct positions in ``data``, in consecutive groups of ``sizes`` that are
    sorted independently. ``shallow`` must be a multiple of eight and less than ``depth``.
    """
    ranks = np.zeros(len(data), np.int32)
    if len(suffixes):
        groups = _SuffixGroups(suffixes, sizes, sizes_to_offsets(sizes)[:-1])
        deep_groups = _multikey_quicksort(data, groups, shallow, ranks)
        _blind_trie_sort(
            sliding_window_view(data[shallow:], depth - shallow), deep_groups, ranks
        )
    return ranks[suffixes]


def _multikey_quicksort(
    data: np.ndarray, groups: _SuffixGroups, shallow: int, ranks: np.ndarray
) -> _SuffixGroups:
    """Three-way partition groups on eight-byte keys. Return those still tied at ``shallow``."""
    words = sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    depths = np.zeros(len(groups.sizes), np.int64)
    deep_groups = []
    while len(groups.sizes):
        suffixes, sizes, start_ranks = groups
        starts = sizes_to_offsets(sizes)[:-1]
        keys = words[suffixes + np.repeat(depths, sizes)].byteswap(inplace=True)
        pivot_idx = starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
        pivots = np.repeat(keys[pivot_idx], sizes)
        partitions = []
        for mask in (keys < pivots, keys == pivots, keys > pivots):
            members = np.flatnonzero(mask)
            counts = np.add.reduceat(mask, starts, dtype=np.int64)
            partitions.append(_SuffixGroups(suffixes[members], counts, start_ranks))
            start_ranks = start_ranks + counts
        groups = _concat_groups(partitions)
        depths = np.concatenate([depths, depths + 8, depths])
        groups.only(groups.sizes == 1).settle(ranks)
        is_tied = groups.sizes > 1
        deep_groups.append(groups.only(is_tied & (depths == shallow)))
        is_active = is_tied & (depths < shallow)
        groups = groups.only(is_active)
        depths = depths[is_active]
    return _concat_groups(deep_groups)


def _blind_trie_sort(
    tails: np.ndarray, nodes: _SuffixGroups, ranks: np.ndarray
) -> None:
    """Sort each group with a blind trie, whose nodes store only the first mismatch offset."""
    width = tails.shape[1]
    while len(nodes.sizes):
        starts = sizes_to_offsets(nodes.sizes)[:-1]
        mismatches = (
            tails[nodes.suffixes]
            != tails[np.repeat(nodes.suffixes[starts], nodes.sizes)]
        )
        first_diff = mismatches.argmax(axis=1)
        lcp = np.where(
            mismatches[np.arange(len(first_diff)), first_diff], first_diff, width
        )
        node_lcp = np.minimum.reduceat(lcp, starts)
        nodes.only(node_lcp == width).settle(ranks)

        suffixes, sizes, start_ranks = nodes.only(node_lcp < width)
        parent = np.repeat(np.arange(len(sizes)), sizes)
        branch_keys = parent << 8 | tails[suffixes, node_lcp[node_lcp < width][parent]]
        order = np.argsort(branch_keys, kind="stable")
        child_starts, child_sizes = find_runs(branch_keys[order])
        shift = start_ranks - sizes_to_offsets(sizes)[:-1]
        nodes = _SuffixGroups(
            suffixes[order], child_sizes, child_starts + shift[parent[child_starts]]
        )
