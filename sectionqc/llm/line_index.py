"""Prefix index and candidate filters for the set-similarity join on lines.

Under a global word ordering, two sets with enough overlap must share words in their prefixes
(Xiao, Wang, Lin and Yu, 2008). Long lines use extended prefixes, which require a larger overlap
(Wang, Li and Feng, 2012). No filter here rejects a pair that meets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from sectionqc.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    flatten_text_bytes,
    sizes_to_offsets,
    slice_by_budget,
    ragged_indices,
    mix64,
)
from sectionqc.llm.blocks import build_records

WORD_BITS = 40
SLOT_BITS = 22
# A batch has fewer than 2^16 lines, so line index, frequency and word hash fit in one sort key.
BATCH_BYTES = 1 << 19
_PROBES_PER_BATCH = 1 << 15

# ``reach`` is an upper bound on the line's overlap if this word is among the first shared words.
# The sketches form a 128-bit bitmap: the parity of the line's word count in each hash bucket.
ENTRY_DTYPE = np.dtype(
    [
        ("word", "u8"),
        ("doc_id", "i8"),
        ("sketch_low", "u8"),
        ("sketch_high", "u8"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("reach", "i4"),
    ]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the word count per line. Lines must end in whitespace."""
    data, offsets = flatten_text_bytes(lines)
    text = data[: offsets[-1]]
    uint64_view = sliding_uint64_view(data)
    boundaries = np.flatnonzero(np.diff((text != 32) & (text - 9 > 4), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) >> 3
    group_idx, chunk_idx = ragged_indices(chunk_counts)
    word_idx = long_words[group_idx]
    byte_offset = 8 * chunk_idx + 8
    chunks = (
        uint64_view[starts[word_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
    )
    chunks = mix64(chunks + byte_offset.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] += np.add.reduceat(chunks, sizes_to_offsets(chunk_counts)[:-1])
    return mix64(hashes) >> (64 - WORD_BITS), np.diff(np.searchsorted(starts, offsets))


def get_frequency_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to their slots in the frequency table."""
    return (hashes >> (WORD_BITS - SLOT_BITS)).view(np.int64)


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes.astype(np.int64) * fraction.numerator // fraction.denominator)


def _extra_prefix_words(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return _ceil_fraction(threshold, sizes) // 100


def build_prefix_entries(
    lines: pa.RecordBatch, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build one ``ENTRY_DTYPE`` record per word in each line's prefix (its rarest words)."""
    hashes, counts = hash_words(lines["line"])
    line_keys = np.arange(len(lines) + 1, dtype=np.uint64) << (WORD_BITS + 8)
    keys = frequencies[get_frequency_slots(hashes)].astype(np.uint64) << WORD_BITS
    keys |= hashes
    keys |= np.repeat(line_keys[:-1], counts)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    offsets = np.searchsorted(keys, line_keys)
    starts, sizes = offsets[:-1], np.diff(offsets)

    bit_idx = keys & 63
    sketch_low = np.bitwise_xor.reduceat((keys >> 6 & 1) << bit_idx, starts)
    sketch_high = np.bitwise_xor.reduceat(np.uint64(1) << bit_idx, starts) ^ sketch_low
    max_overlap = sizes + _extra_prefix_words(sizes, threshold)
    line_idx, position = ragged_indices(
        max_overlap - _ceil_fraction(threshold, sizes) + 1
    )
    return build_records(
        ENTRY_DTYPE,
        word=keys[starts[line_idx] + position] & ((1 << WORD_BITS) - 1),
        doc_id=lines["doc_id"].to_numpy()[line_idx],
        sketch_low=sketch_low[line_idx],
        sketch_high=sketch_high[line_idx],
        line_no=lines["line_no"].to_numpy()[line_idx],
        size=sizes[line_idx],
        reach=max_overlap[line_idx] - position,
    )


def _search_keys(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    size_bits = 64 - WORD_BITS
    return words << size_bits | np.clip(sizes, 0, (1 << size_bits) - 1).astype(
        np.uint64
    )


def sort_entries(entries: np.ndarray) -> np.ndarray:
    """Sort entries by word and line size, so that the length filter becomes a range scan."""
    return entries.take(np.argsort(_search_keys(entries["word"], entries["size"])))


def _build_filter_columns(
    entries: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return the entry fields plus ``largest``, the positional filter's maximum candidate size."""
    columns = {name: entries[name].copy() for name in ENTRY_DTYPE.names}
    overlap_ratio = threshold / (1 + threshold)
    scaled_overlap = columns["reach"].astype(np.int64) * overlap_ratio.denominator
    return columns | {
        "largest": scaled_overlap // overlap_ratio.numerator - columns["size"]
    }


def generate_candidates(
    probes: np.ndarray, index: np.ndarray, threshold: Fraction, candidate_limit: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pair each probe with the earlier entries for the same word that pass all filters.

    ``index`` must be in ``sort_entries`` order. Probes are processed in batches to avoid holding
    all of a bucket's pairs in memory. A probe stops early once it has at least ``candidate_limit``
    candidates. Yields each batch's pairs and its pending probes, which may have more candidates.
    """
    index_cols = _build_filter_columns(index, threshold)
    keys = _search_keys(index["word"], index["size"])
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        batch = probes[start : start + _PROBES_PER_BATCH]
        hits, is_pending = _search(
            _build_filter_columns(batch, threshold),
            index_cols,
            keys,
            threshold,
            candidate_limit,
        )
        yield hits, batch[is_pending]


def _search(
    probes: dict[str, np.ndarray],
    index: dict[str, np.ndarray],
    keys: np.ndarray,
    threshold: Fraction,
    candidate_limit: float,
) -> tuple[pa.RecordBatch, np.ndarray]:
    overlap_ratio = threshold / (1 + threshold)
    cursor = np.searchsorted(
        keys, _search_keys(probes["word"], _ceil_fraction(threshold, probes["size"]))
    )
    stop = np.searchsorted(
        keys, _search_keys(probes["word"], probes["largest"]), side="right"
    )

    def filter_pairs(probe_idx: np.ndarray, entry_idx: np.ndarray) -> np.ndarray:
        eligible = np.flatnonzero(
            (probes["size"][probe_idx] <= index["largest"][entry_idx])
            & (index["doc_id"][entry_idx] <= probes["doc_id"][probe_idx])
        )
        probe_idx = probe_idx[eligible]
        entry_idx = entry_idx[eligible]
        hamming_dist = np.bitwise_count(
            probes["sketch_low"][probe_idx] ^ index["sketch_low"][entry_idx]
        )
        hamming_dist += np.bitwise_count(
            probes["sketch_high"][probe_idx] ^ index["sketch_high"][entry_idx]
        )
        total_size = probes["size"][probe_idx] + index["size"][entry_idx]
        within_bound = np.flatnonzero(
            hamming_dist <= total_size - 2 * _ceil_fraction(overlap_ratio, total_size)
        )
        probe_idx = probe_idx[within_bound]
        entry_idx = entry_idx[within_bound]
        hamming_dist = hamming_dist[within_bound]
        is_earlier = index["doc_id"][entry_idx] < probes["doc_id"][probe_idx]
        is_earlier |= index["line_no"][entry_idx] < probes["line_no"][probe_idx]
        return np.stack([probe_idx, entry_idx, hamming_dist])[:, is_earlier]

    hit_counts = np.zeros(len(cursor), np.int64)
    pairs = [np.empty((3, 0), np.int64)]
    active, stride = np.flatnonzero(cursor < stop), 8
    while len(active):
        scan_sizes = np.minimum(stop[active] - cursor[active], stride)
        for chunk in slice_by_budget(scan_sizes, 1 << 17):
            group_idx, offset = ragged_indices(scan_sizes[chunk])
            probe_idx = active[chunk][group_idx]
            pairs.append(filter_pairs(probe_idx, cursor[probe_idx] + offset))
            np.add.at(hit_counts, pairs[-1][0], 1)
        cursor[active] += scan_sizes
        active = active[
            (cursor[active] < stop[active]) & (hit_counts[active] < candidate_limit)
        ]
        stride = min(2 * stride, 64)

    probe_idx, entry_idx, hamming_dist = np.concatenate(pairs, axis=1)
    min_prefix_overlap = 1 + _extra_prefix_words(
        np.minimum(probes["size"][probe_idx], index["size"][entry_idx]), threshold
    )
    hits = {
        "doc_id": probes["doc_id"][probe_idx],
        "line_no": probes["line_no"][probe_idx],
        "earlier_doc": index["doc_id"][entry_idx],
        "earlier_line": index["line_no"][entry_idx],
        "needed": min_prefix_overlap.astype(np.int32),
        "differing": hamming_dist.astype(np.int32),
    }
    return pa.record_batch(hits), cursor < stop
