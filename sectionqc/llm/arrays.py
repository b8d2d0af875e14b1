"""NumPy and Arrow helpers that tasks apply to one bounded batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position in its run, given consecutive run sizes."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and sizes of the runs in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``budget`` by at most their last item."""
    for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // budget)):
        yield slice(int(start), int(start + count))


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for row_slice in slice_by_budget(sizes + 16, target_bytes):
            yield batch[row_slice]


def flatten_text_bytes(
    texts: pa.Array, padding: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, zero-padded at the end, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        np.concatenate([text_bytes, np.zeros(padding, np.uint8)]),
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 at byte offset i."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
