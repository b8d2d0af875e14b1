"""Pack small fixed-width records into blocks so that Spark shuffles one row per bucket and batch.

An index entry is only a few bytes, so a separate row for each would cost several times its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from sectionqc.llm.arrays import find_runs

BLOCK_SCHEMA = "bucket long, block binary"


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``. The first field determines its length."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``target_size``; no output array is empty."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= target_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def compress_records(records: np.ndarray) -> bytes:
    """Compress records as byte planes, so the zero high bytes of small numbers compress well."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def partition_into_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Partition records into one ``BLOCK_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts, sizes = find_runs(buckets)
    blocks = [
        compress_records(records.take(order[start : start + size]))
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def unpack(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress the ``block`` column of ``blocks`` into a structured array."""
    planes = [
        np.frombuffer(zstandard.decompress(block.as_py()), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T
        for block in blocks["block"]
    ]
    raw = np.empty((sum(map(len, planes)), dtype.itemsize), np.uint8)
    if planes:
        np.concatenate(planes, out=raw)
    return raw.reshape(-1).view(dtype)
