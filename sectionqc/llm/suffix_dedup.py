"""Exact substring deduplication using a bucketed suffix array.

A *window* is a suffix truncated to the minimum match length. Its *anchor* is a minimizer: the
smallest hash of its substrings of about half that length. Equal windows have equal anchors, and
adjacent windows usually do too. A run of windows with the same anchor is a *segment*, which is
shuffled as one short string. A first pass shuffles only anchors to prune candidates: windows whose
anchor occurs in no other document can't be duplicates and need no sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    zip_with,
)

from sectionqc.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    flatten_text_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_by_budget,
    ragged_indices,
    find_runs,
    mix64,
    slice_batches_by_bytes,
)
from sectionqc.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    coalesce_arrays,
    build_records,
    unpack,
)
from sectionqc.llm.frames import (
    bind,
    broadcast_if_small,
    bucket_count,
    doc_id,
    stage_side_table,
    total,
    unique_column_name,
    text_or_empty,
)
from sectionqc.llm.suffix_sort import suffix_ranks
from sectionqc.workspace import stage_as_parquet

_RANGE_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("length", "i4")]
_RANGE_DTYPE = np.dtype(_RANGE_FIELDS)
_RUN_DTYPE = np.dtype([("anchor", "u8"), *_RANGE_FIELDS])
# ``weight`` is the number of runs that a record represents.
_OCCURRENCE_DTYPE = np.dtype([("anchor", "u4"), *_RANGE_FIELDS, ("weight", "i4")])
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_BYTES = 1 << 17
# Hot anchors are identified by these low bits, which caps the hot anchor list at 32 MB.
_HOT_ANCHOR_MASK = (1 << 23) - 1


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 2_000_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller ``doc_id``.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries.
    Returns ``docs`` with ``removed_spans``, the maximal removed spans as ``start`` and ``end`` byte
    offsets, and ``kept_bytes``. That column is binary because a span can end inside a character.

    Null text is treated as empty. Duplicates within a document are kept. Rows with a null
    ``doc_id`` can't be ordered, so they are excluded from matching. ``bucket_suffixes`` controls
    task size and does not affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16.")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("content"))
    texts = texts.filter(col("doc_id").isNotNull() & (F.length("content") >= min_bytes))
    candidates, hot_anchors = _windows_with_shared_anchors(
        texts, min_bytes, bucket_suffixes
    )
    duplicates = _find_repeated_spans(
        texts, candidates, hot_anchors, min_bytes, bucket_suffixes
    )

    temp_col = unique_column_name(docs, "spans")
    removed = stage_side_table(duplicates, 8 * size("spans")).withColumnRenamed(
        "spans", temp_col
    )
    spans = coalesce(_unpack_spans(temp_col), array().cast(_SPANS_TYPE))
    kept_bytes = bind(
        text_or_empty().cast("binary"), lambda content: _remove_spans(content, spans)
    )
    joined = docs.join(removed, "doc_id", "left")
    return joined.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes}).drop(
        temp_col
    )


def _unpack_spans(spans_col: str) -> Column:
    """Unpack spans stored as longs, with the start in the high 32 bits and the end in the low."""

    def unpack_span(span: Column) -> Column:
        return struct(
            shiftright(span, 32).alias("start"), (span % (1 << 32)).alias("end")
        )

    return transform(spans_col, unpack_span)


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))
    gaps = zip_with(
        starts, ends, lambda pos, end: content.substr(pos + 1, end - pos).cast("string")
    )
    return array_join(gaps, "").cast("binary")


def _extract_chunks(texts: DataFrame, spans: Column, window: int) -> DataFrame:
    """Extract the bytes of the windows starting within ``spans``, one bounded chunk per row.

    Rows are sorted so that a retried task combines the same records.
    """

    def split_span(span: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            length = least(span["end"] - start, lit(_CHUNK_BYTES)) + window - 1
            text = col("content").substr(start + 1, length)
            return struct(start.alias("start"), text.alias("text"))

        starts = sequence(span["start"], span["end"] - 1, lit(_CHUNK_BYTES))
        return transform(starts, build_chunk)

    chunks = texts.select("doc_id", inline_outer(flatten(transform(spans, split_span))))
    return chunks.sortWithinPartitions("doc_id", "start")


def _anchor_bytes(window: int) -> int:
    return 8 * (window // 16)


def _anchors_per_window(window: int) -> int:
    return window - _anchor_bytes(window) + 1


def _anchor_runs(
    chunks: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs of same-anchor windows, the chunks' bytes, and each run's offset in them."""
    data, offsets = flatten_text_bytes(chunks["text"], 2 * window + 8)
    words = sliding_uint64_view(data).copy()
    n_hashes = _anchors_per_window(window)
    hashes = np.zeros(offsets[-1] + n_hashes, np.uint64)
    for offset in range(0, _anchor_bytes(window), 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered = 1
    while covered < n_hashes:
        step = min(covered, n_hashes - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    start_limits = offsets[1:] - window + 1
    is_boundary = np.append(True, hashes[1:] != hashes[:-1])
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    row_idx = np.repeat(
        np.arange(len(chunks)), np.diff(np.searchsorted(boundaries, offsets))
    )
    in_bounds = boundaries[:-1] < start_limits[row_idx]
    run_starts = boundaries[:-1][in_bounds]
    row_idx = row_idx[in_bounds]
    runs = build_records(
        _RUN_DTYPE,
        anchor=mix64(hashes[run_starts]),
        doc_id=chunks["doc_id"].to_numpy()[row_idx],
        start=(chunks["start"].to_numpy() - offsets[:-1])[row_idx] + run_starts,
        length=np.diff(boundaries)[in_bounds],
    )
    return runs, data, run_starts


def _get_range_fields(records: np.ndarray) -> dict[str, np.ndarray]:
    return {name: records[name] for name in _RANGE_DTYPE.names}


def _prefix_with_bucket(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each anchor with its bucket id."""
    return (anchors >> 32) % n_buckets << 32 | anchors & 0xFFFFFFFF


def _assign_uniform_buckets(records: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign evenly distributed buckets to records that don't need to be co-located."""
    return (
        mix64(records["doc_id"] + (records["start"].astype(np.int64) >> 12 << 40))
        % n_buckets
    )


def _partition_by_document(ranges: np.ndarray, n_buckets: int) -> pa.Table:
    return pa.table(partition_into_blocks(ranges, mix64(ranges["doc_id"]) % n_buckets))


def _merge_ranges(blocks: pa.Table) -> pa.Table:
    """Merge overlapping and adjacent ranges into spans, returning one row per document."""
    ranges = unpack(blocks, _RANGE_DTYPE)
    doc_ids, doc_idx = np.unique(ranges["doc_id"], return_inverse=True)
    starts = doc_idx << 32 | ranges["start"]
    starts, ends = np.sort(starts), np.sort(starts + ranges["length"])
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    spans = starts << 32 | ends & 0xFFFFFFFF
    return pa.table(
        {"doc_id": doc_ids, "spans": to_list_array(np.bincount(starts >> 32), spans)}
    )


def _merge_ranges_by_bucket(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("bucket").applyInArrow(
        _merge_ranges, "doc_id long, spans array<long>"
    )


def _windows_with_shared_anchors(
    texts: DataFrame, window: int, bucket_suffixes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's spans of window starts whose anchor occurs in another document, and
    the anchors that are too frequent for one bucket, masked with ``_HOT_ANCHOR_MASK``.
    """
    n_bytes = total(texts, F.length("content"))
    n_buckets = bucket_count(
        texts, 4 * n_bytes // _anchors_per_window(window), bucket_suffixes
    )
    hot_threshold = bucket_suffixes // window

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slice_batches_by_bytes(batches, "text", _CHUNK_BYTES)
        for runs in coalesce_arrays(
            (_anchor_runs(part, window)[0] for part in parts), 1 << 19
        ):
            anchors = _prefix_with_bucket(runs["anchor"], n_buckets)
            order = np.argsort(anchors)
            starts, sizes = find_runs(anchors[order])
            is_shared = _in_multiple_documents(runs["doc_id"][order], starts)
            # If an anchor is known to be shared, send one record to its bucket and spread the rest.
            weight = np.ones(len(runs), np.int32)
            weight[order[np.repeat(is_shared, sizes)]] = 0
            weight[np.minimum.reduceat(order, starts)[is_shared]] = sizes[is_shared]
            occurrences = build_records(
                _OCCURRENCE_DTYPE,
                anchor=anchors,
                weight=weight,
                **_get_range_fields(runs),
            )
            yield partition_into_blocks(
                occurrences,
                np.where(
                    weight, anchors >> 32, _assign_uniform_buckets(runs, n_buckets)
                ),
            )

    def find_shared_anchors(blocks: pa.Table) -> pa.Table:
        records = unpack(blocks, _OCCURRENCE_DTYPE)
        sort_keys = np.sort(
            records["anchor"].astype(np.int64) << 31 | np.arange(len(records))
        )
        records = records.take(sort_keys & 0x7FFFFFFF)
        starts, sizes = find_runs(records["anchor"])
        is_shared = _in_multiple_documents(records["doc_id"], starts)
        is_shared |= np.logical_or.reduceat(records["weight"] != 1, starts)
        ranges = build_records(
            _RANGE_DTYPE, **_get_range_fields(records[np.repeat(is_shared, sizes)])
        )
        is_hot = (
            np.add.reduceat(records["weight"], starts, dtype=np.int64) > hot_threshold
        )
        hot_table = pa.table(
            {
                "hot": (records["anchor"][starts[is_hot]] & _HOT_ANCHOR_MASK).astype(
                    np.int32
                )
            }
        )
        return pa.concat_tables(
            [_partition_by_document(ranges, n_buckets), hot_table],
            promote_options="default",
        )

    n_windows = F.length("content") - window + 1
    full_span = array(struct(lit(0).alias("start"), n_windows.alias("end"))).cast(
        _SPANS_TYPE
    )
    occurrences = _extract_chunks(texts, full_span, window).mapInArrow(
        emit_occurrences, BLOCK_SCHEMA
    )
    matches = stage_as_parquet(
        occurrences.groupBy("bucket").applyInArrow(
            find_shared_anchors, f"{BLOCK_SCHEMA}, hot int"
        )
    )
    hot_anchors = matches.select("hot").dropna().distinct().toArrow()["hot"].to_numpy()
    return stage_as_parquet(
        _merge_ranges_by_bucket(matches.drop("hot").dropna())
    ), np.sort(hot_anchors)


def _in_multiple_documents(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts)


def _segment_dtype(window: int) -> np.dtype:
    """Return the dtype of a run and its bytes, padded with 1 then 0s. Anchor 0 marks duplicates."""
    return np.dtype(
        [*_RUN_DTYPE.descr, ("text", "u1", (window + _anchors_per_window(window),))]
    )


def _build_segments(
    chunks: pa.RecordBatch, hot_anchors: np.ndarray, window: int
) -> np.ndarray:
    """Split chunks into segments. Each hot-anchor window is its own segment, keyed by its hash."""
    runs, data, run_starts = _anchor_runs(chunks, window)
    dtype = _segment_dtype(window)
    masked = (runs["anchor"] & _HOT_ANCHOR_MASK).astype(hot_anchors.dtype)
    is_hot = np.searchsorted(hot_anchors, masked) < np.searchsorted(
        hot_anchors, masked, side="right"
    )
    max_windows = np.where(is_hot, 1, _anchors_per_window(window))
    run_idx, part_idx = ragged_indices(-(-runs["length"] // max_windows))
    runs = runs.take(run_idx)
    part_offsets = part_idx * max_windows[run_idx]
    run_starts = run_starts[run_idx] + part_offsets
    needs_rehash = is_hot[run_idx]
    runs["start"] += part_offsets
    runs["length"] = np.minimum(runs["length"] - part_offsets, max_windows[run_idx])

    window_hashes = runs["anchor"][needs_rehash]
    window_starts = run_starts[needs_rehash]
    for offset in (*range(0, window - 8, 8), window - 8):
        window_hashes = mix64(
            window_hashes + sliding_uint64_view(data)[window_starts + offset]
        )
    runs["anchor"][needs_rehash] = window_hashes

    width = dtype["text"].shape[0]
    ends = runs["length"] + window - 1
    text = (
        sliding_window_view(data, width)[run_starts]
        * np.tri(width, k=-1, dtype=np.uint8)[ends]
    )
    text[np.arange(len(text)), ends] = 1
    return build_records(
        dtype, anchor=runs["anchor"] | 1, text=text, **_get_range_fields(runs)
    )


def _factorize_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's dictionary code (first-seen order) and the minimum doc id per code."""
    text = np.ascontiguousarray(segments["text"])
    strings = pa.Array.from_buffers(
        pa.binary(text.shape[1]), len(text), [None, pa.py_buffer(text)]
    )
    codes = strings.dictionary_encode().indices.to_numpy()
    return codes, _min_id_per_class(segments["doc_id"], codes)


def _min_id_per_class(ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
    min_ids = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, classes, np.ascontiguousarray(ids))
    return min_ids


def _find_repeated_runs(segments: np.ndarray, window: int) -> np.ndarray:
    """Find runs of windows present in an earlier document. Segments must be grouped by anchor."""
    codes, min_doc_ids = _factorize_segments(segments)
    distinct = segments.take(np.unique(codes, return_index=True)[1])
    distinct_idx, offset = ragged_indices(distinct["length"])
    ranks = suffix_ranks(
        distinct["text"].ravel(),
        distinct_idx * distinct["text"].shape[1] + offset,
        np.add.reduceat(
            distinct["length"], find_runs(distinct["anchor"])[0], dtype=np.int64
        ),
        depth=window,
        shallow=min(16, _anchor_bytes(window)),
    )
    min_doc_by_suffix = _min_id_per_class(min_doc_ids[distinct_idx], ranks)[ranks]

    segment_idx, offset = ragged_indices(segments["length"])
    suffix_idx = sizes_to_offsets(distinct["length"])[codes][segment_idx] + offset
    duplicate_idx = np.flatnonzero(
        min_doc_by_suffix[suffix_idx] < segments["doc_id"][segment_idx]
    )
    segment_idx = segment_idx[duplicate_idx]
    offset = offset[duplicate_idx]
    starts, sizes = find_runs(
        segment_idx, duplicate_idx - np.arange(len(duplicate_idx))
    )
    return build_records(
        _RANGE_DTYPE,
        doc_id=segments["doc_id"][segment_idx[starts]],
        start=segments["start"][segment_idx[starts]] + offset[starts],
        length=sizes,
    )


def _find_repeated_spans(
    texts: DataFrame,
    candidates: DataFrame,
    hot_anchors: np.ndarray,
    window: int,
    bucket_suffixes: int,
) -> DataFrame:
    """Sort the candidate suffixes and return each document's duplicate byte spans."""
    dtype = _segment_dtype(window)
    n_suffixes = total(
        candidates.select(inline(_unpack_spans("spans"))), col("end") - col("start")
    )
    n_buckets = bucket_count(texts, n_suffixes, bucket_suffixes)
    hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(hot_anchors)

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slice_batches_by_bytes(batches, "text", _CHUNK_BYTES)
        for segments in coalesce_arrays(
            (_build_segments(p, hot_anchors_bc.value, window) for p in parts), 1 << 17
        ):
            # Combine duplicate segments before the shuffle so frequent passages can't skew a bucket.
            codes, min_doc_ids = _factorize_segments(segments)
            is_duplicate = min_doc_ids[codes] < segments["doc_id"]
            anchor_buckets = (segments["anchor"] >> 32) % n_buckets
            segments["anchor"] &= 0xFFFFFFFF
            segments["anchor"][is_duplicate] = segments["text"][is_duplicate] = 0
            yield partition_into_blocks(
                segments,
                np.where(
                    is_duplicate,
                    _assign_uniform_buckets(segments, n_buckets),
                    anchor_buckets,
                ),
            )

    def find_duplicate_ranges(blocks: pa.Table) -> pa.Table:
        segments = unpack(blocks, dtype)
        order = np.argsort(segments["anchor"])
        duplicate_idx, order = np.split(
            order, [np.count_nonzero(segments["anchor"] == 0)]
        )
        duplicate_runs = [
            build_records(
                _RANGE_DTYPE, **_get_range_fields(segments.take(duplicate_idx))
            )
        ]
        sizes = find_runs(segments["anchor"][order])[1]
        bounds = sizes_to_offsets(sizes)
        for part in slice_by_budget(sizes, 1 << 13):
            segment_idx = order[bounds[part.start] : bounds[part.stop]]
            duplicate_runs.append(
                _find_repeated_runs(segments.take(segment_idx), window)
            )
        ranges = np.concatenate(duplicate_runs)
        ranges["length"] += window - 1
        return _partition_by_document(ranges, n_buckets)

    candidate_texts = texts.join(
        broadcast_if_small(candidates, 8 * size("spans")), "doc_id"
    )
    segments = _extract_chunks(
        candidate_texts, _unpack_spans("spans"), window
    ).mapInArrow(emit_segments, BLOCK_SCHEMA)
    return _merge_ranges_by_bucket(
        segments.groupBy("bucket").applyInArrow(find_duplicate_ranges, BLOCK_SCHEMA)
    )
