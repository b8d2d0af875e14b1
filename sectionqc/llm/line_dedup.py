"""Line deduplication by an exact set-similarity join.

Exact duplicates are removed first. The remaining lines are indexed by their rarest words, and
candidate pairs that pass the prefix, length and positional filters are verified on their word
sets. Each pass joins line numbers to the texts, using either a broadcast join or a hash join
against a copy that is bucketed once. No pass shuffles or sorts the texts again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    expr,
    floor,
    get,
    inline_outer,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sectionqc.llm.arrays import mix64, slice_batches_by_bytes
from sectionqc.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    compress_records,
    coalesce_arrays,
    build_records,
    unpack,
)
from sectionqc.llm.frames import (
    WORD_PATTERN,
    bind,
    bucket_count,
    write_bucketed,
    doc_id,
    is_broadcastable,
    evaluate_once,
    total,
    unique_column_name,
)
from sectionqc.llm.line_index import (
    ENTRY_DTYPE,
    BATCH_BYTES,
    SLOT_BITS,
    generate_candidates,
    sort_entries,
    build_prefix_entries,
    get_frequency_slots,
    hash_words,
)
from sectionqc.workspace import stage_as_parquet

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc", "earlier_line"]
_HIT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "line_no": pa.int32(),
        "earlier_doc": pa.int64(),
        "earlier_line": pa.int32(),
        "needed": pa.int32(),
        "differing": pa.int32(),
    }
)
# Besides hits, the initial search emits each pending ``probe`` and the index ``block`` it needs.
_PENDING_PROBE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "probe": pa.binary(),
        "slice": pa.int64(),
        "block": pa.binary(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.unify_schemas([_HIT_SCHEMA, _PENDING_PROBE_SCHEMA])
_SLOT_COUNT_DTYPE = np.dtype([("slot", "u2"), ("count", "i8")])
_BUCKET_BYTES = 128 << 20
_ROW_BYTES = 64
_INITIAL_CANDIDATES = 4
_PLANNING_STRIDE = 64
_MAX_SLICED_BUCKETS = 100_000


class _Texts(NamedTuple):
    """Rows of ``doc_id`` and ``text``, and the join ``strategy`` that avoids shuffling them."""

    rows: DataFrame
    strategy: str


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_entries: int = 400_000
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of ``threshold`` or more with an
    earlier line's.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position, so duplicates within a
    document are removed too. Matching uses the original input: a removed line can still cause
    later lines to be removed. Returns ``docs`` with the deduplicated ``text``, ``n_lines`` and
    ``n_removed_lines``.

    Lines without words are always kept. A null text stays null and has no lines. Rows with a null
    ``doc_id`` cannot be ordered, so they are excluded from matching and keep all their lines. Rows
    that share a ``doc_id`` are treated as copies of one document and keep the same lines.
    ``bucket_entries`` controls task size and does not affect the result.
    """
    if not 0.001 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.001 and 1.")
    join_key = unique_column_name(docs, "id")
    keyed_docs = docs.withColumn(join_key, doc_id())
    strategy = "broadcast"
    distinct_lines = stage_as_parquet(
        _deduplicate_exact_lines(docs.select(doc_id(), "text").dropna())
    )
    # All later lists of line numbers are subsets of this one, so one size check covers them all.
    if not is_broadcastable(distinct_lines, 4 * size("numbers")):
        n_bytes = total(docs, zeroifnull(octet_length("text")) + _ROW_BYTES)
        n_buckets = bucket_count(docs, n_bytes, _BUCKET_BYTES)
        keyed_docs = write_bucketed(
            keyed_docs.dropna(subset=join_key), join_key, n_buckets
        )
        strategy = "shuffle_hash"
    texts = _Texts(
        keyed_docs.select(col(join_key).alias("doc_id"), "text").dropna(), strategy
    )
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    matched = _find_similar_lines(
        texts, distinct_lines, rational_threshold, bucket_entries
    )
    dropped_lines = matched.groupBy("doc_id").agg(
        collect_set("line_no").alias("dropped")
    )
    retained_lines = distinct_lines.join(dropped_lines, "doc_id", "left").select(
        "doc_id",
        coalesce(array_except("numbers", "dropped"), "numbers").alias("numbers"),
    )
    temp_col = unique_column_name(docs, "numbers")
    joined = keyed_docs.join(
        stage_as_parquet(retained_lines).toDF(join_key, temp_col).hint(strategy),
        join_key,
        "left",
    ).drop(join_key)
    if strategy != "broadcast":
        # Add back rows with a null id, which were excluded from the bucketed copy to avoid skew.
        joined = joined.unionByName(
            docs.filter(doc_id().isNull()), allowMissingColumns=True
        )
    return _rebuild_texts(joined, temp_col)


def _deduplicate_exact_lines(texts: DataFrame) -> DataFrame:
    """Keep each line's first occurrence and return the line ``numbers`` and bytes per document."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    occurrence = struct("doc_id", "line_no", octet_length("line").alias("n_bytes"))
    digests = lines.filter(col("line").rlike(WORD_PATTERN)).select(
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        occurrence.alias("place"),
    )
    first_occurrences = (
        digests.groupBy("high", "low")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    return first_occurrences.groupBy("doc_id").agg(
        collect_set("line_no").alias("numbers"), F.sum("n_bytes").alias("n_bytes")
    )


def _select_lines(texts: _Texts, line_numbers: DataFrame) -> DataFrame:
    """Return the newline-terminated lines listed per document in the ``numbers`` column."""

    def extract_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda i: struct(i.alias("line_no"), get(lines, i).alias("line"))
        )

    selected = texts.rows.join(line_numbers.hint(texts.strategy), "doc_id").select(
        "doc_id", inline_outer(bind(split("text", "\n"), extract_lines))
    )
    terminated_line = concat("line", lit("\n")).cast("binary")
    return selected.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "line", terminated_line
    )


def _word_frequencies(lines: DataFrame) -> np.ndarray:
    """Return log-scaled word frequencies across all lines as a fixed-size hash table.

    Hash collisions overestimate frequencies. This adds candidates but never loses matches,
    because the filters are valid under any word ordering that is consistent across lines.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slice_batches_by_bytes(batches, "line", BATCH_BYTES):
            np.add.at(counts, get_frequency_slots(hash_words(batch["line"])[0]), 1)
        slots = np.flatnonzero(counts)
        yield partition_into_blocks(
            build_records(_SLOT_COUNT_DTYPE, slot=slots & 0xFFFF, count=counts[slots]),
            slots >> 16,
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_counts = defaultdict(float)
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            page = row["bucket"][0].as_py()
            partial_counts = unpack(row, _SLOT_COUNT_DTYPE)
            page_counts[page] += np.bincount(
                partial_counts["slot"], partial_counts["count"], 1 << 16
            )
        for page, counts in page_counts.items():
            log_counts = np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint8)
            yield pa.record_batch({"bucket": [page], "block": [log_counts.tobytes()]})

    frequencies = np.zeros(1 << SLOT_BITS, np.uint8)
    count_blocks = (
        lines.select("line").mapInArrow(count_words, BLOCK_SCHEMA).repartition("bucket")
    )
    for page, log_counts in count_blocks.mapInArrow(
        merge_counts, BLOCK_SCHEMA
    ).collect():
        frequencies.reshape(-1, 1 << 16)[page] = np.frombuffer(log_counts, np.uint8)
    return frequencies


def _build_entry_blocks(
    lines: DataFrame,
    frequencies: Broadcast,
    threshold: Fraction,
    slice_counts: np.ndarray,
) -> DataFrame:
    """Build blocks of prefix entries, with each block's entry count in ``entries``.

    Entries are bucketed by word, then salted by line into the number of slices that
    ``slice_counts`` gives their bucket. Slices are numbered from 1; slice 0 is an unsplit bucket.
    """
    broadcast_slice_counts = lines.sparkSession.sparkContext.broadcast(slice_counts)
    n_buckets = len(slice_counts)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches_by_bytes(batches, "line", BATCH_BYTES)
        entry_arrays = (
            build_prefix_entries(chunk, frequencies.value, threshold)
            for chunk in chunks
        )
        for entries in coalesce_arrays(entry_arrays, 1 << 18):
            bucket_ids = entries["word"] % n_buckets
            skewed_idx = np.flatnonzero(broadcast_slice_counts.value[bucket_ids])
            line_hashes = mix64(
                mix64(entries["doc_id"][skewed_idx])
                ^ mix64(entries["line_no"][skewed_idx])
            )
            bucket_ids[skewed_idx] += n_buckets * (
                1 + line_hashes % broadcast_slice_counts.value[bucket_ids[skewed_idx]]
            )
            sizes = np.unique(bucket_ids, return_counts=True)[1]
            yield partition_into_blocks(entries, bucket_ids).append_column(
                "entries", pa.array(sizes)
            )

    blocks = lines.mapInArrow(index_partition, f"{BLOCK_SCHEMA}, entries long")
    return blocks.withColumns(
        {"slice": expr(f"bucket div {n_buckets}"), "bucket": col("bucket") % n_buckets}
    )


def _build_sliced_index(
    texts: _Texts, distinct_lines: DataFrame, threshold: Fraction, bucket_entries: int
) -> DataFrame:
    """Index all distinct lines. Skewed buckets are detected by sampling and split into slices."""
    lines = _select_lines(texts, distinct_lines.drop("n_bytes"))
    frequencies = lines.sparkSession.sparkContext.broadcast(_word_frequencies(lines))
    # A word averages about six bytes, and a prefix has one word more than a match may be missing.
    estimated_entries = total(
        distinct_lines, col("n_bytes") / 6 * float(1 - threshold) + size("numbers")
    )
    n_buckets = bucket_count(lines, estimated_entries, bucket_entries)

    sample = lines.filter(pmod(xxhash64("doc_id"), lit(_PLANNING_STRIDE)) == 0)
    slice_counts = np.zeros(n_buckets, np.uint32)
    load_factor = floor(F.sum("entries") * _PLANNING_STRIDE / bucket_entries).alias(
        "load"
    )
    bucket_loads = (
        _build_entry_blocks(sample, frequencies, threshold, slice_counts)
        .groupBy("bucket")
        .agg(load_factor)
    )
    for bucket, n_slices in (
        bucket_loads.filter("load > 1").orderBy(desc("load")).take(_MAX_SLICED_BUCKETS)
    ):
        slice_counts[bucket] = n_slices
    return _build_entry_blocks(lines, frequencies, threshold, slice_counts).drop(
        "entries"
    )


def _find_similar_lines(
    texts: _Texts, distinct_lines: DataFrame, threshold: Fraction, bucket_entries: int
) -> DataFrame:
    """Find the distinct lines that are near-duplicates of an earlier line.

    One match is enough to remove a line, so the first pass verifies only a few candidates per
    line. This resolves large near-duplicate clusters without generating all their pairs. Lines
    that are still unmatched are then checked against all their remaining candidates.
    """

    def run_initial_search(
        key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, slice_id = (scalar.as_py() for scalar in key)
        index = sort_entries(unpack(pa.Table.from_batches(blocks), ENTRY_DTYPE))
        pending_batches = []
        for hits, pending in generate_candidates(
            index, index, threshold, _INITIAL_CANDIDATES
        ):
            pending_batches.append(pending)
            yield _build_result_batch(**dict(zip(hits.column_names, hits.columns)))
        probes = index if slice_id else np.concatenate(pending_batches)
        if len(probes):
            buffer = pa.py_buffer(probes.view(np.uint8))
            yield _build_result_batch(
                doc_id=probes["doc_id"].copy(),
                line_no=probes["line_no"].copy(),
                bucket=np.full(len(probes), bucket),
                probe=pa.Array.from_buffers(
                    pa.binary(ENTRY_DTYPE.itemsize), len(probes), [None, buffer]
                ),
            )
            index_block = compress_records(
                index[np.isin(index["word"], probes["word"])]
            )
            yield _build_result_batch(
                bucket=[bucket], slice=[slice_id], block=[index_block]
            )

    def run_full_search(pending_probes: pa.Table, blocks: pa.Table) -> pa.Table:
        probes = np.frombuffer(
            b"".join(pending_probes["probe"].to_pylist()), ENTRY_DTYPE
        )
        results = generate_candidates(
            probes, unpack(blocks, ENTRY_DTYPE), threshold, math.inf
        )
        return pa.Table.from_batches([hits for hits, _ in results], _HIT_SCHEMA)

    index = _build_sliced_index(
        texts, distinct_lines, threshold, bucket_entries
    ).groupBy("bucket", "slice")
    initial_results = stage_as_parquet(
        index.applyInArrow(run_initial_search, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )
    hits = initial_results.dropna(subset="needed").select(_HIT_SCHEMA.names)
    rank_window = Window.partitionBy(*_LINE_KEY).orderBy(
        "differing", *_EARLIER_LINE_KEY
    )
    ranked = _get_candidate_pairs(hits).withColumn(
        "rank", row_number().over(rank_window)
    )
    initial_pairs = stage_as_parquet(
        ranked.filter(col("rank") <= _INITIAL_CANDIDATES).select(
            *_LINE_KEY, *_EARLIER_LINE_KEY
        )
    )
    matched = stage_as_parquet(_verify_pairs(texts, initial_pairs, threshold))

    index_blocks = initial_results.select("bucket", "slice", "block").dropna()
    pending_probes = (
        initial_results.select(*_LINE_KEY, "bucket", "probe")
        .dropna()
        .join(matched, _LINE_KEY, "left_anti")
    )
    pending_probes = stage_as_parquet(
        pending_probes.join(index_blocks.drop("block"), "bucket")
    ).groupBy("bucket", "slice")
    cogrouped = pending_probes.cogroup(index_blocks.groupBy("bucket", "slice"))
    full_search_hits = cogrouped.applyInArrow(
        run_full_search, from_arrow_schema(_HIT_SCHEMA)
    )
    remaining_pairs = _get_candidate_pairs(
        hits.join(matched, _LINE_KEY, "left_anti").unionByName(full_search_hits)
    )
    remaining_pairs = stage_as_parquet(
        remaining_pairs.join(initial_pairs, _LINE_KEY + _EARLIER_LINE_KEY, "left_anti")
    )
    return (
        matched
        if remaining_pairs.isEmpty()
        else matched.union(_verify_pairs(texts, remaining_pairs, threshold))
    )


def _build_result_batch(**columns: object) -> pa.RecordBatch:
    """Build a ``_SEARCH_RESULT_SCHEMA`` batch, filling any missing columns with nulls."""
    batch = pa.record_batch(columns)
    nulls = pa.nulls(len(batch))
    all_columns = {
        name: batch[name] if name in columns else nulls
        for name in _SEARCH_RESULT_SCHEMA.names
    }
    return pa.record_batch(all_columns).cast(_SEARCH_RESULT_SCHEMA)


def _get_candidate_pairs(hits: DataFrame) -> DataFrame:
    """Return the line pairs that meet the minimum prefix overlap for their sizes."""
    overlaps = hits.groupBy(
        *_LINE_KEY, *_EARLIER_LINE_KEY, "needed", "differing"
    ).count()
    return overlaps.filter(col("count") >= col("needed")).drop("count", "needed")


def _verify_pairs(texts: _Texts, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line's key for each pair whose Jaccard similarity meets the threshold."""

    def is_similar(line: bytes, earlier_line: bytes) -> bool:
        words = set(line.split())
        earlier_words = set(earlier_line.split())
        intersection_size = len(words & earlier_words)
        union_size = len(words) + len(earlier_words) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                is_similar, batch["line"].to_pylist(), batch["earlier"].to_pylist()
            )
            yield batch.select(_LINE_KEY).filter(pa.array(is_match, pa.bool_()))

    line_keys = pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY))
    line_numbers = line_keys.groupBy("doc_id").agg(
        collect_set("line_no").alias("numbers")
    )
    lines = stage_as_parquet(_select_lines(texts, stage_as_parquet(line_numbers)))
    text_pairs = pairs.join(
        lines.toDF(*_EARLIER_LINE_KEY, "earlier"), _EARLIER_LINE_KEY
    ).join(lines, _LINE_KEY)
    return text_pairs.select(*_LINE_KEY, "line", "earlier").mapInArrow(
        verify_partition, "doc_id long, line_no int"
    )


def _rebuild_texts(docs: DataFrame, temp_col: str) -> DataFrame:
    """Rebuild each text from its blank lines and the line numbers listed in ``temp_col``."""

    def rebuild_text(lines: Column) -> Column:
        exempt_numbers = transform(
            lines,
            lambda line, i: when(col("doc_id").isNull() | ~line.rlike(WORD_PATTERN), i),
        )
        line_numbers = coalesce(col(temp_col), array().cast("array<int>"))
        return bind(
            sort_array(array_union(line_numbers, array_compact(exempt_numbers))),
            lambda retained: struct(
                array_join(transform(retained, lambda i: get(lines, i)), "\n").alias(
                    "text"
                ),
                array_size(lines).alias("before"),
                array_size(retained).alias("after"),
            ),
        )

    rebuilt = docs.withColumn(
        temp_col, evaluate_once(bind(split("text", "\n"), rebuild_text))
    )
    result = col(temp_col)
    columns = {
        "text": result["text"],
        "n_lines": zeroifnull(result["before"]).cast("long"),
        "n_removed_lines": zeroifnull(result["before"] - result["after"]).cast("long"),
    }
    return rebuilt.withColumns(columns).drop(temp_col)
