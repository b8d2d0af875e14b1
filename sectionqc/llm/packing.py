"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into full-length chunks and one remainder. The packing plan is computed from
the histogram of chunk lengths, whose size is bounded by the context window rather than the corpus.
Each chunk is then assigned a position based on its rank among chunks of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sectionqc.llm.arrays import (
    sizes_to_offsets,
    ragged_indices,
    slice_batches_by_bytes,
)
from sectionqc.llm.frames import (
    doc_id,
    stage_side_table,
    unique_column_name,
    text_or_empty,
)
from sectionqc.llm.vocabulary import read_tokenizer, make_encoder_factory
from sectionqc.workspace import create_local_dataframe, stage_as_parquet

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_TYPE = "struct<rank: long, sequence: long, count: long, offset: long>"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` as little-endian uint32 values. Null or empty text yields only the
    EOS token. Rows are chunked independently, including duplicates and rows with a null ``doc_id``.
    """
    get_encoder = make_encoder_factory(
        docs.sparkSession, read_tokenizer(tokenizer_file)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", 4 << 20):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            row_idx, chunk_idx = ragged_indices(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            byte_offsets = (4 * sizes_to_offsets(lengths)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[row_idx],
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter[int]:
    """Return the chunk counts per length whose total is closest to ``target`` without exceeding it.

    Bit s of ``reachable`` is set if some subset sums to s. Each length's count is split into
    groups of 1, 2, 4 and so on. Lengths listed first in ``length_counts`` are preferred.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in length_counts.items():
        if length > target:
            continue
        remaining_count = min(count, target // length)
        group_size = 1
        while remaining_count:
            group_size = min(group_size, remaining_count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining_count = remaining_count - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return packing patterns of chunk lengths, each with the number of sequences that use it.

    Each pattern starts with the longest remaining chunk and is filled to minimize slack. It is
    repeated for as long as enough chunks remain.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    plan = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        plan.append((pattern, repeats))
    return plan


def _build_slots(
    plan: list[tuple[Counter[int], int]],
) -> dict[int, list[dict[str, int]]]:
    """Map each length to a slot per pattern: first rank and sequence, chunk count and offset."""
    slots, next_rank, sequence_id = {}, Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slot = {
                "rank": next_rank[length],
                "sequence": sequence_id,
                "count": count,
                "offset": offset,
            }
            slots.setdefault(length, []).append(slot)
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats
    return slots


def _shuffle_key(staged: DataFrame) -> Column:
    """Return a hash that orders chunks of the same length and is stable across task retries.

    Copies of a document would hash to the same key, skew one shard and be packed into the same
    sequence. Only their row indexes in the staged files distinguish them.
    """
    max_copies = (
        staged.groupBy("doc_id", "start").count().agg(F.max("count")).first()[0] or 0
    )
    salt_cols = (
        [staged.metadataColumn("_metadata")["row_index"]] if max_copies > 1 else []
    )
    return xxhash64("doc_id", "start", *salt_cols)


def assign_to_sequences(
    chunks: DataFrame, capacity: int = 2048, shard_size: int = 128
) -> DataFrame:
    """Add each chunk's ``sequence_id``, contiguous from 0, and its ``offset`` in that sequence.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other
    columns pass through. To avoid skew on common lengths, chunks of each length are ranked in hash
    shards sized at ``shard_size`` or the square root of their count, whichever is larger. Chunks
    with the same ``doc_id`` and ``start``, such as upsampled copies in a mixture, are distributed
    across shards and sequences like any others. Without such duplicates, the result is independent
    of partitioning.
    """
    staged = stage_as_parquet(chunks)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    hash_col, shard_col, rank_col, slot_col = (
        unique_column_name(chunks, x) for x in ("lot", "shard", "rank", "slot")
    )

    def broadcast_lookup(
        values_by_length: Mapping[int, object], column_ddl: str
    ) -> DataFrame:
        schema = f"length long, {column_ddl}"
        return broadcast(
            create_local_dataframe(
                chunks.sparkSession, list(values_by_length.items()), schema
            )
        )

    shard_counts = {
        length: -(-n // max(shard_size, math.isqrt(n)))
        for length, n in histogram.items()
    }
    hashed = staged.withColumn(hash_col, _shuffle_key(staged))
    sharded = hashed.join(broadcast_lookup(shard_counts, f"{shard_col} long"), "length")
    sharded = sharded.withColumn(shard_col, pmod(col(hash_col), col(shard_col)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_col)
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", shard_col)
        .count()
        .select("length", shard_col, rank_offset.alias(rank_col))
    )
    shard_window = Window.partitionBy("length", shard_col).orderBy(
        hash_col, "doc_id", "start"
    )
    ranked = sharded.join(stage_side_table(shard_offsets), ["length", shard_col])
    ranked = ranked.withColumn(
        rank_col, col(rank_col) + row_number().over(shard_window) - 1
    )

    slots = broadcast_lookup(
        _build_slots(plan_sequences(histogram, capacity)),
        f"{slot_col} array<{_SLOT_TYPE}>",
    )
    candidate_slots = F.filter(
        slot_col, lambda candidate: candidate["rank"] <= col(rank_col)
    )
    assigned = ranked.join(slots, "length").withColumn(
        slot_col, element_at(candidate_slots, -1)
    )
    slot = col(slot_col)
    rank_in_slot = col(rank_col) - col(slot_col)["rank"]
    position_cols = {
        "sequence_id": slot["sequence"] + floor(rank_in_slot / slot["count"]),
        "offset": slot["offset"] + rank_in_slot % slot["count"] * col("length"),
    }
    passthrough_cols = [
        f"`{name}`" for name in chunks.columns if name.lower() not in position_cols
    ]
    return assigned.select(
        *passthrough_cols, *(value.alias(name) for name, value in position_cols.items())
    )


def padded_length(n_tokens: Column, capacity: int = 2048) -> Column:
    """Return the length after padding: ``n_tokens`` if it is a power of two, else ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, padded ``ids`` and chunk metadata (``pieces``)."""
    chunk = struct("offset", "doc_id", "start", "length", "ids")
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    pad_count = padded_length(col("n_tokens"), capacity) - col("n_tokens")
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_count.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
