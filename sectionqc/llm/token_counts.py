"""Exact token counts without tokenizing whole documents.

A byte-level tokenizer first splits a text into pre-tokens and never merges across them. Each
distinct pre-token in the corpus is therefore tokenized once, and a document's count is the sum of
each pre-token's frequency times its token count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    flatten,
    floor,
    inline,
    inline_outer,
    log2,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sectionqc.llm.arrays import to_list_array, slice_by_budget
from sectionqc.llm.frames import BROADCAST_BYTES, bind, doc_id, text_or_empty
from sectionqc.llm.vocabulary import encode_texts, load_tokenizer, read_tokenizer
from sectionqc.workspace import stage_as_parquet

# The byte-level pre-tokenizer pattern, with Unicode-aware whitespace.
_PRE_TOKEN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Whole-word fallback for characters newer than the JVM. The tokenizer splits these words further.
_PRE_TOKEN_RUN = r"(?U) ?\S+|\s+(?!\S)|\s+"
_UNASSIGNED = r"\p{Cn}"
_PRE_TOKENS_PER_BATCH = 1 << 20
_ROW_KEY = ["file", "row_no"]


def _special_token_pattern(definition: str) -> str | None:
    """Build a regex for the special tokens, which encode to one token regardless of context."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or is_context_sensitive
    ):
        raise ValueError(
            "Counting needs a byte-level tokenizer that leaves the text as it is."
        )
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(map(re.escape, special_tokens)) or None


def _pre_tokenize(docs: DataFrame, special_pattern: str | None) -> DataFrame:
    """Count each row's special tokens (``n_special``) and split the rest into ``pre_tokens``."""

    def extract_pre_tokens(part: Column) -> Column:
        pattern = when(part.rlike(_UNASSIGNED), _PRE_TOKEN_RUN).otherwise(_PRE_TOKEN)
        return regexp_extract_all(part, pattern, 0)

    def build_row(parts: Column) -> Column:
        pre_tokens = flatten(transform(parts, extract_pre_tokens)).alias("pre_tokens")
        return array(struct((F.size(parts) - 1).alias("n_special"), pre_tokens))

    text = text_or_empty()
    return docs.select(
        doc_id(),
        octet_length(text).cast("long").alias("n_bytes"),
        inline_outer(
            bind(
                split(text, special_pattern) if special_pattern else array(text),
                build_row,
            )
        ),
    )


def _piece_counts(pre_tokenized: DataFrame, definition: str) -> DataFrame:
    """Return distinct pre-tokens with token count (``pieces``) and log frequency (``popularity``)."""
    definition_bc = pre_tokenized.sparkSession.sparkContext.broadcast(definition)

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer(definition_bc.value)
            piece_counts = encode_texts(tokenizer, batch["pre_token"]).value_lengths()
            yield batch.append_column("pieces", piece_counts)

    distinct = pre_tokenized.select(explode("pre_tokens").alias("pre_token")).groupBy(
        "pre_token"
    )
    distinct = distinct.agg(floor(8 * log2(count("*"))).alias("popularity"))
    return distinct.mapInArrow(
        add_piece_counts, "pre_token string, popularity long, pieces int"
    )


def _popularity_cutoff(vocabulary: DataFrame, budget_bytes: int) -> int:
    """Return the lowest popularity threshold whose pre-tokens and counts fit ``budget_bytes``."""
    sizes = vocabulary.groupBy("popularity").agg(F.sum(octet_length("pre_token") + 8))
    for popularity, size in sorted(sizes.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return popularity + 1
    return 0


def _sum_common_tokens(
    pre_tokenized: DataFrame, common_vocabulary: DataFrame
) -> DataFrame:
    """Map-side join each row's pre-token frequencies to the broadcast ``common_vocabulary``.

    Returns the partial token count (``known``) and unmatched pre-token frequencies (``rare``).
    """
    common_bc = pre_tokenized.sparkSession.sparkContext.broadcast(
        common_vocabulary.toArrow().combine_chunks()
    )

    def join_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = batch["pre_tokens"].flatten().dictionary_encode()
        packed_keys = np.repeat(
            np.arange(len(batch)) << 32, batch["pre_tokens"].value_lengths()
        )
        packed_keys, frequency = np.unique(
            packed_keys | encoded.indices.to_numpy(), return_counts=True
        )
        row_idx = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF

        dict_idx = (
            pc.index_in(common_bc.value["pre_token"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        piece_counts = np.zeros(len(encoded.dictionary), np.int64)
        piece_counts[dict_idx[dict_idx >= 0]] = common_bc.value["pieces"].to_numpy()[
            dict_idx >= 0
        ]
        common_counts = np.bincount(
            row_idx, frequency * piece_counts[codes], len(batch)
        ).astype(np.int64)
        is_rare = piece_counts[codes] == 0
        rare_entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(codes[is_rare]), frequency[is_rare]],
            ["pre_token", "frequency"],
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "known": common_counts + batch["n_special"].to_numpy(),
                "rare": to_list_array(
                    np.bincount(row_idx[is_rare], minlength=len(batch)), rare_entries
                ),
            }
        )

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["pre_tokens"].value_lengths().to_numpy()
            yield from (
                join_batch(batch[part])
                for part in slice_by_budget(sizes, _PRE_TOKENS_PER_BATCH)
            )

    rare_type = "array<struct<pre_token: string, frequency: long>>"
    return pre_tokenized.mapInArrow(
        join_batches, f"doc_id long, n_bytes long, known long, rare {rare_type}"
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, common_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Counts match the
    ``tokenizers`` library with ``add_special_tokens=False``.

    A special token in the text counts as one token. Null and empty texts have none. Rows are
    counted independently, including duplicates and rows with a null ``doc_id``.

    The most frequent pre-tokens, up to ``common_bytes`` in size, are broadcast to keep hot keys
    from skewing the join. The rest use a shuffle join.
    """
    definition = read_tokenizer(tokenizer_file)
    pre_tokenized = _pre_tokenize(docs, _special_token_pattern(definition))
    vocabulary = stage_as_parquet(_piece_counts(pre_tokenized, definition))
    is_common = col("popularity") >= _popularity_cutoff(vocabulary, common_bytes)
    partial_counts = stage_as_parquet(
        _sum_common_tokens(
            pre_tokenized, vocabulary.filter(is_common).drop("popularity")
        )
    )
    # Key rows by staged file and row index: unique regardless of doc_id, and stable across retries.
    partial_counts = partial_counts.withColumns(
        {"file": xxhash64("_metadata.file_name"), "row_no": col("_metadata.row_index")}
    )
    rare_counts = (
        partial_counts.select(*_ROW_KEY, inline("rare"))
        .join(vocabulary.filter(~is_common), "pre_token")
        .groupBy(*_ROW_KEY)
        .agg(F.sum(col("frequency") * col("pieces")).alias("rest"))
    )
    return partial_counts.join(rare_counts, _ROW_KEY, "left").select(
        "doc_id", "n_bytes", (col("known") + zeroifnull("rest")).alias("n_tokens")
    )
