"""Test token counting and sequence packing against the tokenizer library run on full texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sectionqc.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    assign_to_sequences,
    plan_sequences,
)
from sectionqc.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from sectionqc.llm.token_counts import count_tokens
from sectionqc.llm.vocabulary import Encoder, load_tokenizer, read_tokenizer
from sectionqc.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x1f\x85\xa0\u180e\u2003\u200b\u2028\u3000\ufeff\x00",
    *[
        "  ",
        "'s",
        "'S",
        "'ll",
        "'",
        "it",
        "Word",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "12",
        "½",
        "!?",
    ],
    *[
        "漢字",
        "😀",
        "\U0001e290",
        "\U00011f04",
        "\U0001fae0",
        "\u0378",
        "<|endoftext|>",
        "<|endof",
    ],
    *["<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(3000)
    ]
    fuzzed_texts[1700] += " 2 ^ x^"
    return [
        *fuzzed_texts,
        *EDGE_CASE_TEXTS,
        " " * 20_000,
        *(generate_text(rng, n) for n in (9, 300, 800, 30_000)),
    ]


def get_reference_token_ids(file, texts):
    tokenizer = load_tokenizer(read_tokenizer(file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("common", [0, 1000, 1 << 25])
def test_token_counts_match_reference_for_any_broadcast_size(spark, texts, common):
    actual = sorted(
        count_tokens(make_documents(spark, texts), COUNTING_TOKENIZER, common).collect()
    )
    assert [row.n_tokens for row in actual] == list(
        map(len, get_reference_token_ids(COUNTING_TOKENIZER, texts))
    )
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


def test_tokens_are_counted_per_row(spark):
    docs = make_documents(
        spark, ["a b", "a b", "a b c", "a", None], [1, 1, 1, None, None]
    )
    actual = Counter(map(tuple, count_tokens(docs, COUNTING_TOKENIZER).collect()))
    assert actual == {(1, 3, 2): 2, (1, 5, 3): 1, (None, 1, 1): 1, (None, 0, 0): 1}
    assert count_tokens(make_documents(spark, []), COUNTING_TOKENIZER).isEmpty()
    with pytest.raises(ValueError):
        count_tokens(docs, PACKING_TOKENIZER)


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_encoder_matches_reference_even_when_cache_is_full(texts, file):
    encoder = Encoder(read_tokenizer(file), remembered=1500)
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        ids, offsets = encoder.encode(pa.array([text or "" for text in batch]))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(file, batch)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_minimizes_unused_capacity(length_counts, capacity):
    combinations = product(
        *(range(0, length * n + 1, length) for length, n in length_counts.items())
    )
    subset = solve_subset_sum(length_counts, capacity)
    assert sum(subset.elements()) == max(
        sum(c) for c in combinations if sum(c) <= capacity
    )
    assert subset <= Counter(length_counts)
    plan = plan_sequences(length_counts, 40)
    assert all(sum(pattern.elements()) <= 40 for pattern, _ in plan)
    assert (
        sum((pattern for pattern, n in plan for _ in range(n)), Counter())
        == length_counts
    )


def test_packed_sequences_round_trip_every_document(spark, texts):
    assigned_df = assign_to_sequences(
        tokenize_and_chunk(make_documents(spark, texts), PACKING_TOKENIZER, 1, 96),
        96,
        40,
    )
    sequences = assemble_sequences(assigned_df, 96, pad_id=70_000).collect()
    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                offset : offset + chunk.length
            ]
            offset += chunk.length
        assert (
            ids[offset:] == [70_000] * (0 if offset.bit_count() == 1 else 96 - offset)
            and offset <= 96
        )
    for doc_id, ids in enumerate(get_reference_token_ids(PACKING_TOKENIZER, texts)):
        assert [
            token
            for _, tokens in sorted(chunks_by_doc[doc_id].items())
            for token in tokens
        ] == [*ids, 1]
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(row.n_tokens for row in sequences) / 96 + 2


def test_sequence_assignment_is_independent_of_partitioning_and_extra_columns(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, rng.choice([7, 7, 7, 30, rng.randint(1, 64)]))
        for doc_id in range(500)
    ]
    chunks_df = create_local_dataframe(
        spark, rows, "doc_id long, start long, length long"
    )
    extra_columns_df = chunks_df.withColumns(
        {name: lit("x") for name in ("rank", "shard", "count", "offset")}
    )
    expected_df = assign_to_sequences(chunks_df.coalesce(1), 64, 20)
    actual_df = assign_to_sequences(extra_columns_df.repartition(5), 64, 20)
    assert sorted(expected_df.collect()) == sorted(
        actual_df.select(expected_df.columns).collect()
    )
    with pytest.raises(ValueError):
        assign_to_sequences(chunks_df, 8)


def test_document_copies_are_spread_across_sequences(spark):
    rows = [(doc_id, 0, 8) for doc_id in range(40) for _ in range(50)]
    assigned_df = assign_to_sequences(
        create_local_dataframe(spark, rows, "doc_id long, start long, length long"), 64
    )
    sequences = defaultdict(dict)
    for chunk in assigned_df.collect():
        sequences[chunk.sequence_id][chunk.offset] = chunk.doc_id
    assert [sorted(docs_by_offset) for docs_by_offset in sequences.values()] == [
        list(range(0, 64, 8))
    ] * 250
    assert (
        sum(len(set(docs_by_offset.values())) for docs_by_offset in sequences.values())
        > 7 * 250
    )


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents(spark, ["a", "a", None], [1, 1, None])
    assigned_df = assign_to_sequences(
        tokenize_and_chunk(docs, PACKING_TOKENIZER, 1)
    ).orderBy("offset")
    assert [(r.doc_id, r.length, r.offset) for r in assigned_df.collect()] == [
        (1, 2, 0),
        (1, 2, 2),
        (None, 1, 4),
    ]
    assert assign_to_sequences(
        tokenize_and_chunk(make_documents(spark, []), PACKING_TOKENIZER, 1)
    ).isEmpty()
