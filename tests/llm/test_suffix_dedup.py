from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectionqc.llm import frames
from sectionqc.llm.suffix_dedup import remove_repeated_passages
from sectionqc.llm.suffix_sort import suffix_ranks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
)


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        substrings = [data[i : i + window] for i in range(len(data) - window + 1)]
        removed_mask = bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[i : i + window] = b"\1" * window
        seen.update(substrings)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def collect_dedup_results(docs, **options):
    rows = remove_repeated_passages(docs, **options).orderBy("doc_id").collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} <= {"extra"}
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 23]), min_size=1
    )
)
def test_deep_shallow_suffix_ranks_match_naive_sort(parts):
    text = b"".join(parts)
    data = text + bytes(40)
    substrings = [data[i : i + 30] for i in range(len(text))]
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8),
        np.arange(len(text)),
        np.array([len(text)]),
        30,
        8,
    )
    assert ranks.tolist() == list(map(sorted(substrings).index, substrings))


@pytest.mark.parametrize(
    "window, bucket_suffixes, broadcast_bytes",
    [(50, 2_000_000, 1 << 20), (50, 2000, -1), (17, 10**5, -1)],
)
def test_matches_brute_force(
    spark, monkeypatch, window, bucket_suffixes, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    boilerplate = "a stub that many texts share, alone"
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(30)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 9)) for _ in range(60)
    ]
    texts += [
        generate_text(rng, 9)
        + rng.choice([passage, boilerplate])
        + generate_text(rng, 9)
        for _ in range(150)
    ]
    texts += [passage[:size] + "#" for size in range(44, 54)] + [
        "ab" * 200,
        "ba" * 90,
        "\0" * 70,
    ] * 2
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    actual = collect_dedup_results(
        make_documents(spark, texts), min_bytes=window, bucket_suffixes=bucket_suffixes
    )
    assert actual == brute_force_dedup(texts, window)


def test_long_texts_are_matched_across_chunk_boundaries(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 60_000)
    texts = [
        long_text[118_000:123_000],
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    assert collect_dedup_results(make_documents(spark, texts)) == brute_force_dedup(
        texts, 50
    )


def test_handles_minimum_match_length_duplicate_rows_and_null_ids(spark):
    passage = "".join(map(chr, range(60, 110)))
    texts = [
        passage,
        2 * passage,
        2 * passage,
        f"é{passage}é",
        passage[:49],
        passage[49:] + passage[:48],
    ]
    actual = collect_dedup_results(
        make_documents(spark, texts, [None, -3, -3, 4, 5, 6])
    )
    assert [spans for spans, _ in actual] == [[], [], [], [(2, 52)], [], []]
    assert actual[3][1] == "éé".encode()


def test_empty_input(spark):
    assert collect_dedup_results(make_documents(spark, [])) == []
