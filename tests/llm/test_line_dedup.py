from __future__ import annotations

import random
from fractions import Fraction

import pytest

from sectionqc.llm import frames
from sectionqc.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    split_words,
)


def deduplicate_lines_brute_force(texts, threshold):
    seen, cleaned = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            words = set(split_words(line))
            if not words or not any(
                len(words & x) >= threshold * len(words | x) for x in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        cleaned.append(None if text is None else "\n".join(retained_lines))
    return cleaned


def collect_cleaned_texts(spark, texts, **options):
    rows = remove_similar_lines(make_documents(spark, texts), **options).collect()
    return [row.text for row in sorted(rows, key=lambda row: row.doc_id)]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    lines = [
        generate_text(rng, size, "abc", size)
        for size in (1, 2, 4, 5, 9, 20, 60, 130, 400, 1500)
    ]
    for _ in range(400):
        base_line = rng.choice(lines[:40])
        lines.append(
            apply_random_edits(
                rng, base_line, rng.randint(0, 1 + base_line.count(" ") // 4)
            )
        )
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)
    ] + 2 * EDGE_CASE_TEXTS
    actual = collect_cleaned_texts(spark, texts, threshold=float(threshold))
    assert actual == deduplicate_lines_brute_force(texts, Fraction(threshold))


def test_splitting_skewed_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rng = random.Random(1)
    line = generate_text(rng, 40, line=40)
    texts = [apply_random_edits(rng, line, rng.randint(2, 5)) for _ in range(900)]
    assert collect_cleaned_texts(
        spark, texts, bucket_entries=150
    ) == deduplicate_lines_brute_force(texts, Fraction("0.8"))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d", "a b c d e\n\nz", "a b c d e f", "p q r\np q r s\nr q p p"]
    assert collect_cleaned_texts(spark, texts) == [
        "a b c d",
        "\nz",
        "",
        "p q r\np q r s",
    ]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_handles_duplicate_rows_null_ids_and_extra_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs = make_documents(
        spark, ["a b\nc", "a b\nc", "a b\na b", "a b\nd", None], [5, 5, None, 7, -1]
    )
    rows = remove_similar_lines(docs).orderBy("doc_id").collect()
    assert [(row.text, row.n_lines, row.n_removed_lines) for row in rows] == [
        ("a b\na b", 2, 0),
        (None, 0, 0),
        ("a b\nc", 2, 0),
        ("a b\nc", 2, 0),
        ("d", 2, 1),
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def test_empty_input(spark):
    assert collect_cleaned_texts(spark, []) == []


def test_large_corpus_is_rebuilt_with_bucketed_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    plan = get_executed_plan(
        remove_similar_lines(make_documents(spark, ["a b", "a b\nc"]))
    )
    assert "ShuffledHashJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Sort " not in plan


def test_bucketed_texts_are_not_reshuffled(spark):
    bucketed_df = frames.write_bucketed(
        make_documents(spark, ["a", "b", "c"]), "doc_id", 2
    )
    joined_df = bucketed_df.join(spark.range(2).toDF("doc_id").hint("merge"), "doc_id")
    assert (
        get_executed_plan(joined_df).count("Exchange") == 1 and joined_df.count() == 2
    )
    assert not spark.catalog.listTables(pattern="sectionqc_*")
