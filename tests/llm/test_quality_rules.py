from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from sectionqc.llm.quality_rules import (
    Rule,
    allowed_rejections,
    evaluate_quality_rules,
    text_signals,
    drop_rejected_documents,
)
from sectionqc.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_text,
    split_words,
)


def plain_signals(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
        base_failed,
    )


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, quality int")


def test_signals_and_base_rules_without_labels(spark):
    rng = random.Random(0)
    numbers = " ".join(map(str, range(50)))
    texts = [
        " ".join(rng.choices(["a", "b", "#é", "a\n", "<>\n\n"], k=n)) for n in range(70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        numbers,
        numbers[2:],
        numbers + " a" * 50,
        numbers + " a" * 51,
    ]
    texts += ["ab c d a bc d", generate_text(rng, 100_000, "ab")]
    results_df = evaluate_quality_rules(
        make_documents(spark, texts), create_labels_df(spark, [])
    )
    rows = results_df.orderBy("doc_id").collect()
    assert [row[1:8] for row in rows] == list(map(plain_signals, texts))
    assert all(row.kept != row.base_failed for row in rows)


def test_signals_do_not_use_python_udfs(spark):
    plan = get_executed_plan(
        spark.range(1).select(text_signals(col("id").cast("string")))
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_binomial_bound_is_exact(spark):
    cases = [
        (n, risk) for n in (0, 1, 58, 59, 300, 2000) for risk in (0.005, 0.05, 0.5)
    ]
    bound = allowed_rejections(col("n"), col("risk"), 0.05)
    bounds_df = create_local_dataframe(spark, cases, "n long, risk double").withColumn(
        "k", bound
    )
    for n, risk, allowed in bounds_df.collect():
        p = Fraction(str(risk))
        pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(int(n * p) + 1)
        )
        assert allowed == sum(cdf <= Fraction(1, 20) for cdf in accumulate(pmf)) - 1


def test_per_stratum_thresholds_bound_false_rejection_rate(spark):
    rng = random.Random(1)

    def make_text(mean_symbols):
        return " ".join(map(str, range(60))) + "#" * max(
            0, round(rng.gauss(mean_symbols, 4))
        )

    # Good code has the same mean symbol count as bad prose. The classes overlap in the third stratum.
    profiles = [("prose", 1, 5), ("prose", 0, 60), ("code", 1, 60), ("code", 0, 150)]
    profiles += [(None, 1, 20), (None, 0, 26)]
    rows = [
        (lang, label, make_text(mean_symbols))
        for _ in range(1500)
        for lang, label, mean_symbols in profiles
    ]
    rows += [("rare", 0, make_text(400)), ("rare", 1, make_text(5))]
    langs, labels, texts = zip(*rows)
    labels_df = create_labels_df(
        spark, [*enumerate(labels[:4500]), (0, None), (None, 0), (10**9, 1)]
    )
    rules = [Rule("symbols", "n_symbols / n_words", 0.05)]
    docs = make_documents(spark, texts, langs=langs)
    actual = sorted(evaluate_quality_rules(docs, labels_df, rules=rules).collect())

    def get_rejection_rate(lang, label):
        unlabeled_kept = [
            x.kept
            for x, row in zip(actual[4500:], rows[4500:])
            if row[:2] == (lang, label)
        ]
        return 1 - sum(unlabeled_kept) / len(unlabeled_kept)

    assert all(
        get_rejection_rate(lang, 1) <= 0.05 for lang in ("prose", "code", None, "rare")
    )
    assert (
        get_rejection_rate("prose", 0)
        == get_rejection_rate("code", 0)
        == get_rejection_rate("rare", 0)
        == 1
    )
    assert get_rejection_rate(None, 1) > 0 and 0.15 < get_rejection_rate(None, 0) < 0.6
    assert [row.guaranteed for row in actual[-3:]] == [True, False, False]
    assert actual[-2].failed_rules == ["symbols"]


@pytest.mark.parametrize("good_outliers", [0, 1])
def test_rejects_low_quality_text_with_few_negative_labels(spark, good_outliers):
    # The texts are synthetic; the low-quality text is the clean text with symbols appended.
    clean = " ".join(map(str, range(60)))
    low_quality, outlier = clean + "#" * 40, clean + "#" * 80
    holdout = (
        [(clean, 1)] * 300 + [(low_quality, 0)] * 30 + [(outlier, 1)] * good_outliers
    )
    texts, labels = zip(*holdout)
    texts += (clean, low_quality)
    results_df = evaluate_quality_rules(
        make_documents(spark, texts), create_labels_df(spark, enumerate(labels))
    )
    actual = sorted(results_df.collect())
    assert [row.kept for row in actual] == [text == clean for text in texts]
    assert actual[-1].failed_rules == ["symbols"]
    assert all(row.guaranteed for row in actual)


def test_filtering_preserves_columns_duplicates_and_valid_rows_with_null_ids(spark):
    valid_text = generate_text(random.Random(2), 80)
    docs = make_documents(
        spark,
        [valid_text, valid_text, valid_text, "short", None],
        [1, 1, None, None, 2],
    )
    filtered_df = drop_rejected_documents(
        docs, evaluate_quality_rules(docs, create_labels_df(spark, [(1, 1), (1, 0)]))
    )
    assert filtered_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == {
        (1, valid_text): 2,
        (None, valid_text): 1,
    }


def test_empty_input(spark):
    assert evaluate_quality_rules(
        make_documents(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()
