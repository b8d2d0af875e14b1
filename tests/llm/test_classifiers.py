"""Tests for the quality classifier and language identification."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from sectionqc.llm import queries
from sectionqc.llm.language_id import (
    compute_description_lengths,
    identify_languages,
    fit_language_models,
    build_suffix_automaton,
)
from sectionqc.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from sectionqc.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_quality_classifier_accuracy_on_holdout(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_quality_model_matches_ridge_regression_and_learns_nonlinear_boundary(spark):
    rng = random.Random(0)
    sizes = [rng.choice([6, 60, 600]) + rng.randint(0, 3) for _ in range(200)]
    is_good = np.array([50 < size < 100 for size in sizes])
    stats_df = compute_document_statistics(
        make_documents(spark, [generate_text(rng, size) for size in sizes])
    )
    labels_df = create_local_dataframe(
        spark, list(enumerate(map(int, is_good[:150]))), LABEL_SCHEMA
    )
    model = fit_quality_model(stats_df, labels_df, penalty=0.1)
    design_matrix = model.features(
        pa.array([row.statistics for row in sorted(stats_df.collect())])
    )[:150]
    expected_weights = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.1 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ is_good[:150],
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scored_df = fit_quality_model(stats_df, labels_df).score(stats_df)
    assert [row.score >= 0.5 for row in sorted(scored_df.collect())] == is_good.tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 5)), min_size=1, max_size=9)
)
def test_isotonic_curve_matches_min_max_formula(counts):
    totals, positives = np.array([(max(pair), pair[1]) for pair in counts]).T
    indices = range(len(totals))
    expected = [
        max(
            min(
                positives[i : j + 1].sum() / totals[i : j + 1].sum()
                for j in indices[idx:]
            )
            for i in indices[: idx + 1]
        )
        for idx in indices
    ]
    curve = fit_isotonic_curve(list(zip(indices, totals, positives)))
    assert np.interp(indices, *curve) == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1), (2, None), (None, 0)], 1)]
)
def test_score_quality_handles_edge_cases_with_few_labels(spark, labels, score):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "a", "a", "b"],
        [*range(len(EDGE_CASE_TEXTS)), 20, 20, None],
    )
    actual = score_quality(
        docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert [row.score for row in actual] == [score] * (len(EDGE_CASE_TEXTS) + 3)


def test_language_id_accuracy_on_holdout(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labeled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labeled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.97


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=25))
def test_suffix_automaton_paths_match_substrings(text):
    transitions = build_suffix_automaton(text.encode())

    def get_paths(state):
        return {""} | {
            chr(byte) + suffix
            for byte, target in transitions[state].items()
            for suffix in get_paths(target)
        }

    assert get_paths(0) == {
        text[i:j] for j in range(len(text) + 1) for i in range(j + 1)
    }
    assert len(transitions) <= 2 * len(text) + 1


def test_description_lengths_use_greedy_longest_match_over_full_text(spark):
    rng = random.Random(0)
    sample = generate_text(rng, 40, "abcé", line=40) + " " + "x" * 7
    models = fit_language_models(make_documents(spark, [sample], langs=["one"]))
    texts = [
        "",
        sample,
        "zz",
        *(generate_text(rng, n, "abcdé", line=n) for n in (1, 7, 50, 400)),
    ]
    # Parses of a periodic text that start at different offsets never resynchronize.
    texts += [sample * 9, "x" * 5000, "x" * 1024, "x" * 1500 + sample * 3 + "x" * 2000]
    bits, _ = compute_description_lengths(
        pa.array([text.upper() for text in texts]), models
    )
    for text, actual in zip(texts, bits[:, 0]):
        remaining, n_phrases = text.encode(), 0
        while remaining:
            length = 1
            while (
                length < len(remaining) and remaining[: length + 1] in sample.encode()
            ):
                length += 1
            remaining = remaining[length:]
            n_phrases = n_phrases + 1
        assert actual == pytest.approx(
            n_phrases * math.log2(len(sample.encode()) + 256)
        )


def test_language_id_handles_edge_cases(spark):
    rng = random.Random(1)
    latin, greek = (generate_text(rng, 70, alphabet) for alphabet in ("abcde", "αβγδε"))
    training_df = make_documents(
        spark,
        [latin, greek, greek, "123", None, "xyz"],
        langs=["la", "el", "el", "no", "no", None],
    )
    models = fit_language_models(training_df)
    assert [model.name for model in models] == ["el", "la"]
    greek_with_latin_prefix = generate_text(rng, 5000, "abcde") + generate_text(
        rng, 40_000, "αβγδε"
    )
    texts = [
        None,
        "",
        "12 !? 😀",
        "BAD, cab!",
        "BAD, cab!",
        "q",
        greek_with_latin_prefix,
    ]
    docs = make_documents(spark, texts, [None, 1, 2, 3, 3, 4, 5], langs=["el"] * 7)
    actual = identify_languages(docs, models).orderBy("doc_id").collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "la",
        "la",
        "la",
        "el",
    ]
    assert actual[0].score == 0 and actual[5].score == pytest.approx(0.5, abs=0.05)
    assert {row.lang_pred for row in identify_languages(docs, []).collect()} == {"und"}


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, fit_language_models(empty_df)).isEmpty()
    assert score_quality(
        empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
    ).isEmpty()
