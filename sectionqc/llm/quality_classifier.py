"""Score document quality using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed number
of columns, so the model can be fitted on every label by summing normal equations across partitions.
Isotonic regression then calibrates the ridge scores to probabilities.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from sectionqc.llm.arrays import to_list_array
from sectionqc.llm.frames import doc_id, text_or_empty
from sectionqc.workspace import stage_as_parquet

# Each character class contributes one statistic, based on its fraction of the text.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>",
    "!?",
    ".,;:",
    string.whitespace,
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHAR_CLASSES] for byte in range(256)], float
)
_NUM_STATISTICS = 7 + len(_CHAR_CLASSES)
_CALIBRATION_STEPS = 1000


def _compute_text_statistics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CHAR_CLASS_MATRIX
    )
    return [
        math.log(n_words),
        math.log1p((len(text) - class_counts[-1]) / n_words),
        math.log(n_words / n_lines),
        len(set(words)) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        *np.sqrt(class_counts / max(len(text), 1)),
    ]


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` over the full text: document, word and line lengths,
    repetition ratios, and the fractions of several character classes."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [_compute_text_statistics(text.as_py()) for text in batch["text"]],
                float,
            )
            statistics = to_list_array(
                np.full(len(batch), _NUM_STATISTICS), values.ravel()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(compute_statistics, "doc_id long, statistics array<double>")


class FourierFeatures(NamedTuple):
    """Random Fourier features approximating a Gaussian kernel, followed by an intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (values - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


class QualityModel(NamedTuple):
    """Ridge regression weights and a calibration curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row from ``compute_document_statistics``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ridge_scores = self.features(batch["statistics"]) @ self.weights
                scores = np.interp(ridge_scores, self.knots, self.probabilities)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return statistics.mapInArrow(score_batches, "doc_id long, score double")


def _sample_fourier_features(
    statistics: DataFrame, n_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(_NUM_STATISTICS)]
    moments = statistics.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    scale = bandwidth * np.maximum(stddev, 0.01)
    directions = np.random.default_rng(seed).normal(
        size=(_NUM_STATISTICS, n_frequencies)
    )
    return FourierFeatures(mean, directions / scale[:, None])


def _normal_equations(training: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute [Z'Z | Z'y] from per-partition sums, reducing each matrix row separately."""
    n_features = 2 * features.frequencies.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            design = features(batch["statistics"])
            sums += design.T @ np.column_stack([design, batch["label"].to_numpy()])
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(n_features), "sums": [r.tobytes() for r in sums]}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(sorted(partials["sums"].to_pylist()))).reshape(
            -1, n_features + 1
        )
        return pa.table(
            {"row": partials["row"][:1], "sums": [sums.sum(axis=0).tobytes()]}
        )

    schema = "row long, sums binary"
    equations = np.zeros((n_features, n_features + 1))
    partials = training.mapInArrow(compute_partial_sums, schema)
    for row, sums in (
        partials.groupBy("row").applyInArrow(merge_partial_sums, schema).collect()
    ):
        equations[row] = np.frombuffer(sums)
    return equations


def fit_isotonic_curve(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to ``(score, count, positives)`` bins by pooling adjacent violators.

    Returns the knots and their values. If ``bins`` is empty, the curve is a constant 0.5.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, count, positives in sorted(bins):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, score, count, positives))
    curve = {
        knot: positives / count
        for *bounds, count, positives in pools
        for knot in bounds
    }
    return np.array(list(curve) or [0.0]), np.array(list(curve.values()) or [0.5])


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 5.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows of ``statistics`` that have a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel bandwidth, in standard deviations over all documents. Calibration
    uses each row's leave-one-out score, which ridge regression provides without refitting.
    """
    features = _sample_fourier_features(statistics, n_frequencies, bandwidth, seed)
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy(doc_id())
    doc_labels = doc_labels.agg(F.min("quality").cast("double").alias("label"))
    training = stage_as_parquet(
        statistics.join(doc_labels, "doc_id").distinct().drop("doc_id")
    )
    equations = _normal_equations(training, features)
    inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(batch["statistics"])
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            scores = np.clip(
                (design @ weights - leverage * label) / (1 - leverage), -1, 2
            )
            binned_scores = np.round(scores * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
            yield pa.record_batch({"step": binned_scores, "label": label})

    scored = training.mapInArrow(score_leave_one_out, "step double, label double")
    bins = scored.groupBy("step").agg(F.count("*"), F.sum("label")).collect()
    return QualityModel(features, weights, *fit_isotonic_curve(bins))


def score_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its ``quality`` is 1.

    Scores depend only on the text. Null text is treated as empty, and rows with a null ``doc_id``
    are still scored. Null labels are ignored, conflicting labels resolve to the lowest, and
    training rows are deduplicated. With no labels every score is 0.5; with a single class every
    score equals that class. ``options`` are passed to ``fit_quality_model``.
    """
    statistics = stage_as_parquet(compute_document_statistics(docs))
    return fit_quality_model(statistics, labels, **options).score(statistics)
