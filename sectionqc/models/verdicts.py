"""Predict the probability that an experiment fails manual review, based on past verdicts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by

from sectionqc.functions.values import all_finite
from sectionqc.operators.tracker import get_leading_rows

METRICS = ("transcript_density_um2", "damage_percent", "detachment_percent")


def get_labelled_records(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each barcode's ``METRICS``, if all are finite, with its latest verdict as ``label``."""
    latest_verdicts = (
        edits.filter("field_name = 'review'")
        .groupBy("barcode")
        .agg(max_by("new_value", "edit_seq").alias("label"))
        .filter("label IN ('pass', 'fail')")
    )
    valid_records = get_leading_rows(tracker, *METRICS).filter(all_finite(*METRICS))
    return valid_records.join(latest_verdicts, "barcode", "left")


def _with_features(records: DataFrame) -> DataFrame:
    """Add a ``features`` vector of log density and percentages, clipped so typos can't skew the fit."""
    log_density_expr = "ln(least(greatest(transcript_density_um2, 1e-6), 1e3))"
    percent_exprs = [f"least(greatest({name}, 0D), 100D)" for name in METRICS[1:]]
    features = expr(f"array({', '.join([log_density_expr, *percent_exprs])})")
    return records.withColumn("features", array_to_vector(features))


def fit_verdict_model(records: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the labelled records, or return None if there are none."""
    failed = expr("double(label = 'fail')")
    labelled = records.filter("label IS NOT NULL").withColumn("failed", failed)
    if labelled.isEmpty():
        return None
    classifier = LogisticRegression(
        labelCol="failed", family="binomial", regParam=1e-3, tol=1e-4
    )
    return classifier.fit(_with_features(labelled))


def with_fail_probability(
    records: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``fail_probability``, defaulting to 0.5 if there is no model."""
    if model is None:
        return records.withColumn("fail_probability", lit(0.5))
    fail_probability = vector_to_array(col("probability"))[1].alias("fail_probability")
    return model.transform(_with_features(records)).select(
        *records.columns, fail_probability
    )
