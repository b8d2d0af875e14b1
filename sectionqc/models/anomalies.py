"""Anomaly detection with a per-species Gaussian over log density, damage and detachment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, covar_samp, try_divide

from sectionqc.functions.values import all_finite, sample_sd
from sectionqc.operators.cohorts import QUALITY_METRICS, SPECIES
from sectionqc.schemas import DENSITY_FIELD

MIN_RECORDS = 10

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# A correlation matrix with a smaller determinant is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12

_AXES = {"x": f"ln({DENSITY_FIELD})", "y": "damage_percent", "z": "detachment_percent"}


def _extract_features(records: DataFrame) -> DataFrame:
    is_valid = (
        col("species").isin(*SPECIES)
        & all_finite(*QUALITY_METRICS)
        & (col(DENSITY_FIELD) > 0)
    )
    feature_exprs = (f"{expr} AS {axis}" for axis, expr in _AXES.items())
    return records.filter(is_valid).selectExpr("*", *feature_exprs)


def fit_gaussians(records: DataFrame) -> DataFrame:
    """Fit means, standard deviations and correlations for each species with a usable covariance.

    Correlations are used instead of covariances so that the singularity check is scale-invariant.
    """
    determinant = "1 + 2 * r_xy * r_xz * r_yz - r_xy * r_xy - r_xz * r_xz - r_yz * r_yz"
    return (
        _extract_features(records)
        .groupBy("species")
        .agg(
            count("*").alias("n_records"),
            *(F.expr(f"avg({axis}) AS mean_{axis}") for axis in _AXES),
            *(sample_sd(axis).alias(f"sd_{axis}") for axis in _AXES),
            *(
                try_divide(covar_samp(a, b), sample_sd(a) * sample_sd(b)).alias(
                    f"r_{a}{b}"
                )
                for a, b in combinations(_AXES, 2)
            ),
        )
        .withColumn("determinant", F.expr(determinant))
        .filter(
            f"n_records >= {MIN_RECORDS} AND determinant > {_SINGULARITY_TOLERANCE}"
        )
    )


def score_records(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance as ``score``, null for a species without a model."""
    adjugate_form = """(1 - r_yz * r_yz) * x * x
        + (1 - r_xz * r_xz) * y * y
        + (1 - r_xy * r_xy) * z * z
        + 2 * (r_xz * r_yz - r_xy) * x * y
        + 2 * (r_xy * r_yz - r_xz) * x * z
        + 2 * (r_xy * r_xz - r_yz) * y * z"""
    return (
        _extract_features(records)
        .join(broadcast(model), "species", "left")
        .withColumns(
            {axis: F.expr(f"({axis} - mean_{axis}) / sd_{axis}") for axis in _AXES}
        )
        .selectExpr(*records.columns, f"({adjugate_form}) / determinant AS score")
        .withColumn("is_unusual", col("score") > ANOMALY_THRESHOLD)
    )
