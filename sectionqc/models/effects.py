"""Additive effects of categorical factors on log density, fitted by ridge regression.

Spark aggregates the records into sparse normal equations. A small system is solved directly on
the driver; a large one stays distributed and is solved by the conjugate gradient method.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, ln

from sectionqc.functions.values import all_finite
from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.schemas import DENSITY_FIELD
from sectionqc.workspace import checkpoint, checkpoint_and_count, create_local_dataframe

# Maximum number of effects for which the equations are collected and solved on the driver.
MAX_DIRECT_EFFECTS = 1000

# Factors of the expected density model. The instrument-quarter term captures drift over time.
EXPECTATION_FACTORS = {
    "species": "species",
    "gene_panel": "gene_panel",
    "instrument": "instrument",
    "qc_version": "qc_version",
    "instrument_quarter": "concat_ws(' ', instrument, trunc(imaging_date, 'quarter'))",
}

_EFFECT_SCHEMA = "kind string, label string, n_rows long, effect double"
_TOLERANCE = 1e-14


def filter_positive_density(tracker: DataFrame) -> DataFrame:
    """Keep records with a finite, positive density, so that its logarithm is defined."""
    return tracker.filter(all_finite(DENSITY_FIELD) & (col(DENSITY_FIELD) > 0))


def fit_effects(
    records: DataFrame, factors: Sequence[str], direct_effects: int = MAX_DIRECT_EFFECTS
) -> DataFrame:
    """Fit one ``effect`` per factor (``kind``) and ``label``, relative to the ``mean`` log density.

    The effects minimise the sum of squared residuals plus an L2 penalty on the effects.
    """
    terms = ", ".join(f"struct('{name}' AS kind, {name} AS label)" for name in factors)
    equations, n_effects = checkpoint_and_count(
        records.groupBy(*factors)
        .agg(count("*").alias("n"), F.sum(ln(DENSITY_FIELD)).alias("total"))
        .selectExpr("*", f"explode(array({terms})) AS term")
        .selectExpr("*", f"explode(array({terms})) AS other")
        .groupBy("term", "other")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
        where=F.expr("term = other"),
    )
    mean = equations.agg(F.expr("sum(total) / sum(n)")).first()[0] or 0.0
    centred = equations.withColumn("total", col("total") - col("n") * mean)
    solve = _solve_directly if n_effects <= direct_effects else _solve_iteratively
    return solve(centred).withColumn("mean", lit(mean))


def _solve_directly(equations: DataFrame) -> DataFrame:
    entries = equations.collect()
    diagonal = sorted(entry for entry in entries if entry.term == entry.other)
    term_index = {entry.term: i for i, entry in enumerate(diagonal)}
    matrix = np.identity(len(diagonal))
    for entry in entries:
        matrix[term_index[entry.term], term_index[entry.other]] += entry.n
    effects = np.linalg.solve(matrix, [entry.total for entry in diagonal]).tolist()
    rows = [(*entry.term, entry.n, effect) for entry, effect in zip(diagonal, effects)]
    return create_local_dataframe(equations.sparkSession, rows, _EFFECT_SCHEMA)


def _solve_iteratively(equations: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, collecting only scalars to the driver."""

    def collect_sum(df: DataFrame, expr: str) -> float:
        return df.agg(F.expr(f"sum({expr})")).first()[0]

    sq_norm_expr = "residual * residual / (n_rows + 1)"
    state = equations.filter("term = other").selectExpr(
        "term",
        "n AS n_rows",
        "0D AS effect",
        "total AS residual",
        "total / (n + 1) AS direction",
    )
    sq_norm = initial_sq_norm = collect_sum(state, sq_norm_expr)
    while sq_norm > initial_sq_norm * _TOLERANCE**2:
        product = (
            equations.join(state.selectExpr("term AS other", "direction"), "other")
            .groupBy("term")
            .agg(F.expr("sum((n + int(term = other)) * direction) AS product"))
        )
        state = checkpoint(state.join(product, "term"))
        step_size = sq_norm / collect_sum(state, "direction * product")
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("product"),
            }
        ).drop("product")
        prev_sq_norm = sq_norm
        sq_norm = collect_sum(state, sq_norm_expr)
        next_direction = F.expr(
            "residual / (n_rows + 1)"
        ) + sq_norm / prev_sq_norm * col("direction")
        state = state.withColumn("direction", next_direction)
    return state.select("term.*", "n_rows", "effect")


def instrument_and_panel_factors(tracker: DataFrame) -> DataFrame:
    """Estimate each instrument's and panel's density scale ``factor``, controlling for the other."""
    records = filter_positive_density(tracker).filter(
        "instrument != '' AND gene_panel != ''"
    )
    effects = fit_effects(records, ["instrument", "gene_panel"])
    return effects.selectExpr("kind", "label", "n_rows", "exp(effect) AS factor")


def _label(factor: str) -> str:
    return f"coalesce({EXPECTATION_FACTORS[factor]}, '')"


def fit_expected_density(records: DataFrame) -> DataFrame:
    """Fit the effects of ``EXPECTATION_FACTORS``, treating empty values as their own category."""
    label_exprs = (f"{_label(factor)} AS {factor}" for factor in EXPECTATION_FACTORS)
    training_data = filter_positive_density(records).selectExpr(
        DENSITY_FIELD, *label_exprs
    )
    return fit_effects(training_data, list(EXPECTATION_FACTORS))


def with_expected_density(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``expected`` density. Labels not seen during training have zero effect."""
    n_effects, mean = model.agg(count("*"), F.max("mean")).first()
    joined = records
    for factor in EXPECTATION_FACTORS:
        effects = model.filter(col("kind") == factor).selectExpr(
            "label", f"effect AS _{factor}"
        )
        labelled = joined.withColumn("label", F.expr(_label(factor)))
        joined = broadcast_or_salted_join(
            labelled, effects, ["label"], ["tracker_seq"], "left", n_effects
        )
    total_effect = F.expr(
        " + ".join(f"coalesce(_{factor}, 0D)" for factor in EXPECTATION_FACTORS)
    )
    return joined.select(
        *records.columns, exp(total_effect + (mean or 0.0)).alias("expected")
    )
