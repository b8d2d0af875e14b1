"""Cohort statistics. A cohort is the finite values of one metric for one species.

There are at most four species times a handful of metrics, so per-cohort aggregates are broadcast.
A single cohort may cover half of the tracker, so its rows are never shuffled into one partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    percentile_approx,
    posexplode,
)
from pyspark.sql.types import NumericType

from sectionqc.functions.values import all_finite, sample_sd
from sectionqc.operators.ordering import compute_exact_quantiles, with_running_totals
from sectionqc.operators.skew import salted_join, collect_used_salts
from sectionqc.schemas import DENSITY_FIELD
from sectionqc.workspace import checkpoint, create_local_dataframe

SPECIES = ("mouse", "human", "macaque", "marmoset")
QUALITY_METRICS = (DENSITY_FIELD, "damage_percent", "detachment_percent")
KEY_METRICS = ("filtered_transcript_count", *QUALITY_METRICS)
COHORT_KEYS = ["metric", "species"]

RANGE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5

CLIP_STDDEVS = 3
TAIL_FRACTION_DIVISOR = 20

_EMPTY_BOUNDS = [1.0, 0.0, 0.0, 0.0]


def require_metrics(records: DataFrame, metrics: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every metric is a numeric column of ``records``."""
    numeric_columns = {
        field.name
        for field in records.schema
        if isinstance(field.dataType, NumericType)
    }
    if invalid_metrics := [name for name in metrics if name not in numeric_columns]:
        raise ValueError(f"Not a numeric tracker column: {', '.join(invalid_metrics)}")


def unpivot_metrics(
    records: DataFrame, metrics: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot finite metrics to rows of ``id_columns``, ``species``, ``metric``, ``metric_value``."""
    require_metrics(records, metrics)
    stack_args = ", ".join(f"'{name}', double({name})" for name in metrics)
    stack_sql = f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value)"
    return records.selectExpr(*id_columns, "species", stack_sql).filter(
        all_finite("metric_value")
    )


def unpivot_cohort_metrics(
    tracker: DataFrame, metrics: Sequence[str], *id_columns: str
) -> DataFrame:
    """Apply ``unpivot_metrics`` to the records whose species is in ``SPECIES``."""
    return unpivot_metrics(
        tracker.filter(col("species").isin(*SPECIES)), metrics, *id_columns
    )


def with_cohort(
    values: DataFrame, per_cohort: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table that has at most one row per cohort."""
    return values.join(broadcast(per_cohort), COHORT_KEYS, how)


def describe_cohorts(
    tracker: DataFrame, metrics: Sequence[str] = KEY_METRICS
) -> DataFrame:
    """Compute each cohort's count, range, mean, standard deviation and exact quartiles."""
    aggregates = [
        count("*").alias("n_values"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        avg("metric_value").alias("mean_value"),
        sample_sd("metric_value").alias("sd"),
    ]
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    values = unpivot_cohort_metrics(tracker, metrics)
    return compute_exact_quantiles(
        values, COHORT_KEYS, "metric_value", quartiles, with_cohort, aggregates
    )


def estimate_cohort_quantiles(
    tracker: DataFrame,
    metrics: Sequence[str] = KEY_METRICS,
    percents: Sequence[int] = RANGE_PERCENTS,
) -> DataFrame:
    """Estimate each cohort's quantiles with a single-pass sketch (rank error within 0.05%)."""
    estimates = percentile_approx(
        "metric_value", [percent / 100 for percent in percents], 2000
    )
    return (
        unpivot_cohort_metrics(tracker, metrics)
        .groupBy(*COHORT_KEYS)
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percents))).alias("at", "pct"))
        .selectExpr(*COHORT_KEYS, "pct", "n_values", "estimates[at] AS estimate")
    )


def _rank_values(values: DataFrame) -> DataFrame:
    """Return each cohort's distinct values with ``n_at_or_below`` and ``cohort_n``."""
    value_counts = checkpoint(
        values.groupBy(*COHORT_KEYS, "metric_value").agg(
            count("*").alias("n"), collect_used_salts(["tracker_seq"])
        )
    )
    ranked = with_running_totals(
        value_counts, COHORT_KEYS, ["metric_value"], {"n_at_or_below": "n"}
    )
    return with_cohort(
        ranked, value_counts.groupBy(*COHORT_KEYS).agg(F.sum("n").alias("cohort_n"))
    )


def compute_percentile_ranks(
    tracker: DataFrame, metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Compute each record's exact percentile rank in its cohorts; ties get the same rank."""
    values = unpivot_cohort_metrics(tracker, metrics, "tracker_seq")
    ranked = salted_join(
        values, _rank_values(values), [*COHORT_KEYS, "metric_value"], ["tracker_seq"]
    )
    return ranked.selectExpr(
        "tracker_seq",
        *COHORT_KEYS,
        "metric_value",
        "cohort_n",
        "100D * n_at_or_below / cohort_n AS percentile",
    )


def compute_tail_thresholds(tracker: DataFrame) -> DataFrame:
    """Compute the ``limit_value`` of each cohort's worst 5%: low density or high defect percent."""
    tail_size = f"(cohort_n + {TAIL_FRACTION_DIVISOR - 1}) div {TAIL_FRACTION_DIVISOR}"
    threshold_rank = (
        f"if(metric = '{DENSITY_FIELD}', {tail_size}, cohort_n + 1 - {tail_size})"
    )
    return (
        _rank_values(unpivot_cohort_metrics(tracker, QUALITY_METRICS, "tracker_seq"))
        .filter(
            f"cohort_n >= {TAIL_FRACTION_DIVISOR} AND n_at_or_below >= {threshold_rank}"
        )
        .groupBy(*COHORT_KEYS)
        .agg(F.min("metric_value").alias("limit_value"))
    )


def find_outliers(
    tracker: DataFrame, metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Find each cohort's outliers by modified z-score, using the median absolute deviation (MAD)."""
    values = unpivot_cohort_metrics(tracker, metrics, "tracker_seq", "barcode")
    medians = compute_exact_quantiles(
        values, COHORT_KEYS, "metric_value", {"cohort_median": 0.5}, with_cohort
    )
    deviations = with_cohort(values, checkpoint(medians)).withColumn(
        "deviation", expr("abs(metric_value - cohort_median)")
    )
    mads = compute_exact_quantiles(
        deviations, COHORT_KEYS, "deviation", {"cohort_mad": 0.5}, with_cohort
    )
    return (
        with_cohort(deviations, mads)
        .selectExpr(
            "tracker_seq",
            "metric",
            "barcode",
            "species",
            "metric_value",
            "cohort_median",
            "cohort_mad",
            f"try_divide({MAD_SCALE}D * (metric_value - cohort_median), cohort_mad) AS score",
        )
        .filter(F.abs("score") > OUTLIER_SCORE_THRESHOLD)
    )


def compute_expanding_z_scores(
    tracker: DataFrame, metric: str = DENSITY_FIELD
) -> DataFrame:
    """Compute z-scores per species over an expanding window that includes the current record.

    Values are shifted by the cohort's first value before summing. That value is in every window,
    which keeps the variance numerically stable and exactly 0 while all values are equal.
    """
    values = unpivot_cohort_metrics(tracker, [metric], "tracker_seq")
    first_values = values.groupBy(*COHORT_KEYS).agg(
        min_by("metric_value", "tracker_seq").alias("first")
    )
    shifted = with_cohort(values, first_values).withColumn(
        "step", expr("metric_value - first")
    )
    totals = {"history_n": "1L", "steps": "step", "squares": "step * step"}
    variance = (
        "try_divide(greatest(squares - steps * steps / history_n, 0D), history_n - 1)"
    )
    return with_running_totals(
        shifted, ["species"], ["tracker_seq"], totals
    ).selectExpr(
        "tracker_seq",
        "species",
        "history_n",
        "first + steps / history_n AS history_mean",
        f"sqrt({variance}) AS history_sd",
        f"try_divide(step - steps / history_n, sqrt({variance})) AS z_score",
    )


def _compute_next_clip_bounds(stats: Row | None) -> list[float]:
    """Return a cohort's bounds for the next clipping iteration: min, max, mean and max deviation.

    A cohort that has converged gets an empty interval, which excludes it from later iterations.
    """
    if stats is not None and stats.low < stats.high:
        max_deviation = CLIP_STDDEVS * stats.sd
        if max(stats.high - stats.mean, stats.mean - stats.low) > max_deviation:
            return [stats.low, stats.high, stats.mean, max_deviation]
    return _EMPTY_BOUNDS


def compute_sigma_clipped_baselines(
    tracker: DataFrame, metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Compute each cohort's statistics after iterating 3-sigma clipping to convergence.

    The retained values always form an interval, so each iteration is one aggregation over the
    cached values and collects only one summary row per cohort. The bounds are passed as a single
    array so that all iterations reuse the same generated code.
    """
    cohorts = list(product(metrics, SPECIES))
    when_clauses = (
        f"WHEN metric = '{m}' AND species = '{s}' THEN {index}"
        for index, (m, s) in enumerate(cohorts)
    )
    values = unpivot_cohort_metrics(tracker, metrics).selectExpr(
        f"CASE {' '.join(when_clauses)} END AS at", "metric_value AS v"
    )
    agg_functions = {
        "n": count,
        "mean": avg,
        "sd": sample_sd,
        "low": F.min,
        "high": F.max,
    }
    aggregates = [function("v").alias(name) for name, function in agg_functions.items()]
    within_bounds = """v >= bounds[4 * at] AND v <= bounds[4 * at + 1]
        AND abs(v - bounds[4 * at + 2]) <= bounds[4 * at + 3]"""

    history_by_cohort: dict[int, list[Row]] = defaultdict(list)
    remaining = values.persist()
    try:
        while True:
            latest_stats = {
                stats.at: stats
                for stats in remaining.groupBy("at").agg(*aggregates).collect()
            }
            for index, stats in latest_stats.items():
                history_by_cohort[index].append(stats)
            bounds = [
                _compute_next_clip_bounds(latest_stats.get(index))
                for index in range(len(cohorts))
            ]
            if all(cohort_bounds is _EMPTY_BOUNDS for cohort_bounds in bounds):
                break
            bounds_sql = ", ".join(
                f"{bound!r}D" for cohort_bounds in bounds for bound in cohort_bounds
            )
            remaining = values.selectExpr("*", f"array({bounds_sql}) AS bounds").filter(
                within_bounds
            )
    finally:
        values.unpersist()

    rows = []
    for index, history in history_by_cohort.items():
        _, n_kept, *final_stats = history[-1]
        rows.append(
            (*cohorts[index], history[0].n, n_kept, len(history) - 1, *final_stats)
        )
    return create_local_dataframe(
        tracker.sparkSession,
        rows,
        "metric string, species string, n_values long, n_kept long, n_rounds int,"
        " kept_mean double, kept_sd double, kept_min double, kept_max double",
    )
