"""Tracker consistency checks and reconciliation against pending results and recomputed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, posexplode

from sectionqc.functions.paths import last_segment
from sectionqc.functions.values import empty_as_null, finite_or_null
from sectionqc.operators.skew import salted_join, collect_used_salts
from sectionqc.operators.tracker import first_non_null_aggregates, get_leading_rows
from sectionqc.schemas import (
    AREA_CLASSES,
    AREA_FIELDS,
    DENSITY_FIELD,
    RECORD_FIELDS,
    VALUE_FIELDS,
)


def _any_class(condition: str) -> str:
    return "(" + " OR ".join(condition.format(name) for name in AREA_CLASSES) + ")"


# A rule is violated when its condition is true; missing values never cause a violation.
CONSISTENCY_RULES = {
    "percent_range": _any_class("{0}_percent < 0 OR {0}_percent > 100"),
    "percent_area": "total_area > 0 AND "
    + _any_class("abs({0}_percent - try_divide(100 * {0}_area, total_area)) > 0.01D"),
    "area_sum": " + ".join(f"{name}_area" for name in AREA_CLASSES)
    + " - total_area > 0.5D",
    "on_tissue": "on_tissue_transcript_count > filtered_transcript_count",
    "per_gene": f"n_genes > 0 AND abs({DENSITY_FIELD} - try_divide(transcript_density_um2, n_genes))"
    " > abs(try_divide(transcript_density_um2, n_genes)) / 1000",
}


def find_rule_violations(tracker: DataFrame) -> DataFrame:
    """Return one row per tracker row and violated consistency rule."""
    double_cols = (*AREA_FIELDS, "transcript_density_um2", DENSITY_FIELD)
    violations = ", ".join(
        f"if({rule}, '{name}', null)" for name, rule in CONSISTENCY_RULES.items()
    )
    return (
        tracker.withColumns({name: finite_or_null(name) for name in double_cols})
        .selectExpr(
            "tracker_seq", f"explode(array({violations})) AS rule_name", "barcode"
        )
        .filter("rule_name IS NOT NULL")
    )


def compute_completeness(tracker: DataFrame, results: DataFrame) -> DataFrame:
    """Count rows, missing values and values fillable from ``results``, per QC version and field.

    Missing fields are encoded as a bitmask, so only barcodes and two numbers are shuffled.
    """
    null_bitmask = " + ".join(
        f"if({name} IS NULL, {1 << i}, 0)" for i, name in enumerate(RECORD_FIELDS)
    )
    tracker_bitmasks = empty_as_null(tracker).selectExpr(
        "tracker_seq",
        "barcode",
        f"{null_bitmask} AS empty",
        "coalesce(qc_version, '') AS version",
    )
    non_null_bitmask = expr(f"bit_or(~({null_bitmask})) AS has")
    result_bitmasks = empty_as_null(results).groupBy("barcode").agg(non_null_bitmask)
    fillable = get_leading_rows(tracker_bitmasks, "version", "empty").join(
        result_bitmasks, "barcode"
    )
    pattern_counts = (
        tracker_bitmasks.selectExpr("version", "1 AS is_row", "empty", "0 AS fillable")
        .union(fillable.selectExpr("version", "0", "0", "empty & has"))
        .groupBy("version", "is_row", "empty", "fillable")
        .count()
    )
    return (
        pattern_counts.select(
            "*", posexplode(lit(list(RECORD_FIELDS))).alias("at", "field_name")
        )
        .groupBy(col("version").alias("qc_version"), "field_name")
        .agg(
            expr("sum(count * is_row) AS n_rows"),
            expr("sum(count * bit_get(empty, at)) AS n_empty"),
            expr("sum(count * bit_get(fillable, at)) AS n_fillable"),
        )
    )


def find_discarded_values(tracker: DataFrame, results: DataFrame) -> DataFrame:
    """Find values in ``results`` that a fill-only merge discards in favour of a different value."""
    runs = empty_as_null(
        results.select("run_seq", *RECORD_FIELDS).filter("barcode != ''")
    )
    stored_values = empty_as_null(get_leading_rows(tracker, *VALUE_FIELDS)).selectExpr(
        "barcode", f"struct({', '.join(VALUE_FIELDS)}) AS stored"
    )
    merge_exprs = (
        f"struct(coalesce(stored.{name}, {name}) AS value,"
        f" if(stored.{name} IS NULL, {name}_run, null) AS run_seq) AS kept_{name}"
        for name in VALUE_FIELDS
    )
    merged_values = (
        runs.groupBy("barcode")
        .agg(
            collect_used_salts(["run_seq"]),
            *first_non_null_aggregates(VALUE_FIELDS, "run_seq"),
            *(
                expr(f"min(if({name} IS NULL, null, run_seq)) AS {name}_run")
                for name in VALUE_FIELDS
            ),
        )
        .join(stored_values, "barcode", "left")
        .selectExpr("barcode", "_salts", *merge_exprs)
    )
    comparisons = ", ".join(
        f"'{name}', {name} != kept_{name}.value, kept_{name}.run_seq"
        for name in VALUE_FIELDS
    )
    return (
        salted_join(runs.distinct(), merged_values, ["barcode"], ["run_seq"])
        .selectExpr(
            "run_seq",
            "barcode",
            f"stack({len(VALUE_FIELDS)}, {comparisons}) AS (field_name, differs, kept_run_seq)",
        )
        .filter("differs")
        .select("run_seq", "field_name", "barcode", "kept_run_seq")
    )


def count_drift(tracker: DataFrame, counts: DataFrame) -> DataFrame:
    """Compare each tracker row's stored counts with the recomputed ``counts`` for its folder."""
    recomputed = counts.select(
        "experiment_path",
        last_segment("experiment_path").alias("experiment_id"),
        col("filtered_transcript_count").alias("fresh_count"),
        col("n_genes").alias("fresh_genes"),
    )
    return salted_join(
        tracker, recomputed, ["experiment_id"], ["tracker_seq"]
    ).selectExpr(
        "tracker_seq",
        "experiment_path",
        "filtered_transcript_count AS stored_count",
        "fresh_count",
        "n_genes AS stored_genes",
        "fresh_genes",
        "try_divide(fresh_count, filtered_transcript_count) AS count_ratio",
    )


def version_shifts(results: DataFrame) -> DataFrame:
    """Summarise count ratios for each pair of QC versions, over experiments processed by both.

    Runs are deduplicated by experiment and version first, so re-runs don't fan out the self-join.
    """
    counts = (
        results.filter(
            "experiment_id != '' AND qc_version != '' AND filtered_transcript_count > 0"
        )
        .groupBy("experiment_id", "qc_version")
        .agg(min_by("filtered_transcript_count", "run_seq").alias("n"))
    )
    counts_a = counts.toDF("experiment_id", "version_a", "count_a")
    counts_b = counts.toDF("experiment_id", "version_b", "count_b")
    return (
        counts_a.join(counts_b, "experiment_id")
        .filter("version_a < version_b")
        .withColumn("ratio", expr("count_b / count_a"))
        .groupBy("version_a", "version_b")
        .agg(
            count("*").alias("n_experiments"),
            expr("exp(avg(ln(ratio))) AS mean_ratio"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )
