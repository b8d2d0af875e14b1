"""Transcript call quality metrics: cutoffs, controls, fields of view (FOVs) and seam duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from sectionqc.functions.grid import has_position
from sectionqc.functions.values import all_finite, finite_or_null
from sectionqc.operators.bins import is_confident, passes_filter
from sectionqc.operators.ordering import compute_exact_quantiles
from sectionqc.operators.skew import salted_join, semi_join_on_hash
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.workspace import checkpoint

CUTOFFS = tuple(range(0, 41, 5))
QV_PERCENTS = (5, 25, 50, 75, 95)
MIN_FOV_CALLS = 20
SEAM_DISTANCE_UM = 0.5


def filter_transcripts(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the gene calls that meet the quality cutoff, with their values unchanged."""
    return transcripts.filter(passes_filter(settings)).select(
        "experiment_path",
        "transcript_id",
        "feature_name",
        "qv",
        "x_um",
        "y_um",
        "z_um",
        "fov_name",
    )


def sweep_qv_cutoffs(
    transcripts: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Count the passing gene calls, genes and control calls per experiment and cutoff.

    Each cutoff is a separate column in one per-gene aggregation, to avoid exploding transcript rows.
    """
    gene_counts = transcripts.groupBy(
        "experiment_path", "is_gene", expr("if(is_gene, feature_name, null) AS gene")
    ).agg(
        count("*").alias("n_all"),
        *(
            expr(f"count_if(qv >= {cutoff} AND NOT isnan(qv)) AS n_{i}")
            for i, cutoff in enumerate(cutoffs)
        ),
    )
    cutoff_structs = ", ".join(
        f"struct({cutoff} AS cutoff,"
        f" sum(if(is_gene, n_{i}, 0)) AS n_gene_calls,"
        f" count_if(gene IS NOT NULL AND n_{i} > 0) AS n_genes,"
        f" sum(if(NOT is_gene, n_{i}, 0)) AS n_control_calls)"
        for i, cutoff in enumerate(cutoffs)
    )
    return (
        gene_counts.groupBy("experiment_path")
        .agg(
            expr("sum(if(is_gene, n_all, 0)) AS n_all"),
            expr(f"array({cutoff_structs}) AS steps"),
        )
        .selectExpr("experiment_path", "inline(steps)", "n_all")
        .withColumn("kept_fraction", try_divide("n_gene_calls", "n_all"))
        .drop("n_all")
    )


def compute_false_call_rates(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each experiment's false call rate from its confident control and gene calls."""
    is_valid = is_confident(settings) & col("feature_name").isNotNull()
    feature_counts = transcripts.groupBy(
        "experiment_path",
        when(is_valid, col("is_gene")).alias("of_gene"),
        when(is_valid, col("feature_name")),
    ).agg(count("*").alias("n"))
    rate_expr = """CASE WHEN n_gene_calls = 0 THEN null
                   WHEN n_control_calls = 0 THEN 0D
                   ELSE (n_control_calls / n_controls) / (n_gene_calls / n_genes) END"""
    return (
        feature_counts.groupBy("experiment_path")
        .agg(
            expr("sum(if(of_gene, n, 0)) AS n_gene_calls"),
            expr("count_if(of_gene) AS n_genes"),
            expr("sum(if(NOT of_gene, n, 0)) AS n_control_calls"),
            expr("count_if(NOT of_gene) AS n_controls"),
        )
        .selectExpr(
            "*",
            "try_divide(n_control_calls, n_control_calls + n_gene_calls) AS control_fraction",
            f"{rate_expr} AS false_call_rate",
        )
    )


def compute_fov_pass_rates(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each FOV's pass rate and flag it as poor if below half its experiment's median."""
    fov_stats = checkpoint(
        transcripts.filter("fov_name IS NOT NULL")
        .groupBy("experiment_path", "fov_name")
        .agg(
            count("*").alias("n_calls"),
            count_if(passes_filter(settings)).alias("n_filtered"),
            avg(finite_or_null("qv")).alias("mean_qv"),
        )
        .withColumn("pass_rate", expr("n_filtered / n_calls"))
    )
    join_on_experiment = partial(
        salted_join, keys=["experiment_path"], spread_by=["fov_name"], how="left"
    )
    has_min_calls = f"n_calls >= {MIN_FOV_CALLS}"
    medians = compute_exact_quantiles(
        fov_stats.filter(has_min_calls),
        ["experiment_path"],
        "pass_rate",
        {"median_pass_rate": 0.5},
        join_on_experiment,
    )
    return join_on_experiment(fov_stats, medians).selectExpr(
        "experiment_path",
        "fov_name",
        "n_calls",
        "n_filtered",
        "pass_rate",
        "mean_qv",
        "median_pass_rate",
        f"{has_min_calls} AND median_pass_rate / 2 - pass_rate > 1e-9 AS is_poor",
    )


def estimate_quality_quantiles(
    transcripts: DataFrame, percentiles: Sequence[int] = QV_PERCENTS
) -> DataFrame:
    """Approximate call quality quantiles per experiment and call type, within 0.2% rank error."""
    estimates = percentile_approx(
        "qv", [percentile / 100 for percentile in percentiles], 500
    )
    return (
        transcripts.filter(all_finite("qv") & col("is_gene").isNotNull())
        .groupBy("experiment_path", "is_gene")
        .agg(count("*").alias("n_calls"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("at", "pct"))
        .selectExpr(
            "experiment_path", "is_gene", "pct", "n_calls", "estimates[at] AS estimate"
        )
    )


def find_seam_pairs(
    transcripts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    distance_um: float = SEAM_DISTANCE_UM,
) -> DataFrame:
    """Find pairs of same-gene calls from different FOVs within ``distance_um`` of each other.

    Calls are assigned to grid cells, and those near a lower boundary are replicated to the adjacent
    cells, so every close pair shares a cell. A first pass over hashes finds the few cells with
    multiple FOVs. Only those are self-joined, and only across FOVs, so a dense cluster within one
    FOV generates no candidate pairs.
    """
    cell_size = 8.0 * distance_um
    margin = 1.001 * distance_um
    cell_keys = ["experiment_path", "feature_name", "square_x", "square_y"]
    calls = transcripts.filter(passes_filter(settings) & has_position()).dropna(
        subset=["feature_name", "fov_name"]
    )
    for axis in "xy":
        cell = f"floor({axis}_um / {cell_size}D)"
        lower_cell = f"floor(({axis}_um - {margin}D) / {cell_size}D)"
        cells_expr = f"explode(if({cell} = {lower_cell}, array({cell}), array({cell}, {lower_cell})))"
        calls = calls.withColumn(f"square_{axis}", expr(cells_expr))
    calls = calls.select(*cell_keys, "fov_name", "transcript_id", "x_um", "y_um")
    calls = calls.withColumn("square_hash", xxhash64(*cell_keys))
    shared_cells = (
        calls.groupBy("square_hash")
        .agg(expr("min(xxhash64(fov_name)) != max(xxhash64(fov_name)) AS is_shared"))
        .filter("is_shared")
        .drop("is_shared")
    )
    candidates = checkpoint(
        semi_join_on_hash(calls, shared_cells).drop("square_hash").distinct()
    )

    cell_fovs = candidates.select(
        *cell_keys, col("fov_name").alias("other_fov")
    ).distinct()
    other_calls = candidates.toDF(
        *cell_keys, "other_fov", "other_id", "other_x", "other_y"
    )
    is_canonical_cell = " AND ".join(
        f"square_{axis} = floor(least({axis}_um, other_{axis}) / {cell_size}D)"
        for axis in "xy"
    )
    return (
        candidates.join(cell_fovs, cell_keys)
        .filter("fov_name < other_fov")
        .join(other_calls, [*cell_keys, "other_fov"])
        .filter(is_canonical_cell)
        .selectExpr(
            "experiment_path",
            "least(transcript_id, other_id) AS id_a",
            "greatest(transcript_id, other_id) AS id_b",
            "feature_name",
            "sqrt(pow(x_um - other_x, 2) + pow(y_um - other_y, 2)) AS distance_um",
        )
        .filter(col("distance_um") <= distance_um)
    )
