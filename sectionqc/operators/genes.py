"""Gene-level metrics per experiment, and comparisons across experiments on the same panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, xxhash64

from sectionqc.operators.bins import (
    BIN_KEY,
    bin_transcripts,
    encode_mask_regions,
    in_region,
    is_marker,
    passes_filter,
)
from sectionqc.operators.metrics import compute_mask_areas
from sectionqc.operators.skew import salted_join, collect_used_salts
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.workspace import checkpoint, stage_as_parquet

MIN_EXPECTED_CALLS = 10
DROPOUT_FACTOR = 10

# Fixed-point scale for summing log counts exactly, chosen to match double precision.
_FIXED_POINT_SCALE = 2**48
_PANEL_GENE_KEYS = ["gene_panel", "feature_name"]


def _to_decimal_sql(column: str) -> str:
    """Return SQL that casts a count to decimal, so its products neither overflow nor round."""
    return f"cast({column} AS decimal(18, 0))"


def gene_counts(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count filtered transcripts per experiment and gene as ``n_transcripts``."""
    filtered = transcripts.filter(
        passes_filter(settings) & col("feature_name").isNotNull()
    )
    return filtered.groupBy("experiment_path", "feature_name").agg(
        count("*").alias("n_transcripts")
    )


def compute_gene_densities(
    counts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each gene's share, rank and density over the intact tissue area.

    The windows run on aggregated counts, so partition size is bounded by the gene panel size
    rather than the experiment's transcript count.
    """
    tissue_areas = compute_mask_areas(
        masks.filter("mask_class = 'transcripts'"), settings
    )
    experiment_window = Window.partitionBy("experiment_path")
    share = col("n_transcripts") / F.sum("n_transcripts").over(experiment_window)
    rank = F.rank().over(experiment_window.orderBy(desc("n_transcripts"))).cast("long")
    ranked = counts.withColumns({"share": share, "gene_rank": rank})
    return ranked.join(tissue_areas, "experiment_path", "left").selectExpr(
        *ranked.columns, "try_divide(n_transcripts, transcripts_area) AS density_um2"
    )


def compute_ventricle_enrichment(
    transcripts: DataFrame,
    masks: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each gene's enrichment in ventricles relative to intact tissue, across all masks."""
    bin_regions = (
        encode_mask_regions(masks.filter("mask_class IN ('ventricle', 'transcripts')"))
        .groupBy(*BIN_KEY)
        .agg(F.max("region_no").alias("region_no"))
    )
    # Force a sort-merge join: at under a byte per bin in Parquet, Spark would broadcast millions of
    # mask bins. Hashing the join key gives both sides a plain shuffle, so skewed bins can be split.
    bin_hash = xxhash64(*BIN_KEY)
    gene_counts = checkpoint(
        bin_transcripts(transcripts.filter("feature_name IS NOT NULL"), settings)
        .withColumn("bin_hash", bin_hash)
        .join(
            bin_regions.withColumn("bin_hash", bin_hash).hint("merge"),
            ["bin_hash", *BIN_KEY],
        )
        .groupBy("feature_name")
        .agg(
            expr(f"count_if({in_region('ventricle')}) AS n_ventricle"),
            expr(f"count_if({in_region('transcripts')}) AS n_tissue"),
        )
    )

    def smoothed_share(column: str) -> Column:
        return (col(column) + 1) / (gene_counts.agg(F.sum(column)).scalar() + 1)

    return gene_counts.select(
        "*",
        (smoothed_share("n_ventricle") / smoothed_share("n_tissue")).alias(
            "enrichment"
        ),
        is_marker(markers).alias("is_marker"),
    )


def _aggregate_counts_by_panel(
    counts: DataFrame, panels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the counts with their ``gene_panel``, and the ``pooled`` totals per panel and gene."""
    # Prevent an automatic broadcast: the Parquet size greatly underestimates the in-memory size.
    experiment_counts = stage_as_parquet(counts.join(panels, "experiment_path")).hint(
        "merge"
    )
    return experiment_counts, experiment_counts.groupBy(*_PANEL_GENE_KEYS).agg(
        F.sum("n_transcripts").alias("pooled"), collect_used_salts(["experiment_path"])
    )


def compute_panel_correlations(counts: DataFrame, panels: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of log counts between each experiment and its pooled peers.

    Avoids building a dense experiment-by-gene table. Central moments of detected genes are computed
    directly. Those of undetected genes come from the panel sums minus the detected genes' sums,
    stored as integers so the subtraction is exact. The moments of the two groups are then merged.
    """
    experiment_counts, gene_totals = _aggregate_counts_by_panel(counts, panels)
    gene_totals = gene_totals.withColumn(
        "level", expr(f"cast(log1p(pooled) * {_FIXED_POINT_SCALE}D AS decimal(17, 0))")
    )
    panel_stats = (
        gene_totals.groupBy("gene_panel")
        .agg(
            expr("count(*) AS n_panel_genes"),
            expr("sum(level) AS all_levels"),
            expr("sum(level * level) AS all_squares"),
            expr(f"sum({_to_decimal_sql('pooled')}) AS base_sum"),
            expr(f"sum({_to_decimal_sql('pooled')} * pooled) AS base_squares"),
        )
        .join(
            experiment_counts.groupBy("gene_panel").agg(
                expr("count(DISTINCT experiment_path) - 1 AS n_peers")
            ),
            "gene_panel",
        )
    )
    # x is the experiment's log count; y is the log of its peers' pooled count.
    experiment_stats = (
        salted_join(
            experiment_counts, gene_totals, _PANEL_GENE_KEYS, ["experiment_path"]
        )
        .selectExpr(
            "*",
            "n_transcripts AS n",
            "log1p(n_transcripts) AS x",
            "log1p(pooled - n_transcripts) AS y",
        )
        .groupBy("experiment_path", "gene_panel")
        .agg(
            expr("count(*) AS n_detected"),
            expr("min(n) = max(n) AS is_level"),
            *(expr(f"avg({column}) AS mean_{column}") for column in "xy"),
            *(
                expr(f"covar_pop({a}, {b}) * count(*) AS {a}{b}")
                for a, b in ("xx", "xy", "yy")
            ),
            expr("sum(level) AS detected_levels"),
            expr("sum(level * level) AS detected_squares"),
            expr("sum(n) AS own_sum"),
            expr(f"sum({_to_decimal_sql('n')} * (2 * pooled - n)) AS own_squares"),
        )
    )
    combined_stats = (
        salted_join(experiment_stats, panel_stats, ["gene_panel"], ["experiment_path"])
        .selectExpr(
            "*",
            "n_panel_genes - n_detected AS m",
            "all_levels - detected_levels AS levels",
        )
        .selectExpr(
            "*",
            "levels div greatest(m, 1) AS centre",
            "levels % greatest(m, 1) AS rest",
        )
    )
    centred_sum_sq = "all_squares - detected_squares - centre * (levels + rest)"
    undetected_sum_sq = f"(double({centred_sum_sq}) - pow(rest, 2) / greatest(m, 1)) / pow({_FIXED_POINT_SCALE}, 2)"
    mean_diff = (
        f"(mean_y - (centre + double(rest) / greatest(m, 1)) / {_FIXED_POINT_SCALE})"
    )
    weight = "n_detected * m / n_panel_genes"
    sum_sq_product = f"(xx + {weight} * pow(mean_x, 2)) * (yy + {undetected_sum_sq} + {weight} * pow({mean_diff}, 2))"
    raw_correlation = expr(
        f"try_divide(xy + {weight} * mean_x * {mean_diff}, sqrt({sum_sq_product}))"
    )
    clamped_correlation = "if(abs(ratio) > 1, sign(ratio), ratio)"
    # Check for zero variance on the integer counts to avoid floating-point error.
    has_zero_variance = """(is_level AND n_detected = n_panel_genes)
        OR n_panel_genes * (base_squares - own_squares)
            = (base_sum - own_sum) * (base_sum - own_sum)"""
    return combined_stats.withColumn("ratio", raw_correlation).selectExpr(
        "experiment_path",
        "gene_panel",
        "n_panel_genes",
        "n_peers",
        f"if({has_zero_variance}, null, {clamped_correlation}) AS correlation",
    )


def find_gene_dropouts(counts: DataFrame, panels: DataFrame) -> DataFrame:
    """Find genes whose count in an experiment is below a tenth of that expected from its panel.

    A dropout requires an experiment large enough to reach the gene's minimum expected count.
    Experiments and genes are joined on log2 buckets of that size, which avoids a cross join and
    keeps the number of candidate pairs below the number of transcripts.
    """
    experiment_counts, gene_totals = _aggregate_counts_by_panel(counts, panels)
    panel_totals = experiment_counts.groupBy("gene_panel").agg(
        F.sum("n_transcripts").alias("panel_total")
    )
    gene_buckets = salted_join(
        gene_totals.drop("_salts"), panel_totals, ["gene_panel"], ["feature_name"]
    ).withColumn(
        "size_class",
        expr(f"floor(log2({MIN_EXPECTED_CALLS} * panel_total div pooled))"),
    )
    experiment_buckets = (
        experiment_counts.groupBy("experiment_path", "gene_panel")
        .agg(F.sum("n_transcripts").alias("total"))
        .withColumn("size_class", expr("explode(sequence(0L, floor(log2(total))))"))
    )
    expected_numerator = f"{_to_decimal_sql('total')} * pooled"
    return (
        salted_join(
            experiment_buckets,
            gene_buckets,
            ["gene_panel", "size_class"],
            ["experiment_path"],
        )
        .filter(f"{expected_numerator} >= {MIN_EXPECTED_CALLS} * panel_total")
        .join(
            experiment_counts.drop("gene_panel"),
            ["experiment_path", "feature_name"],
            "left",
        )
        .withColumn("observed", expr("coalesce(n_transcripts, 0)"))
        .filter(
            f"{DROPOUT_FACTOR} * {_to_decimal_sql('observed')} * panel_total < {expected_numerator}"
        )
        .selectExpr(
            "experiment_path",
            "feature_name",
            "gene_panel",
            "observed",
            "double(total) * pooled / panel_total AS expected",
        )
    )
