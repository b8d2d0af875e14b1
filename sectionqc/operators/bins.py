"""Combine transcripts and masks on a shared grid of bins.

They are combined by union and aggregation instead of a join. This takes one shuffle, keyed by bin
with map-side aggregation, which deduplicates mask rows and avoids skew from large experiments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from sectionqc.functions.grid import has_position, grid_cell_columns
from sectionqc.schemas import BIN_KEYS, MASK_CLASSES
from sectionqc.settings import DEFAULT_SETTINGS, Settings

# A bin's region is its mask class, or "other" if the class is null or unknown.
REGIONS = (*MASK_CLASSES, "other")

# Join key for bins. Sort-merge joins are fastest with a high-cardinality leading column.
BIN_KEY = ["bin_x", "bin_y", "experiment_path"]


def is_confident(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a call's quality meets the cutoff, excluding NaN, which Spark sorts highest."""
    return expr(f"qv >= {float(settings.min_qv)!r}D AND NOT isnan(qv)")


def passes_filter(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether a transcript is a gene call that meets the quality cutoff."""
    return col("is_gene") & is_confident(settings)


def is_marker(genes: Sequence[str]) -> Column:
    """Return whether a transcript's ``feature_name`` exactly matches one of ``genes``."""
    return col("feature_name").isin(list(genes))


def bin_transcripts(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep transcripts that pass the filter and have a position, and add ``bin_x`` and ``bin_y``."""
    filtered = transcripts.filter(passes_filter(settings) & has_position())
    return filtered.select("*", *grid_cell_columns("bin", settings.bin_um))


def get_count_contributions(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS, *extra_cols: str
) -> DataFrame:
    """Map each transcript to its count contribution: ``passed`` (0 or 1), bin and ``gene``.

    Rows that fail the filter are kept with a null bin and gene, so their experiment still appears.
    """
    passes = passes_filter(settings)
    return transcripts.select(
        "experiment_path",
        *extra_cols,
        *grid_cell_columns("bin", settings.bin_um, where=passes & has_position()),
        when(passes, col("feature_name")).alias("gene"),
        when(passes, 1).otherwise(0).alias("passed"),
    )


def occupied_bins(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the bins with enough filtered transcripts to count as tissue."""
    counts = (
        bin_transcripts(transcripts, settings)
        .groupBy(*BIN_KEYS)
        .agg(count("*").alias("n_transcripts"))
    )
    return counts.filter(col("n_transcripts") >= settings.min_bin_transcripts)


def encode_mask_regions(masks: DataFrame) -> DataFrame:
    """Encode each mask row's region as the integer ``region_no`` to avoid sort-based aggregation."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {i}" for i, name in enumerate(MASK_CLASSES)
    )
    other_code = REGIONS.index("other")
    return masks.selectExpr(
        *BIN_KEYS, f"CASE mask_class {when_clauses} ELSE {other_code} END AS region_no"
    )


def in_region(*regions: str) -> str:
    """Build a SQL predicate matching ``region_no`` to ``regions``; false for bins with no mask row."""
    region_codes = ", ".join(str(REGIONS.index(name)) for name in regions)
    return f"coalesce(region_no IN ({region_codes}), false)"


def join_calls_with_masks(
    calls: DataFrame, masks: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``n_transcripts``, ``region_no`` and ``extra_aggs`` for every bin in either input.

    ``calls`` comes from ``bin_transcripts`` or ``get_count_contributions``. ``region_no`` is null
    for bins outside the mask.
    """
    contributions = (
        calls if "passed" in calls.columns else calls.withColumn("passed", lit(1))
    )
    return (
        contributions.unionByName(encode_mask_regions(masks), allowMissingColumns=True)
        .groupBy(*BIN_KEYS)
        .agg(
            expr("coalesce(sum(passed), 0) AS n_transcripts"),
            F.max("region_no").alias("region_no"),
            *extra_aggs,
        )
    )
