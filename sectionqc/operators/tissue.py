"""Spatial distribution of transcripts relative to the tissue mask."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, get, lit, when

from sectionqc.functions.grid import (
    BINS_PER_TILE_EDGE,
    coarse_grid_columns,
    explode_neighbour_offsets,
)
from sectionqc.functions.values import finite_or_null
from sectionqc.operators.bins import (
    REGIONS,
    bin_transcripts,
    in_region,
    is_marker,
    join_calls_with_masks,
    get_count_contributions,
)
from sectionqc.schemas import BIN_KEYS, TILE_KEYS
from sectionqc.settings import DEFAULT_SETTINGS, Settings

MIN_BIN_MARKERS = 2
MIN_TILE_BINS = 4
DROPOUT_FACTOR = 4

_ON_TISSUE = in_region("transcripts")


def count_on_tissue(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count filtered transcripts per experiment on intact tissue, on other classes and unmasked."""
    count_conditions = {
        "on_tissue_transcript_count": _ON_TISSUE,
        "off_tissue_count": f"region_no IS NOT NULL AND NOT {_ON_TISSUE}",
        "unmasked_count": "region_no IS NULL",
    }
    return (
        join_calls_with_masks(
            get_count_contributions(transcripts, settings),
            masks,
            count("passed").alias("n_rows"),
        )
        .groupBy("experiment_path")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_transcripts").alias("filtered_transcript_count"),
            *(
                expr(
                    f"if(count(region_no) > 0, sum(if({condition}, n_transcripts, 0)), null)"
                ).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .filter("n_rows > 0")
        .drop("n_rows")
        .withColumn(
            "on_tissue_percent",
            expr(
                "try_divide(100D * on_tissue_transcript_count, filtered_transcript_count)"
            ),
        )
    )


def compute_density_by_region(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute area, transcript count, density and mean z position for each region of each mask."""
    z_aggs = F.sum(finite_or_null("z_um")).alias("z_sum"), count(
        finite_or_null("z_um")
    ).alias("z_count")
    return (
        join_calls_with_masks(bin_transcripts(transcripts, settings), masks, *z_aggs)
        .filter("region_no IS NOT NULL")
        .groupBy("experiment_path", "region_no")
        .agg(
            (count("*") * settings.bin_area).alias("area"),
            F.sum("n_transcripts").alias("n_transcripts"),
            expr("try_divide(sum(z_sum), sum(z_count)) AS mean_z_um"),
        )
        .select(
            "experiment_path",
            get(lit(list(REGIONS)), "region_no").alias("region"),
            "area",
            "n_transcripts",
            expr("n_transcripts / area AS density_um2"),
            "mean_z_um",
        )
    )


def compare_with_occupancy(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the overlap (Jaccard index) of each mask's tissue with transcript-occupied bins."""
    in_mask = in_region("transcripts", "ventricle")
    is_occupied = (
        f"(bin_x IS NOT NULL AND n_transcripts >= {settings.min_bin_transcripts})"
    )
    return (
        join_calls_with_masks(
            get_count_contributions(transcripts, settings),
            masks,
            count("passed").alias("n_rows"),
        )
        .groupBy("experiment_path")
        .agg(
            expr("sum(n_rows) > 0 AND count(region_no) > 0 AS in_both_tables"),
            expr(f"count_if({in_mask} AND {is_occupied}) AS n_both"),
            expr(f"count_if({in_mask} AND NOT {is_occupied}) AS n_mask_only"),
            expr(f"count_if({is_occupied} AND NOT {in_mask}) AS n_occupied_only"),
        )
        .filter("in_both_tables")
        .drop("in_both_tables")
        .withColumn(
            "overlap",
            expr("try_divide(n_both, n_both + n_mask_only + n_occupied_only)"),
        )
    )


def find_marker_bins(
    transcripts: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the bins with at least ``MIN_BIN_MARKERS`` filtered marker gene transcripts."""
    return (
        bin_transcripts(transcripts, settings)
        .withColumn("marker", when(is_marker(markers), col("feature_name")))
        .groupBy(*BIN_KEYS)
        .agg(
            count("marker").alias("n_markers"),
            count_distinct("marker").alias("n_marker_genes"),
            count("*").alias("n_transcripts"),
        )
        .filter(col("n_markers") >= MIN_BIN_MARKERS)
        .withColumn("marker_fraction", expr("n_markers / n_transcripts"))
    )


def find_dropout_tiles(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each intact tissue tile's density with that of its neighbours and flag dropouts.

    Each tile's counts are exploded to its eight neighbours and aggregated to avoid a self-join.
    """
    tiles = (
        join_calls_with_masks(
            bin_transcripts(transcripts, settings),
            masks.filter("mask_class = 'transcripts'"),
        )
        .filter(_ON_TISSUE)
        .groupBy("experiment_path", *coarse_grid_columns("tile", BINS_PER_TILE_EDGE))
        .agg(count("*").alias("bins"), F.sum("n_transcripts").alias("calls"))
        .filter(col("bins") >= MIN_TILE_BINS)
    )
    bin_area_sql = f"{settings.bin_area!r}D"
    return (
        tiles.select("*", explode_neighbour_offsets())
        .selectExpr(
            "experiment_path",
            "tile_x + step_x AS tile_x",
            "tile_y + step_y AS tile_y",
            "step_x = 0 AND step_y = 0 AS own",
            "bins",
            "calls",
        )
        .groupBy(*TILE_KEYS)
        .agg(
            expr("sum(if(own, bins, 0)) AS n_bins"),
            expr("sum(if(own, calls, 0)) AS calls"),
            expr("sum(if(own, 0, bins)) AS near_bins"),
            expr("sum(if(own, 0, calls)) AS near_calls"),
        )
        .filter("n_bins > 0")
        .selectExpr(
            *TILE_KEYS,
            "n_bins",
            f"calls / ({bin_area_sql} * n_bins) AS density_um2",
            f"try_divide(near_calls, {bin_area_sql} * near_bins) AS neighbour_density_um2",
            f"{DROPOUT_FACTOR} * calls * near_bins < near_calls * n_bins AS is_dropout",
        )
    )
