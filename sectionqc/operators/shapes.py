"""Section morphology: fragments, holes, defects and ventricles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sectionqc.operators.bins import (
    bin_transcripts,
    in_region,
    is_marker,
    occupied_bins,
    join_calls_with_masks,
)
from sectionqc.operators.connectivity import (
    find_connected_components,
    find_enclosed_gaps,
    compute_step_distances,
)
from sectionqc.operators.masks import compute_defect_outlines
from sectionqc.operators.skew import salted_join
from sectionqc.schemas import BIN_KEYS, DEFECT_CLASSES
from sectionqc.settings import DEFAULT_SETTINGS, Settings

MIN_SEED_MARKERS = 3

_ANCHOR_COLUMNS = ["anchor_x", "anchor_y"]


def find_fragments(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the 8-connected components of each experiment's occupied bins."""
    experiment_keys = ["experiment_path"]
    fragments = find_connected_components(
        occupied_bins(transcripts, settings),
        experiment_keys,
        ["n_transcripts"],
        diagonal=True,
    )
    totals = fragments.groupBy(*experiment_keys).agg(F.sum("n_bins").alias("all_bins"))
    return salted_join(fragments, totals, experiment_keys, _ANCHOR_COLUMNS).select(
        *experiment_keys,
        *_ANCHOR_COLUMNS,
        (col("n_bins") * settings.bin_area).alias("area"),
        "n_transcripts",
        expr("n_bins / all_bins AS area_share"),
    )


def find_holes(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find empty regions enclosed by occupied bins."""
    holes = find_enclosed_gaps(occupied_bins(transcripts, settings))
    return holes.withColumn("area", col("n_bins") * settings.bin_area).drop("n_bins")


def find_defects(masks: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Find 4-connected regions of damage and of detachment, with their area and perimeter."""
    regions = find_connected_components(
        compute_defect_outlines(masks),
        ["experiment_path", "mask_class"],
        ["outer_sides", "open_sides"],
        diagonal=False,
    )
    return regions.select(
        "experiment_path",
        *_ANCHOR_COLUMNS,
        "mask_class",
        (col("n_bins") * settings.bin_area).alias("area"),
        (col("outer_sides") * float(settings.bin_um)).alias("perimeter_um"),
        expr("open_sides > 0 AS at_edge"),
    )


def compute_density_by_defect_distance(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute density in intact tissue by in-tissue distance to the nearest defect (-1 if unreachable)."""
    traversable_bins = masks.filter(
        col("mask_class").isin("transcripts", *DEFECT_CLASSES)
    )
    bins = (
        join_calls_with_masks(bin_transcripts(transcripts, settings), traversable_bins)
        .filter("region_no IS NOT NULL")
        .selectExpr(
            *BIN_KEYS, "n_transcripts", f"{in_region(*DEFECT_CLASSES)} AS is_source"
        )
    )
    return (
        compute_step_distances(bins, diagonal=False)
        .fillna(-1, ["n_steps"])
        .filter("n_steps != 0")
        .groupBy("experiment_path", "n_steps")
        .agg(count("*").alias("n_bins"), F.sum("n_transcripts").alias("n_transcripts"))
        .withColumn(
            "density_um2", col("n_transcripts") / (col("n_bins") * settings.bin_area)
        )
    )


def grow_ventricles(
    transcripts: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grow regions from seed bins with a strong marker signal through 8-connected marker bins."""
    marker_bins = (
        bin_transcripts(transcripts.filter(is_marker(markers)), settings)
        .groupBy(*BIN_KEYS)
        .agg(count("*").alias("n_markers"))
        .withColumn("is_source", col("n_markers") >= MIN_SEED_MARKERS)
    )
    return compute_step_distances(marker_bins, diagonal=True).filter(
        "n_steps IS NOT NULL"
    )
