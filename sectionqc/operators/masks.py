"""Denoising, generation and rendering of class masks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    when,
)

from sectionqc.functions.grid import coarse_grid_columns
from sectionqc.kernels.images import draw_pages
from sectionqc.operators.bins import BIN_KEY, bin_transcripts, is_marker
from sectionqc.operators.stain import project_to_bins
from sectionqc.operators.tissue import MIN_BIN_MARKERS
from sectionqc.schemas import AREA_CLASSES, BIN_KEYS, DEFECT_CLASSES
from sectionqc.settings import DEFAULT_SETTINGS, Settings

MIN_MAJORITY_NEIGHBOURS = 6
PAGE_BINS = 256

# Minimum mean brightness for classifying a bin without transcripts as detachment or damage.
DETACHMENT_BRIGHTNESS = 60
DAMAGE_BRIGHTNESS = 20

# A patch is 6x6 bins plus a one-bin halo (8x8), so each class's bitmask fits in one long.
_PATCH_SIZE = 6
_INNER_BIT_POSITIONS = [8 * x + y for x in range(1, 7) for y in range(1, 7)]

# Neighbour bitmasks for the bin at bit `spot`, defined around bit 9 and shifted into place.
_ALL_NEIGHBOURS_BITMASK = f"shiftleft({0x07_05_07}L, spot - 9)"
_SIDE_NEIGHBOURS_BITMASK = f"shiftleft({0x02_05_02}L, spot - 9)"


def _pack_patches(masks: DataFrame) -> DataFrame:
    """Pack bins into one row per patch, with a ``bits`` bitmask per ``mask_class`` in ``layers``.

    Packing happens map-side, so far fewer rows are shuffled than there are bins. Replicating
    every bin to its neighbours would instead shuffle nine rows per bin.
    """
    exploded = masks
    for axis in "xy":
        offset = f"pmod(bin_{axis}, {_PATCH_SIZE})"
        origin = f"bin_{axis} - {offset}"
        patch_origins = f"""CASE {offset} WHEN 0 THEN array({origin}, {origin} - {_PATCH_SIZE})
                      WHEN {_PATCH_SIZE - 1} THEN array({origin}, {origin} + {_PATCH_SIZE}) ELSE array({origin}) END"""
        exploded = exploded.withColumn(f"patch_{axis}", explode(expr(patch_origins)))
    patch_keys = ["experiment_path", "patch_x", "patch_y"]
    bit_position = "int(8 * (bin_x - patch_x + 1) + bin_y - patch_y + 1)"
    return (
        exploded.groupBy(*patch_keys, "mask_class")
        .agg(expr(f"bit_or(shiftleft(1L, {bit_position})) AS bits"))
        .groupBy(*patch_keys)
        .agg(collect_list(struct("mask_class", "bits")).alias("layers"))
    )


def _unpack_patches(patches: DataFrame) -> DataFrame:
    """Return one row per distinct bin, with its bit position ``spot`` and class bitmask ``bits``."""
    return (
        patches.selectExpr("*", "inline(layers)")
        .withColumn(
            "spot", expr(f"explode(array({', '.join(map(str, _INNER_BIT_POSITIONS))}))")
        )
        .filter("bit_get(bits, spot) = 1")
        .selectExpr(
            "*", "patch_x + spot div 8 - 1 AS bin_x", "patch_y + spot % 8 - 1 AS bin_y"
        )
    )


def despeckle(masks: DataFrame) -> DataFrame:
    """Assign each bin the class shared by at least six of its eight neighbours, if there is one."""
    is_majority = f"layer.mask_class IS NOT NULL AND bit_count(layer.bits & {_ALL_NEIGHBOURS_BITMASK}) >= {MIN_MAJORITY_NEIGHBOURS}"
    majority_class = f"get(filter(layers, layer -> {is_majority}), 0).mask_class"
    most_neighbours_differ = (
        f"bit_count(~bits & {_ALL_NEIGHBOURS_BITMASK}) >= {MIN_MAJORITY_NEIGHBOURS}"
    )
    cleaned_class = (
        f"coalesce(if({most_neighbours_differ}, {majority_class}, null), mask_class)"
    )
    return (
        _unpack_patches(_pack_patches(masks))
        .selectExpr(*BIN_KEYS, "mask_class", f"{cleaned_class} AS cleaned_class")
        .withColumn("changed", expr("NOT cleaned_class <=> mask_class"))
    )


def compute_defect_outlines(masks: DataFrame) -> DataFrame:
    """Count each defect bin's sides that border another class, and those that border no tissue."""
    tissue_bitmask = """aggregate(layers, 0L, (so_far, layer) ->
        if(layer.mask_class = 'background', so_far, so_far | layer.bits))"""
    return (
        _unpack_patches(
            _pack_patches(masks).withColumn("covered", expr(tissue_bitmask))
        )
        .filter(col("mask_class").isin(*DEFECT_CLASSES))
        .selectExpr(
            *BIN_KEYS,
            "mask_class",
            f"bit_count(~bits & {_SIDE_NEIGHBOURS_BITMASK}) AS outer_sides",
            f"bit_count(~covered & {_SIDE_NEIGHBOURS_BITMASK}) AS open_sides",
        )
    )


def find_experiments_needing_masks(requests: DataFrame, masks: DataFrame) -> DataFrame:
    """Find experiments with a request that needs a missing mask or forces regeneration.

    ``first_due`` is the ID of the first such request; ``had_mask`` is true if a mask already exists.
    """
    mask_requests = requests.filter("run_pixel_classification")
    stored_masks = masks.select("experiment_path", lit(True).alias("has_mask"))
    return (
        mask_requests.select("experiment_path", "request_id", "force_mask")
        .unionByName(stored_masks, allowMissingColumns=True)
        .groupBy("experiment_path")
        .agg(
            expr("count(has_mask) > 0 AS had_mask"),
            expr("min(request_id) AS first_asked"),
            expr("min(request_id) FILTER (WHERE force_mask) AS first_forced"),
        )
        .selectExpr(
            "experiment_path",
            "had_mask",
            "if(had_mask, first_forced, first_asked) AS first_due",
        )
        .filter("first_due IS NOT NULL")
    )


def with_call_counts(
    stain_bins: DataFrame,
    transcripts: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add each imaged bin's filtered ``n_transcripts`` and their marker subset, ``n_markers``."""
    counts = (
        bin_transcripts(transcripts, settings)
        .groupBy(*BIN_KEY)
        .agg(
            count("*").alias("n_transcripts"),
            count_if(is_marker(markers)).alias("n_markers"),
        )
    )
    return stain_bins.join(counts, BIN_KEY, "left").fillna(
        0, ["n_transcripts", "n_markers"]
    )


def with_stored_class(
    bins: DataFrame, masks: DataFrame, output_column: str
) -> DataFrame:
    """Add each bin's class from ``masks`` as ``output_column``."""
    stored_classes = masks.groupBy(*BIN_KEY).agg(
        F.max("mask_class").alias(output_column)
    )
    return bins.join(stored_classes, BIN_KEY, "left").select(
        *bins.columns, output_column
    )


def classify_bin_by_rules(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Classify a bin as tissue by its counts, or else as defect or background by its brightness."""
    return (
        when(col("n_markers") >= MIN_BIN_MARKERS, "ventricle")
        .when(col("n_transcripts") >= settings.min_bin_transcripts, "transcripts")
        .when(col("mean_brightness") >= DETACHMENT_BRIGHTNESS, "detachment")
        .when(col("mean_brightness") >= DAMAGE_BRIGHTNESS, "damage")
        .otherwise("background")
    )


def make_masks(
    tiles: DataFrame,
    transcripts: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate a mask row for every bin the stain tiles cover, using ``classify_bin_by_rules``."""
    bin_stats = with_call_counts(project_to_bins(tiles), transcripts, markers, settings)
    return bin_stats.select(
        *BIN_KEYS, classify_bin_by_rules(settings).alias("mask_class")
    )


def draw_mask_pages(masks: DataFrame) -> DataFrame:
    """Render one black-and-white TIFF per experiment, class and page of 256x256 bins.

    All images of a page share one bounding box, which covers the page's bins of every class.
    """
    page_keys = ["experiment_path", "page_x", "page_y"]
    is_area_class = col("mask_class").isin(*AREA_CLASSES)
    pixel_index = expr(
        f"int(pmod(bin_y, {PAGE_BINS}) * {PAGE_BINS} + pmod(bin_x, {PAGE_BINS}))"
    )
    layers = masks.groupBy(
        "experiment_path",
        when(is_area_class, col("mask_class")).alias("mask_class"),
        *coarse_grid_columns("page", PAGE_BINS),
    ).agg(
        collect_set(when(is_area_class, pixel_index)).alias("spots"),
        *(
            expr(f"{bound}(bin_{axis}) AS {bound}_{axis}")
            for axis in "xy"
            for bound in ("min", "max")
        ),
    )
    page_window = Window.partitionBy(*page_keys)
    origin = {axis: F.min(f"min_{axis}").over(page_window) for axis in "xy"}
    extent = {
        axis: F.max(f"max_{axis}").over(page_window) - origin[axis] + 1 for axis in "xy"
    }
    render_udf = arrow_udf(
        lambda *columns: draw_pages(*columns, page_edge=PAGE_BINS), "binary"
    )
    origin_offsets = (pmod(f"origin_{axis}", lit(PAGE_BINS)) for axis in "xy")
    return (
        layers.select(
            "experiment_path",
            "mask_class",
            "page_x",
            "page_y",
            origin["x"].alias("origin_x"),
            origin["y"].alias("origin_y"),
            extent["x"].cast("int").alias("width"),
            extent["y"].cast("int").alias("height"),
            size("spots").cast("long").alias("n_set"),
            "spots",
        )
        .filter("mask_class IS NOT NULL")
        .withColumn(
            "file_name", expr("concat(mask_class, '_', page_x, '_', page_y, '.tif')")
        )
        .withColumn("content", render_udf("spots", *origin_offsets, "width", "height"))
        .drop("spots")
    )
