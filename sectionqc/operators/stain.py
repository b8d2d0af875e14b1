"""Operators on the nuclear stain image, stored as 8x8-pixel tiles in one or more focal planes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    struct,
)

from sectionqc.kernels.images import compute_focus_metrics
from sectionqc.operators.ordering import compute_exact_quantiles
from sectionqc.operators.skew import salted_join
from sectionqc.schemas import TILE_KEYS
from sectionqc.workspace import checkpoint

TILE_EDGE_PIXELS = 8
PIXEL_UM = 5.0
BRIGHT_TILE_THRESHOLD = 60

# For a value that can't be in the array, array_contains is null exactly when an element is null.
_INVALID_REASON_SQL = f"""CASE WHEN pixels IS NULL THEN 'no_pixels'
    WHEN size(pixels) != {TILE_EDGE_PIXELS**2} THEN 'wrong_length'
    WHEN array_contains(pixels, try_add(array_max(pixels), 1)) IS NULL THEN 'null_pixel' END"""

# Scores that differ only by floating-point rounding error count as tied.
_TIE_TOLERANCE = 2e-15


def find_invalid_tiles(tiles: DataFrame) -> DataFrame:
    """Return the distinct invalid stain rows, each with its ``reason``."""
    validated = tiles.selectExpr(
        *TILE_KEYS, "z_plane", f"{_INVALID_REASON_SQL} AS reason"
    )
    return validated.filter("reason IS NOT NULL").distinct()


def filter_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Keep the stain rows with exactly 64 pixels, none of them null."""
    return tiles.filter(f"({_INVALID_REASON_SQL}) IS NULL")


def max_project_planes(tiles: DataFrame) -> DataFrame:
    """Return each tile's maximum intensity projection over its focal planes, with ``n_planes``."""
    max_projection_sql = """aggregate(slice(planes.pixels, 2, size(planes)), planes[0].pixels,
        (so_far, plane) -> zip_with(so_far, plane, (a, b) -> greatest(a, b)))"""
    return (
        filter_valid_tiles(tiles)
        .groupBy(*TILE_KEYS)
        .agg(collect_set(struct("z_plane", "pixels")).alias("planes"))
        .selectExpr(
            *TILE_KEYS, f"{max_projection_sql} AS pixels", "size(planes) AS n_planes"
        )
    )


def project_to_bins(tiles: DataFrame) -> DataFrame:
    """Downsample the max-projected image to the mask grid, where a bin covers 2x2 pixels."""
    bin_offsets_sql = ", ".join(
        f"struct({x}, {y}, {16 * y + 2 * x})" for y in range(4) for x in range(4)
    )
    bin_pixels = [
        f"pixels[first + {offset}]"
        for offset in (0, 1, TILE_EDGE_PIXELS, TILE_EDGE_PIXELS + 1)
    ]
    return (
        max_project_planes(tiles)
        .selectExpr("*", f"inline(array({bin_offsets_sql})) AS (step_x, step_y, first)")
        .selectExpr(
            "experiment_path",
            "4 * tile_x + step_x AS bin_x",
            "4 * tile_y + step_y AS bin_y",
            f"(0D + {' + '.join(bin_pixels)}) / 4 AS mean_brightness",
            f"least({', '.join(bin_pixels)}) AS min_brightness",
            f"greatest({', '.join(bin_pixels)}) AS max_brightness",
            "n_planes",
        )
    )


def compute_otsu_thresholds(tiles: DataFrame) -> DataFrame:
    """Compute each image's background/tissue threshold (Otsu, 1979) and the area above it.

    Only an image's histogram, one row per brightness, is shuffled to a single partition.
    """
    image_window = Window.partitionBy("experiment_path")
    cumulative_window = image_window.orderBy("brightness")
    weighted_brightness = expr("cast(n AS decimal(18, 0)) * brightness")
    candidates = (
        max_project_planes(tiles)
        .select("experiment_path", explode("pixels").alias("brightness"))
        .groupBy("experiment_path", "brightness")
        .agg(count("*").alias("n"))
        .select(
            "experiment_path",
            "brightness",
            F.sum("n").over(cumulative_window).alias("n_dark"),
            F.sum(weighted_brightness).over(cumulative_window).alias("dark_light"),
            F.sum("n").over(image_window).alias("n_pixels"),
            F.sum(weighted_brightness).over(image_window).alias("all_light"),
        )
        .selectExpr(
            "*",
            "try_divide(pow(all_light * n_dark - dark_light * n_pixels, 2),"
            " double(n_dark) * (n_pixels - n_dark)) AS score",
        )
        .withColumn(
            "is_best",
            col("score") >= F.max("score").over(image_window) * (1 - _TIE_TOLERANCE),
        )
    )
    return (
        candidates.groupBy("experiment_path", "n_pixels")
        .agg(
            expr("min(if(is_best, brightness, null)) AS threshold"),
            expr("max(if(is_best, n_pixels - n_dark, null)) AS n_stained"),
        )
        .selectExpr(
            "experiment_path",
            "n_pixels",
            "threshold",
            f"n_stained * {PIXEL_UM**2}D AS stained_area",
            "100D * n_stained / n_pixels AS stained_percent",
        )
    )


def detect_blur(tiles: DataFrame) -> DataFrame:
    """Select each tile's sharpest plane and flag blurred tiles.

    A tile is blurred if it is bright but has less than a quarter of the median sharpness of the
    image's bright tiles.
    """
    focus_metrics_udf = arrow_udf(
        lambda pixels: compute_focus_metrics(pixels, TILE_EDGE_PIXELS),
        "struct<sharpness: long, mean_brightness: double>",
    )
    sharpest_planes = checkpoint(
        filter_valid_tiles(tiles)
        .select(*TILE_KEYS, "z_plane", focus_metrics_udf("pixels").alias("plane"))
        .groupBy(*TILE_KEYS)
        .agg(expr("min(struct(-plane.sharpness AS blur, z_plane, plane)) AS best"))
        .select(*TILE_KEYS, col("best.z_plane").alias("best_plane"), "best.plane.*")
    )
    join_on_experiment = partial(
        salted_join,
        keys=["experiment_path"],
        spread_by=["tile_x", "tile_y"],
        how="left",
    )
    is_bright = f"mean_brightness >= {BRIGHT_TILE_THRESHOLD}"
    median_sharpness = compute_exact_quantiles(
        sharpest_planes.filter(is_bright),
        ["experiment_path"],
        "sharpness",
        {"usual": 0.5},
        join_on_experiment,
    )
    return join_on_experiment(sharpest_planes, median_sharpness).selectExpr(
        *sharpest_planes.columns, f"{is_bright} AND sharpness < usual / 4 AS is_blurred"
    )
