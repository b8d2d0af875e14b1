"""Cohort density curves and the markers that show each experiment's position on them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, initcap, lit, when

from sectionqc.functions.naming import extract_barcode
from sectionqc.operators.cohorts import (
    COHORT_KEYS,
    KEY_METRICS,
    QUALITY_METRICS,
    SPECIES,
    unpivot_cohort_metrics,
    unpivot_metrics,
    with_cohort,
)
from sectionqc.schemas import DENSITY_FIELD
from sectionqc.workspace import checkpoint

CURVE_POINTS = 200
MIN_DENSITY = 1e-100

_LAST_POINT_INDEX = CURVE_POINTS - 1


class KdePrecision(NamedTuple):
    """KDE approximation settings: cells per bandwidth, series terms, cutoff radius in bandwidths."""

    cells: int
    terms: int
    reach: int


# Accurate to double precision, up to the distance at which the Gaussian underflows.
EXACT = KdePrecision(cells=16, terms=20, reach=39)

# Accurate to 0.1% of a curve's peak, at a quarter of the computation per value.
COARSE = KdePrecision(cells=8, terms=5, reach=10)


def compute_density_curves(
    tracker: DataFrame,
    metrics: Sequence[str] = KEY_METRICS,
    precision: KdePrecision = EXACT,
) -> DataFrame:
    """Evaluate each cohort's Gaussian KDE at 200 points from its minimum to its maximum.

    The bandwidth follows Scott's rule. Instead of 200 kernels per value, this uses a fast Gauss
    transform (Greengard and Strain, 1991): for a value at ``u`` bandwidths from the centre of its
    cell and a point at ``d``, the kernel is ``exp(-d²/2) · exp(-u²/2) · exp(d·u)``. The Taylor
    series of the last factor separates ``u`` from ``d``, so a cell's values reduce to a few moments
    in one aggregation, and the curves are evaluated from those moments.
    """
    values = unpivot_cohort_metrics(tracker, metrics)
    cohort_stats = checkpoint(
        values.groupBy(*COHORT_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("metric_value").alias("low"),
            F.max("metric_value").alias("high"),
            expr("stddev_samp(metric_value) * pow(count(*), -0.2D) AS h"),
        )
        .filter("low < high AND h > 0 AND h < double('inf')")
    )
    powers = range(precision.terms)
    cell_moments = (
        with_cohort(values, cohort_stats)
        .selectExpr(*COHORT_KEYS, "(metric_value - low) / h AS t")
        .selectExpr("*", f"rint(t * {precision.cells}) / {precision.cells} AS centre")
        .selectExpr(
            "*", "t - centre AS u", "exp(-(t - centre) * (t - centre) / 2) AS weight"
        )
        .groupBy(*COHORT_KEYS, "centre")
        .agg(
            *(
                expr(f"sum(weight{' * u' * k}) / {math.factorial(k)}D AS m{k}")
                for k in powers
            )
        )
    )
    series = "0D"
    for k in reversed(powers):
        series = f"m{k} + d * ({series})"
    points_per_bandwidth = f"{_LAST_POINT_INDEX} * h / (high - low)"
    first_point = (
        f"greatest(0, floor((centre - {precision.reach}) * {points_per_bandwidth}))"
    )
    last_point = f"least({_LAST_POINT_INDEX}, ceil((centre + {precision.reach}) * {points_per_bandwidth}))"
    # Explode the minimum's cell to every point, so that points far from all values still get a row.
    points_in_range = f"explode(sequence(int({first_point}), int(if(centre = 0, {_LAST_POINT_INDEX}, {last_point}))))"
    kernel = f"if(abs(d) > {precision.reach}, 0D, exp(-d * d / 2) * ({series}))"
    return (
        with_cohort(cell_moments, cohort_stats)
        .selectExpr("*", f"{points_in_range} AS point_no")
        .selectExpr(
            "*",
            f"if(point_no = {_LAST_POINT_INDEX}, high, low + point_no * ((high - low) / {_LAST_POINT_INDEX})) AS x",
        )
        .selectExpr("*", "(x - low) / h - centre AS d")
        .groupBy(*COHORT_KEYS, "point_no", "x")
        .agg(expr(f"sum({kernel} / (n * h * sqrt(2 * pi()))) AS density"))
        .withColumn("density", expr(f"if(density < {MIN_DENSITY}, 0D, density)"))
    )


def get_metric_title(titles: Mapping[str, str]) -> Column:
    """Return the configured title for the ``metric`` column, falling back to the metric name."""
    metric = col("metric")
    return coalesce(
        *(when(metric == name, title) for name, title in titles.items()), metric
    )


def with_labels_and_titles(
    curves: DataFrame, titles: Mapping[str, str], show_labels: bool = True
) -> DataFrame:
    """Add each curve's legend ``label`` ('' unless ``show_labels``) and its figure's ``title``."""
    label = initcap("species") if show_labels else lit("")
    return curves.withColumns({"label": label, "title": get_metric_title(titles)})


def compute_record_markers(
    tracker: DataFrame, metrics: Sequence[str] = QUALITY_METRICS
) -> DataFrame:
    """Return each record's metric values with the interpolated height of its species' curve."""
    curves = (
        compute_density_curves(tracker, metrics)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            expr(
                "sort_array(collect_list(struct(point_no, density))).density AS heights"
            ),
        )
    )
    labelled = tracker.withColumn(
        "marker_label", extract_barcode(expr("nullif(barcode, '')"))
    )
    return (
        with_cohort(
            unpivot_metrics(labelled, metrics, "tracker_seq", "marker_label"),
            curves,
            "left",
        )
        .selectExpr(
            "*", f"(metric_value - low) / (high - low) * {_LAST_POINT_INDEX} AS place"
        )
        .selectExpr("*", f"int(least(floor(place), {_LAST_POINT_INDEX - 1})) AS at")
        .select(
            "tracker_seq",
            "metric",
            "marker_label",
            col("metric_value").alias("marker_value"),
            expr(f"if(species IN {SPECIES}, species, 'all') AS curve"),
            expr(
                "heights[at] * (at + 1 - place) + heights[at + 1] * (place - at) AS curve_height"
            ),
        )
    )


def build_figure_panels(
    outcomes: DataFrame, tracker: DataFrame, titles: Mapping[str, str]
) -> DataFrame:
    """Build the figure data for each completed request, with one row per panel and cohort.

    Density is plotted against all species. Damage and detachment require pixel classification and
    are plotted against the experiment's own species, if it has a cohort.
    """
    all_species = f"array({', '.join(repr(name) for name in SPECIES)})"
    panels_sql = f"""stack(3,
        '{DENSITY_FIELD}', {DENSITY_FIELD}, true,
        'detachment_percent', detachment_percent, run_pixel_classification,
        'damage_percent', damage_percent, damage_percent IS NOT NULL
    ) AS (metric, marker_value, is_shown)"""
    own_species_only = (
        f"metric != '{DENSITY_FIELD}' AND array_contains({all_species}, species)"
    )
    visible_panels = (
        outcomes.filter("status = 'ok' AND plot_figures")
        .selectExpr("request_id", "barcode", "species", panels_sql)
        .filter("is_shown")
        .withColumn(
            "species",
            expr(f"explode(if({own_species_only}, array(species), {all_species}))"),
        )
    )
    cohort_stats = (
        unpivot_cohort_metrics(tracker, QUALITY_METRICS)
        .groupBy(*COHORT_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("metric_value").alias("cohort_min"),
            F.max("metric_value").alias("cohort_max"),
        )
    )
    return with_cohort(visible_panels, cohort_stats, "left").select(
        "request_id",
        "metric",
        col("species").alias("cohort"),
        "barcode",
        "marker_value",
        get_metric_title(titles).alias("title"),
        expr("coalesce(n, 0) AS cohort_n"),
        "cohort_min",
        "cohort_max",
        expr("coalesce(cohort_min < cohort_max, false) AS has_curve"),
    )
