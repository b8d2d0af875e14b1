"""Plot metric distributions from the current tracker without running the QC pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sectionqc.functions.naming import extract_barcode
from sectionqc.functions.values import finite_or_null
from sectionqc.operators.cohorts import SPECIES
from sectionqc.operators.curves import (
    compute_density_curves,
    with_labels_and_titles,
    get_metric_title,
)
from sectionqc.operators.figures import draw_panels
from sectionqc.sources.files import FileSystemClient
from sectionqc.sources.tables import Tables
from sectionqc.workspace import checkpoint, create_local_dataframe

_FIGURE_SCHEMA = (
    "metric string, species string, value double, barcode string, labels boolean"
)


class Figure(NamedTuple):
    """Specification of a distribution plot for a numeric tracker field.

    If ``species`` matches a cohort, only that cohort is plotted; otherwise all four are. ``value``
    adds a marker labelled with ``barcode``, which may be a folder name. ``labels`` adds the legend.
    """

    metric: str
    species: str | None = None
    value: float | None = None
    barcode: str = ""
    labels: bool = False


def draw_distributions(
    tables: Tables, figures: Sequence[Figure]
) -> tuple[DataFrame, DataFrame]:
    """Render the figures and return them along with their density curves.

    Each figure row has its ``svg`` and a ``figure_no`` assigned per metric. All metrics share two
    scans of the tracker. An unknown metric raises an error before either scan runs.
    """
    metrics = [figure.metric for figure in figures]
    curves = compute_density_curves(tables["qc_tracker"], list(dict.fromkeys(metrics)))
    titles = tables.titles()
    curves = checkpoint(with_labels_and_titles(curves, titles))

    figure_rows = [
        (*figure, metrics[:i].count(figure.metric) + 1)
        for i, figure in enumerate(figures)
    ]
    species = col("species")
    value = finite_or_null("value")
    has_marker_label = value.isNotNull() & (col("barcode") != "")
    panels = create_local_dataframe(
        tables.spark, figure_rows, f"{_FIGURE_SCHEMA}, figure_no int"
    ).select(
        "metric",
        "figure_no",
        when(species.isin(*SPECIES), species).otherwise("all").alias("view"),
        get_metric_title(titles).alias("title"),
        value.alias("marker_value"),
        when(has_marker_label, extract_barcode(col("barcode"))).alias("marker_label"),
        col("labels").alias("has_legend"),
    )
    return draw_panels(panels, curves), curves


def save_distribution(tables: Tables, figure: Figure, out_file: str) -> None:
    """Save one figure as SVG to ``out_file``, which must not already exist."""
    fs_client = FileSystemClient(tables.spark, str(out_file))
    if fs_client.exists(str(out_file)):
        raise ValueError(f"{out_file} exists already.")
    rendered, _ = draw_distributions(tables, [figure])
    fs_client.write_text(str(out_file), rendered.first().svg)


def get_figure_points(figures: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the data plotted in stored figures: one row per figure, cohort and curve point."""
    plotted_points = (
        curves.drop("title").join(figures, "metric").filter("view IN ('all', species)")
    )
    return plotted_points.selectExpr(
        "metric",
        "figure_no",
        "species AS cohort",
        "point_no",
        "x",
        "density",
        "if(has_legend, label, '') AS curve_label",
        "title",
        "marker_value",
        "marker_label",
        "file_path AS figure_ref",
    )
