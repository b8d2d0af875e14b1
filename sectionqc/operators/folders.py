"""Build a run's user-facing output files, one set per barcode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from sectionqc.operators.catalog import INFO_FIELDS, PATH_FIELDS
from sectionqc.operators.figures import draw_figures, combine_side_by_side
from sectionqc.operators.masks import draw_mask_pages
from sectionqc.operators.skew import (
    broadcast_or_salted_join,
    build_experiment_prefilter,
)
from sectionqc.schemas import DENSITY_FIELD
from sectionqc.workspace import checkpoint

DENSITY_FIGURE = "qc_distributions.svg"
DEFECT_FIGURE = "damage_detachment_dist.svg"
_SOURCE_COLUMNS = ["barcode", "request_id", "experiment_path"]


def _get_latest_requests(outcomes: DataFrame, *fields: str) -> DataFrame:
    """Return each barcode's latest request by ``request_id``, with its experiment and ``fields``."""
    request_struct = struct(*dict.fromkeys([*_SOURCE_COLUMNS, *fields]))
    return (
        outcomes.groupBy("barcode")
        .agg(max_by(request_struct, "request_id").alias("at"))
        .select("at.*")
    )


def _as_json(fields: Sequence[str]) -> Column:
    return to_json(struct("request_id", *fields), {"ignoreNullFields": "false"})


def _build_json_files(outcomes: DataFrame) -> DataFrame:
    json_by_file_name = create_map(
        lit("paths.json"),
        _as_json(PATH_FIELDS),
        lit("info_dict.json"),
        _as_json(INFO_FIELDS),
    )
    latest_requests = _get_latest_requests(outcomes, *PATH_FIELDS, *INFO_FIELDS)
    files = latest_requests.select(
        *_SOURCE_COLUMNS, explode(json_by_file_name).alias("file_name", "json_text")
    )
    return files.withColumn("content", col("json_text").cast("binary"))


def _build_figure_files(
    outcomes: DataFrame, markers: DataFrame, curves: DataFrame
) -> DataFrame:
    """Build the density figure, plus a damage and detachment figure for requests that have both."""
    plot_requests = outcomes.filter("status = 'ok' AND plot_figures")
    source_requests = _get_latest_requests(plot_requests).withColumn(
        "file_name", lit(DENSITY_FIGURE)
    )
    defect_requests = _get_latest_requests(
        plot_requests.filter("damage_percent IS NOT NULL")
    )
    source_requests = checkpoint(
        source_requests.union(
            defect_requests.withColumn("file_name", lit(DEFECT_FIGURE))
        )
    )
    file_name = when(col("metric") == DENSITY_FIELD, DENSITY_FIGURE).otherwise(
        DEFECT_FIGURE
    )
    figure_keys = ["request_id", "file_name"]

    def get_panel_svg(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col("content").cast("string")))

    selected_markers = markers.withColumn("file_name", file_name).join(
        source_requests, figure_keys, "semi"
    )
    defect_svg = combine_side_by_side(
        get_panel_svg("damage_percent"), get_panel_svg("detachment_percent")
    )
    panels_by_figure = (
        draw_figures(selected_markers, curves)
        .withColumn("file_name", file_name)
        .groupBy(*figure_keys)
    )
    content = (
        coalesce(get_panel_svg(DENSITY_FIELD), defect_svg)
        .cast("binary")
        .alias("content")
    )
    return panels_by_figure.agg(content).join(source_requests, figure_keys)


def _build_mask_image_files(outcomes: DataFrame, masks: DataFrame) -> DataFrame:
    source_requests = checkpoint(
        _get_latest_requests(
            outcomes.filter("status = 'ok' AND total_area IS NOT NULL")
        )
    )
    rendered_pages = draw_mask_pages(build_experiment_prefilter(source_requests)(masks))
    pages = broadcast_or_salted_join(
        rendered_pages, source_requests, ["experiment_path"], ["page_x", "page_y"]
    )
    return pages.selectExpr(
        *_SOURCE_COLUMNS, "'mask_' || file_name AS file_name", "n_set", "content"
    )


def build_folder_contents(
    outcomes: DataFrame, masks: DataFrame, markers: DataFrame, curves: DataFrame
) -> DataFrame:
    """Return each barcode's output files, with ``file_name``, ``content`` and the source request.

    The two JSON files come from the barcode's latest request, each figure from the latest request
    with that figure, and the mask images from the latest request to which a mask applied.
    """
    files = _build_json_files(outcomes)
    for image_files in (
        _build_figure_files(outcomes, markers, curves),
        _build_mask_image_files(outcomes, masks),
    ):
        files = files.unionByName(image_files, allowMissingColumns=True)
    return files.select(
        "barcode", "file_name", *_SOURCE_COLUMNS[1:], "n_set", "json_text", "content"
    )
