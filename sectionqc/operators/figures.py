"""The distribution figures as SVG text, drawn by string expressions in the tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from sectionqc.functions.formatting import format_three_significant_digits
from sectionqc.functions.naming import extract_barcode
from sectionqc.operators.cohorts import SPECIES
from sectionqc.workspace import get_shuffle_partitions

# Each species keeps its colour and dash pattern in every figure (colours by Okabe and Ito).
_SPECIES_STYLES = {
    "mouse": ("#0072B2", "none"),
    "human": ("#D55E00", "9 3"),
    "macaque": ("#009E73", "2 3"),
    "marmoset": ("#CC79A7", "9 3 2 3"),
}

_CURVE_TEMPLATE = (
    '<polygon fill="%1$s" fill-opacity="0.1" points="%4$.4f,0 %3$s %5$.4f,0"/>'
    '<polyline fill="none" stroke="%1$s" stroke-dasharray="%2$s" stroke-width="2"'
    ' vector-effect="non-scaling-stroke" points="%3$s"/>'
)
_LEGEND_ENTRY_TEMPLATE = (
    '<g transform="translate(655 %4$d)">'
    '<path d="M0 0h32" stroke="%1$s" stroke-dasharray="%2$s" stroke-width="2"/>'
    '<text x="40" y="4">%3$s</text></g>'
)
_MARKER_TEMPLATE = (
    '<path d="M%1$.1f 62V400" stroke="black" stroke-dasharray="6 4"/>'
    '<text x="%1$.1f" y="56" text-anchor="%2$s">%3$s</text>'
)
# The plot area is 580 by 330 with its origin at (60, 400); curves are drawn in a unit square.
_FIGURE_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 800 450" \
font-family="sans-serif" font-size="13">
<rect width="800" height="450" fill="white"/>
<text x="60" y="28" font-size="17">%s</text>
<g transform="translate(%.2f 400) scale(%.4f -330)">%s</g>
<path d="M60 70V400H640" fill="none" stroke="gray"/>
<text x="60" y="420">%s</text><text x="640" y="420" text-anchor="end">%s</text>
<text x="350" y="438" text-anchor="middle">%s</text>
<text transform="translate(44 235) rotate(-90)" text-anchor="middle">probability density</text>
%s%s
</svg>"""
_SIDE_BY_SIDE_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 1600 450">
<svg width="800" height="450">%s</svg>
<svg x="800" width="800" height="450">%s</svg>
</svg>"""


def _escape_xml(text: Column) -> Column:
    printable = regexp_replace(text, r"\p{Cntrl}", " ")
    return regexp_replace(regexp_replace(printable, "&", "&amp;"), "<", "&lt;")


def _concat_ordered(order: str, text: Column, separator: str = "") -> Column:
    pieces = sort_array(collect_list(struct(order, text.alias("text"))))
    return array_join(pieces["text"], separator)


def _draw_backgrounds(curves: DataFrame) -> DataFrame:
    """The drawn curves and legend of each metric, for each species alone and for 'all'."""
    figure = Window.partitionBy("metric", "view")
    scaled = (
        curves.withColumn("view", expr("explode(array(species, 'all'))"))
        .withColumns(
            {
                "low": F.min("x").over(figure),
                "high": F.max("x").over(figure),
                "y": col("density") / F.max("density").over(figure),
                "slot": array_position(lit(list(SPECIES)), col("species")).cast("int"),
            }
        )
        .withColumn("x", expr("(x - low) / (high - low)"))
    )
    style = element_at(
        lit([list(_SPECIES_STYLES[name]) for name in SPECIES]), col("slot")
    )
    curve = format_string(
        _CURVE_TEMPLATE, style[0], style[1], "points", "first_x", "last_x"
    )
    entry = format_string(
        _LEGEND_ENTRY_TEMPLATE, style[0], style[1], "label", 60 + 22 * col("slot")
    )
    return (
        scaled.groupBy("metric", "view", "low", "high", "slot", "label")
        .agg(
            _concat_ordered(
                "point_no", format_string("%.4f,%.4f", "x", "y"), " "
            ).alias("points"),
            F.min("x").alias("first_x"),
            F.max("x").alias("last_x"),
        )
        .groupBy("metric", "view", "low", "high")
        .agg(
            _concat_ordered("slot", curve).alias("curves"),
            _concat_ordered("slot", entry).alias("legend"),
        )
    )


def draw_panels(panels: DataFrame, curves: DataFrame) -> DataFrame:
    """Add each panel's ``svg``: the cohorts' curves, and a line at its ``marker_value``.

    A panel also has a ``metric``, a ``view`` (a species or 'all'), ``title``, ``marker_label`` and
    ``has_legend``. The curves are drawn once, at most five figures per metric, and broadcast.
    """
    framed = panels.join(
        broadcast(_draw_backgrounds(curves)), ["metric", "view"], "left"
    ).withColumns(
        {
            "left": least("low", "marker_value"),
            "right": greatest("high", "marker_value"),
        }
    )

    def across(name: str) -> Column:
        return expr(
            f"60 + 580 * coalesce(try_divide({name} - left, right - left), 0.5D)"
        )

    marker = format_string(
        _MARKER_TEMPLATE,
        across("marker_value"),
        when(across("marker_value") < 350, "start").otherwise("end"),
        concat_ws(
            ": ",
            _escape_xml(col("marker_label")),
            format_three_significant_digits("marker_value"),
        ),
    )
    figure = format_string(
        _FIGURE_TEMPLATE,
        _escape_xml(col("title")),
        across("low"),
        across("high") - across("low"),
        coalesce("curves", lit("")),
        format_three_significant_digits("left"),
        format_three_significant_digits("right"),
        "metric",
        coalesce(when(col("has_legend"), col("legend")), lit("")),
        when(col("marker_value").isNotNull(), marker).otherwise(""),
    )
    return framed.select(*panels.columns, figure.alias("svg"))


def combine_side_by_side(left: Column, right: Column) -> Column:
    """Two drawn panels as one figure."""
    return format_string(_SIDE_BY_SIDE_TEMPLATE, left, right)


def draw_figures(marks: DataFrame, curves: DataFrame) -> DataFrame:
    """One SVG file per request and metric, with the request's own value marked."""
    # A row grows a hundredfold when drawn, so the partitions are not left to follow its size.
    panels = (
        marks.repartition(get_shuffle_partitions(marks.sparkSession), "request_id")
        .groupBy("request_id", "barcode", "metric", "marker_value", "title")
        .agg(expr("if(count(*) = 1, max(cohort), 'all') AS view"))
        .withColumns(
            {"marker_label": extract_barcode(col("barcode")), "has_legend": lit(True)}
        )
    )
    return draw_panels(panels, curves).select(
        "request_id",
        "barcode",
        "metric",
        col("view").alias("cohort"),
        "marker_value",
        expr("concat(metric, '_', request_id, '.svg') AS file_name"),
        col("svg").cast("binary").alias("content"),
    )
