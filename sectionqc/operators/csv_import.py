"""Parse the raw lines of tracker CSV files with differing headers into typed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, transform, when

from sectionqc.functions.csv_text import is_well_quoted, split_fields
from sectionqc.functions.values import SAVED_NUMBERS
from sectionqc.operators.skew import lookup_join
from sectionqc.schemas import RECORD_FIELDS, RECORD_TYPES


def _parse_headers(lines: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Return each record field's column index (-1 if missing) for each file with a valid header."""
    line_text = col("line_text")
    field_names_sql = ", ".join(f"'{name}'" for name in RECORD_FIELDS)

    def resolve_field_name(name: Column) -> Column:
        return coalesce(
            *(when(name == old, new) for old, new in column_mapping.items()), name
        )

    return (
        lines.filter((col("line_no") == 1) & is_well_quoted(line_text))
        .withColumn("names", transform(split_fields(line_text), resolve_field_name))
        .filter("array_contains(names, 'barcode')")
        .selectExpr(
            "file_name",
            "line_text AS header_text",
            "size(names) AS width",
            f"transform(array({field_names_sql}), name -> int(array_position(names, name)) - 1) AS places",
        )
    )


def parse_tracker_lines(
    lines: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each data line into a ``status`` and, if that is 'ok', its typed record fields.

    Lines are parsed independently, so a large file is split across many tasks. ``column_mapping``
    maps source column names to record fields where they differ.
    """
    line_text = col("line_text")
    data_lines = lines.filter("line_no != 1 AND line_text != ''")
    raw_records = (
        lookup_join(
            data_lines,
            _parse_headers(lines, column_mapping or {}),
            ["file_name"],
            ["line_no"],
        )
        .withColumn("fields", when(is_well_quoted(line_text), split_fields(line_text)))
        .selectExpr(
            "*",
            "transform(places, at -> if(get(fields, at) IN ('', 'nan'), null, get(fields, at)))"
            " AS cells",
        )
    )
    typed_records = raw_records.selectExpr(
        "*",
        *(
            f"{SAVED_NUMBERS.read_sql(f'cells[{index}]', data_type.typeName())} AS {name}"
            for index, (name, data_type) in enumerate(RECORD_TYPES.items())
        ),
    )
    has_invalid_value = " OR ".join(
        f"(cells[{index}] IS NOT NULL AND {name} IS NULL)"
        for index, name in enumerate(RECORD_FIELDS)
    )
    status = f"""CASE WHEN header_text IS NULL THEN 'bad_header'
                      WHEN line_text = header_text THEN 'header'
                      WHEN fields IS NULL OR size(fields) > width THEN 'malformed'
                      WHEN {has_invalid_value} THEN 'bad_value'
                      ELSE 'ok' END"""
    return typed_records.withColumn("status", expr(status)).selectExpr(
        "file_name",
        "line_no",
        "status",
        *(f"if(status = 'ok', {name}, null) AS {name}" for name in RECORD_FIELDS),
        "if(status = 'ok', null, line_text) AS line_text",
    )
