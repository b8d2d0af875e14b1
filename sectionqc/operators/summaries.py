"""Parsing of instrument summary files, each according to its own header."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    translate,
    trim,
    when,
)

from sectionqc.functions.csv_text import first_data_record, header_record, split_fields
from sectionqc.functions.paths import parent_folder
from sectionqc.functions.values import PLAIN_NUMBERS
from sectionqc.schemas import SUMMARY_FILE

# The columns that can hold the gene panel, in order of preference.
PANEL_COLUMNS = ("panel_design", "panel_design_id")


def filter_files_by_name(files: DataFrame, file_name: str) -> DataFrame:
    """Keep the files with exactly this name and add their folder as ``experiment_path``."""
    matching_files = files.filter(col("file_path").endswith(f"/{file_name}"))
    return matching_files.withColumn("experiment_path", parent_folder("file_path"))


def _parse_summaries(files: DataFrame) -> DataFrame:
    """Parse each summary's header (``names``) and first data row (``cells``); null if missing."""
    records = filter_files_by_name(files, SUMMARY_FILE).select(
        "experiment_path",
        header_record("file_text").alias("names"),
        first_data_record("file_text").alias("cells"),
    )
    return records.withColumns(
        {
            name: when(col(name) != "", split_fields(col(name)))
            for name in ("names", "cells")
        }
    )


def detect_panels(files: DataFrame) -> DataFrame:
    """Return each summary's raw ``gene_panel`` text ('' if missing) and its ``source_column``."""
    candidate_cols = (
        when(array_contains("names", name), name) for name in PANEL_COLUMNS
    )
    return (
        _parse_summaries(files)
        .withColumn("source_column", coalesce(*candidate_cols))
        .selectExpr(
            "experiment_path",
            "source_column",
            "coalesce(get(cells, int(array_position(names, source_column)) - 1), '') AS gene_panel",
        )
    )


def get_known_panels(files: DataFrame) -> DataFrame:
    """Return the experiments whose summary specifies a ``gene_panel``."""
    return (
        detect_panels(files)
        .filter("gene_panel != ''")
        .select("experiment_path", "gene_panel")
    )


def extract_summary_fields(files: DataFrame) -> DataFrame:
    """Return one row per header position for every summary that has a data row."""
    explode_fields_sql = "posexplode(slice(arrays_zip(names, cells), 1, size(names))) AS (position, field)"
    return (
        _parse_summaries(files)
        .selectExpr("experiment_path", explode_fields_sql)
        .selectExpr(
            "experiment_path",
            "position + 1 AS field_no",
            "field.names AS field_name",
            "nullif(field.cells, '') AS field_text",
            PLAIN_NUMBERS.read_sql("field.cells", "double") + " AS field_number",
        )
    )


def find_panels_without_species(files: DataFrame, panels: DataFrame) -> DataFrame:
    """Find detected panels with no species in the lookup, with near matches for unknown ones."""

    def normalize_panel_name(col_name: str) -> Column:
        normalized = translate(
            trim(col_name), string.ascii_uppercase, string.ascii_lowercase
        )
        return normalized.alias("spelling")

    detected = (
        detect_panels(files)
        .groupBy("gene_panel")
        .agg(count("*").alias("n_experiments"))
    )
    normalized_panels = panels.groupBy(normalize_panel_name("panel")).agg(
        F.min("panel").alias("near_match")
    )
    reason_sql = """CASE WHEN gene_panel = '' THEN 'undetected'
                     WHEN panel IS NULL THEN 'unknown'
                     WHEN coalesce(species, '') = '' THEN 'no_species' END AS reason"""
    return (
        detected.join(panels, expr("gene_panel = panel"), "left")
        .select(
            "gene_panel",
            "n_experiments",
            expr(reason_sql),
            normalize_panel_name("gene_panel"),
        )
        .filter("reason IS NOT NULL")
        .join(normalized_panels, "spelling", "left")
        .selectExpr(
            "gene_panel",
            "reason",
            "n_experiments",
            "if(reason = 'unknown', near_match, null) AS near_match",
        )
    )
