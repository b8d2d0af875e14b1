"""Manual edits to individual tracker cells. Each edit applies to its barcode's leading row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from sectionqc.functions.values import PLAIN_NUMBERS, empty_as_null
from sectionqc.operators.skew import salted_join, collect_used_salts
from sectionqc.operators.tracker import (
    ADDED_FIELDS,
    deduplicate_records,
    get_non_empty_added_cells,
    get_leading_rows,
)
from sectionqc.schemas import RECORD_TYPES, TRACKER_SCHEMA, VALUE_FIELDS
from sectionqc.workspace import checkpoint

# Roughly the column limit of Spark's CSV reader.
MAX_ADDED_COLUMNS = 20_000


def is_record_field_edit() -> Column:
    """Return whether an edit targets an editable record field."""
    return col("field_name").isin(*VALUE_FIELDS)


def is_added_field_edit() -> Column:
    """Return whether an edit targets a column outside the tracker schema."""
    return ~col("field_name").isin(*TRACKER_SCHEMA.names)


def _has_invalid_value() -> Column:
    """Return whether an edit's value fails to parse as its record field's type; never null."""
    checks = []
    for type_name in ("long", "double", "date"):
        field_names_sql = ", ".join(
            f"'{name}'" for name in VALUE_FIELDS if _get_type_name(name) == type_name
        )
        parsed_value = PLAIN_NUMBERS.read_sql("new_value", type_name)
        checks.append(f"(field_name IN ({field_names_sql}) AND {parsed_value} IS NULL)")
    return expr(f"coalesce(new_value, '') != '' AND ({' OR '.join(checks)})")


def _get_type_name(field: str) -> str:
    return RECORD_TYPES[field].typeName()


def apply_edits(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each record cell's latest valid edit and deduplicate; an empty value clears the cell."""
    return deduplicate_records(_with_edited_fields(tracker, edits))


def apply_all_edits(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to both record fields and added columns.

    Rows are deduplicated before and after, and are duplicates only if their added cells match too.
    """
    deduplicated = checkpoint(
        deduplicate_records(empty_as_null(tracker), get_non_empty_added_cells(tracker))
    )
    edited = with_added_cells(
        _with_edited_fields(deduplicated, edits), get_added_cells(deduplicated, edits)
    )
    return deduplicate_records(edited, get_non_empty_added_cells(edited))


def _with_edited_fields(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    latest_value_exprs = (
        f"max_by(coalesce(new_value, ''), if(field_name = '{name}', edit_seq, null)) AS {name}"
        for name in VALUE_FIELDS
    )
    updates = (
        edits.filter(is_record_field_edit() & ~_has_invalid_value())
        .groupBy("barcode")
        .agg(expr(f"struct({', '.join(latest_value_exprs)}) AS _edit"))
        .join(get_leading_rows(tracker), "barcode")
        .drop("barcode")
    )

    def get_updated_value(name: str) -> Column:
        parsed_value = PLAIN_NUMBERS.read_sql(f"_edit.{name}", _get_type_name(name))
        return expr(f"if(_edit.{name} IS NULL, {name}, {parsed_value})")

    edited = tracker.join(updates, "tracker_seq", "left").withColumns(
        {name: get_updated_value(name) for name in VALUE_FIELDS}
    )
    return empty_as_null(edited.drop("_edit"))


def refused_edits(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct edits that cannot be applied, with the rejection ``reason``."""
    unknown_barcodes = (
        edits.groupBy("barcode")
        .agg(collect_used_salts(["edit_seq"]))
        .join(get_leading_rows(tracker), "barcode", "anti")
        .withColumn("reason", lit("unknown_barcode"))
    )
    reason = coalesce(
        "reason",
        when(_has_invalid_value(), "rejected_value"),
        when(~is_record_field_edit() & ~is_added_field_edit(), "protected_field"),
    )
    return (
        salted_join(
            edits.distinct(), unknown_barcodes, ["barcode"], ["edit_seq"], "left"
        )
        .select(*edits.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def latest_cell_aggregates() -> list[Column]:
    """Return aggregates for the ``edit_seq`` and ``cell_value`` of a cell's latest edit."""
    return [
        expr("max(edit_seq) AS edit_seq"),
        expr("max_by(if(new_value = '', null, new_value), edit_seq) AS cell_value"),
    ]


def get_added_cells(tracker: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest value of each edited cell in the columns added by edits."""
    return (
        edits.filter(is_added_field_edit())
        .groupBy("barcode", "field_name")
        .agg(*latest_cell_aggregates())
        .join(get_leading_rows(tracker), "barcode")
        .select("tracker_seq", "field_name", "barcode", "cell_value", "edit_seq")
    )


def get_added_column_names(tracker: DataFrame, edits: DataFrame) -> list[str]:
    """Return the names of the columns added by edits, ordered by their first edit."""
    added_columns = (
        edits.filter(is_added_field_edit())
        .groupBy("barcode", "field_name")
        .agg(F.min("edit_seq").alias("edit_seq"))
        .join(get_leading_rows(tracker), "barcode")
        .groupBy("field_name")
        .agg(F.min("edit_seq").alias("edit_seq"))
        .orderBy("edit_seq", "field_name")
        .take(MAX_ADDED_COLUMNS + 1)
    )
    if len(added_columns) > MAX_ADDED_COLUMNS:
        raise ValueError(f"The edits add more than {MAX_ADDED_COLUMNS:,} columns.")
    return [row.field_name for row in added_columns]


def with_added_cells(tracker: DataFrame, added_cells: DataFrame) -> DataFrame:
    """Upsert the output of ``get_added_cells`` into each row's ``added_fields`` map."""
    updates = added_cells.groupBy("tracker_seq").agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(field_name, cell_value)))) AS _new"
        )
    )
    empty_map = "cast(map() AS map<string, string>)"
    existing_map = (
        f"coalesce({ADDED_FIELDS}, {empty_map})"
        if ADDED_FIELDS in tracker.columns
        else empty_map
    )
    unchanged_entries = (
        f"map_filter({existing_map}, (name, value) -> NOT map_contains_key(_new, name))"
    )
    merged_map = (
        f"if(_new IS NULL, {existing_map}, map_concat({unchanged_entries}, _new))"
    )
    joined = tracker.join(updates, "tracker_seq", "left")
    return joined.withColumn(ADDED_FIELDS, expr(merged_map)).drop("_new")
