"""Upserts, deduplication and queries on the tracker.

A barcode's *leading row* is its row with the lowest ``tracker_seq``; merges and edits update only
that row. Changes are reduced to one per barcode and then joined on the unique ``tracker_seq``, so
a barcode shared by many rows never causes a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    map_contains_key,
    struct,
)

from sectionqc.functions.values import empty_as_null
from sectionqc.operators.ordering import with_row_number
from sectionqc.operators.skew import BROADCAST_ROWS
from sectionqc.schemas import RECORD_FIELDS, RECORD_TYPES, TRACKER_SCHEMA, VALUE_FIELDS
from sectionqc.workspace import checkpoint, checkpoint_and_count

# Columns added by edits are stored in this map, as they are case-sensitive and unbounded in number.
ADDED_FIELDS = "added_fields"

BARCODE_DIGITS = 10


def _get_extra_columns(tracker: DataFrame) -> list[str]:
    return [f"`{name}`" for name in tracker.columns if name not in TRACKER_SCHEMA.names]


def _first_row_aggregates(col_names: Sequence[str]) -> list[Column]:
    return [expr(f"min_by({name}, tracker_seq) AS {name}") for name in col_names]


def first_non_null_aggregates(col_names: Sequence[str], order_col: str) -> list[Column]:
    """Build aggregates that take each column's first non-null value, ordered by ``order_col``."""
    return [
        expr(f"min_by({name}, if({name} IS NULL, null, {order_col})) AS {name}")
        for name in col_names
    ]


def get_leading_rows(tracker: DataFrame, *fields: str) -> DataFrame:
    """Return ``barcode``, ``tracker_seq`` and ``fields`` of non-empty barcodes' leading rows."""
    return (
        tracker.filter("barcode != ''")
        .groupBy("barcode")
        .agg(F.min("tracker_seq").alias("tracker_seq"), *_first_row_aggregates(fields))
    )


def deduplicate_records(tracker: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate on all record fields and ``extra_keys``, keeping the first row.

    Empty cells must already be null.
    """
    # Grouping normalizes -0.0 to 0.0, so double columns are taken from the first row instead.
    double_cols = [
        name for name, dtype in RECORD_TYPES.items() if dtype.typeName() == "double"
    ]
    group_keys = (
        expr(f"{name} AS _{name}" if name in double_cols else name)
        for name in RECORD_FIELDS
    )
    first_row_aggs = _first_row_aggregates([*double_cols, *_get_extra_columns(tracker)])
    return (
        tracker.groupBy(*group_keys, *extra_keys)
        .agg(F.min("tracker_seq").alias("tracker_seq"), *first_row_aggs)
        .selectExpr(*TRACKER_SCHEMA.names, *_get_extra_columns(tracker))
    )


def get_non_empty_added_cells(tracker: DataFrame) -> Column:
    """Return a row's non-empty ``added_fields`` entries as an array, sorted for comparison."""
    if ADDED_FIELDS not in tracker.columns:
        return array()
    non_empty_sql = f"filter(map_entries({ADDED_FIELDS}), cell -> cell.value != '')"
    return expr(f"coalesce(sort_array({non_empty_sql}), array())")


def _fill_null_cells(tracker: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill the empty cells of the rows matched by ``updates``, deduplicating before and after.

    A single deduplication covers both: each changed row is also emitted in its original version,
    which eliminates its existing duplicates and is then dropped.
    """
    fill_values = updates.selectExpr(
        "tracker_seq", f"struct({', '.join(VALUE_FIELDS)}) AS _fill"
    )
    has_changes = " OR ".join(
        f"({name} IS NULL AND _fill.{name} IS NOT NULL)" for name in VALUE_FIELDS
    )
    row_versions = (
        empty_as_null(tracker)
        .join(fill_values, "tracker_seq", "left")
        .withColumn(
            "_is_old",
            expr(f"explode(if({has_changes}, array(true, false), array(false)))"),
        )
        .selectExpr(
            "tracker_seq",
            "barcode",
            *(
                f"coalesce({n}, if(_is_old, null, _fill.{n})) AS {n}"
                for n in VALUE_FIELDS
            ),
            *_get_extra_columns(tracker),
            "_is_old",
        )
    )
    return deduplicate_records(row_versions).filter("NOT _is_old").drop("_is_old")


def upsert_fill_nulls(
    tracker: DataFrame, records: DataFrame, order_col: str, last_seq: int
) -> DataFrame:
    """Upsert ``records`` into the tracker without overwriting existing values.

    Equivalent to merging them one at a time, ordered by ``order_col``: an existing barcode's
    leading row has its empty cells filled, and a new barcode gets a row numbered after
    ``last_seq``. Rows are deduplicated before and after. The operation is idempotent.
    """
    incoming = checkpoint(
        empty_as_null(records.select(order_col, *RECORD_FIELDS).filter("barcode != ''"))
        .groupBy("barcode")
        .agg(
            F.min(order_col).alias("_arrival"),
            *first_non_null_aggregates(VALUE_FIELDS, order_col),
        )
        .join(get_leading_rows(tracker), "barcode", "left")
    )
    inserts = with_row_number(
        incoming.filter("tracker_seq IS NULL"), ["_arrival", "barcode"], "_place"
    )
    return _fill_null_cells(
        tracker, incoming.filter("tracker_seq IS NOT NULL")
    ).unionByName(
        inserts.selectExpr(f"_place + {int(last_seq)}L AS tracker_seq", *RECORD_FIELDS),
        allowMissingColumns=True,
    )


def split_by_barcodes(
    tracker: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the tracker, without shuffling it, into rows that ``records`` may affect and the rest.

    If there are too many barcodes to broadcast, every row is treated as potentially affected.
    """
    barcodes, n_barcodes = checkpoint_and_count(records.select("barcode").distinct())
    if n_barcodes > BROADCAST_ROWS:
        return tracker, tracker.limit(0)
    broadcast_barcodes = broadcast(barcodes)
    return tracker.join(broadcast_barcodes, "barcode", "semi"), tracker.join(
        broadcast_barcodes, "barcode", "anti"
    )


def _merge_added_cells() -> Column:
    """Build an aggregate that merges ``added_fields`` by key. Only edited rows are collected."""
    row_sql = f"struct(tracker_seq, map_entries({ADDED_FIELDS}) AS cells)"
    entries_sql = f"flatten(sort_array(collect_list(if(size({ADDED_FIELDS}) > 0, {row_sql}, null))).cells)"
    first_value_sql = (
        "get(filter(cells, cell -> cell.key = name AND cell.value != ''), 0).value"
    )
    merge_sql = f"cells -> transform(array_distinct(cells.key), name -> struct(name, {first_value_sql}))"
    return expr(
        f"map_from_entries(transform(array({entries_sql}), {merge_sql})[0]) AS {ADDED_FIELDS}"
    )


def replace_matching_cells(tracker: DataFrame, changes: DataFrame) -> DataFrame:
    """Update a leading row's cells from ``changes`` where they still equal the value in ``was``.

    ``changes`` has one row per barcode, with the record fields and ``was``, a struct of their
    previous values.
    """
    updates = changes.join(get_leading_rows(tracker), "barcode").select(
        "tracker_seq", col("was").alias("_was"), struct(*VALUE_FIELDS).alias("_now")
    )
    updated_cols = {
        name: expr(f"if({name} = _was.{name}, coalesce(_now.{name}, {name}), {name})")
        for name in VALUE_FIELDS
    }
    return (
        tracker.join(updates, "tracker_seq", "left")
        .withColumns(updated_cols)
        .drop("_was", "_now")
    )


def repair_duplicates(tracker: DataFrame) -> DataFrame:
    """Merge the rows of each barcode and experiment, counting them in ``merged_rows``.

    Barcodes that were parsed as numbers upstream (leading zeros dropped, '.0' appended) are
    restored first. Rows without a barcode or experiment are never merged.
    """
    is_numeric = rf"barcode RLIKE r'\A[0-9]{{1,{BARCODE_DIGITS}}}(\.0)?\z'"
    restored_barcode_sql = (
        f"lpad(substring_index(barcode, '.', 1), {BARCODE_DIGITS}, '0')"
    )
    fallback_key_sql = (
        "if(barcode IS NULL OR experiment_id IS NULL, tracker_seq, null) AS _alone"
    )
    value_cols = [name for name in VALUE_FIELDS if name != "experiment_id"]
    merge_aggs = first_non_null_aggregates(
        value_cols + _get_extra_columns(tracker.drop(ADDED_FIELDS)), "tracker_seq"
    )
    if ADDED_FIELDS in tracker.columns:
        merge_aggs.append(_merge_added_cells())
    return (
        empty_as_null(tracker)
        .withColumn(
            "barcode", expr(f"if({is_numeric}, {restored_barcode_sql}, barcode)")
        )
        .groupBy("barcode", "experiment_id", expr(fallback_key_sql))
        .agg(
            F.min("tracker_seq").alias("tracker_seq"),
            count("*").alias("merged_rows"),
            *merge_aggs,
        )
        .selectExpr(*TRACKER_SCHEMA.names, *_get_extra_columns(tracker), "merged_rows")
    )


def with_added_column(tracker: DataFrame, name: str) -> DataFrame:
    """Expose a field added by edits as a column; raise ``ValueError`` if it doesn't exist."""
    if name in tracker.columns:
        return tracker
    has_field = map_contains_key(ADDED_FIELDS, name)
    if ADDED_FIELDS not in tracker.columns or tracker.filter(has_field).isEmpty():
        raise ValueError(
            f"The tracker has no column {name!r}; add it with an edit first."
        )
    return tracker.withColumn(name, col(ADDED_FIELDS)[name])


def select_cohort(
    tracker: DataFrame, species: str = "", project: str = ""
) -> DataFrame:
    """Filter by ``species`` if given, otherwise by ``project``; keep all rows if neither is given.

    The arguments are lower-cased, the stored values are not.
    """
    if species:
        tracker = tracker.filter(col("species") == species.lower())
    elif project:
        tracker = with_added_column(tracker, "project").filter(
            col("project") == project.lower()
        )
    return empty_as_null(tracker)
