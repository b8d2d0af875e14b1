"""Write operations on the stored tracker. Each reads a snapshot and publishes a new version."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_filter, map_from_arrays, struct

from sectionqc.functions.values import empty_as_null
from sectionqc.operators import edits
from sectionqc.operators.csv_import import parse_tracker_lines
from sectionqc.operators.tracker import (
    ADDED_FIELDS,
    deduplicate_records,
    upsert_fill_nulls,
    get_non_empty_added_cells,
    split_by_barcodes,
)
from sectionqc.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from sectionqc.sources.files import ConcurrentWriteError
from sectionqc.sources.stored import AppendTable
from sectionqc.sources.tracker import Tracker
from sectionqc.sources.tracker_csv import read_added_column_names, read_csv, read_lines
from sectionqc.workspace import checkpoint, create_local_dataframe

MERGE_RETRIES = 4


def merge_records(
    tracker: Tracker,
    records: DataFrame,
    order: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert ``records`` ordered by column ``order``, filling only nulls; return the tracker rows.

    ``prepare`` first transforms the existing rows for those barcodes. On a concurrent write, both
    steps are retried against the new version. A snapshot produced by a merge is already
    deduplicated, so in that case only the rows for the incoming barcodes are shuffled.
    """

    def attempt_merge() -> DataFrame:
        snapshot = tracker.snapshot()
        last_seq = snapshot.last_seq()
        affected_df = prepare(snapshot.rows)
        unaffected_df = snapshot.rows.limit(0)
        if snapshot.is_merged:
            affected_df, unaffected_df = split_by_barcodes(affected_df, records)
        merged_df = upsert_fill_nulls(
            affected_df, records, order, last_seq
        ).unionByName(unaffected_df)
        return tracker.publish(merged_df, snapshot, used_seq=last_seq, is_merged=True)

    for _ in range(MERGE_RETRIES):
        with suppress(ConcurrentWriteError):
            return attempt_merge()
    return attempt_merge()


def set_cell(
    tracker: Tracker, barcode: str, field: str, value: str | None
) -> DataFrame:
    """Overwrite one cell, adding its column if needed, and return the tracker rows.

    Raises ``ValueError`` for an unknown barcode or a value of the wrong type.
    """
    snapshot = tracker.snapshot()
    edit_df = create_local_dataframe(
        tracker.spark,
        [(1, None, barcode, field, value)],
        TABLE_SCHEMAS["tracker_edits"],
    )
    if rejected := edits.refused_edits(snapshot.rows, edit_df).first():
        raise ValueError(
            f"Can't set {field} of {barcode!r} to {value!r}: {rejected.reason}"
        )
    if field in RECORD_FIELDS:
        return tracker.publish(edits.apply_edits(snapshot.rows, edit_df), snapshot)
    cells_df = edits.get_added_cells(snapshot.rows, edit_df)
    edited_df = edits.with_added_cells(snapshot.rows, cells_df)
    return tracker.publish(edited_df, snapshot, added_columns=[field])


def import_csv(
    tracker: Tracker, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge records from CSV files into the tracker and return the rejected lines.

    ``column_mapping`` maps CSV column names to record fields where they differ. Rejected lines
    are also appended verbatim to the quarantine table (see ``get_quarantine_table``).
    """
    tracker.require()
    lines_df = checkpoint(
        parse_tracker_lines(read_lines(tracker.spark, path), column_mapping)
    )
    valid_df = lines_df.filter("status = 'ok'").withColumn(
        "place", struct("file_name", "line_no")
    )
    rejected_df = get_quarantine_table(tracker).append(
        lines_df.filter("status != 'ok'").drop(*RECORD_FIELDS)
    )
    merge_records(tracker, valid_df, "place")
    return rejected_df


def get_quarantine_table(tracker: Tracker) -> AppendTable:
    """Return the table of rejected CSV lines, which has one version per import."""
    return AppendTable(tracker.spark, f"{tracker.versions.root}_quarantine")


def restore_csv(tracker: Tracker, path: str) -> DataFrame:
    """Append the rows of a tracker CSV as is, including added columns, and return all rows.

    Existing rows are not duplicated. Restoring into an empty tracker reproduces the saved one.
    """
    snapshot = tracker.snapshot()
    added_columns = read_added_column_names(tracker.spark, path)
    last_seq = snapshot.last_seq()
    added_cells = map_from_arrays(
        lit(added_columns).cast("array<string>"), "added_values"
    )
    saved_df = read_csv(tracker.spark, path, added_columns).select(
        (col("row_no") + last_seq).alias("tracker_seq"),
        *RECORD_FIELDS,
        map_filter(added_cells, lambda _, value: value != "").alias(ADDED_FIELDS),
    )
    combined_df = empty_as_null(
        snapshot.rows.unionByName(saved_df, allowMissingColumns=True)
    )
    deduplicated_df = deduplicate_records(
        combined_df, get_non_empty_added_cells(combined_df)
    )
    return tracker.publish(deduplicated_df, snapshot, last_seq, added_columns)
