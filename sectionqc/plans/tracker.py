"""Jobs that update, import, export or query the tracker.

Updates read the latest version from ``<out_dir>/tracker``, or the site's configured tracker path,
and publish to the same location. The first update is seeded from the input table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sectionqc.functions.values import empty_as_null
from sectionqc.operators import edits as editing
from sectionqc.operators.backfill import fill_from_lookups, fill_from_masks
from sectionqc.operators.csv_import import parse_tracker_lines
from sectionqc.operators.metrics import compute_mask_areas
from sectionqc.operators.tracker import (
    ADDED_FIELDS,
    deduplicate_records,
    repair_duplicates,
    select_cohort,
)
from sectionqc.schemas import AREA_FIELDS, RECORD_FIELDS, TABLE_SCHEMAS
from sectionqc.sources.stored import SnapshotTable
from sectionqc.sources.tables import Tables
from sectionqc.sources.tracker import Tracker
from sectionqc.sources.tracker_csv import read_added_column_names, export_csv, read_csv
from sectionqc.upkeep import merge_records
from sectionqc.workspace import (
    checkpoint,
    create_local_dataframe,
    resolve_output_folder,
    run_concurrently,
)


def _open_tracker(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Tables, Tracker, str]:
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return tables, tables.tracker(f"{folder}/tracker"), folder


def _publish_revision(
    tracker: Tracker, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform and publish the tracker. Added report columns are returned but not stored."""
    snapshot = tracker.snapshot()
    updated = checkpoint(transform(snapshot.rows))
    tracker.publish(updated.select(*snapshot.rows.columns), snapshot)
    return updated


def tracker_fill_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending results into the tracker: insert new barcodes and fill only empty cells."""
    tables, tracker, _ = _open_tracker(spark, data_dir, out_dir)
    return merge_records(tracker, tables["qc_results"], "run_seq")


def tracker_apply_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite tracker cells with manual edits, and write rejected edits to ``refused_edits``."""
    tables, tracker, folder = _open_tracker(spark, data_dir, out_dir)
    snapshot = tracker.snapshot()
    edits = tables["tracker_edits"]
    rejected_edits = editing.refused_edits(snapshot.rows, edits)
    updated, _ = run_concurrently(
        spark,
        lambda: tracker.publish(editing.apply_edits(snapshot.rows, edits), snapshot),
        lambda: SnapshotTable(spark, f"{folder}/refused_edits").publish(rejected_edits),
    )
    return updated


def tracker_added_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply edits that add tracker columns, such as a project, and return the cells they set."""
    tables, tracker, folder = _open_tracker(spark, data_dir, out_dir)
    snapshot = tracker.snapshot()
    edits = tables["tracker_edits"].filter(editing.is_added_field_edit())
    added_cells = checkpoint(editing.get_added_cells(snapshot.rows, edits))
    rejected_edits = editing.refused_edits(snapshot.rows, edits)
    updated = editing.with_added_cells(snapshot.rows, added_cells)
    added_columns = editing.get_added_column_names(snapshot.rows, edits)
    run_concurrently(
        spark,
        lambda: tracker.publish(updated, snapshot, added_columns=added_columns),
        lambda: SnapshotTable(spark, f"{folder}/refused_edits").publish(rejected_edits),
    )
    return added_cells


def tracker_lookup_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the tracker's missing species and instruments from the current lookup tables."""
    tables, tracker, _ = _open_tracker(spark, data_dir, out_dir)
    lookups = tables["panels"], tables["instruments"]
    backfilled = _publish_revision(tracker, lambda df: fill_from_lookups(df, *lookups))
    return empty_as_null(backfilled).select(
        "tracker_seq",
        "barcode",
        "species",
        "instrument",
        "species_filled",
        "instrument_filled",
    )


def tracker_mask_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill areas and percentages for experiments tracked before their masks existed."""
    tables, tracker, _ = _open_tracker(spark, data_dir, out_dir)
    areas = compute_mask_areas(tables["mask_bins"], tables.settings)
    backfilled = _publish_revision(tracker, lambda df: fill_from_masks(df, areas))
    return backfilled.select("tracker_seq", "barcode", *AREA_FIELDS, "n_filled")


def tracker_duplicate_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate rows from reruns, including rows whose barcode was coerced to a number."""
    _, tracker, _ = _open_tracker(spark, data_dir, out_dir)
    return _publish_revision(tracker, repair_duplicates)


def tracker_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse tracker CSV files from other sites into typed records.

    Writes valid lines to ``imported_records`` and invalid lines to ``quarantined_lines``.
    """
    folder = resolve_output_folder(spark, out_dir)
    lines = checkpoint(
        parse_tracker_lines(Tables(spark, data_dir)["tracker_csv_lines"])
    )
    valid_lines = lines.filter("status = 'ok'").select(
        "file_name", "line_no", *RECORD_FIELDS
    )
    invalid_lines = lines.filter("status != 'ok'").drop(*RECORD_FIELDS)
    run_concurrently(
        spark,
        lambda: SnapshotTable(spark, f"{folder}/imported_records").publish(valid_lines),
        lambda: SnapshotTable(spark, f"{folder}/quarantined_lines").publish(
            invalid_lines
        ),
    )
    return lines.drop("line_text")


def tracker_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export deduplicated tracker records as CSV and return the rows read back from the export."""
    _, tracker, folder = _open_tracker(spark, data_dir, out_dir)
    deduplicated = deduplicate_records(empty_as_null(tracker.read()))
    return read_csv(spark, export_csv(deduplicated, f"{folder}/tracker_csv"))


def tracker_csv_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all edits, sync the tracker's CSV copy and return the rows read back from it.

    The CSV includes added columns: ``added_names`` holds their names and ``added_values`` holds
    each row's values. Every subsequent tracker update refreshes the CSV. Rejected edits are
    written to ``refused_edits``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    tracker = tables.tracker(f"{folder}/tracker", with_csv=True)
    snapshot = tracker.snapshot()
    edits = tables["tracker_edits"]
    rejected_edits = editing.refused_edits(snapshot.rows, edits)
    updated, added_columns, _ = run_concurrently(
        spark,
        lambda: editing.apply_all_edits(snapshot.rows, edits),
        lambda: editing.get_added_column_names(snapshot.rows, edits),
        lambda: SnapshotTable(spark, f"{folder}/refused_edits").publish(rejected_edits),
    )
    tracker.publish(updated, snapshot, added_columns=added_columns)
    csv_folder = tracker.csv_folder()
    csv_added_columns = read_added_column_names(spark, csv_folder)
    added_names = lit(csv_added_columns).cast("array<string>").alias("added_names")
    return read_csv(spark, csv_folder, csv_added_columns).select(
        "row_no", *RECORD_FIELDS, added_names, "added_values"
    )


def species_cohort(
    spark: SparkSession, data_dir: str, species: str = "Mouse", project: str = "Lantern"
) -> DataFrame:
    """Select tracked experiments by ``species``, which takes precedence over ``project``."""
    return select_cohort(Tables(spark, data_dir)["qc_tracker"], species, project)


def project_cohort(
    spark: SparkSession, data_dir: str, project: str = "Lantern"
) -> DataFrame:
    """Select tracked experiments that have been assigned to ``project`` through edits.

    Pending edits take precedence over stored values. Raises an error if the tracker is non-empty
    and neither the tracker nor any edit defines a 'project' column.
    """
    tables = Tables(spark, data_dir)
    tracker_rows = tables["qc_tracker"]
    edits = create_local_dataframe(spark, [], TABLE_SCHEMAS["tracker_edits"])
    if tables.has("tracker_edits"):
        edits = tables["tracker_edits"].filter("field_name = 'project'")
    if not edits.isEmpty() or tracker_rows.isEmpty():
        tracker_rows = editing.with_added_cells(
            tracker_rows, editing.get_added_cells(tracker_rows, edits)
        )
        tracker_rows = tracker_rows.withColumn("project", col(ADDED_FIELDS)["project"])
    return select_cohort(tracker_rows, project=project).drop(ADDED_FIELDS)
