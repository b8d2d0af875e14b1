"""Tracker merges, edits and imports, on datasets small enough to verify by hand."""

from __future__ import annotations

from functools import partial

import pytest

from sectionqc import Tables, Tracker
from sectionqc.jobs import JOBS
from sectionqc.operators.tracker import upsert_fill_nulls, select_cohort
from sectionqc.plans import tracker as jobs
from sectionqc.sources.stored import SnapshotTable
from sectionqc.upkeep import import_csv, merge_records, set_cell
from sectionqc.workspace import run_concurrently
from tests.support import NAN, assert_same_rows, create_input_df, write_tables

COMPARED_COLUMNS = ["tracker_seq", "barcode", "n_genes", "damage_percent"]


def make_tracker_rows(*rows):
    return [dict(zip(COMPARED_COLUMNS, row)) for row in rows]


def create_qc_results_df(spark, *rows):
    return create_input_df(
        spark,
        "qc_results",
        [dict(zip(["run_seq", *COMPARED_COLUMNS[1:]], row)) for row in rows],
    )


def create_seeded_tracker(spark, base_dir, *rows) -> Tracker:
    data_dir = write_tables(base_dir / "in", qc_tracker=make_tracker_rows(*rows))
    return Tables(spark, data_dir).tracker(base_dir / "out")


def test_upsert_fills_only_missing_values_in_first_row_per_barcode(spark):
    existing_rows = make_tracker_rows(
        (1, "0123", 4, NAN),
        (2, "0123", 4, None),
        (3, "0123", None, None),
        (9, None, 1, 1.0),
    )
    updates_df = create_qc_results_df(
        spark,
        (7, "0123", 6, 6.0),
        (5, "0123", 5, 5.0),
        (4, "0123", None, NAN),
        (3, "123", None, None),
        (2, "new", 2, None),
        (1, "", 1, 1.0),
    )
    merged = upsert_fill_nulls(
        create_input_df(spark, "qc_tracker", existing_rows),
        updates_df,
        "run_seq",
        last_seq=9,
    )
    assert_same_rows(
        merged.select(COMPARED_COLUMNS),
        [
            (1, "0123", 4, 5.0),
            (3, "0123", None, None),
            (9, None, 1, 1.0),
            (10, "new", 2, None),
            (11, "123", None, None),
        ],
    )


def test_merge_deduplicates_after_fill_without_reusing_sequence_numbers(
    spark, tmp_path
):
    tracker = create_seeded_tracker(
        spark, tmp_path, (1, "a", None, None), (5, "a", 7, None)
    )
    merge_records(tracker, create_qc_results_df(spark, (1, "a", 7, None)), "run_seq")
    merged = merge_records(
        tracker, create_qc_results_df(spark, (2, "b", 1, None)), "run_seq"
    )
    assert_same_rows(
        merged.select(COMPARED_COLUMNS), [(1, "a", 7, None), (6, "b", 1, None)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "tracker_fill_upsert",
        "tracker_lookup_backfill",
        "tracker_mask_backfill",
        "tracker_duplicate_repair",
        "qc_run_to_tracker",
        "qc_run_fresh_deployment",
    ],
)
def test_tracker_jobs_are_idempotent(spark, awkward_dir, tmp_path, name):
    tracker = Tracker(spark, tmp_path / "tracker")
    JOBS[name](spark, awkward_dir, tmp_path)
    first_run_rows = tracker.read().collect()
    JOBS[name](spark, awkward_dir, tmp_path)
    assert first_run_rows
    assert_same_rows(tracker.read(), first_run_rows)


def test_concurrent_merges_do_not_lose_updates(spark, tmp_path):
    tracker = create_seeded_tracker(spark, tmp_path, (1, "a", 3, None))
    batches = [create_qc_results_df(spark, (1, barcode, 1, None)) for barcode in "bcd"]
    run_concurrently(
        spark, *(partial(merge_records, tracker, batch, "run_seq") for batch in batches)
    )
    rows = tracker.read().collect()
    assert sorted(row.barcode for row in rows) == list("abcd")
    assert sorted(row.tracker_seq for row in rows) == [1, 2, 3, 4]


def test_added_column_persists_across_updates(spark, tmp_path):
    tracker = create_seeded_tracker(
        spark, tmp_path, (1, "a", 3, None), (2, "b", None, None)
    )
    for field, value in (("Species", "unsure"), ("project", "lantern")):
        with pytest.raises(ValueError, match="project"):
            select_cohort(tracker.read(), project="Lantern")
        set_cell(tracker, "a", field, value)
    set_cell(tracker, "a", "n_genes", "")
    merge_records(
        tracker,
        create_qc_results_df(spark, (1, "a", 8, 2.0), (2, "c", 1, None)),
        "run_seq",
    )
    cohort_df = select_cohort(tracker.read(), project="Lantern").select(
        *COMPARED_COLUMNS, "added_fields.Species"
    )
    assert_same_rows(cohort_df, [(1, "a", 8, 2.0, "unsure")])
    assert select_cohort(tracker.read()).count() == 3


@pytest.mark.parametrize(
    "edit, reason",
    [
        (("nobody", "species", "mouse"), "unknown_barcode"),
        (("a", "n_genes", "many"), "rejected_value"),
        (("a", "barcode", "b"), "protected_field"),
    ],
)
def test_invalid_edit_is_rejected(spark, tmp_path, edit, reason):
    with pytest.raises(ValueError, match=reason):
        set_cell(create_seeded_tracker(spark, tmp_path, (1, "a", 3, None)), *edit)
    assert not (tmp_path / "out").exists()


def test_rejected_edits_are_stored_without_duplicates(spark, awkward_dir, tmp_path):
    jobs.tracker_apply_edits(spark, awkward_dir, tmp_path)
    rejected_edits = SnapshotTable(spark, tmp_path / "refused_edits").read().collect()
    assert {row.reason for row in rejected_edits} == {
        "unknown_barcode",
        "rejected_value",
        "protected_field",
    }
    assert len({row.edit_seq for row in rejected_edits}) == len(rejected_edits)


def test_imported_and_quarantined_line_counts_reconcile(spark, awkward_dir, tmp_path):
    lines = jobs.tracker_csv_import(spark, awkward_dir, tmp_path)
    imported_df = SnapshotTable(spark, tmp_path / "imported_records").read()
    quarantined_df = SnapshotTable(spark, tmp_path / "quarantined_lines").read()
    assert_same_rows(
        imported_df, lines.filter("status = 'ok'").drop("status").collect()
    )
    assert (
        imported_df.count() + quarantined_df.filter("line_text != ''").count()
        == lines.count()
    )


def test_csv_import_upserts_in_file_order(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "1.csv").write_text(
        "barcode,genes\r\n007,80.0\r\nbad,x\r\na,5\r\n"
    )
    (tmp_path / "old" / "2.csv").write_text(
        "damage_percent,n_genes,barcode\n1.5,9,007\nnan,,b\n"
    )
    tracker = create_seeded_tracker(spark, tmp_path, (1, "a", 3, None))
    quarantined_df = import_csv(tracker, str(tmp_path / "old"), {"genes": "n_genes"})
    assert_same_rows(quarantined_df.drop("file_name"), [(3, "bad_value", "bad,x")])
    expected = [(1, "a", 3, None), (2, "007", 80, 1.5), (3, "b", None, None)]
    assert_same_rows(tracker.read().select(COMPARED_COLUMNS), expected)
