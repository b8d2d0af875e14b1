"""Columns added by edits are preserved through CSV sync, duplicate repair and cohort selection."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from sectionqc import Tables, Tracker
from sectionqc.jobs import JOBS
from sectionqc.schemas import RECORD_FIELDS
from sectionqc.sources import tracker as tracker_module
from sectionqc.sources.stored import SnapshotTable
from sectionqc.upkeep import import_csv, get_quarantine_table, restore_csv, set_cell
from tests.support import assert_same_rows, write_tables


def write_site_tables(folder: Path, rows, edits=()) -> str:
    tracker_rows = [{"tracker_seq": seq, **row} for seq, row in enumerate(rows)]
    columns = "barcode", "field_name", "new_value"
    edit_rows = [
        {"edit_seq": seq, **dict(zip(columns, edit))} for seq, edit in enumerate(edits)
    ]
    data_dir = write_tables(
        folder, qc_tracker=tracker_rows, tracker_edits=edit_rows[::-1]
    )
    config = {"stored_tables": {"qc_tracker": str(folder / "tracker")}}
    (folder / "config.json").write_text(json.dumps(config))
    return data_dir


def read_saved_lines(tracker: Tracker) -> list[list[str]]:
    header, lines = None, []
    for part_file in sorted(Path(tracker.csv_folder()).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        lines += records
    return [header, *lines]


def test_csv_reflects_edits_and_restores_tracker(spark, tmp_path, monkeypatch):
    note = ' a,"b"\r\né '
    rows = [{"barcode": "007", "n_genes": n} for n in (1, 2, 1)]
    rows += [{"barcode": "b", "n_genes": n} for n in (1, 2)]
    edits = [
        ("nobody", "never", "x"),
        ("007", "Species", "first"),
        ("b", "a.`b`, c", ""),
        ("007", "Species", note),
        *(
            (barcode, "n_genes", value)
            for barcode in ("007", "b")
            for value in ("2", "two")
        ),
    ]
    synced_df = JOBS["tracker_csv_sync"](
        spark, write_site_tables(tmp_path, rows, edits), tmp_path
    )
    added_columns = ["Species", "a.`b`, c"]
    assert_same_rows(
        synced_df.select("row_no", "barcode", "n_genes", "added_names", "added_values"),
        [
            (1, "007", 2, added_columns, [note, ""]),
            (2, "007", 2, added_columns, ["", ""]),
            (3, "b", 2, added_columns, ["", ""]),
        ],
    )
    assert SnapshotTable(spark, tmp_path / "refused_edits").read().count() == 3

    tracker = Tracker(spark, tmp_path / "tracker")
    set_cell(tracker, "b", "project", "lantern")
    saved = read_saved_lines(tracker)
    assert saved[0] == [*RECORD_FIELDS, *added_columns, "project"]
    assert [line[21:] for line in saved[1:]] == [
        [note, "", ""],
        ["", "", ""],
        ["", "", "lantern"],
    ]

    restored_tracker = Tracker(spark, tmp_path / "other", with_csv=True)
    restored_tracker.create()
    for _ in range(2):
        restore_csv(restored_tracker, tracker.csv_folder())
        assert read_saved_lines(restored_tracker) == saved

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    version = tracker.snapshot().version
    monkeypatch.setattr(tracker_module, "write_csv", raise_disk_full)
    with pytest.raises(OSError):
        set_cell(tracker, "b", "n_genes", "3")
    assert tracker.snapshot().version == version and read_saved_lines(tracker) == saved


def test_duplicate_repair_merges_added_fields_by_name(spark, tmp_path):
    rows = [
        {"barcode": barcode, "experiment_id": "e"}
        for barcode in ("123", "123.0", "0000000123")
    ]
    edits = [("123.0", "review", ""), ("123.0", "notes", "early")]
    edits += [("0000000123", "review", "fail"), ("0000000123", "notes", "late")]
    data_dir = write_site_tables(tmp_path, rows, edits)
    JOBS["tracker_added_columns"](spark, data_dir)
    (merged_row,) = JOBS["tracker_duplicate_repair"](spark, data_dir).collect()
    assert merged_row.added_fields == {"review": "fail", "notes": "early"}


def test_project_cohort_uses_stored_values_and_pending_edits(spark, tmp_path):
    rows = [{"barcode": barcode} for barcode in "abc"]
    data_dir = write_site_tables(tmp_path, rows)
    with pytest.raises(ValueError, match="no column 'project'"):
        JOBS["project_cohort"](spark, data_dir)

    def get_cohort_barcodes():
        cohort_df = JOBS["project_cohort"](spark, data_dir)
        assert cohort_df.columns == ["tracker_seq", *RECORD_FIELDS, "project"]
        return {row.barcode for row in cohort_df.collect()}

    for barcode in "ab":
        set_cell(Tables(spark, data_dir).tracker(""), barcode, "project", "lantern")
    assert get_cohort_barcodes() == {"a", "b"}
    write_site_tables(
        tmp_path, rows, [("b", "project", ""), ("c", "project", "lantern")]
    )
    assert get_cohort_barcodes() == {"a", "c"}


def test_all_rejected_lines_are_quarantined_without_truncation(spark, tmp_path):
    invalid_lines = [f"{i},{'x' * 300}" for i in range(40)]
    (tmp_path / "old.csv").write_text(
        "\n".join(["barcode,n_genes", "good,1", *invalid_lines])
    )
    tracker = Tracker(spark, tmp_path / "tracker", with_csv=True)
    tracker.create()
    import_csv(tracker, str(tmp_path / "old.csv"))
    assert_same_rows(
        get_quarantine_table(tracker).read().select("line_text"), zip(invalid_lines)
    )
    assert [line[0] for line in read_saved_lines(tracker)] == ["barcode", "good"]
