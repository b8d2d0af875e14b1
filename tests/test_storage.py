"""Stored tables stay consistent after failed, retried and concurrent writes."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sectionqc import Tables, Tracker
from sectionqc.jobs import JOBS
from sectionqc.schemas import RECORD_FIELDS, TRACKER_SCHEMA
from sectionqc.sources.files import ConcurrentWriteError
from sectionqc.sources.stored import AppendTable, KeyedTable, SnapshotTable
from sectionqc.sources.tracker_csv import export_csv, read_csv
from sectionqc.workspace import create_local_dataframe, get_shared_folder
from tests.support import assert_same_rows, create_input_df, write_tables

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_key_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "experiment_path string, value int")


def inject_failure(df, column):
    """Replace a column with an expression that raises an error when evaluated."""
    other_columns = [name for name in df.columns if name != column]
    error_expr = f"string(raise_error(string(spark_partition_id()))) AS {column}"
    return df.repartition(2).selectExpr(*other_columns, error_expr)


def create_tracker_df(spark, *barcodes):
    return create_input_df(
        spark,
        "qc_tracker",
        [{"tracker_seq": i, "barcode": b} for i, b in enumerate(barcodes)],
    )


@pytest.mark.parametrize("file_format, shards", [("parquet", 8), ("json", 2)])
def test_replace_overwrites_only_matching_keys(spark, tmp_path, file_format, shards):
    table = KeyedTable(spark, tmp_path, file_format=file_format, shards=shards)
    unsafe_key = "/../é " * 100
    table.replace(
        create_key_value_df(
            spark, ("a", 1), ("a", 2), ("b", 3), ("", 4), (unsafe_key, 5)
        )
    )
    table.replace(create_key_value_df(spark, ("a", 6), ("c", 7)))
    table.replace(
        create_key_value_df(spark, ("c", 8), ("c", 8)),
        keys=create_key_value_df(spark, ("b", 0), ("c", 0)),
    )
    expected = [("a", 6), ("", 4), (unsafe_key, 5), ("c", 8), ("c", 8)]
    for _ in range(2):
        assert_same_rows(table.read(), expected)
        for key in ("a", "b", "", unsafe_key):
            assert_same_rows(
                table.read(key), [row for row in expected if row[0] == key]
            )
        table.compact()


def test_read_falls_back_to_base_rows_until_replaced(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, base=create_key_value_df(spark, ("a", 1), ("b", 2))
    )
    assert_same_rows(table.read("a"), [("a", 1)])
    table.replace(create_key_value_df(spark, ("a", 3)))
    assert_same_rows(table.read(), [("a", 3), ("b", 2)])


@pytest.mark.parametrize("kind", [SnapshotTable, KeyedTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, tmp_path)
    table.publish(create_key_value_df(spark, ("a", 1)))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        table.publish(
            inject_failure(create_key_value_df(spark, ("a", 2)), "experiment_path")
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.publish(create_key_value_df(spark, ("b", 3)))
    assert_same_rows(table.read(), [("b", 3)])


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for batch_id in (1, 2, 2):
        table.append(create_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])


def test_create_does_not_overwrite_existing_tracker(spark, tmp_path):
    tracker = Tracker(spark, tmp_path / "tracker")
    assert tracker.create()
    assert tracker.read().schema == TRACKER_SCHEMA and tracker.read().isEmpty()
    tracker.publish(create_tracker_df(spark, "a"), tracker.snapshot())
    assert not tracker.create()
    assert tracker.read().count() == 1


def test_publish_from_stale_snapshot_is_rejected(spark, tmp_path):
    tracker = Tracker(spark, tmp_path)
    tracker.create()
    base_snapshot = tracker.snapshot()
    tracker.publish(create_tracker_df(spark, "first"), base_snapshot)
    with pytest.raises(ConcurrentWriteError):
        tracker.publish(create_tracker_df(spark, "second"), base_snapshot)
    assert tracker.read().first().barcode == "first"


@pytest.mark.parametrize(
    "name",
    [
        "qc_run_to_tracker",
        "qc_run_single",
        "qc_run_resume",
        "tracker_fill_upsert",
        "tracker_apply_edits",
        "tracker_csv_export",
        "tracker_csv_sync",
        "qc_run_from_images",
        "qc_output_folders",
        "stream_tracker_upsert",
    ],
)
def test_missing_tracker_fails_without_writing_output(spark, tmp_path, name):
    transcripts = [{"transcript_id": 1, "experiment_path": "/a"}]
    data_dir = write_tables(tmp_path / "in", qc_tracker=None, transcripts=transcripts)
    with pytest.raises(FileNotFoundError):
        JOBS[name](spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_export_writes_standard_csv_in_tracker_order(spark, tmp_path):
    barcodes = [
        "007",
        " a ",
        'b,"c"',
        "d\r\ne",
        "f\rg",
        "\ufeffh",
        "\\",
        "\t",
        "i\0j",
        "k\r",
    ]
    export_dir = export_csv(
        create_tracker_df(spark, *barcodes).repartition(3), tmp_path / "new" / "csv"
    )
    exported_barcodes = []
    for part in sorted(Path(export_dir).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert tuple(header) == RECORD_FIELDS
        exported_barcodes += [record[0] for record in records]
    assert exported_barcodes == barcodes
    assert_same_rows(
        read_csv(spark, export_dir).select("row_no", "barcode"), enumerate(barcodes, 1)
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    previous_export = export_csv(create_tracker_df(spark, "a"), tmp_path)
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        export_csv(inject_failure(create_tracker_df(spark, "b"), "barcode"), tmp_path)
    assert [path.name for path in tmp_path.glob("version=*")] == ["version=0"]
    assert read_csv(spark, previous_export).first().barcode == "a"


def test_read_csv_fails_on_malformed_export(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",".join(RECORD_FIELDS) + "\ntoo,short\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        read_csv(spark, str(tmp_path / "t.csv")).collect()


def test_lookup_tables_load_from_json(spark, tmp_path):
    (tmp_path / "panels.json").write_text('{"P1": {"species": "mouse"},\n "007": {}}')
    (tmp_path / "instruments.json").write_text('{"Z9": "Zed", "A1": "Ash", "M5": "Em"}')
    tables = Tables(spark, tmp_path)
    assert_same_rows(tables["panels"], [("P1", "mouse"), ("007", None)])
    assert_same_rows(
        tables["instruments"], [("Z9", 1, "Zed"), ("A1", 2, "Ash"), ("M5", 3, "Em")]
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert get_shared_folder(configured_session) == "/shared"
