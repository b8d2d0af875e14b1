"""Test ingestion of transcripts and masks into validated tables."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sectionqc.operators import ingest, skew
from sectionqc.plans.masks import mask_ingest
from sectionqc.plans.transcripts import (
    filtered_transcripts,
    transcript_density,
    transcript_ingest,
)
from sectionqc.sources.stored import SHARDS_SETTING, KeyedTable
from tests.support import (
    NAN,
    create_arrow_table,
    assert_same_rows,
    create_input_df,
    write_tables,
)


def make_transcript_row(path, transcript_id, **overrides):
    defaults = {
        "feature_name": "Aa",
        "is_gene": True,
        "qv": 1.0,
        "x_um": 0.0,
        "y_um": 0.0,
    }
    return {
        "experiment_path": path,
        "transcript_id": transcript_id,
        **defaults,
        **overrides,
    }


def test_reingest_overwrites_experiment_and_its_quarantined_rows(spark, tmp_path):
    first_batch = [
        make_transcript_row("a", 1),
        make_transcript_row("a", 2, qv=NAN),
        *[make_transcript_row("b", 1)] * 3,
        make_transcript_row("b", 2, feature_name=""),
    ]
    transcript_ingest(
        spark,
        write_tables(tmp_path / "first", transcripts=first_batch),
        tmp_path / "out",
    )
    second_batch = [make_transcript_row("a", 3, x_um=None)]
    transcript_ingest(
        spark,
        write_tables(tmp_path / "second", transcripts=second_batch),
        tmp_path / "out",
    )

    table = KeyedTable(spark, tmp_path / "out" / "transcripts")
    columns = "transcript_id", "verdict", "n_rows"
    assert_same_rows(table.read("a").select(*columns), [(3, "no_position", 1)])
    expected = [(1, "accepted", 1), (1, "repeated", 2), (2, "no_feature", 1)]
    assert_same_rows(table.read("b").select(*columns), expected)


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "CROWDED_ROWS", 100)
    rows = [make_transcript_row("a", i << 16) for i in range(200)] + [
        make_transcript_row("a", 1)
    ] * 300
    data_dir = write_tables(tmp_path, transcripts=rows)
    partition_key = KeyedTable(spark, tmp_path).portion(ingest.transcript_id_bucket())
    assert ingest.is_balanced(
        create_input_df(spark, "transcripts", rows[:200]), partition_key
    )
    assert not ingest.is_balanced(
        create_input_df(spark, "transcripts", rows), partition_key
    )
    assert_same_rows(
        transcript_ingest(spark, data_dir), [("a", 500, 299, 0, 0, 0, 201)]
    )


def test_downstream_jobs_read_accepted_rows(spark, tmp_path):
    input_rows = [
        *[make_transcript_row("a", 1, qv=30.0)] * 2,
        make_transcript_row("a", 2, qv=41.0),
    ]
    transcript_ingest(
        spark, write_tables(tmp_path / "in", transcripts=input_rows), tmp_path
    )
    config = {"stored_tables": {"transcripts": str(tmp_path / "transcripts")}}
    (tmp_path / "config.json").write_text(json.dumps(config))
    assert transcript_density(spark, tmp_path).first().filtered_transcript_count == 1


def test_ingest_fails_if_any_file_is_missing_a_column(spark, tmp_path):
    valid_table = create_arrow_table("transcripts", [make_transcript_row("a", 1)])
    input_dir = tmp_path / "transcripts.parquet"
    input_dir.mkdir()
    for name, table in {
        "a": valid_table,
        "b 50%": valid_table.drop(["qv"]),
        "c": valid_table,
    }.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    with pytest.raises(ValueError, match="qv"):
        transcript_ingest(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_mask_ingest_stores_accepted_bins(spark, awkward_dir, tmp_path):
    report_df = mask_ingest(spark, awkward_dir, tmp_path)
    accepted_df = (
        KeyedTable(spark, tmp_path / "ingested_masks")
        .read()
        .filter("verdict = 'accepted'")
    )
    expected = report_df.selectExpr("experiment_path", "n_bins - n_rejected").collect()
    assert_same_rows(accepted_df.groupBy("experiment_path").count(), expected)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a Spark session with 32 shards and a target of about 250 rows per task."""
    monkeypatch.setattr(skew, "TASK_ROWS", 250)
    session = spark.newSession()
    session.conf.set(SHARDS_SETTING, 32)
    return session


def make_skewed_transcript_rows():
    sizes = {"huge": 3000, **{f"small {i}": 50 for i in range(10)}}
    return [
        make_transcript_row(path, n << 14, qv=30.0)
        for path, size in sizes.items()
        for n in range(size)
    ]


def count_rows_per_task(output_dir):
    row_counts = Counter()
    for path in output_dir.rglob("part-*.parquet"):
        row_counts[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return row_counts.values()


def test_ingest_splits_skewed_experiment_across_tasks(small_tasks, tmp_path):
    rows = make_skewed_transcript_rows()
    data_dir = write_tables(tmp_path / "in", transcripts=rows + rows[:7])
    report_df = transcript_ingest(small_tasks, data_dir, tmp_path / "out")
    expected_small = [(f"small {i}", 50, 0, 0, 0, 0, 50) for i in range(10)]
    assert_same_rows(report_df, [("huge", 3007, 7, 0, 0, 0, 3000), *expected_small])
    assert max(count_rows_per_task(tmp_path / "out")) < 400


def test_filter_splits_large_file_across_tasks(small_tasks, tmp_path):
    rows = make_skewed_transcript_rows()
    rows += rows[:7]
    data_dir = write_tables(
        tmp_path / "in", transcripts=[*rows, make_transcript_row("huge", 1)]
    )
    filtered_df = filtered_transcripts(small_tasks, data_dir, tmp_path / "out")
    assert_same_rows(
        filtered_df, [[row.get(name) for name in filtered_df.columns] for row in rows]
    )
    table = KeyedTable(small_tasks, tmp_path / "out" / "filtered_transcripts")
    assert table.read("huge").count() == 3007
    assert max(count_rows_per_task(tmp_path / "out")) < 400


def test_filter_preserves_heavily_duplicated_rows(small_tasks, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "CROWDED_ROWS", 100)
    rows = (
        make_skewed_transcript_rows() + [make_transcript_row("huge", 1, qv=30.0)] * 300
    )
    filtered_df = filtered_transcripts(
        small_tasks, write_tables(tmp_path, transcripts=rows)
    )
    assert_same_rows(
        filtered_df, [[row.get(name) for name in filtered_df.columns] for row in rows]
    )
