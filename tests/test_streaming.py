"""Streaming results match batch results regardless of arrival order, batching or failures."""

from __future__ import annotations

import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from sectionqc import Tables
from sectionqc.jobs import JOBS
from sectionqc.sources.stored import AppendTable, KeyedTable
from sectionqc.streaming import runner
from sectionqc.upkeep import set_cell
from tests.awkward import make_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)

# Job name -> (streaming source table, class of the last table written in each micro-batch).
STREAMS = {
    "stream_qc_requests": ("run_requests", AppendTable),
    "stream_bundle_readiness": ("bundle_files", KeyedTable),
    "stream_transcript_metrics": ("transcripts", KeyedTable),
    "stream_tracker_upsert": ("qc_results", KeyedTable),
    "stream_tracker_edits": ("tracker_edits", KeyedTable),
    "stream_instrument_windows": ("qc_results", KeyedTable),
    "stream_cohort_alerts": ("qc_results", AppendTable),
}


def test_stream_upserts_results_into_configured_tracker(spark, tmp_path):
    existing_rows = [{"tracker_seq": 7, "barcode": "old", "species": "mouse"}]
    data_dir = write_tables(tmp_path / "in", qc_tracker=existing_rows, qc_results=None)
    config = {"stored_tables": {"qc_tracker": str(tmp_path / "tracker")}}
    (tmp_path / "in" / "config.json").write_text(json.dumps(config))
    (tmp_path / "in" / "qc_results.parquet").mkdir()

    def run_batch(run_seq, **values):
        results = [
            {"run_seq": run_seq + i, "barcode": barcode, "species": species, **values}
            for i, (barcode, species) in enumerate([("old", "human"), ("new", "mouse")])
        ]
        pq.write_table(
            create_arrow_table("qc_results", results),
            f"{data_dir}/qc_results.parquet/{run_seq}",
        )
        JOBS["stream_tracker_upsert"](spark, data_dir, tmp_path / "out")
        return JOBS["species_cohort"](spark, data_dir).select(
            "tracker_seq", "n_genes", "instrument"
        )

    assert_same_rows(
        run_batch(50, n_genes=5, instrument="Ash"), [(7, 5, "Ash"), (8, 5, "Ash")]
    )
    set_cell(Tables(spark, data_dir).tracker(""), "new", "instrument", "By hand")
    assert_same_rows(
        run_batch(10, n_genes=1, instrument="Elm"), [(7, 1, "Elm"), (8, 1, "By hand")]
    )


@pytest.mark.parametrize(
    "name", ["stream_transcript_metrics", "stream_bundle_readiness"]
)
def test_versions_read_per_batch_stay_bounded(spark, tmp_path, monkeypatch, name):
    source = STREAMS[name][0]
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "in", **{source: None})
    source_dir = tmp_path / "in" / f"{source}.parquet"
    source_dir.mkdir()
    monkeypatch.setattr(runner, "COMPACT_AFTER", 2)
    versions_read = set()

    def track_reads(read_fn):
        def wrapper(reader, *paths):
            versions_read.update(
                str(p).rpartition("/")[0] for p in paths if "version=" in str(p)
            )
            return read_fn(reader, *paths)

        return wrapper

    for method in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, method, track_reads(getattr(DataFrameReader, method))
        )
    version_counts = []
    for part in range(5):
        pq.write_table(
            create_arrow_table(source, tables[source][part::5]),
            source_dir / f"{part}.parquet",
        )
        versions_read.clear()
        result = JOBS[name](spark, data_dir, tmp_path / "out")
        version_counts.append(len(versions_read))
    assert version_counts[3:] == version_counts[1:3]
    assert_matches_sql(result, name, data_dir)
