"""Code paths specific to large or skewed data, and query plan checks for expensive jobs."""

from __future__ import annotations

import random
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectionqc import QcPipeline, Request, Tables, request_table
from sectionqc.jobs import JOBS
from sectionqc.operators import catalog, ingest, skew
from sectionqc.operators.metrics import measure_experiments
from sectionqc.operators.ordering import (
    compute_exact_quantiles,
    with_row_number,
    with_running_totals,
)
from sectionqc.sources.stored import SHARDS_SETTING
from sectionqc.workspace import create_local_dataframe
from tests.awkward import PATHS, make_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_running_totals_reset_per_group(spark):
    rng = random.Random(3)
    group_sizes = {"hot": 3000, "small": 5, "single": 1}
    keys = {
        name: sorted(rng.sample(range(-(10**12), 10**12), size))
        for name, size in group_sizes.items()
    }
    rows = [(name, key) for name in keys for key in keys[name]]
    rng.shuffle(rows)
    df = create_local_dataframe(spark, rows, "name string, key long")
    expected = [
        (name, *pair)
        for name in keys
        for pair in zip(keys[name], accumulate(keys[name]))
    ]
    assert_same_rows(
        with_running_totals(df, ["name"], ["key"], {"total": "key"}), expected
    )


def test_row_number_uses_all_sort_columns(spark):
    df = spark.range(20_000).selectExpr(
        "int(id < 100) AS rare", "lpad(id, 5, '0') AS text", "id"
    )
    result = with_row_number(df, ["rare", "text"], "place")
    assert result.filter("place != pmod(id - 100, 20000) + 1").isEmpty()


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_accuracy(spark, accuracy):
    rng = np.random.default_rng(4)
    groups = {
        f"{size} values": rng.lognormal(0, 3, size)
        for size in (1, 2, 3, 21, 22, 500, 12_001)
    }
    groups["ties"] = rng.choice([0.0, 0.0, 1.0, 2.5], 4000)
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    probabilities = {"low": 0.01, "q1": 0.25, "median": 0.5, "top": 1.0}
    join_fn = partial(skew.salted_join, keys=["name"], spread_by=["value"])
    df = create_local_dataframe(spark, rows, "name string, value double").repartition(7)
    result = compute_exact_quantiles(
        df, ["name"], "value", probabilities, join_fn, accuracy=accuracy
    )
    expected = [
        (name, *np.quantile(groups[name], list(probabilities.values())).tolist())
        for name in groups
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "join", [partial(skew.salted_join, how="left"), skew.lookup_join]
)
def test_salted_join_matches_unsalted_join(spark, join):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        join(df, lookup_df, ["key"], ["id"]),
        df.join(lookup_df, "key", "left").collect(),
    )


@pytest.mark.parametrize(
    "name",
    [
        "qc_run_batch",
        "expected_density_model",
        "mask_regenerate",
        "seam_duplicates",
        "stream_transcript_metrics",
        "transcript_preview_sample",
    ],
)
def test_results_unchanged_above_pushdown_and_broadcast_limits(
    spark, awkward_dir, monkeypatch, name
):
    expected = JOBS[name](spark, awkward_dir).collect()
    assert expected
    for limits in (["PUSHDOWN_LIMIT"], ["BROADCAST_HASHES", "BROADCAST_ROWS"]):
        for limit in limits:
            monkeypatch.setattr(skew, limit, 0)
        assert_same_rows(JOBS[name](spark, awkward_dir), expected)


def test_measure_experiments_scans_each_table_once_without_joins(
    spark, sample_dir, capsys
):
    tables = Tables(spark, sample_dir)
    plan = get_query_plan(
        measure_experiments(tables["transcripts"], tables["mask_bins"]), capsys
    )
    assert plan.count("transcripts.parquet") == plan.count("mask_bins.parquet") == 1
    assert plan.count("hashpartitioning") == 2
    assert not any(
        token in plan
        for token in ("Join", "SortAggregate", "Python", "z_um", "fov_name")
    )


def test_single_experiment_filter_is_pushed_down(spark, sample_dir, tmp_path, capsys):
    pipeline = QcPipeline(Tables(spark, sample_dir), tmp_path)
    plan = get_query_plan(
        pipeline.evaluate(request_table(spark, ["one"] * 600)), capsys
    )
    assert plan.count("EqualTo(experiment_path,/lab/output/one)") == 2
    assert "EqualTo(file_path,/lab/output/one/metrics_summary.csv)" in plan


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys) -> list[str]:
    """Capture the query plan of every DataFrame written or checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        return lambda df: plans.append(get_query_plan(df, capsys)) or method(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return plans


def test_mask_refresh_scans_only_requested_experiment(
    spark, awkward_dir, tmp_path, stored_plans
):
    requests = request_table(spark, [Request(PATHS[0], force_mask=True)] * 600)
    QcPipeline(Tables(spark, awkward_dir), tmp_path).refresh_masks(requests)
    for table in ("mask_bins", "stain_tiles", "transcripts"):
        scans = [
            s
            for plan in stored_plans
            for s in plan.split("\n\n")
            if f"{table}.parquet" in s
        ]
        assert scans and all(
            f"EqualTo(experiment_path,{PATHS[0]})" in scan for scan in scans
        )


def test_ingest_shuffles_once_with_many_shards(
    spark, sample_dir, tmp_path, stored_plans
):
    session = spark.newSession()
    session.conf.set(SHARDS_SETTING, 16)
    report = JOBS["transcript_ingest"](session, sample_dir, tmp_path)
    assert stored_plans[0].count(") Exchange") == 1
    assert_matches_sql(report, "transcript_ingest", sample_dir)
    shards = list(tmp_path.glob("transcripts/version=0/rows/verdict=accepted/*"))
    assert len(shards) > 8 and all(
        len(list(shard.glob("*.parquet"))) <= 2 for shard in shards
    )


def test_preview_limit_precedes_shuffle_above_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    sample = JOBS["transcript_preview_sample"](spark, sample_dir)
    plan_above_scan = (
        sample._jdf.queryExecution().executedPlan().toString().split("FileScan")[0]
    )
    assert "500, Partial" in plan_above_scan.rpartition("Exchange")[2]


def test_salt_buckets_scale_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 512)
    df = session.range(3000).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    joined = skew.lookup_join(
        df, session.range(40).selectExpr("id AS key", "-id"), ["key"], ["id"]
    )
    assert ", 64)" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        joined,
        [(key, row_id, -key if key < 40 else None) for key, row_id in df.collect()],
    )


@pytest.mark.parametrize("name", ["gene_dropout", "panel_concordance"])
def test_gene_counts_are_not_auto_broadcast(spark, awkward_dir, capsys, name):
    result = JOBS[name](spark, awkward_dir)
    plan_nodes = get_query_plan(result, capsys).split("\n\n")
    # Only aggregates with one row per panel may be broadcast.
    assert all(
        "n_panel_genes" in node for node in plan_nodes if ") BroadcastExchange" in node
    )
    assert_matches_sql(result, name, awkward_dir)


def test_masks_are_not_auto_broadcast(spark, awkward_dir, stored_plans):
    result = JOBS["ventricle_gene_enrichment"](spark, awkward_dir)
    (plan,) = [plan for plan in stored_plans if "mask_bins.parquet" in plan]
    assert "BroadcastExchange" not in plan
    assert plan.count("hashpartitioning(bin_hash") == 2
    assert_matches_sql(result, "ventricle_gene_enrichment", awkward_dir)


@pytest.mark.parametrize("is_flooded", [False, True])
def test_streamed_transcripts_are_shuffled_by_id_range(
    spark, tmp_path, monkeypatch, stored_plans, is_flooded
):
    if is_flooded:
        monkeypatch.setattr(ingest, "CROWDED_ROWS", 0)
    name = "stream_transcript_metrics"
    rows = make_edge_case_tables()["transcripts"]
    data_dir = write_tables(tmp_path / "in", transcripts=None)
    source_dir = tmp_path / "in" / "transcripts.parquet"
    source_dir.mkdir()
    for part, batch_rows in enumerate([rows[::2], rows[::3] * 2]):
        pq.write_table(
            create_arrow_table("transcripts", batch_rows),
            source_dir / f"{part}.parquet",
        )
        assert_matches_sql(
            JOBS[name](spark, data_dir, tmp_path / "out"), name, data_dir
        )
    plans = [plan for plan in stored_plans if "Expand" in plan]
    assert [plan.count(") Exchange") for plan in plans] == [
        2 + is_flooded,
        3 + is_flooded,
    ]
    assert not any("Join" in plan for plan in plans)
