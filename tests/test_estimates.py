"""Test that approximate jobs match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectionqc import Tables
from sectionqc.jobs import get_reference_sql
from sectionqc.operators.curves import COARSE, EXACT, compute_density_curves
from sectionqc.operators.overviews import sample_for_preview
from sectionqc.plans import transcripts
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_input_df,
    run_duckdb_query,
    write_tables,
)


def assert_rank_within(values, estimate, percentile, tolerance):
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= percentile + tolerance
    assert 100 * np.mean(values <= estimate) >= percentile - tolerance


def assert_quantiles(estimates_pdf, groups, count_column, n_percents, tolerance):
    assert len(estimates_pdf) == n_percents * groups.ngroups
    for key, group_pdf in estimates_pdf.sort_values("pct").groupby(groups.keys):
        values = groups.get_group(key).to_numpy()
        assert group_pdf.estimate.is_monotonic_increasing
        assert set(group_pdf[count_column]) == {len(values)}
        for row in group_pdf.itertuples():
            assert_rank_within(values, row.estimate, row.pct, tolerance)


def test_quality_quantiles(spark, data_dir):
    transcripts_pdf = run_duckdb_query(
        "FROM transcripts WHERE isfinite(qv) AND is_gene IS NOT NULL", data_dir
    ).df()
    estimates_pdf = transcripts.qv_quantiles_approx(spark, data_dir).toPandas()
    groups = transcripts_pdf.groupby(["experiment_path", "is_gene"]).qv
    assert_quantiles(estimates_pdf, groups, "n_calls", n_percents=5, tolerance=1)


@pytest.mark.parametrize("outliers", [[], [60.0], [-1e4, 3e4]])
def test_density_curves_are_accurate_in_tails_and_between_outliers(spark, outliers):
    values = np.append(np.random.default_rng(6).normal(size=20_000), outliers)
    tracker_df = create_input_df(
        spark, "qc_tracker", [{"species": "mouse", "damage_percent": v} for v in values]
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )

    def compute_kde(precision):
        curve_df = compute_density_curves(tracker_df, ["damage_percent"], precision)
        return curve_df.orderBy("point_no").toPandas().density

    assert np.allclose(
        compute_kde(EXACT), np.where(expected < 1e-100, 0, expected), rtol=1e-9, atol=0
    )
    assert np.allclose(
        compute_kde(COARSE), expected, rtol=0, atol=0.001 * expected.max()
    )


def test_coverage_estimates(spark, data_dir):
    query = f"""SELECT coalesce(experiment_path, ''), count(*), count(DISTINCT feature_name),
                       count(DISTINCT (experiment_path, bin_x, bin_y)) FILTER (bin_x IS NOT NULL)
                FROM ({get_reference_sql("binned_transcripts")}) GROUP BY ROLLUP (experiment_path)"""
    exact_counts = {
        path: counts for path, *counts in run_duckdb_query(query, data_dir).fetchall()
    }
    rows = transcripts.coverage_counts_approx(spark, data_dir).collect()
    assert sorted(row.experiment_path for row in rows) == sorted(exact_counts)
    for scope, path, count, *estimates in rows:
        assert (scope, count) == (
            "experiment" if path else "all",
            exact_counts[path][0],
        )
        assert estimates == pytest.approx(exact_counts[path][1:], rel=0.05, abs=2)


def test_coverage_accumulates_across_batches(spark, tmp_path):
    def ingest_batch(batch_id, genes):
        base_row = {
            "experiment_path": "a",
            "is_gene": True,
            "qv": 30.0,
            "x_um": 10.0 * batch_id,
            "y_um": 0.0,
        }
        data_dir = write_tables(
            tmp_path / "in", transcripts=[base_row | {"feature_name": g} for g in genes]
        )
        return transcripts.coverage_counts_approx(
            spark, data_dir, tmp_path / "out", batch_id
        )

    ingest_batch(1, ["Aa", ""])
    ingest_batch(2, ["Aa", "Bb", None])
    totals_df = ingest_batch(2, ["Aa", "Bb", None])
    assert_same_rows(totals_df, [("experiment", "a", 5, 3, 2), ("all", "", 5, 3, 2)])
    with pytest.raises(ValueError, match="already stored"):
        ingest_batch(2, ["Cc"])


def test_coverage_identifies_batches_by_input_file(spark, tmp_path):
    input_dir = tmp_path / "transcripts.parquet"
    input_dir.mkdir()

    def ingest_file(file_name, *genes):
        rows = [
            {"experiment_path": "a", "is_gene": True, "qv": 30.0, "feature_name": g}
            for g in genes
        ]
        pq.write_table(create_arrow_table("transcripts", rows), input_dir / file_name)
        return transcripts.coverage_counts_approx(
            spark, tmp_path, tmp_path / "out"
        ).first()[2:4]

    assert ingest_file("first", "Aa") == (1, 1)
    assert ingest_file("second", "Aa", "Bb") == (3, 2)
    assert ingest_file("first", "Cc") == ingest_file("first", "Cc") == (4, 3)


def test_previews_are_uniform_samples(spark, data_dir):
    columns = "experiment_path, transcript_id, feature_name, x_um, y_um"
    binned_sql = get_reference_sql("binned_transcripts")
    query = f"SELECT DISTINCT {columns} FROM ({binned_sql}) WHERE bin_x IS NOT NULL"
    eligible_pdf = run_duckdb_query(query, data_dir).df()
    preview_pdf = transcripts.transcript_preview_sample(spark, data_dir).toPandas()
    assert len(preview_pdf.drop_duplicates().merge(eligible_pdf)) == len(preview_pdf)
    for path, population_pdf in eligible_pdf.groupby("experiment_path"):
        sample_pdf = preview_pdf[preview_pdf.experiment_path == path]
        assert len(sample_pdf) == min(500, len(population_pdf))
        assert set(sample_pdf.n_eligible) == {len(population_pdf)}
        for column in ("x_um", "y_um", "transcript_id"):
            ecdfs = (
                np.sort(pdf[column]).searchsorted(population_pdf[column]) / len(pdf)
                for pdf in (sample_pdf, population_pdf)
            )
            assert np.abs(np.subtract(*ecdfs)).max() <= 0.15


def test_previews_do_not_depend_on_row_order(spark, sample_dir):
    transcripts_df = Tables(spark, sample_dir)["transcripts"]
    shuffled_df = transcripts_df.repartition(5).sortWithinPartitions("qv")
    assert_same_rows(
        sample_for_preview(shuffled_df, size=20),
        sample_for_preview(transcripts_df, size=20).collect(),
    )
