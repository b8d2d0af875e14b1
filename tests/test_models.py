"""Test models against dense linear algebra references or by their accuracy on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)

from sectionqc import Tables
from sectionqc.jobs import get_reference_sql
from sectionqc.models import anomalies, effects, pixels, verdicts
from sectionqc.models.common import load_model
from sectionqc.operators.cohorts import SPECIES
from sectionqc.plans import learning
from sectionqc.schemas import BIN_KEYS, DENSITY_FIELD, MASK_CLASSES, TILE_KEYS
from sectionqc.sources.stored import SnapshotTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_duckdb_query,
    write_tables,
)

POSITIVE_DENSITY_FILTER = f"isfinite({DENSITY_FIELD}) AND {DENSITY_FIELD} > 0"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path to a dataset with enough held-out rows to measure accuracy."""
    return str(data_root / "sf0.1")


def test_effects_match_closed_form_ridge_regression(spark, data_dir):
    query = f"FROM qc_tracker WHERE {POSITIVE_DENSITY_FILTER} AND instrument <> '' AND gene_panel <> ''"
    records_pdf = run_duckdb_query(query, data_dir).df()
    design = pd.get_dummies(
        records_pdf[["instrument", "gene_panel"]], prefix_sep="|", dtype=float
    )
    x = design.to_numpy()
    y = np.log(records_pdf[DENSITY_FIELD].to_numpy())
    coefficients = np.linalg.solve(
        x.T @ x + np.identity(x.shape[1]), x.T @ (y - y.mean())
    )
    expected = [
        (*name.split("|"), int(design[name].sum()), float(np.exp(effect)))
        for name, effect in zip(design, coefficients)
    ]
    assert_same_rows(learning.instrument_panel_effects(spark, data_dir), expected)


def test_distributed_solver_matches_direct_solver(spark, awkward_dir):
    records_df = effects.filter_positive_density(
        Tables(spark, awkward_dir)["qc_tracker"]
    ).fillna("")
    factors = ["instrument", "gene_panel"]
    direct_solution = effects.fit_effects(records_df, factors).collect()
    assert_same_rows(
        effects.fit_effects(records_df, factors, direct_effects=0), direct_solution
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    query = f"""SELECT tracker_seq, species, ln({DENSITY_FIELD}), damage_percent, detachment_percent
                FROM qc_tracker
                WHERE species IN {SPECIES} AND {POSITIVE_DENSITY_FILTER}
                  AND isfinite(damage_percent + detachment_percent)"""
    expected = []
    for species, group_pdf in run_duckdb_query(query, data_dir).df().groupby("species"):
        features = group_pdf.iloc[:, 2:].to_numpy()
        centred = features - features.mean(axis=0)
        scores = (
            (centred @ np.linalg.inv(np.cov(features.T)) * centred).sum(axis=1).tolist()
        )
        expected += [
            (seq, species, s, s > 16.27)
            for seq, s in zip(group_pdf.tracker_seq, scores)
        ]
    assert_same_rows(learning.qc_anomaly_scores(spark, data_dir), expected)


def test_anomaly_scores_are_null_for_small_constant_or_collinear_groups(spark):
    rng = np.random.default_rng(7)
    cases = {
        "mouse": (9, lambda damage: rng.random()),
        "human": (44, lambda damage: 0.1),
        "macaque": (50, lambda damage: 0.3 * damage + 7),
    }
    rows = [
        {
            "species": species,
            DENSITY_FIELD: rng.random(),
            "damage_percent": damage,
            "detachment_percent": detachment_fn(damage),
        }
        for species, (n_rows, detachment_fn) in cases.items()
        for damage in rng.random(n_rows)
    ]
    records_df = create_input_df(spark, "qc_tracker", rows).repartition(4)
    scored_df = anomalies.score_records(records_df, anomalies.fit_gaussians(records_df))
    assert_same_rows(
        scored_df.select("score", "is_unusual"), [(None, None)] * len(rows)
    )


def test_expected_density_outperforms_mean_baseline(spark, large_dir):
    scored_pdf = learning.expected_density_model(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out]
    log_density = np.log(scored_pdf.observed)
    baseline_mse = np.mean(
        (log_density[scored_pdf.held_out] - log_density[~scored_pdf.held_out].mean())
        ** 2
    )
    assert len(test_pdf) >= 100
    assert np.mean(np.log(test_pdf.ratio) ** 2) <= 0.4 * baseline_mse


def test_expected_density_depends_only_on_feature_columns(spark, data_dir):
    records_pdf = run_duckdb_query(
        f"FROM qc_tracker WHERE {POSITIVE_DENSITY_FILTER}", data_dir
    ).df()
    scored_pdf = learning.expected_density_model(spark, data_dir).toPandas()
    joined_pdf = scored_pdf.merge(records_pdf, on="tracker_seq")
    assert len(joined_pdf) == len(records_pdf)
    assert np.isfinite(joined_pdf.expected).all() and (joined_pdf.expected > 0).all()
    feature_columns = [
        "species",
        "gene_panel",
        "instrument",
        "imaging_date",
        "qc_version",
    ]
    assert (
        joined_pdf.groupby(feature_columns, dropna=False).expected.nunique().max() == 1
    )


def test_review_classifier_ranks_failed_experiments_above_passed(
    spark, large_dir, tmp_path
):
    scored_df = learning.review_classifier(spark, large_dir, tmp_path)
    test_pdf = scored_df.filter("held_out").toPandas()
    failed_scores, passed_scores = (
        test_pdf.fail_probability[test_pdf.label == label].to_numpy()
        for label in ("fail", "pass")
    )
    assert len(failed_scores) + len(passed_scores) >= 100
    assert np.mean(failed_scores[:, None] > passed_scores) >= 0.85

    tables = Tables(spark, large_dir)
    model = load_model(spark, LogisticRegressionModel, tmp_path / "verdict_model")
    records_df = verdicts.get_labelled_records(
        tables["qc_tracker"], tables["tracker_edits"]
    )
    rescored_df = verdicts.with_fail_probability(records_df, model).select(
        "barcode", "fail_probability"
    )
    assert_same_rows(rescored_df, scored_df.select(rescored_df.columns).collect())


def test_species_classifier_accuracy_on_held_out_experiments(spark, large_dir):
    scored_pdf = learning.species_from_expression(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.label.notna()]
    assert len(test_pdf) >= 10
    assert np.mean(test_pdf.predicted_species == test_pdf.label) >= 0.9


def test_predicts_known_species_for_every_experiment_with_genes(spark, data_dir):
    rows = learning.species_from_expression(spark, data_dir).collect()
    expected_sql = f"""SELECT DISTINCT experiment_path, species, experiment_path[-1] IN ('0', '5')
        FROM ({get_reference_sql("gene_counts")})
        LEFT JOIN ({get_reference_sql("metrics_panel_detect")}) USING (experiment_path)
        LEFT JOIN panels ON panel = nullif(gene_panel, '') AND species IN {SPECIES}"""
    assert_same_rows(
        [row[:3] for row in rows], run_duckdb_query(expected_sql, data_dir).fetchall()
    )
    train_labels = {row.label for row in rows if row.label and not row.held_out}
    assert all(
        row.predicted_species in train_labels and 0 <= row.confidence <= 1
        for row in rows
    )


def test_pixel_classifier_accuracy_on_held_out_experiments(spark, sample_dir, tmp_path):
    scored_df = learning.pixel_classifier(spark, sample_dir, tmp_path)
    test_pdf = scored_df.filter("held_out AND label IS NOT NULL").toPandas()
    correct_by_label = (test_pdf.predicted_class == test_pdf.label).groupby(
        test_pdf.label
    )
    assert len(test_pdf) >= 1000
    assert (
        correct_by_label.sum().sum() / len(test_pdf) >= 0.85
        and correct_by_label.mean().mean() >= 0.75
    )
    accuracy_df = SnapshotTable(spark, tmp_path / "held_out_accuracy").read()
    assert_same_rows(accuracy_df, correct_by_label.agg(["size", "mean"]).itertuples())

    tables = Tables(spark, sample_dir)
    model = load_model(spark, DecisionTreeClassificationModel, tmp_path / "pixel_model")
    features_df = pixels.compute_bin_features(
        tables["stain_tiles"], tables["transcripts"], tables.marker_genes()
    )
    rescored_df = pixels.with_predicted_class(features_df, model).select(
        *BIN_KEYS, "predicted_class", "confidence"
    )
    assert_same_rows(rescored_df, scored_df.select(rescored_df.columns).collect())


def test_held_out_masks_do_not_leak_into_training(spark, tmp_path):
    def classify(run_name, masks):
        data_dir = write_tables(tmp_path / run_name, **{**tables, "mask_bins": masks})
        rows = learning.pixel_classifier(spark, data_dir).drop("label").collect()
        imaged_bins = run_duckdb_query(
            get_reference_sql("stain_projection"), data_dir
        ).fetchall()
        assert_same_rows([row[:3] for row in rows], [row[:3] for row in imaged_bins])
        assert all(
            row.predicted_class in MASK_CLASSES and 0 <= row.confidence <= 1
            for row in rows
        )
        return rows

    tables = make_edge_case_tables()
    train_masks = [
        row for row in tables["mask_bins"] if row["experiment_path"][-1] not in "05"
    ]
    assert_same_rows(
        classify("all", tables["mask_bins"]), classify("some", train_masks)
    )
    classify("none", [])


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "awkward_dir"])
def test_domain_clustering_converges_and_reduces_variance(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    query = f"""SELECT experiment_path, floor(x_um / 40)::BIGINT AS tile_x,
                       floor(y_um / 40)::BIGINT AS tile_y, gene_panel, feature_name, count(*) AS n
                FROM ({get_reference_sql("binned_transcripts")})
                JOIN ({get_reference_sql("metrics_panel_detect")}) USING (experiment_path)
                WHERE bin_x IS NOT NULL AND feature_name IS NOT NULL AND gene_panel <> ''
                GROUP BY ALL"""
    counts_pdf = run_duckdb_query(query, data_dir).df()
    counts_pdf["n_transcripts"] = counts_pdf.groupby(list(TILE_KEYS)).n.transform("sum")
    counts_pdf = counts_pdf[counts_pdf.n_transcripts >= 20].eval(
        "share = n / n_transcripts"
    )
    tiles_pdf = learning.expression_domains(spark, data_dir, tmp_path).toPandas()
    joined_pdf = counts_pdf.merge(tiles_pdf)
    assert (
        len(joined_pdf) == len(counts_pdf)
        and len(tiles_pdf) == counts_pdf.groupby(list(TILE_KEYS)).ngroups
    )
    assert tiles_pdf.domain_no.between(0, 4).all()

    n_nearest = 0
    within_cluster_ss = 0.0
    total_ss = 0.0
    centroids = []
    for panel, panel_pdf in joined_pdf.groupby("gene_panel"):
        profiles = panel_pdf.pivot_table(
            "share", [*TILE_KEYS, "domain_no"], "feature_name", fill_value=0.0
        )
        domains, points = profiles.groupby("domain_no"), profiles.to_numpy()
        assigned_sq_dist = ((points - domains.transform("mean").to_numpy()) ** 2).sum(
            axis=1
        )
        nearest_sq_dist = (
            ((points[:, None] - domains.mean().to_numpy()) ** 2).sum(axis=2).min(axis=1)
        )
        n_nearest += np.sum(assigned_sq_dist <= nearest_sq_dist + 1e-12)
        within_cluster_ss += assigned_sq_dist.sum()
        total_ss += ((points - points.mean(axis=0)) ** 2).sum()
        centroids += [
            (panel, *key, share)
            for key, share in domains.mean().stack().items()
            if share
        ]
    assert n_nearest >= 0.95 * len(tiles_pdf) and within_cluster_ss <= 0.85 * total_ss
    assert_same_rows(SnapshotTable(spark, tmp_path / "domain_means").read(), centroids)
