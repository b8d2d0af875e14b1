"""Jobs that fit a model, score records with it, and save it for scoring future experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sectionqc.models import anomalies, domains, effects, pixels, species, verdicts
from sectionqc.models.common import held_out, save_model
from sectionqc.operators.genes import gene_counts
from sectionqc.operators.masks import with_stored_class
from sectionqc.operators.summaries import get_known_panels
from sectionqc.schemas import BIN_KEYS, DENSITY_FIELD, MASK_CLASSES
from sectionqc.sources.stored import KeyedTable, SnapshotTable
from sectionqc.sources.tables import Tables
from sectionqc.workspace import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    stage_as_parquet,
)


def _stored(
    spark: SparkSession, out_dir: str | None, name: str, model: DataFrame
) -> DataFrame:
    return SnapshotTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/{name}"
    ).publish(model)


def pixel_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on existing masks and classify every imaged bin, including bins without a mask.

    Writes ``pixel_model``, ``predicted_masks`` and per-class ``held_out_accuracy``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    features = pixels.compute_bin_features(
        tables["stain_tiles"],
        tables["transcripts"],
        tables.marker_genes(),
        tables.settings,
    )
    masks = tables["mask_bins"].filter(col("mask_class").isin(*MASK_CLASSES))
    bins = stage_as_parquet(with_stored_class(features, masks, "label"))
    bins = bins.withColumn("held_out", held_out("experiment_path"))

    model = pixels.fit_bin_classifier(bins.filter("NOT held_out"))
    predictions = pixels.with_predicted_class(bins, model, tables.settings).select(
        *BIN_KEYS, "label", "held_out", "predicted_class", "confidence"
    )
    predicted_masks, _ = run_concurrently(
        spark,
        lambda: KeyedTable(spark, f"{folder}/predicted_masks").publish(predictions),
        lambda: save_model(spark, model, f"{folder}/pixel_model"),
    )
    _stored(
        spark,
        folder,
        "held_out_accuracy",
        pixels.accuracy_by_class(predicted_masks.filter("held_out")),
    )
    return predicted_masks


def species_from_expression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer species from gene counts to cover unmapped panels and detect mislabelled samples."""
    tables = Tables(spark, data_dir)
    counts, labels = run_concurrently(
        spark,
        lambda: stage_as_parquet(gene_counts(tables["transcripts"], tables.settings)),
        lambda: checkpoint(
            species.species_labels(
                get_known_panels(tables["bundle_files"]), tables["panels"]
            )
        ),
    )
    model = species.fit_gene_likelihoods(
        counts, labels.filter(~held_out("experiment_path"))
    )
    predictions = species.predict_species(
        counts, _stored(spark, out_dir, "species_model", model)
    )
    return predictions.join(labels, "experiment_path", "left").select(
        "experiment_path",
        "label",
        held_out("experiment_path").alias("held_out"),
        "predicted_species",
        "confidence",
    )


def review_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on manual pass/fail verdicts and predict each experiment's failure probability."""
    tables = Tables(spark, data_dir)
    records = checkpoint(
        verdicts.get_labelled_records(tables["qc_tracker"], tables["tracker_edits"])
    )
    model = verdicts.fit_verdict_model(records.filter(~held_out("barcode")))
    save_model(spark, model, f"{resolve_output_folder(spark, out_dir)}/verdict_model")
    return verdicts.with_fail_probability(records, model).select(
        "barcode", "label", held_out("barcode").alias("held_out"), "fail_probability"
    )


def expected_density_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict density from panel, instrument and date as a baseline for detecting weak runs."""
    records = effects.filter_positive_density(Tables(spark, data_dir)["qc_tracker"])
    model = effects.fit_expected_density(records.filter(~held_out("barcode")))
    saved_model = _stored(spark, out_dir, "density_model", model)
    return effects.with_expected_density(records, saved_model).select(
        "tracker_seq",
        held_out("barcode").alias("held_out"),
        col(DENSITY_FIELD).alias("observed"),
        "expected",
        expr(f"{DENSITY_FIELD} / expected AS ratio"),
    )


def instrument_panel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of instrument and gene panel on density."""
    return effects.instrument_and_panel_factors(Tables(spark, data_dir)["qc_tracker"])


def expression_domains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster each panel's tissue tiles into five expression domains and write ``domain_means``."""
    tables = Tables(spark, data_dir)
    panels = get_known_panels(tables["bundle_files"])
    profiles = domains.tile_profiles(tables["transcripts"], panels, tables.settings)
    tiles = domains.group_into_domains(profiles)
    _stored(spark, out_dir, "domain_means", domains.domain_means(tiles))
    return tiles.drop("profile")


def qc_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each experiment's anomaly score from its density, damage and detachment."""
    records = Tables(spark, data_dir)["qc_tracker"]
    model = _stored(spark, out_dir, "anomaly_model", anomalies.fit_gaussians(records))
    scored = anomalies.score_records(records, model)
    return scored.select("tracker_seq", "species", "score", "is_unusual")
