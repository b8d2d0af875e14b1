"""Predict species from gene counts with multinomial naive Bayes.

Counts are log-transformed (Rennie et al., 2003), so that no single large experiment or abundant
gene dominates the prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln

from sectionqc.operators.catalog import with_panel_species
from sectionqc.operators.cohorts import SPECIES
from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.workspace import checkpoint

_SMOOTHING = 0.1


def species_labels(experiment_panels: DataFrame, panels: DataFrame) -> DataFrame:
    """Return the species ``label`` of each experiment whose panel maps to a known species."""
    labelled = with_panel_species(experiment_panels, panels, "label")
    return labelled.filter(col("label").isin(*SPECIES)).select(
        "experiment_path", "label"
    )


def fit_gene_likelihoods(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate each gene's log likelihood per species; null for species with no training data."""
    weights = checkpoint(
        counts.join(labels, "experiment_path")
        .groupBy("feature_name")
        .agg(
            *(
                expr(f"sum(if(label = '{s}', log1p(n_transcripts), 0)) AS {s}")
                for s in SPECIES
            )
        )
    )
    n_genes, *totals = weights.agg(count("*"), *map(F.sum, SPECIES)).first()
    log_likelihoods = {
        name: (
            ln((col(name) + _SMOOTHING) / (total + _SMOOTHING * n_genes))
            if total
            else lit(None).cast("double")
        )
        for name, total in zip(SPECIES, totals)
    }
    return weights.withColumns(log_likelihoods)


def predict_species(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_species`` and ``confidence`` per experiment; null if the model is empty."""
    first_row = model.first()
    trained_species = [
        name for name in SPECIES if first_row and first_row[name] is not None
    ]
    if not trained_species:
        null_exprs = "string(null) AS predicted_species", "double(null) AS confidence"
        return counts.select("experiment_path").distinct().selectExpr("*", *null_exprs)
    candidates = ", ".join(
        f"struct({name} AS score, '{name}' AS name)" for name in trained_species
    )
    return (
        broadcast_or_salted_join(
            counts, model, ["feature_name"], ["experiment_path"], "left"
        )
        .groupBy("experiment_path")
        .agg(
            *(
                expr(f"coalesce(sum(log1p(n_transcripts) * {s}), 0D) AS {s}")
                for s in trained_species
            )
        )
        .withColumn("best", expr(f"array_max(array({candidates}))"))
        .selectExpr(
            "experiment_path",
            "best.name AS predicted_species",
            f"1 / ({' + '.join(f'exp({name} - best.score)' for name in trained_species)}) AS confidence",
        )
    )
