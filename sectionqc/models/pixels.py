"""Predict mask classes from stain and transcripts with a decision tree trained on existing masks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    get,
    lit,
    sqrt,
)

from sectionqc.operators.masks import classify_bin_by_rules, with_call_counts
from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.operators.stain import project_to_bins
from sectionqc.schemas import BIN_KEYS, MASK_CLASSES
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.workspace import checkpoint_and_count

# Brightness and contrast use equal-width buckets; call counts use log-scale buckets of about 20%.
_FEATURES = {
    "brightness": "least(greatest(floor(mean_brightness / 8), 0), 31)",
    "contrast": "least((max_brightness - min_brightness) div 8, 31)",
    "calls": "round(5 * log1p(n_transcripts))",
    "marker_calls": "round(5 * log1p(n_markers))",
}
_TREE_DEPTH = 6


def compute_bin_features(
    tiles: DataFrame,
    transcripts: DataFrame,
    markers: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute brightness and call counts for every imaged bin.

    Markers are also matched in upper case, because gene name casing varies between panels.
    """
    marker_variants = sorted({*markers, *(name.upper() for name in markers)})
    return with_call_counts(
        project_to_bins(tiles), transcripts, marker_variants, settings
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*_FEATURES).cast("array<double>"))


def fit_bin_classifier(bins: DataFrame) -> DecisionTreeClassificationModel | None:
    """Train a decision tree on the bins that have a ``label``, or return None if there are none.

    Bins with the same label and features are aggregated into one weighted example, so every bin
    contributes while the training set stays bounded in size. Rare classes are upweighted.
    """
    class_index = array_position(lit(list(MASK_CLASSES)), col("label")) - 1.0
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(MASK_CLASSES)}}
    examples, n_examples = checkpoint_and_count(
        bins.filter("label IS NOT NULL")
        .groupBy(
            "label", *(F.expr(expr).alias(name) for name, expr in _FEATURES.items())
        )
        .agg(count("*").alias("n"))
        .select(
            class_index.alias("class_no", metadata=label_metadata),
            _feature_vector().alias("features"),
            (col("n") / sqrt(F.sum("n").over(Window.partitionBy("label")))).alias(
                "weight"
            ),
        )
    )
    if not n_examples:
        return None
    classifier = DecisionTreeClassifier(
        labelCol="class_no",
        weightCol="weight",
        maxDepth=_TREE_DEPTH,
        maxBins=512,
        seed=0,
    )
    return classifier.fit(examples)


def with_predicted_class(
    bins: DataFrame,
    model: DecisionTreeClassificationModel | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``predicted_class`` and ``confidence``, falling back to fixed rules without a model."""
    if model is None:
        return bins.withColumns(
            {"predicted_class": classify_bin_by_rules(settings), "confidence": lit(0.0)}
        )
    # Score each distinct feature combination once; there are far fewer combinations than bins.
    bin_features = bins.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    distinct_features = (
        bin_features.select(*_FEATURES)
        .distinct()
        .withColumn("features", _feature_vector())
    )
    predictions = model.transform(distinct_features).select(
        *_FEATURES,
        get(lit(list(MASK_CLASSES)), col("prediction").cast("int")).alias(
            "predicted_class"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
    return broadcast_or_salted_join(
        bin_features, predictions, list(_FEATURES), BIN_KEYS
    ).drop(*_FEATURES)


def accuracy_by_class(predictions: DataFrame) -> DataFrame:
    """Compute the bin count and prediction accuracy for each label."""
    return (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            count("*").alias("n_bins"),
            F.expr("avg(int(predicted_class = label)) AS accuracy"),
        )
    )
