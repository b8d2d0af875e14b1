"""Holdout split and Spark ML model persistence."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from sectionqc.sources.files import VersionStore

Model = TypeVar("Model", bound=MLReadable)


def held_out(col_name: str) -> Column:
    """Flag the deterministic 20% holdout set: rows where the string column ends in 0 or 5."""
    return expr(f"coalesce(right({col_name}, 1) IN ('0', '5'), false)")


def save_model(spark: SparkSession, model: MLWritable | None, path: str) -> None:
    """Publish a model as a new version under ``path``; None records that no model was fitted."""
    store = VersionStore(spark, path)
    with store.publishing(store.next_number(), fitted=model is not None) as version_dir:
        if model is not None:
            model.save(f"{version_dir}/model")


def load_model(
    spark: SparkSession, model_class: type[Model], path: str
) -> Model | None:
    """Load the latest model ``save_model`` published under ``path``, or None if not fitted."""
    store = VersionStore(spark, path)
    latest_version = store.latest()
    if not store.notes(latest_version)["fitted"]:
        return None
    return model_class.load(f"{store.folder(latest_version)}/model")
