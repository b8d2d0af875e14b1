"""Readers for a site's manually maintained JSON: panel lookup, instrument lookup and settings."""

from __future__ import annotations

import dataclasses
import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, max_by, posexplode

from sectionqc.settings import Settings
from sectionqc.sources.files import FileSystemClient, require_path


def _read_json_entries(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read a JSON object's entries as ``pos``, ``key`` and ``value`` rows, in file order."""
    text_df = spark.read.text(require_path(spark, str(path)), wholetext=True)
    parsed_map = from_json("value", f"map<string, {value_type}>", {"mode": "FAILFAST"})
    return text_df.select(posexplode(parsed_map))


def read_panels_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{"<panel>": {"species": "<species>"}}``, keeping the last entry for each panel."""
    entries_df = _read_json_entries(spark, path, "struct<species: string>")
    return entries_df.groupBy(col("key").alias("panel")).agg(
        max_by("value.species", "pos").alias("species")
    )


def read_instruments_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{"<serial>": "<nickname>"}``; the order in the file is the lookup order."""
    return _read_json_entries(spark, path, "string").selectExpr(
        "key AS serial_no", "pos + 1L AS lookup_order", "value AS nickname"
    )


def read_config_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a site's configuration object."""
    return json.loads(
        FileSystemClient(spark, str(path)).read_text(require_path(spark, str(path)))
    )


def settings_from_config(config: dict[str, Any]) -> Settings:
    """Build ``Settings`` from the matching config keys; unset fields keep their defaults."""
    field_names = {field.name for field in dataclasses.fields(Settings)}
    return Settings(
        **{name: value for name, value in config.items() if name in field_names}
    )
