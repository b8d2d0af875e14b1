"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    pmod,
    transform,
    xxhash64,
)

from sectionqc.workspace import resolve_output_folder, stage_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 48
_MAX_BUCKETS = 100_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def assign_fold(n_folds: int) -> Column:
    """Return the document's zero-based fold: the CRC-32 of its id string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters don't recompute it."""
    return explode_outer(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bucket_count(df: DataFrame, n_items: int, bucket_size: int) -> int:
    """Return a bucket count targeting ``bucket_size`` items each, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_items / bucket_size),
    )


def total(df: DataFrame, value: Column | str) -> int:
    """Return the sum of a column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(value)).first()[0] or 0


def is_broadcastable(staged_df: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Return whether a staged DataFrame's measured size is within the broadcast limit."""
    return total(staged_df, lit(payload_bytes) + _ROW_BYTES) <= BROADCAST_BYTES


def broadcast_if_small(
    staged_df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint if a staged DataFrame is small; otherwise leave it to a shuffle join."""
    return (
        broadcast(staged_df)
        if is_broadcastable(staged_df, payload_bytes)
        else staged_df
    )


def write_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` to the shared folder, bucketed so that joins on ``key`` don't reshuffle it.

    Bucketing requires a catalog table. The table is external and is dropped once it is resolved.
    """
    spark = df.sparkSession
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    table_name = f"sectionqc_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=resolve_output_folder(spark, None))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def stage_side_table(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Stage a side table and broadcast it if small, so that joining it doesn't shuffle the text."""
    return broadcast_if_small(stage_as_parquet(df), payload_bytes)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``df``, whose join key may be skewed, to ``lookup_df``, which has one row per key.

    Rows are salted by ``spread_by``, and lookup rows are replicated only for the salts in use.
    ``df`` is read twice.
    """
    n_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Like ``salted_left_join``, but stage ``lookup_df`` first and broadcast it if it is small."""
    staged_df = stage_as_parquet(lookup_df)
    if is_broadcastable(staged_df, payload_bytes):
        return df.join(broadcast(staged_df), key, "left")
    return salted_left_join(df, staged_df, key, spread_by)
