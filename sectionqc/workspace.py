"""Shared scratch space: reliable checkpoints and default output folders.

Everything is stored under the folder configured in ``spark.checkpoint.dir``, so intermediate
data survives executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, a better measure of intended scale than core count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectionqc-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared scratch space."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/sectionqc-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and truncate its lineage."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows, or only those matching ``where`` if given."""
    checkpointed_df = checkpoint(df)
    return (
        checkpointed_df,
        (checkpointed_df if where is None else checkpointed_df.filter(where)).count(),
    )


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet. Slower to start than ``checkpoint``, but far cheaper at scale."""
    path = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small writes don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
