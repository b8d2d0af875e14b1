"""Versioned result tables on plain Parquet or JSON files: overwrite, append, or upsert by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.sources.files import VersionStore
from sectionqc.workspace import is_local_mode

SHARDS_SETTING = "spark.sectionqc.shards"
_LOCAL_SHARDS, _CLUSTER_SHARDS = 2, 256

# Above this shard count, shuffle before writing; otherwise every task would write to every shard.
UNSHUFFLED_SHARDS = 4


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.numbers())

    def _schema(self, version: int) -> StructType:
        return StructType.fromJson(self.versions.notes(version)["schema"])

    def _write(self, df: DataFrame, version: int) -> DataFrame:
        with self.versions.publishing(version, schema=df.schema.jsonValue()) as folder:
            df.write.parquet(f"{folder}/rows")
        return self._read([version], df.schema)

    def _read(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        folders = (f"{self.versions.folder(version)}/rows" for version in versions)
        return self.spark.read.schema(schema).parquet(*folders)


class SnapshotTable(_StoredTable):
    """A table in which each write is a full snapshot."""

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the new snapshot and return the stored rows."""
        return self._write(df, self.versions.next_number())

    def read(self) -> DataFrame:
        latest_version = self.versions.latest()
        return self._read([latest_version], self._schema(latest_version))

    def as_stream(self) -> DataFrame:
        """Read the current snapshot as a stream that emits all rows in its first micro-batch."""
        latest_version = self.versions.latest()
        reader = self.spark.readStream.schema(self._schema(latest_version))
        return reader.parquet(f"{self.versions.folder(latest_version)}/rows")


class AppendTable(_StoredTable):
    """An append-only table with one version per batch."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch and return its stored rows. Idempotent for a given ``batch_id``."""
        versions = self.versions.numbers()
        if batch_id in versions:
            return self._read([batch_id], df.schema)
        return self._write(
            df, max(versions, default=-1) + 1 if batch_id is None else batch_id
        )

    def read(self) -> DataFrame:
        return self._read(self.versions.numbers(), self._schema(self.versions.latest()))


class KeyedTable(_StoredTable):
    """A merge-on-read table in which an upsert replaces all rows of the incoming keys only.

    Write cost depends only on the incoming data. Rows are hash-sharded on the first key column
    and sorted by key, so a single-key lookup opens one shard and skips most of it. Sharding avoids
    the excessive file count of one partition per key.

    Args:
        keys: The key columns that identify the rows to replace.
        split_by: Low-cardinality columns to partition by.
        base: Initial rows, treated as stored before the first write. They are never copied.
        one_row_per_key: Whether keys are unique, in which case reads need no salting for skew.
        shards: Number of shards per write. Defaults to the session's ``spark.sectionqc.shards``,
            or else 256 on a cluster and 2 in local mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("experiment_path",),
        split_by: Sequence[str] = (),
        file_format: str = "parquet",
        base: DataFrame | None = None,
        one_row_per_key: bool = False,
        shards: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.split_by = list(split_by)
        self.file_format = file_format
        self.base = base
        self.one_row_per_key = one_row_per_key
        default_shards = _LOCAL_SHARDS if is_local_mode(spark) else _CLUSTER_SHARDS
        self.shards = shards or int(spark.conf.get(SHARDS_SETTING, str(default_shards)))

    def portion(self, subkey: Column) -> Column:
        """Build the ``repartition_evenly`` shuffle key that allows a ``clustered`` write.

        Each shuffle key maps to one shard, and rows with the same key and ``subkey`` share a
        shuffle key.
        """
        key = col(self.keys[0])
        shard = _compute_shard_id(key, self.shards)
        return struct(shard.alias("shard"), xxhash64(key, subkey).alias("hash"))

    def publish(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Publish ``df`` as a full snapshot and return the stored rows.

        Args:
            clustered: Each input partition holds only a few shards, so no shuffle is needed.
        """
        return self._store(
            df, self.versions.next_number(), whole=True, clustered=clustered
        )

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, clustered: bool = False
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows of its keys, and return the rows written.

        Args:
            keys: All keys to replace; needed if some of them have no rows in ``df``.
            clustered: See ``publish``.
        """
        version = self.versions.next_number()
        return self._store(
            df, version, version == 0 and self.base is None, keys, clustered
        )

    def read(self, key: str | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose first key column equals ``key``."""
        snapshot_version, delta_versions = self._live_versions()
        layers = [(version, self._rows(version, key)) for version in delta_versions]
        if snapshot_version is not None:
            layers.insert(0, (snapshot_version, self._rows(snapshot_version, key)))
        elif self.base is not None:
            layers.insert(0, (-1, self._with_key(self.base, key)))
        else:
            raise FileNotFoundError(
                f"Nothing has been published under {self.versions.root}"
            )
        if not delta_versions:
            return layers[0][1]

        df = _union_layers(layers)
        key_reader = self.spark.read.schema(df.select(*self.keys).schema)
        replaced_keys_df = _union_layers(
            [
                (v, key_reader.parquet(f"{self.versions.folder(v)}/keys"))
                for v in delta_versions
            ]
        )
        latest_by_key = self._with_key(replaced_keys_df, key).groupBy(*self.keys)
        latest_by_key = latest_by_key.agg(F.max("_version").alias("_newest"))
        if self.one_row_per_key:
            joined_df = df.join(latest_by_key, self.keys, "left")
        else:
            joined_df = broadcast_or_salted_join(
                df, latest_by_key, self.keys, df.columns, "left"
            )
        return joined_df.filter("_newest IS NULL OR _newest = _version").select(
            *layers[-1][1].columns
        )

    def compact(self, min_deltas: int = 1) -> None:
        """Compact the table into a new full snapshot if it has at least ``min_deltas`` deltas."""
        _, delta_versions = self._live_versions()
        if len(delta_versions) >= min_deltas:
            self._store(self.read(), delta_versions[-1] + 1, whole=True)

    def _live_versions(self) -> tuple[int | None, list[int]]:
        """Return the latest full snapshot version, if any, and the delta versions after it."""
        delta_versions: list[int] = []
        for version in reversed(self.versions.numbers()):
            if self.versions.notes(version)["whole"]:
                return version, delta_versions
            delta_versions.insert(0, version)
        return None, delta_versions

    def _store(
        self,
        df: DataFrame,
        version: int,
        whole: bool,
        keys: DataFrame | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        shards = self.shards
        partition_cols = [*self.split_by, "shard"]
        sharded_df = df.withColumn(
            "shard", _compute_shard_id(col(self.keys[0]), shards)
        )
        if shards > UNSHUFFLED_SHARDS and not clustered:
            sharded_df = sharded_df.hint("rebalance", *partition_cols)
        metadata = {"schema": df.schema.jsonValue(), "shards": shards, "whole": whole}
        with self.versions.publishing(version, **metadata) as folder:
            writer = sharded_df.sortWithinPartitions(
                *partition_cols, *self.keys
            ).write.partitionBy(*partition_cols)
            writer.save(f"{folder}/rows", self.file_format, ignoreNullFields=False)
            if not whole:
                incoming_df = self._load(folder, df.schema) if keys is None else keys
                incoming_df.select(*self.keys).distinct().write.parquet(
                    f"{folder}/keys"
                )
        return self._load(self.versions.folder(version), df.schema).select(*df.columns)

    def _load(self, folder: str, schema: StructType) -> DataFrame:
        sharded_schema = StructType(list(schema)).add("shard", "integer")
        return self.spark.read.load(f"{folder}/rows", self.file_format, sharded_schema)

    def _rows(self, version: int, key: str | None) -> DataFrame:
        metadata = self.versions.notes(version)
        schema = StructType.fromJson(metadata["schema"])
        df = self._load(self.versions.folder(version), schema)
        if key is not None:
            df = df.filter(
                col("shard") == _compute_shard_id(lit(key), metadata["shards"])
            )
        return self._with_key(df, key).select(*schema.names)

    def _with_key(self, df: DataFrame, key: str | None) -> DataFrame:
        return df if key is None else df.filter(col(self.keys[0]) == key)


def _compute_shard_id(key: Column, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards)).cast("int")


def _union_layers(layers: Sequence[tuple[int, DataFrame]]) -> DataFrame:
    versioned_dfs = (df.withColumn("_version", lit(version)) for version, df in layers)
    return reduce(DataFrame.unionByName, versioned_dfs)
