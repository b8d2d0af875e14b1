"""Input file validation and atomic publishing of output folders."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, split_part

from sectionqc.kernels.storage import find_missing_columns, swap_folders, write_files
from sectionqc.workspace import get_shuffle_partitions, stage_as_parquet

_NOTES_FILE = "_notes.json"


class ConcurrentWriteError(RuntimeError):
    """Another job published the same version first; read again and retry."""


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return an absolute path, resolving relative paths against the working directory."""
        if path.startswith("/"):
            return path
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the file size in bytes, or 0 for a folder."""
        status = self._system.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else 0

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def rename(self, source: str, target: str) -> bool:
        return self._system.rename(self._path(source), self._path(target))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; fails if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it doesn't exist."""
    if not FileSystemClient(spark, path).exists(path):
        raise FileNotFoundError(f"No such input: {path}")
    return path


def require_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any Parquet file at ``path`` is missing one of ``columns``."""
    missing_udf = arrow_udf(
        lambda uris: find_missing_columns(uris, columns), "array<string>"
    )
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(col("_metadata.file_path").alias("uri"))
    checked_df = files_df.withColumn("missing", missing_udf.asNondeterministic()("uri"))
    if invalid_file := checked_df.filter("size(missing) > 0").orderBy("uri").first():
        raise ValueError(
            f"{invalid_file.uri} lacks the columns {', '.join(invalid_file.missing)}"
        )


def get_default_filesystem(spark: SparkSession) -> str:
    """Return the URI of the file system used for paths without a scheme."""
    return spark._jsc.hadoopConfiguration().get("fs.defaultFS")


def save_files(df: DataFrame, root: str, key_col: str) -> DataFrame:
    """Write each row to a file, replacing ``file_name`` and ``content`` with its ``file_path``.

    Tasks write the files lazily, when the result is computed, into a new folder under ``root``
    with one subfolder per value of ``key_col``. Nothing references the files until the result is
    stored, and task retries are idempotent.
    """
    folder = FileSystemClient(df.sparkSession, root).absolute(
        f"{root}/files-{uuid.uuid4().hex}"
    )
    written_df = df.withColumn(
        "file_path", _write_file_expr(df.sparkSession, folder, key_col)
    )
    return written_df.drop("file_name", "content")


def _write_file_expr(spark: SparkSession, folder: str, key_col: str) -> Column:
    default_fs = get_default_filesystem(spark)
    write_udf = arrow_udf(
        lambda *columns: write_files(*columns, folder, default_fs), "string"
    )
    return write_udf.asNondeterministic()(key_col, "file_name", "content")


def replace_folders(df: DataFrame, root: str, key_col: str) -> DataFrame:
    """Overwrite each key's folder under ``root`` with the files (``file_name``, ``content``) in
    ``df``. Returns the rows with ``folder_name`` in place of ``content``.

    All files are staged before any folder changes. Replaced folders are archived under
    ``<root>_history``, and the folders of other keys are not touched.
    """
    spark = df.sparkSession
    root, default_fs = FileSystemClient(spark, root).absolute(
        root
    ), get_default_filesystem(spark)
    run_dir = (
        f"{root}_history/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    folder_name = split_part(
        _write_file_expr(spark, f"{run_dir}/new", key_col), lit("/"), lit(-2)
    )
    written_df = stage_as_parquet(
        df.withColumn("folder_name", folder_name).drop("content")
    )

    def swap_batch(folder_names: pa.Array) -> pa.Array:
        return swap_folders(
            folder_names, f"{run_dir}/new", root, f"{run_dir}/replaced", default_fs
        )

    folders_df = written_df.select("folder_name").repartition(
        get_shuffle_partitions(spark), "folder_name"
    )
    swap_expr = arrow_udf(swap_batch, "string").asNondeterministic()("folder_name")
    folders_df.distinct().select(swap_expr).write.format("noop").mode("append").save()
    return written_df


class VersionStore:
    """Manages the version folders ``<root>/version=0``, ``version=1`` and so on.

    A version is written to a staging folder and then renamed into place. Readers never see a
    partial version, a failed write changes nothing, and no stored file is ever overwritten or
    deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark, self.root)

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in self.files.names_in(self.root)
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def latest(self) -> int:
        """Return the latest version number, or raise ``FileNotFoundError`` if there is none."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        return versions[-1]

    def folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata that the writer recorded for a version."""
        return json.loads(self.files.read_text(f"{self.folder(version)}/{_NOTES_FILE}"))

    @contextmanager
    def publishing(self, version: int, **notes: Any) -> Iterator[str]:
        """Yield a staging folder and commit it as ``version`` if the block succeeds."""
        staging_name = f"pending-{uuid.uuid4().hex}"
        staging_dir = f"{self.root}/{staging_name}"
        target_dir = self.folder(version)
        yield staging_dir
        self.files.write_text(f"{staging_dir}/{_NOTES_FILE}", json.dumps(notes))
        # If a concurrent writer commits first, the rename nests the staging folder in the target.
        if (
            self.files.exists(target_dir)
            or not self.files.rename(staging_dir, target_dir)
            or self.files.exists(f"{target_dir}/{staging_name}")
        ):
            raise ConcurrentWriteError(f"{target_dir} was published by another job")
