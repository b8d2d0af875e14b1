"""The shared tracker: one QC record per row, stored as versioned Parquet snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from sectionqc.schemas import TRACKER_SCHEMA
from sectionqc.sources.files import FileSystemClient, VersionStore
from sectionqc.sources.tracker_csv import write_csv


@dataclass(frozen=True)
class TrackerSnapshot:
    """The tracker's rows and metadata at one version.

    Attributes:
        used_seq: The highest sequence number used by earlier versions.
        added_columns: The columns added by edits, in order.
        is_merged: Whether a merge wrote this version.
    """

    rows: DataFrame
    version: int
    used_seq: int | None = None
    added_columns: Sequence[str] = ()
    has_csv: bool = False
    is_merged: bool = False

    def last_seq(self) -> int:
        """Return the highest sequence number used so far, or 0 if the tracker never had a row."""
        max_row = self.rows.select("tracker_seq").orderBy(desc("tracker_seq")).first()
        return max(
            (seq for seq in (self.used_seq, max_row and max_row[0]) if seq is not None),
            default=0,
        )


class Tracker:
    """Reads and publishes the tracker at ``path``.

    A missing tracker usually means a wrong path, so only ``create`` initializes one.

    Args:
        seed: A Parquet table to read as the tracker until the first version is published.
        with_csv: Write a CSV copy in each version, so that both formats are updated atomically.
            Once a version has one, all later versions do, regardless of the publisher.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        with_csv: bool = False,
    ) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path)
        self.seed = seed
        self.with_csv = with_csv

    def exists(self) -> bool:
        return bool(self.versions.numbers()) or self._has_seed()

    def require(self) -> Tracker:
        """Return the tracker, or raise ``FileNotFoundError`` if it doesn't exist."""
        if not self.exists():
            locations = " or ".join(filter(None, [self.versions.root, self.seed]))
            raise FileNotFoundError(
                f"No tracker at {locations}; check the path, or create one."
            )
        return self

    def create(self) -> bool:
        """Create an empty tracker if none exists, and return whether it was created."""
        if self.exists():
            return False
        empty_df = self.spark.range(0, numPartitions=1).to(TRACKER_SCHEMA)
        self.publish(empty_df, TrackerSnapshot(empty_df, version=-1))
        return True

    def snapshot(self) -> TrackerSnapshot:
        versions = self.require().versions.numbers()
        if not versions:
            return TrackerSnapshot(
                self.spark.read.schema(TRACKER_SCHEMA).parquet(self.seed), version=-1
            )
        metadata = self.versions.notes(versions[-1])
        df = self._rows(versions[-1], StructType.fromJson(metadata.pop("schema")))
        return TrackerSnapshot(df, versions[-1], **metadata)

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def csv_folder(self) -> str:
        """Return the folder of the current version's CSV copy."""
        snapshot = self.snapshot()
        if not snapshot.has_csv:
            raise FileNotFoundError(
                f"The tracker at {self.versions.root} keeps no CSV copy."
            )
        return f"{self.versions.folder(snapshot.version)}/csv"

    def publish(
        self,
        df: DataFrame,
        base_snapshot: TrackerSnapshot,
        used_seq: int | None = None,
        added_columns: Sequence[str] = (),
        is_merged: bool = False,
    ) -> DataFrame:
        """Publish ``df`` as the next tracker version and return the stored rows.

        To prevent lost updates, raises ``ConcurrentWriteError`` if another job has published since
        ``base_snapshot`` was read. ``used_seq`` prevents reuse of deleted rows' sequence numbers.
        New names in ``added_columns`` are appended after the existing ones.
        """
        version = base_snapshot.version + 1
        metadata = {
            "schema": df.schema.jsonValue(),
            "used_seq": base_snapshot.used_seq if used_seq is None else used_seq,
            "added_columns": list(
                dict.fromkeys([*base_snapshot.added_columns, *added_columns])
            ),
            "has_csv": self.with_csv or base_snapshot.has_csv,
            "is_merged": is_merged,
        }
        with self.versions.publishing(version, **metadata) as folder:
            df.write.parquet(f"{folder}/rows")
            if metadata["has_csv"]:
                written_df = self.spark.read.schema(df.schema).parquet(f"{folder}/rows")
                write_csv(written_df, f"{folder}/csv", metadata["added_columns"])
        return self._rows(version, df.schema)

    def _has_seed(self) -> bool:
        return self.seed is not None and FileSystemClient(self.spark, self.seed).exists(
            self.seed
        )

    def _rows(self, version: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.versions.folder(version)}/rows"
        )
