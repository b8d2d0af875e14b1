"""Read input tables from a folder that stores each as ``<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sectionqc.operators.ingest import ACCEPTED
from sectionqc.operators.skew import build_experiment_prefilter
from sectionqc.operators.summaries import filter_files_by_name
from sectionqc.schemas import IMAGE_FILE, TABLE_SCHEMAS
from sectionqc.sources.files import FileSystemClient, require_columns, require_path
from sectionqc.sources.lookups import (
    read_config_json,
    read_instruments_json,
    read_panels_json,
    settings_from_config,
)
from sectionqc.sources.share import ShareReader
from sectionqc.sources.stored import KeyedTable
from sectionqc.sources.tracker import Tracker
from sectionqc.workspace import create_local_dataframe

_JSON_LOOKUP_READERS = {
    "panels": read_panels_json,
    "instruments": read_instruments_json,
}

# Copied files keep old timestamps, and the file source would skip those older than a week.
_UNLIMITED_FILE_AGE = "36500d"


class Tables:
    """Reads the input tables with their declared schemas: ``Tables(spark, folder)["panels"]``.

    The two lookups may be given as ``panels.json`` and ``instruments.json`` instead. An optional
    ``config.json`` holds ``Settings``, overrides for the ``qc_config`` table, and these keys:

    - ``stored_tables``: maps an input table to the path of a job output to read in its place.
    - ``read_output_folders``: read files and transcripts from the instruments' output folders,
      using the column mapping in ``transcript_columns``. Masks are then optional.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystemClient(spark, self.folder)
        config_path = f"{self.folder}/config.json"
        self.config = (
            read_config_json(spark, config_path)
            if self._files.exists(config_path)
            else {}
        )
        self.settings = settings_from_config(self.config)
        self._stored: dict[str, str] = self.config.get("stored_tables", {})
        self._share = None
        if self.config.get("read_output_folders"):
            column_names = self.config.get("transcript_columns", {})
            self._share = ShareReader(spark, self.settings.output_root, column_names)

    def __getitem__(self, name: str) -> DataFrame:
        override_df = self._from_elsewhere(name)
        return self._from_parquet(name) if override_df is None else override_df

    def has(self, name: str) -> bool:
        return name in self._stored or self._files.exists(self._path(name))

    def checked(self, name: str) -> DataFrame:
        """Read the table, checking its files for missing columns that would be read as null."""
        if (override_df := self._from_elsewhere(name)) is not None:
            return override_df
        df = self._from_parquet(name)
        require_columns(self.spark, self._path(name), df.columns)
        return df

    def with_source_file(self, name: str) -> DataFrame:
        """Read the table with a ``source_file`` column; '' unless it is Parquet in this folder."""
        if (override_df := self._from_elsewhere(name)) is not None:
            return override_df.withColumn("source_file", lit(""))
        return self._from_parquet(name).withColumn(
            "source_file", col("_metadata.file_path")
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the Parquet table as a stream that also picks up files added later."""
        path = require_path(self.spark, self._path(name))
        # The file source requires a folder or a glob, so a single file is matched with a glob.
        source_path = (
            path if self._files.is_folder(path) else f"{self.folder}/{{{name}}}.parquet"
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return reader.parquet(source_path)

    def bundles(self, experiments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``bundle_files`` and ``transcripts`` covering at least the given experiments.

        Files read from output folders also have a ``problem`` column, set if they are unusable.
        """
        if self._share is None:
            return self["bundle_files"], self["transcripts"]
        files_df = self._share.verified(self._share.files(experiments))
        return files_df, self._share.transcripts(files_df)

    def has_images(self) -> bool:
        """Return whether the site has stain images, in its output folders or in ``stain_files``."""
        return self._share is not None or self.has("stain_files")

    def images(self, experiments: DataFrame | None = None) -> DataFrame:
        """Return the ``experiment_path`` and ``file_path`` of the stain images for ``experiments``
        (default: all). Includes ``content`` if the site has a ``stain_files`` table."""
        if self.has("stain_files"):
            files_df = self["stain_files"]
        elif self._share and experiments is not None:
            files_df = self._share.files(experiments).select("file_path")
        else:
            files_df = self["bundle_files"].select("file_path")
        if experiments is None:
            return filter_files_by_name(files_df, IMAGE_FILE)
        images_df = filter_files_by_name(
            build_experiment_prefilter(experiments)(files_df, IMAGE_FILE), IMAGE_FILE
        )
        return images_df.join(experiments, "experiment_path", "semi")

    def stores(self, name: str) -> bool:
        """Return whether the site reads a job's output in place of this input table."""
        return name in self._stored

    def tracker(self, default_path: str, with_csv: bool = False) -> Tracker:
        """Return the site's tracker, seeded from this folder's tracker table if there is one."""
        path = self._stored.get("qc_tracker", default_path)
        return Tracker(self.spark, path, self._path("qc_tracker"), with_csv)

    def marker_genes(self) -> list[str]:
        """Return the configured ventricle marker genes, deduplicated and sorted."""
        genes = self._setting("ventricle_genes_list") or []
        return sorted({name for name in genes if isinstance(name, str)})

    def titles(self) -> dict[str, str]:
        """Return the configured figure title for each metric."""
        raw_titles = self._setting("title_dict") or {}
        return {
            metric: str(title)
            for metric, title in raw_titles.items()
            if title is not None
        }

    def _setting(self, name: str) -> Any:
        if name in self.config:
            return self.config[name]
        row = self["qc_config"].filter(col("setting") == name).first()
        return None if row is None else json.loads(row.value_json)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _from_parquet(self, name: str) -> DataFrame:
        path = require_path(self.spark, self._path(name))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def _from_elsewhere(self, name: str) -> DataFrame | None:
        """Read the table from an alternate source, or return None to use this folder's Parquet."""
        if name == "qc_tracker" and name in self._stored:
            return self.tracker(self._stored[name]).read()
        if name in self._stored:
            df = KeyedTable(self.spark, self._stored[name]).read()
            valid_df = (
                df.filter(col("verdict") == ACCEPTED) if "verdict" in df.columns else df
            )
            return valid_df.select(*TABLE_SCHEMAS[name].names)
        if name in _JSON_LOOKUP_READERS and self._files.exists(
            json_path := f"{self.folder}/{name}.json"
        ):
            return _JSON_LOOKUP_READERS[name](self.spark, json_path)
        if self._share and name in ("bundle_files", "transcripts"):
            files_df = self._share.files(self._share.folders())
            if name == "bundle_files":
                return files_df
            return self._share.transcripts(self._share.verified(files_df))
        if self._share and name in ("mask_bins", "qc_config") and not self.has(name):
            return create_local_dataframe(self.spark, [], TABLE_SCHEMAS[name])
        return None
