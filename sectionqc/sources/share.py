"""Read experiments directly from the instruments' output folders."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectionqc.functions.paths import join_path, parent_folder
from sectionqc.kernels.storage import inspect_files, read_row_group, get_row_group_error
from sectionqc.schemas import REQUIRED_FILES, TABLE_SCHEMAS
from sectionqc.sources.files import get_default_filesystem, require_path
from sectionqc.workspace import (
    create_local_dataframe,
    get_shuffle_partitions,
    stage_as_parquet,
)

# Maximum number of paths passed to Spark's reader. Above this, tasks open the files directly.
LISTED_FILES = 20_000

# Matches the scheme and host of a URI.
_URI_PREFIX_PATTERN = r"\A[^:/]+:(?://[^/]*)?"


def _location(path: str) -> str:
    match = re.match(_URI_PREFIX_PATTERN, path)
    return match[0] if match else ""


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_source_folder(uri_prefix: str) -> Column:
    """Return the folder of each row's source file, with ``uri_prefix`` as its scheme and host."""
    encoded_path = regexp_replace("_metadata.file_path", _URI_PREFIX_PATTERN, "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return concat(lit(uri_prefix), parent_folder(path))


class ShareReader:
    """Reads the ``bundle_files`` and ``transcripts`` tables from instrument output folders.

    Args:
        root: The folder under which ``folders`` searches.
        column_names: Maps table column names to their names in the transcript files, where the
            two differ.
    """

    def __init__(
        self, spark: SparkSession, root: str, column_names: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.root = root
        self._stored_fields = {
            column_names.get(field.name, field.name): field
            for field in TABLE_SCHEMAS["transcripts"]
            if field.name != "experiment_path"
        }
        self._stored = StructType()
        for name, field in self._stored_fields.items():
            self._stored.add(name, field.dataType)

    def folders(self) -> DataFrame:
        """Return the ``experiment_path`` of each folder under the root that has a required file."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(REQUIRED_FILES)}}}"
        )
        listing_df = reader.load(_escape_glob(require_path(self.spark, self.root)))
        folder = _get_source_folder(_location(self.root))
        return listing_df.select(folder.alias("experiment_path")).distinct()

    def files(self, experiments: DataFrame) -> DataFrame:
        """List the experiments' required files, with any ``problem`` found in their footers."""
        schema = StructType(list(TABLE_SCHEMAS["bundle_files"])).add(
            "row_groups", "integer"
        )
        schema.add("problem", "string")
        output_schema = to_arrow_schema(schema)
        read_schema = to_arrow_schema(self._stored)
        default_fs = get_default_filesystem(self.spark)

        def inspect_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = inspect_files(
                    batch["file_path"].to_pylist(), read_schema, default_fs
                )
                yield pa.RecordBatch.from_pylist(list(records), output_schema)

        paths = array(
            *(join_path(col("experiment_path"), name) for name in REQUIRED_FILES)
        )
        paths_df = experiments.select(explode(paths).alias("file_path"))
        repartitioned_df = paths_df.repartition(
            get_shuffle_partitions(self.spark), "file_path"
        ).distinct()
        return stage_as_parquet(repartitioned_df.mapInArrow(inspect_batches, schema))

    def verified(self, files_df: DataFrame) -> DataFrame:
        """Return ``files_df`` with ``problem`` set for each transcript file with a corrupt page.

        Every row group is read here, in parallel, so a corrupt file neither fails the batch nor
        gets partially ingested.
        """
        read_schema = to_arrow_schema(self._stored)
        default_fs = get_default_filesystem(self.spark)

        def validate_row_groups(paths: pa.Array, indices: pa.Array) -> pa.Array:
            groups = zip(paths.to_pylist(), indices.to_pylist())
            return pa.array(
                [
                    get_row_group_error(*group, read_schema, default_fs)
                    for group in groups
                ],
                pa.string(),
            )

        error_expr = arrow_udf(validate_row_groups, "string").asNondeterministic()(
            "file_path", "row_group"
        )
        checked_df = self._row_groups(files_df).withColumn("damage", error_expr)
        errors_df = checked_df.groupBy("file_path").agg(F.min("damage").alias("damage"))
        joined_df = files_df.join(errors_df, "file_path", "left")
        return stage_as_parquet(
            joined_df.withColumn("problem", coalesce("problem", "damage")).drop(
                "damage"
            )
        )

    def transcripts(self, files_df: DataFrame) -> DataFrame:
        """Read the transcript files in ``files_df`` that have no ``problem``."""
        valid_df = files_df.filter("row_groups > 0 AND problem IS NULL")
        path_rows = valid_df.select("file_path").limit(LISTED_FILES + 1).collect()
        if len(path_rows) > LISTED_FILES:
            source_dfs = [self._read_in_tasks(valid_df)]
        else:
            paths_by_prefix = defaultdict(list)
            for (path,) in path_rows:
                paths_by_prefix[_location(path)].append(_escape_glob(path))
            reader = self.spark.read.schema(self._stored)
            source_dfs = [
                reader.parquet(*paths).withColumn(
                    "experiment_path", _get_source_folder(uri_prefix)
                )
                for uri_prefix, paths in paths_by_prefix.items()
            ]
        renamed_cols = [
            col(name).alias(field.name) for name, field in self._stored_fields.items()
        ]
        result_df = create_local_dataframe(self.spark, [], TABLE_SCHEMAS["transcripts"])
        for source_df in source_dfs:
            result_df = result_df.unionByName(
                source_df.select("experiment_path", *renamed_cols)
            )
        return result_df

    def _row_groups(self, files_df: DataFrame) -> DataFrame:
        row_groups_df = files_df.filter("row_groups > 0").selectExpr(
            "file_path", "explode(sequence(0, row_groups - 1)) AS row_group"
        )
        return row_groups_df.repartition(
            get_shuffle_partitions(self.spark), *row_groups_df.columns
        )

    def _read_in_tasks(self, files_df: DataFrame) -> DataFrame:
        read_schema = to_arrow_schema(self._stored)
        default_fs = get_default_filesystem(self.spark)

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in (group for batch in batches for group in batch.to_pylist()):
                folder = group["file_path"].rpartition("/")[0]
                for rows in read_row_group(*group.values(), read_schema, default_fs):
                    yield rows.append_column(
                        "experiment_path", pa.repeat(folder, len(rows))
                    )

        schema = StructType(list(self._stored)).add("experiment_path", "string")
        return self._row_groups(files_df).mapInArrow(read_batches, schema)
