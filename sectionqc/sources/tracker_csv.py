"""CSV import and export of the tracker, for users and tools outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, ifnull, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from sectionqc.operators.ordering import with_row_number
from sectionqc.operators.skew import salted_join
from sectionqc.operators.tracker import ADDED_FIELDS
from sectionqc.schemas import RECORD_SCHEMA, RECORD_FIELDS
from sectionqc.sources.files import VersionStore, require_path
from sectionqc.workspace import checkpoint

# RFC 4180 quoting without trimming, so that every value survives a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so this limits how many records one task reads back.
_RECORDS_PER_FILE = 1_000_000


def write_csv(
    tracker_df: DataFrame, folder: str, added_columns: Sequence[str] = ()
) -> None:
    """Write the 21 record fields and ``added_columns`` as CSV to a new folder.

    Every part file has a header. Reading the files in name order preserves the tracker's row order.
    """
    added_exprs = (col(ADDED_FIELDS)[name] for name in added_columns)
    sorted_df = tracker_df.orderBy("tracker_seq").select(*RECORD_FIELDS, *added_exprs)
    writer = sorted_df.toDF(*RECORD_FIELDS, *added_columns).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(folder)


def export_csv(tracker_df: DataFrame, root: str) -> str:
    """Publish the 21 record fields as a new CSV version under ``root`` and return its folder."""
    versions = VersionStore(tracker_df.sparkSession, root)
    version = versions.next_number()
    with versions.publishing(version) as folder:
        write_csv(tracker_df, f"{folder}/rows")
    return f"{versions.folder(version)}/rows"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at or under ``path`` into the ``tracker_csv_lines`` schema."""
    text_df = spark.read.text(
        require_path(spark, path), recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines_df = checkpoint(
        with_row_number(
            checkpoint(text_df), ["file_name", "block", "position"], "place"
        )
    )
    offsets_df = lines_df.groupBy("file_name").agg(F.min("place").alias("start"))
    return salted_join(lines_df, offsets_df, ["file_name"], ["place"]).selectExpr(
        "file_name", "place - start + 1 AS line_no", "line_text"
    )


def read_added_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names that follow the 21 record fields in a tracker CSV header."""
    reader = spark.read.options(**(_CSV_OPTIONS | {"header": False}), multiLine=True)
    header = [
        name or "" for name in reader.csv(require_path(spark, path)).first() or ()
    ]
    if tuple(header[: len(RECORD_FIELDS)]) != RECORD_FIELDS:
        raise ValueError(f"{path} doesn't begin with the tracker's columns.")
    return header[len(RECORD_FIELDS) :]


def read_csv(
    spark: SparkSession, path: str, added_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a tracker CSV, adding a 1-based row number as ``row_no``.

    If ``added_columns`` is given, their values are returned in the ``added_values`` array, with ''
    for empty cells. A missing path, mismatched header or malformed line raises an error.
    """
    # Added columns are read by position, since their names may differ only in case.
    aliases = [f"added_{index}" for index in range(len(added_columns or ()))]
    schema = StructType(
        [*RECORD_SCHEMA, *(StructField(name, StringType()) for name in aliases)]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=bool(aliases)
    )
    records_df = reader.csv(require_path(spark, path)).select(
        *RECORD_FIELDS,
        array(*(ifnull(name, lit("")) for name in aliases))
        .cast("array<string>")
        .alias("added_values"),
        col("_metadata.file_name"),
        monotonically_increasing_id().alias("position"),
    )
    output_columns = (
        [*RECORD_FIELDS] if added_columns is None else [*RECORD_FIELDS, "added_values"]
    )
    numbered_df = with_row_number(
        checkpoint(records_df), ["file_name", "position"], "row_no"
    )
    return numbered_df.select("row_no", *output_columns)
