"""Validation and deduplication of incoming transcripts and masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, shiftright, when

from sectionqc.functions.grid import has_position
from sectionqc.operators.skew import repartition_evenly
from sectionqc.schemas import MASK_CLASSES

ACCEPTED = "accepted"
TRANSCRIPT_VERDICTS = ("repeated", "no_position", "no_quality", "no_feature", ACCEPTED)
MAX_QV = 40

# A bucket is skewed if it exceeds both this row count and _SKEW_FACTOR times the average size.
CROWDED_ROWS = 5_000_000
_SKEW_FACTOR = 4


def _deduplicate_with_verdict(
    df: DataFrame, verdict: Column, bucket: Column | None = None
) -> DataFrame:
    """Return each distinct row with its ``verdict``, plus one 'repeated' row if it has duplicates.

    ``n_rows`` is the number of input rows that each output row represents.
    """
    partitioned = df if bucket is None else repartition_evenly(df, bucket)
    return (
        partitioned.groupBy(*partitioned.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_verdict", verdict)
        .selectExpr(
            *df.columns,
            "stack(2, _verdict, 1L, 'repeated', _copies - 1) AS (verdict, n_rows)",
        )
        .filter("n_rows > 0")
    )


def transcript_id_bucket() -> Column:
    """Bucket transcript IDs into ranges of 65,536, so duplicates share a bucket."""
    return shiftright("transcript_id", 16)


def is_balanced(transcripts: DataFrame, bucket: Column) -> bool:
    """Return True if no bucket is skewed, for example by a heavily duplicated transcript."""
    bucket_sizes = transcripts.groupBy(bucket).count()
    max_size, avg_size = bucket_sizes.agg(F.max("count"), avg("count")).first()
    return max_size is None or max_size <= max(CROWDED_ROWS, _SKEW_FACTOR * avg_size)


def validate_transcripts(
    transcripts: DataFrame, bucket: Column | None = None
) -> DataFrame:
    """Label transcripts with ``TRANSCRIPT_VERDICTS``. Controls and low-quality calls are valid.

    If given, ``bucket`` partitions the deduplication shuffle. Duplicates must share a bucket.
    """
    verdict = (
        when(~has_position(), "no_position")
        .when(expr(f"qv IS NULL OR qv NOT BETWEEN 0 AND {MAX_QV}"), "no_quality")
        .when(expr("is_gene IS NULL OR coalesce(feature_name, '') = ''"), "no_feature")
        .otherwise(ACCEPTED)
    )
    return _deduplicate_with_verdict(transcripts, verdict, bucket)


def build_transcript_report(validated: DataFrame) -> DataFrame:
    """Count each experiment's input rows, in total and by verdict."""
    return validated.groupBy("experiment_path").agg(
        F.sum("n_rows").alias("n_read"),
        *(
            expr(f"sum(if(verdict = '{verdict}', n_rows, 0)) AS n_{verdict}")
            for verdict in TRANSCRIPT_VERDICTS
        ),
    )


def validate_masks(masks: DataFrame) -> DataFrame:
    """Label mask bins as 'accepted' or 'unknown_class', and their duplicates as 'repeated'."""
    is_known_class = col("mask_class").isin(*MASK_CLASSES)
    return _deduplicate_with_verdict(
        masks, when(is_known_class, ACCEPTED).otherwise("unknown_class")
    )


def build_mask_report(validated: DataFrame) -> DataFrame:
    """Report each mask's row and bin counts, bounding box, and number of bins missing within it."""
    return (
        validated.groupBy("experiment_path")
        .agg(
            F.sum("n_rows").alias("n_read"),
            expr("count_if(verdict != 'repeated') AS n_bins"),
            expr("count_if(verdict = 'unknown_class') AS n_rejected"),
            *(
                expr(f"{bound}(bin_{axis}) AS {bound}_{axis}")
                for axis in "xy"
                for bound in ("min", "max")
            ),
        )
        .withColumn(
            "n_gaps",
            expr("try_multiply(max_x - min_x + 1, max_y - min_y + 1) - n_bins"),
        )
    )
