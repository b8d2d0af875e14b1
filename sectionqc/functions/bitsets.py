"""Bitsets of transcript ids, stored as 64-bit words.

Instruments assign consecutive ids, so aggregating each word with ``bit_or`` deduplicates them with
up to 64 times fewer shuffled rows than ``distinct``. The result is exact for arbitrary ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_id_bit(transcripts: DataFrame) -> DataFrame:
    """Add the word index (``word``) and bit mask (``bit``) of each ``transcript_id``."""
    return transcripts.selectExpr(
        "*",
        "shiftright(transcript_id, 6) AS word",
        "shiftleft(1L, int(transcript_id & 63)) AS bit",
    )


def explode_id_bits(bitsets: DataFrame) -> DataFrame:
    """Explode each ``ids`` bitset into one row per set bit, with the decoded ``transcript_id``."""
    return (
        bitsets.selectExpr("*", "explode(sequence(0, 63)) AS at")
        .filter("bit_get(ids, at) = 1")
        .selectExpr(*bitsets.columns, "shiftleft(word, 6) + at AS transcript_id")
    )
