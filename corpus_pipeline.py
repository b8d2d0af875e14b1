"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the columns of ``docs``. Edge cases are handled by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from sectionqc.llm.frames import WORD_PATTERN
from sectionqc.llm.line_dedup import remove_similar_lines
from sectionqc.llm.mixing import mix_sources
from sectionqc.llm.packing import tokenize_and_chunk, assign_to_sequences
from sectionqc.llm.quality_rules import evaluate_quality_rules, drop_rejected_documents
from sectionqc.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from sectionqc.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from sectionqc.workspace import stage_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_rejected_documents(
        docs, evaluate_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents this leaves without words."""
    renamed_docs = _rename_extra_columns(docs)
    cleaned = remove_similar_lines(renamed_docs, threshold=0.8)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", length)
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return cleaned.filter(should_keep).select(renamed_docs.columns).toDF(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group."""
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources in proportion to the square root of their size, then shuffle.

    Oversampled documents keep their original ``doc_id``.
    """
    renamed_docs = _rename_extra_columns(docs)
    return (
        mix_sources(renamed_docs, temperature=2.0)
        .select(renamed_docs.columns)
        .toDF(*docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per chunk."""
    packed = assign_to_sequences(
        tokenize_and_chunk(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename non-standard columns so they cannot collide with an operator's output columns."""
    standard_columns = ("doc_id", "text", "source", "n_chars")
    names = (
        name if name in standard_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_similar_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
