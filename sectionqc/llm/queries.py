"""Run each corpus operator with production parameters on full Parquet tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from sectionqc.llm.embedding_dedup import find_near_duplicate_vectors
from sectionqc.llm.frames import assign_fold, text_or_empty
from sectionqc.llm.language_id import identify_languages, fit_language_models
from sectionqc.llm.line_dedup import remove_similar_lines
from sectionqc.llm.mixing import mix_sources
from sectionqc.llm.packing import tokenize_and_chunk, assign_to_sequences
from sectionqc.llm.quality_classifier import score_quality
from sectionqc.llm.quality_rules import evaluate_quality_rules
from sectionqc.llm.simhash import find_near_duplicate_groups
from sectionqc.llm.suffix_dedup import remove_repeated_passages
from sectionqc.llm.token_counts import count_tokens
from sectionqc.sources.files import FileSystemClient

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
_LONE_FILE_BYTES = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, whose first column is its ID.

    A single file of a few megabytes would use only one core, so it is repartitioned across all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if FileSystemClient(spark, path).size(path) not in _LONE_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 50+ bytes; return removal counts and the remaining text's hash."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and rule results, with cutoffs certified per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    results = evaluate_quality_rules(docs, labels).drop("text_hash")
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of equal size, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=2.0)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at Hamming radius 3."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, radius=3)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(3) == 1
    return score_quality(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, group and representative flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
