"""Find near-duplicate groups by exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared by Hamming
distance (XOR and popcount), unless their popcounts differ by more than the radius. To avoid
quadratic cost in the corpus size, tiles are built within buckets: fingerprints within the radius
differ in at most that many bit blocks, so they share a bucket in at least one of a few hash tables
(Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sectionqc.llm.components import (
    LINK_SCHEMA,
    find_connected_components,
    contract_to_stars,
)
from sectionqc.llm.frames import (
    doc_id,
    salted_left_join,
    stage_side_table,
    text_or_empty,
)
from sectionqc.workspace import stage_as_parquet

_SEED = 42
_CELL_KEY = ["table", "bucket", "ones"]


def compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise strict majority of the shingle hashes as eight little-endian bytes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit SimHash as ``bits``.

    ASCII letters are lowercased. Shingles, including duplicates, are space-joined and hashed with
    XXH64. Text shorter than ``shingle_words`` forms one shingle; text with no words hashes to zero.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = b"".join(
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": np.frombuffer(bits, "<i8")}
            )

    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(hash_batches, "doc_id long, bits long")


def bucket_masks(count: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match on at least one.
    Each has enough bits to split ``count`` fingerprints into buckets of about ``bucket_size``.
    """
    n_bits = min(math.ceil(math.log2(max(count / bucket_size, 1))), (64 - radius) // 2)
    if not n_bits:
        return [0]
    blocks_per_mask = next(
        n for n in range(1, 65) if math.ceil(n_bits / n) * (n + radius) <= 64
    )
    block_width = math.ceil(n_bits / blocks_per_mask)
    blocks = [
        ((1 << block_width) - 1) << block_width * i
        for i in range(blocks_per_mask + radius)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_tiles(
    unique_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    masks = bucket_masks(unique_fingerprints.count(), radius, 4 * tile_size)
    buckets = array(*(col("bits").bitwiseAND(lit(mask).cast("long")) for mask in masks))
    bucketed = unique_fingerprints.select(
        "node",
        "bits",
        bit_count("bits").alias("ones"),
        posexplode(buckets).alias(*_CELL_KEY[:2]),
    )
    tile_counts = bucketed.groupBy(*_CELL_KEY).agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    bucketed = bucketed.join(
        stage_side_table(tile_counts.filter("tiles > 1")), _CELL_KEY, "left"
    )
    tile_id = zeroifnull(pmod(xxhash64("bits"), col("tiles"))).alias("tile")
    tiles = bucketed.groupBy(*_CELL_KEY, tile_id).agg(
        collect_list(struct("node", "bits")).alias("all")
    )
    return stage_as_parquet(tiles.select(*_CELL_KEY, "tile", "all.node", "all.bits"))


def _find_links(tiles: DataFrame, radius: int) -> DataFrame:
    """Compare candidate tile pairs, emitting star-contracted edges instead of all matching pairs."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                nodes, bits, other_nodes, other_bits = (
                    field.values.to_numpy() for field in pair
                )
                within_radius = (
                    np.bitwise_count((bits[:, None] ^ other_bits).view(np.uint64))
                    <= radius
                )
                rows, columns = np.divmod(
                    np.flatnonzero(within_radius), len(other_bits)
                )
                left, right = nodes[rows], other_nodes[columns]
                if (is_edge := left != right).any():
                    yield pa.record_batch(
                        contract_to_stars(left[is_edge], right[is_edge])
                    )

    # Skip tile pairs whose popcounts differ by more than the radius, since they cannot match.
    probes = tiles.withColumn("gap", explode(sequence(lit(0), lit(radius))))
    probes = probes.withColumn("ones", col("ones") + col("gap"))
    # Include the other tile's ID in the join key to spread a skewed cell across many tasks.
    max_tile_ids = tiles.groupBy(*_CELL_KEY).agg(F.max("tile").alias("last_tile"))
    first_tile = when(col("gap") == 0, col("tile")).otherwise(0)
    pairs = (
        probes.join(max_tile_ids, _CELL_KEY)
        .withColumn("other_tile", explode(sequence(first_tile, "last_tile")))
        .join(
            tiles.toDF(*_CELL_KEY, "other_tile", "other_node", "other_bits"),
            [*_CELL_KEY, "other_tile"],
        )
    )
    return pairs.select("node", "bits", "other_node", "other_bits").mapInArrow(
        compare_tiles, LINK_SCHEMA
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` reachable through
    edges of Hamming distance at most ``radius``. ``tile_size`` affects only performance.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must lie between 0 and 31.")
    fingerprints = stage_as_parquet(fingerprints.select("doc_id", "bits"))
    unique_fingerprints = stage_as_parquet(
        fingerprints.dropna().groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    roots = find_connected_components(
        _find_links(
            _build_tiles(unique_fingerprints, radius, tile_size), radius
        ).distinct()
    )
    groups = unique_fingerprints.join(roots, "node", "left").select(
        "bits", coalesce("root", "node").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    joined = salted_left_join(fingerprints, groups, "bits", "doc_id")
    return joined.select("doc_id", "bits", component_id.alias("component_id"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Null, empty and blank texts have a zero fingerprint and are matched like any other. Rows with a
    null ``doc_id`` get a fingerprint but are not grouped, so their ``component_id`` is null.
    """
    groups = group_fingerprints(compute_fingerprints(docs, shingle_words), radius)
    hex_fingerprint = lpad(lower(F.hex("bits")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that are their group's representative or belong to no group."""
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stage_side_table(duplicate_ids), "doc_id", "left_anti")
