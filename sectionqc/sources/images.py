"""Decode stain image files (multi-page TIFF and OME-TIFF) into ``stain_tiles`` rows.

An image can be many gigabytes, so work is parallelized by chunk rather than by file. A first pass
reads only the TIFF directories (IFDs). The chunks are then repartitioned, each task reads and
downsamples its own byte ranges, and a shuffle merges the partial sums of each tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectionqc.kernels.storage import open_file
from sectionqc.kernels.tiff import (
    BAD_FILE_ERRORS,
    read_chunk_bytes,
    list_chunks,
    downsample_chunk,
)
from sectionqc.operators.skew import broadcast_or_salted_join
from sectionqc.operators.stain import PIXEL_UM, TILE_EDGE_PIXELS
from sectionqc.schemas import TILE_KEYS
from sectionqc.sources.files import get_default_filesystem
from sectionqc.workspace import get_shuffle_partitions, stage_as_parquet

_SOURCE_SCHEMA = "experiment_path string, file_path string, problem string, z_plane int"
_CHUNK_SCHEMA = f"""{_SOURCE_SCHEMA}, offset long, length long, data binary, dtype string, is_deflated boolean,
    is_differenced boolean, stored_width long, first array<long>, shape array<long>,
    origin_um array<double>, pixel_um array<double>"""
_TILE_PART_SCHEMA = (
    f"{_SOURCE_SCHEMA}, tile_x long, tile_y long, light array<long>, n array<long>"
)

# Chunks in the same byte range of this size share a partition, so tasks do long sequential reads.
_RUN_BYTES = 16 << 20
_ROWS_PER_BATCH = 512
# A task flushes its partial sums once it has buffered this many tiles.
_MAX_OPEN_TILES = 20_000


class DecodedImages(NamedTuple):
    """The tiles of the valid images, and the first ``problem`` of each invalid file."""

    tiles: DataFrame
    problems: DataFrame


def _map_rows(
    df: DataFrame, transform: Callable[[list[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply the generator ``transform`` to each Arrow batch, passing rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result for batch in batches for result in transform(batch.to_pylist())
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def decode_images(files_df: DataFrame, pixel_um: float | None = None) -> DecodedImages:
    """Decode images into tiles for each ``experiment_path``.

    Images are read from ``content`` if ``files_df`` has that column, otherwise from ``file_path``.
    Higher resolutions are downsampled by averaging, lower ones are upsampled by repetition, and
    tiles that extend beyond the image are padded with black. Only chunks absent from the file
    produce no tiles. An experiment may have several files with different stage positions; if any
    of them is invalid, the experiment gets no tiles at all.

    Args:
        pixel_um: Fallback pixel size for files that don't specify one. Without it, such files
            are unreadable.
    """
    spark = files_df.sparkSession
    has_content = "content" in files_df.columns
    default_fs = get_default_filesystem(spark)

    def discover_chunks(entries: list[dict]) -> Iterator[dict]:
        for entry in entries:
            try:
                if has_content:
                    file = pa.BufferReader(entry.pop("content") or b"")
                    for chunk in list_chunks(file, pixel_um):
                        yield entry | chunk | {"data": read_chunk_bytes(file, chunk)}
                else:
                    with open_file(entry["file_path"], default_fs) as file:
                        yield from (
                            entry | chunk for chunk in list_chunks(file, pixel_um)
                        )
            except BAD_FILE_ERRORS as error:
                yield entry | {"problem": str(error)}

    def sum_tile_parts(
        chunks: Iterator[dict], file: pa.NativeFile | None
    ) -> Iterator[tuple]:
        partial_sums = defaultdict(int)
        for chunk in chunks:
            if chunk["problem"] is not None:
                raise ValueError(chunk["problem"])
            data = chunk["data"] if has_content else read_chunk_bytes(file, chunk)
            for tile_xy, part in downsample_chunk(
                data, chunk, PIXEL_UM, TILE_EDGE_PIXELS
            ):
                partial_sums[(*tile_xy, chunk["z_plane"])] += part
            if len(partial_sums) >= _MAX_OPEN_TILES:
                yield from partial_sums.items()
                partial_sums.clear()
        yield from partial_sums.items()

    def downsample_batch(chunks: list[dict]) -> Iterator[dict]:
        for (experiment, path), file_chunks in groupby(
            chunks, itemgetter("experiment_path", "file_path")
        ):
            source = {"experiment_path": experiment, "file_path": path}
            try:
                with (
                    nullcontext() if has_content else open_file(path, default_fs)
                ) as file:
                    for (x, y, z), (sums, counts) in sum_tile_parts(file_chunks, file):
                        yield dict(
                            source, tile_x=x, tile_y=y, z_plane=z, light=sums, n=counts
                        )
            except BAD_FILE_ERRORS as error:
                yield source | {"problem": str(error)}

    num_partitions = get_shuffle_partitions(spark)
    source_cols = ["experiment_path", "file_path"]
    entries_df = (
        files_df.select(*source_cols, "content")
        if has_content
        else files_df[source_cols].repartition(num_partitions)
    )
    chunks_df = (
        _map_rows(entries_df, discover_chunks, _CHUNK_SCHEMA)
        .repartition(num_partitions, "file_path", expr(f"offset div {_RUN_BYTES}"))
        .sortWithinPartitions("file_path", "offset")
    )
    parts_df = stage_as_parquet(
        _map_rows(chunks_df, downsample_batch, _TILE_PART_SCHEMA)
    )
    problems_by_file = parts_df.dropna(subset="problem").groupBy(*source_cols)
    problems_df = problems_by_file.agg(F.min("problem").alias("problem"))
    invalid_df = problems_df.select("experiment_path").distinct()
    valid_df = broadcast_or_salted_join(
        parts_df, invalid_df, ["experiment_path"], TILE_KEYS, "anti"
    )
    return DecodedImages(_merge_tile_parts(valid_df), problems_df)


def _merge_tile_parts(parts_df: DataFrame) -> DataFrame:
    """Merge partial sums into tile pixels. A tile has at most one part per overlapping chunk."""

    def build_sum_sql(field: str) -> str:
        return f"""aggregate(slice(parts.{field}, 2, size(parts)), parts[0].{field},
            (so_far, part) -> zip_with(so_far, part, (a, b) -> a + b))"""

    brightness_sql = "(light, n) -> int(rint(light / greatest(n, 1) / 257))"
    return (
        parts_df.groupBy(*TILE_KEYS, "z_plane")
        .agg(collect_list(struct("light", "n")).alias("parts"))
        .selectExpr(
            *TILE_KEYS,
            "z_plane",
            f"zip_with({build_sum_sql('light')}, {build_sum_sql('n')}, {brightness_sql}) AS pixels",
        )
    )
