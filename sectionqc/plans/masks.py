"""Jobs that ingest, generate, clean and export class masks, and process source stain images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectionqc.operators import ingest, masks, stain
from sectionqc.operators.bins import occupied_bins
from sectionqc.operators.metrics import compute_mask_areas
from sectionqc.pipeline import QcPipeline
from sectionqc.sources.files import save_files
from sectionqc.sources.images import decode_images
from sectionqc.sources.stored import KeyedTable, SnapshotTable
from sectionqc.sources.tables import Tables
from sectionqc.workspace import resolve_output_folder, run_concurrently


def mask_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest masks, and report each mask's gaps and unknown classes.

    The ``ingested_masks`` table is partitioned by ``verdict``: 'accepted' holds valid rows and the
    rest hold quarantined rows. Both are updated together, and only for the ingested experiments.
    """
    validated = ingest.validate_masks(Tables(spark, data_dir).checked("mask_bins"))
    folder = resolve_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{folder}/ingested_masks", split_by=["verdict"])
    return ingest.build_mask_report(table.replace(validated))


def region_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mask's tissue, damage, detachment and ventricle areas and percentages."""
    tables = Tables(spark, data_dir)
    return compute_mask_areas(tables["mask_bins"], tables.settings)


def occupancy_mask(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a tissue mask derived from transcript positions, for use when there is no image."""
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/occupancy_masks"
    )
    return table.publish(occupied_bins(tables["transcripts"], tables.settings))


def mask_despeckle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassign isolated misclassified bins to their neighbours' class and write the masks."""
    table = KeyedTable(spark, f"{resolve_output_folder(spark, out_dir)}/cleaned_masks")
    return table.publish(masks.despeckle(Tables(spark, data_dir)["mask_bins"]))


def mask_regenerate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate masks from stain images and transcripts when missing or forced by a request.

    Overwrites those experiments' masks in the ``masks`` table, which later runs with the same
    ``out_dir`` read. Experiments that need a mask but have no usable image are written to
    ``without_image``.
    """
    tables = Tables(spark, data_dir)
    return QcPipeline(tables, resolve_output_folder(spark, out_dir)).refresh_masks(
        tables["run_requests"]
    )


def mask_image_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every mask as black-and-white TIFF files, one per class and page.

    The ``mask_images`` table lists each experiment's current files in its ``image_ref`` column.
    """
    bins = Tables(spark, data_dir)["mask_bins"]
    path = f"{resolve_output_folder(spark, out_dir)}/mask_images"
    saved_files = save_files(masks.draw_mask_pages(bins), path, "experiment_path")
    return KeyedTable(spark, path).replace(
        saved_files.withColumnRenamed("file_path", "image_ref"), bins
    )


def stain_image_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    images: DataFrame | None = None,
) -> DataFrame:
    """Decode stain images into the ``stain_tiles`` table and write errors to ``image_problems``.

    ``images`` has ``experiment_path`` and ``file_path`` columns and defaults to all of the site's
    images. If an experiment's image has an error, its existing tiles are preserved.
    """
    if images is None:
        images = Tables(spark, data_dir).images()
    folder = resolve_output_folder(spark, out_dir)
    tiles, errors = decode_images(images)
    saved_tiles, _ = run_concurrently(
        spark,
        lambda: KeyedTable(spark, f"{folder}/stain_tiles").replace(tiles),
        lambda: SnapshotTable(spark, f"{folder}/image_problems").publish(errors),
    )
    return saved_tiles


def stain_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each stain image's binned z-projection, and quarantine invalid tiles."""
    tiles = Tables(spark, data_dir)["stain_tiles"]
    folder = resolve_output_folder(spark, out_dir)
    stain_bins, _ = run_concurrently(
        spark,
        lambda: KeyedTable(spark, f"{folder}/stain_bins").publish(
            stain.project_to_bins(tiles)
        ),
        lambda: SnapshotTable(spark, f"{folder}/flawed_tiles").publish(
            stain.find_invalid_tiles(tiles)
        ),
    )
    return stain_bins


def stain_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tissue from background in each image by Otsu's method and measure its area."""
    return stain.compute_otsu_thresholds(Tables(spark, data_dir)["stain_tiles"])


def stain_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tile's sharpest plane and flag blurred tissue, which often indicates detachment."""
    return stain.detect_blur(Tables(spark, data_dir)["stain_tiles"])
