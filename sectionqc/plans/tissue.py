"""Jobs that analyse tissue regions and detect damage, detachment and fragmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectionqc.operators import shapes, tissue
from sectionqc.operators.genes import compute_ventricle_enrichment
from sectionqc.sources.tables import Tables


def on_tissue_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each experiment's filtered transcripts on intact tissue, off it and outside the mask."""
    tables = Tables(spark, data_dir)
    return tissue.count_on_tissue(
        tables["transcripts"], tables["mask_bins"], tables.settings
    )


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare density and height across mask classes to quantify the impact of defects."""
    tables = Tables(spark, data_dir)
    return tissue.compute_density_by_region(
        tables["transcripts"], tables["mask_bins"], tables.settings
    )


def mask_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mask with the tissue inferred from transcript occupancy."""
    tables = Tables(spark, data_dir)
    inputs = tables["transcripts"], tables["mask_bins"]
    return tissue.compare_with_occupancy(*inputs, tables.settings)


def tile_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiles of intact tissue with much lower density than their neighbours."""
    tables = Tables(spark, data_dir)
    return tissue.find_dropout_tiles(
        tables["transcripts"], tables["mask_bins"], tables.settings
    )


def tissue_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each section into connected components to detect fragmentation."""
    tables = Tables(spark, data_dir)
    return shapes.find_fragments(tables["transcripts"], tables.settings)


def tissue_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty regions enclosed by tissue to estimate damage without an image."""
    tables = Tables(spark, data_dir)
    return shapes.find_holes(tables["transcripts"], tables.settings)


def defect_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List damaged or detached regions to distinguish large tears from small, scattered defects."""
    tables = Tables(spark, data_dir)
    return shapes.find_defects(tables["mask_bins"], tables.settings)


def defect_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density by distance from defects to measure how far their effect extends."""
    tables = Tables(spark, data_dir)
    inputs = tables["transcripts"], tables["mask_bins"]
    return shapes.compute_density_by_defect_distance(*inputs, tables.settings)


def ventricle_marker_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate ventricles by finding bins enriched for the configured marker genes."""
    tables = Tables(spark, data_dir)
    return tissue.find_marker_bins(
        tables["transcripts"], tables.marker_genes(), tables.settings
    )


def ventricle_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment whole ventricles by region growing from strong marker signal into weak signal."""
    tables = Tables(spark, data_dir)
    return shapes.grow_ventricles(
        tables["transcripts"], tables.marker_genes(), tables.settings
    )


def ventricle_gene_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured markers against the masks and find other ventricle-enriched genes."""
    tables = Tables(spark, data_dir)
    inputs = tables["transcripts"], tables["mask_bins"]
    return compute_ventricle_enrichment(*inputs, tables.marker_genes(), tables.settings)
