"""Jobs that discover experiments and resolve their metadata without reading transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectionqc.operators import catalog, summaries
from sectionqc.pipeline import QcPipeline
from sectionqc.sources.tables import Tables
from sectionqc.workspace import checkpoint, resolve_output_folder


def _resolve_requests(tables: Tables) -> DataFrame:
    return catalog.resolve_experiment_paths(tables["run_requests"], tables.settings)


def experiment_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the barcode, panel, species, instrument and imaging date for each request.

    Request values take precedence. Each barcode's latest record is stored as JSON under ``info``.
    """
    tables = Tables(spark, data_dir)
    lookups = tables["bundle_files"], tables["panels"], tables["instruments"]
    experiment_info = catalog.with_experiment_info(
        _resolve_requests(tables), *lookups
    ).select("request_id", *catalog.INFO_FIELDS)
    checkpointed_info = checkpoint(experiment_info)
    QcPipeline(tables, resolve_output_folder(spark, out_dir)).store_barcode_records(
        "info", checkpointed_info
    )
    return checkpointed_info


def path_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the input, output folder and tracker paths for each request.

    Each barcode's latest record is stored as JSON under ``paths``.
    """
    tables = Tables(spark, data_dir)
    paths = catalog.with_paths(_resolve_requests(tables), tables.settings)
    QcPipeline(tables, resolve_output_folder(spark, out_dir)).store_barcode_records(
        "paths", paths
    )
    return paths.select("request_id", *catalog.PATH_FIELDS)


def input_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each requested folder's input files as present or missing before an expensive run."""
    tables = Tables(spark, data_dir)
    return catalog.check_required_files(
        _resolve_requests(tables), tables["bundle_files"]
    )


def folder_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the barcode and imaging date from each requested folder name."""
    return catalog.parse_folder_names(Tables(spark, data_dir)["run_requests"])


def barcode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes shared by multiple folders, which would map to the same tracker row."""
    return catalog.find_barcode_collisions(_resolve_requests(Tables(spark, data_dir)))


def unprocessed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List folders with a missing or incomplete tracker record, to process in the next batch."""
    tables = Tables(spark, data_dir)
    return catalog.find_unprocessed(tables["bundle_files"], tables["qc_tracker"])


def metrics_panel_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each experiment's gene panel from its summary file, handling header variations."""
    return summaries.detect_panels(Tables(spark, data_dir)["bundle_files"])


def metrics_summary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all summary files into one long-format table of field names and values."""
    return summaries.extract_summary_fields(Tables(spark, data_dir)["bundle_files"])


def unmapped_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List detected panels with no species mapping so they can be added to the lookup table."""
    tables = Tables(spark, data_dir)
    return summaries.find_panels_without_species(
        tables["bundle_files"], tables["panels"]
    )
