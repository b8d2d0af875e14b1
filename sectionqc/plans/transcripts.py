"""Jobs that ingest, filter, count and summarise transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectionqc.operators import calls, genes, ingest, overviews
from sectionqc.operators.metrics import compute_transcript_densities
from sectionqc.operators.skew import repartition_evenly
from sectionqc.operators.summaries import get_known_panels
from sectionqc.sources.stored import AppendTable, KeyedTable
from sectionqc.sources.tables import Tables
from sectionqc.workspace import resolve_output_folder


def transcript_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest transcripts, and count each experiment's rows by verdict.

    The ``transcripts`` table is partitioned by ``verdict``: 'accepted' holds valid rows and the
    rest hold quarantined rows. Both are updated together, and only for the ingested experiments.
    """
    raw_transcripts = Tables(spark, data_dir).checked("transcripts")
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/transcripts",
        split_by=["verdict"],
    )
    # One shuffle detects duplicates and partitions the output, unless duplicates must be
    # pre-aggregated to avoid skew.
    partition_key = table.portion(ingest.transcript_id_bucket())
    is_balanced = ingest.is_balanced(raw_transcripts, partition_key)
    validated = ingest.validate_transcripts(
        raw_transcripts, partition_key if is_balanced else None
    )
    return ingest.build_transcript_report(
        table.replace(validated, clustered=is_balanced)
    )


def filtered_transcripts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the high-confidence gene calls used as input for downstream analysis."""
    tables = Tables(spark, data_dir)
    filtered = calls.filter_transcripts(tables["transcripts"], tables.settings)
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/filtered_transcripts"
    )
    # Repartition before writing: each task sorts its output, and a compressed input split has too
    # many rows to sort in one task.
    partition_key = table.portion(ingest.transcript_id_bucket())
    if not ingest.is_balanced(filtered, partition_key):
        return table.publish(filtered)
    return table.publish(
        repartition_evenly(filtered, partition_key).drop("_task"), clustered=True
    )


def transcript_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's filtered transcript count, gene count and density without a mask."""
    tables = Tables(spark, data_dir)
    return compute_transcript_densities(tables["transcripts"], tables.settings)


def qv_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retention of gene and control calls at each candidate quality cutoff."""
    return calls.sweep_qv_cutoffs(Tables(spark, data_dir)["transcripts"])


def qv_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call quality quantiles per experiment, separately for genes and controls."""
    return calls.estimate_quality_quantiles(Tables(spark, data_dir)["transcripts"])


def control_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's false call rate from its control features."""
    tables = Tables(spark, data_dir)
    return calls.compute_false_call_rates(tables["transcripts"], tables.settings)


def fov_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields of view with a much lower pass rate than the rest of their experiment."""
    tables = Tables(spark, data_dir)
    return calls.compute_fov_pass_rates(tables["transcripts"], tables.settings)


def seam_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find molecules that were counted twice where two fields of view overlap."""
    tables = Tables(spark, data_dir)
    return calls.find_seam_pairs(tables["transcripts"], tables.settings)


def _compute_gene_counts(tables: Tables) -> DataFrame:
    return genes.gene_counts(tables["transcripts"], tables.settings)


def gene_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transcript count and density per experiment and gene."""
    tables = Tables(spark, data_dir)
    return genes.compute_gene_densities(
        _compute_gene_counts(tables), tables["mask_bins"], tables.settings
    )


def panel_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each experiment's gene counts with those of its panel to detect sample swaps."""
    tables = Tables(spark, data_dir)
    return genes.compute_panel_correlations(
        _compute_gene_counts(tables), get_known_panels(tables["bundle_files"])
    )


def gene_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genes that are nearly absent in one experiment of a panel, a sign of probe failure."""
    tables = Tables(spark, data_dir)
    return genes.find_gene_dropouts(
        _compute_gene_counts(tables), get_known_panels(tables["bundle_files"])
    )


def density_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write section density maps at six zoom levels, queryable by experiment and ``edge_um``."""
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/density_maps",
        split_by=["edge_um"],
    )
    return table.publish(overviews.density_maps(tables["transcripts"], tables.settings))


def transcript_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic uniform sample of 500 transcripts per experiment for scatter previews."""
    tables = Tables(spark, data_dir)
    return overviews.sample_for_preview(tables["transcripts"], tables.settings)


def coverage_counts_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_no: int | None = None,
) -> DataFrame:
    """Estimate distinct genes and covered bins from sketches appended with each delivery.

    Files are identified by path and content digest, so reprocessing is idempotent and earlier
    files need not be retained. Raises ``ValueError`` if ``delivery_no`` was already used for
    different files.
    """
    tables = Tables(spark, data_dir)
    sketch_table = AppendTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/coverage_sketches"
    )
    new_sketches = overviews.build_coverage_sketches(
        tables.with_source_file("transcripts"), tables.settings
    )
    if sketch_table.exists():
        new_sketches = new_sketches.join(
            sketch_table.read(), ["source_file", "experiment_path", "digest"], "anti"
        )
    if delivery_no in sketch_table.versions.numbers() and not new_sketches.isEmpty():
        raise ValueError(
            f"Delivery {delivery_no} is already stored, with other transcripts."
        )
    sketch_table.append(new_sketches, delivery_no)
    return overviews.estimate_coverage(sketch_table.read())
