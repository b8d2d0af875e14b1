"""Data quality audit jobs for the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectionqc.operators import audits
from sectionqc.operators.metrics import compute_transcript_counts
from sectionqc.sources.tables import Tables


def tracker_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracker rows with inconsistent counts, areas, percentages or densities."""
    return audits.find_rule_violations(Tables(spark, data_dir)["qc_tracker"])


def tracker_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by field and software version, and those QC results could backfill."""
    tables = Tables(spark, data_dir)
    return audits.compute_completeness(tables["qc_tracker"], tables["qc_results"])


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming values that conflict with retained ones and that an upsert would discard."""
    tables = Tables(spark, data_dir)
    return audits.find_discarded_values(tables["qc_tracker"], tables["qc_results"])


def tracker_recompute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored counts with recomputed ones, since a re-run never overwrites a stale value."""
    tables = Tables(spark, data_dir)
    recomputed_counts = compute_transcript_counts(
        tables["transcripts"], tables.settings
    )
    return audits.count_drift(tables["qc_tracker"], recomputed_counts)


def version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how counts shift between software versions on the same experiments."""
    return audits.version_shifts(Tables(spark, data_dir)["qc_results"])
