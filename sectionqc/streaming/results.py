"""Streaming jobs for QC results and manual edits, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    nullif,
    struct,
)

from sectionqc.functions.values import empty_as_null, finite_or_null
from sectionqc.operators.cohorts import (
    QUALITY_METRICS,
    unpivot_cohort_metrics,
    compute_tail_thresholds,
    with_cohort,
)
from sectionqc.operators.edits import latest_cell_aggregates
from sectionqc.operators.tracker import (
    first_non_null_aggregates,
    get_leading_rows,
    replace_matching_cells,
)
from sectionqc.schemas import DENSITY_FIELD, RECORD_FIELDS, VALUE_FIELDS
from sectionqc.sources.stored import AppendTable, KeyedTable, SnapshotTable
from sectionqc.sources.tables import Tables
from sectionqc.sources.tracker import Tracker
from sectionqc.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_stream,
    upsert_stream,
)
from sectionqc.upkeep import merge_records
from sectionqc.workspace import checkpoint, resolve_output_folder

WINDOW_DAYS = 7


def _read_distinct_results(
    tables: Tables, pace: TriggerConfig, *fields: str
) -> DataFrame:
    results_df = tables.stream("qc_results", pace.files_per_batch)
    return results_df.select("run_seq", *fields).dropDuplicates(["run_seq"])


def stream_tracker_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streaming QC results into ``live_tracker``, keeping one row per barcode.

    Stored values are preserved. An empty cell takes the value from the earliest run that has one,
    so a late-arriving result overrides a later run's value. The first batch seeds the state with
    a tracker snapshot taken on first start; subsequent batches process only their own barcodes.

    If the site has a stored tracker, each batch also publishes its changes there, making them
    visible to other jobs. Cells modified by another writer in the meantime are not overwritten.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    initial_snapshot = SnapshotTable(spark, f"{folder}/starting_tracker")
    if not initial_snapshot.exists():
        initial_snapshot.publish(tables["qc_tracker"])
    records_df = initial_snapshot.as_stream().unionByName(
        _read_distinct_results(tables, pace, *RECORD_FIELDS), allowMissingColumns=True
    )
    merged_df = (
        empty_as_null(records_df.filter("barcode != ''"))
        .groupBy("barcode")
        .agg(
            expr(f"min_by(struct({', '.join(VALUE_FIELDS)}), tracker_seq) AS stored"),
            F.min("tracker_seq").alias("tracker_seq"),
            count("run_seq").alias("n_runs"),
            F.min("run_seq").alias("first_run"),
            *first_non_null_aggregates(VALUE_FIELDS, "run_seq"),
        )
        .selectExpr(
            "barcode",
            *(f"coalesce(stored.{name}, {name}) AS {name}" for name in VALUE_FIELDS),
            "tracker_seq",
            "n_runs",
            "first_run",
            "stored",
        )
    )
    table = KeyedTable(
        spark, f"{folder}/live_tracker", ["barcode"], one_row_per_key=True
    )

    def sync_tracker(batch_df: DataFrame, batch_no: int) -> DataFrame:
        if tables.stores("qc_tracker"):
            batch_df = checkpoint(batch_df)
            _publish_changes(
                tables.tracker(f"{folder}/tracker"),
                batch_df.filter("n_runs > 0"),
                table,
            )
        return batch_df.drop("first_run", "stored")

    return upsert_stream(merged_df, table, pace, sync_tracker)


def _publish_changes(tracker: Tracker, df: DataFrame, live_table: KeyedTable) -> None:
    """Diff the pending rows in ``df`` against ``live_table`` and merge the changes into the
    tracker. Replays are idempotent, because cells that were already updated are skipped.
    """
    old_values = col("stored")
    if live_table.exists():
        previous_df = live_table.read().select(
            "barcode", struct(*VALUE_FIELDS).alias("earlier")
        )
        df, old_values = df.join(previous_df, "barcode", "left"), coalesce(
            "earlier", "stored"
        )
    changed_values = (
        nullif(name, old_values[name]).alias(name) for name in VALUE_FIELDS
    )
    changes_df = checkpoint(
        df.select("barcode", *changed_values, old_values.alias("was"), "first_run")
    )
    if not changes_df.isEmpty():
        merge_records(
            tracker,
            changes_df,
            "first_run",
            lambda stored_df: replace_matching_cells(stored_df, changes_df),
        )


def stream_tracker_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each cell's latest edit into ``edited_cells`` and look up its target tracker row."""
    tables = Tables(spark, data_dir)
    cell_keys = ["barcode", "field_name"]
    targets_df = get_leading_rows(tables["qc_tracker"])
    cells_df = (
        tables.stream("tracker_edits", pace.files_per_batch)
        .dropDuplicates(["edit_seq"])
        .groupBy(*cell_keys)
        .agg(*latest_cell_aggregates(), count("*").alias("n_edits"))
    )
    path = f"{resolve_output_folder(spark, out_dir)}/edited_cells"
    current_df = upsert_stream(
        cells_df, KeyedTable(spark, path, cell_keys, one_row_per_key=True), pace
    )
    return current_df.join(targets_df, "barcode", "left").select(
        *cell_keys, "tracker_seq", "edit_seq", "cell_value", "n_edits"
    )


def stream_instrument_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track instrument throughput and quality over 7-day sliding windows in ``instrument_weeks``."""
    fields = (
        "finished_at",
        "instrument",
        "filtered_transcript_count",
        DENSITY_FIELD,
        "damage_percent",
    )
    windows_df = (
        _read_distinct_results(Tables(spark, data_dir), pace, *fields)
        .withColumn("days_back", explode(lit(list(range(WINDOW_DAYS)))))
        .groupBy(
            expr("coalesce(instrument, '') AS instrument"),
            expr("date_sub(date(finished_at), days_back) AS window_start"),
        )
        .agg(
            count("*").alias("n_runs"),
            F.sum("filtered_transcript_count").alias("n_transcripts"),
            avg(finite_or_null(DENSITY_FIELD)).alias("mean_density"),
            F.max(finite_or_null("damage_percent")).alias("max_damage"),
        )
    )
    path = f"{resolve_output_folder(spark, out_dir)}/instrument_weeks"
    table = KeyedTable(
        spark, path, ["instrument", "window_start"], one_row_per_key=True
    )
    return upsert_stream(windows_df, table, pace)


def stream_cohort_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append to ``alerts`` when a result is in the worst 5% of historical values for its species.

    The ``alert_limits`` thresholds are computed from the tracker on first start and then reused.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    thresholds = SnapshotTable(spark, f"{folder}/alert_limits")
    if not thresholds.exists():
        thresholds.publish(compute_tail_thresholds(tables["qc_tracker"]))
    results_df = tables.stream("qc_results", pace.files_per_batch)
    alerts_df = (
        with_cohort(
            unpivot_cohort_metrics(results_df, QUALITY_METRICS, "run_seq", "barcode"),
            thresholds.read(),
        )
        .filter(
            f"if(metric = '{DENSITY_FIELD}', metric_value < limit_value, metric_value > limit_value)"
        )
        .select(
            "run_seq", "metric", "barcode", "species", "metric_value", "limit_value"
        )
    )
    new_alerts_df = alerts_df.dropDuplicates(["run_seq", "metric"])
    return append_stream(new_alerts_df, AppendTable(spark, f"{folder}/alerts"), pace)
