"""Streaming jobs for incoming instrument files, transcripts and user QC requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    expr,
    grouping,
    lit,
    when,
)

from sectionqc.functions.bitsets import with_id_bit
from sectionqc.functions.paths import last_segment, parent_folder
from sectionqc.operators import ingest
from sectionqc.operators.bins import get_count_contributions
from sectionqc.operators.metrics import transcript_count_aggregates, with_densities
from sectionqc.operators.skew import (
    broadcast_or_salted_join,
    build_experiment_prefilter,
    compute_task_count,
)
from sectionqc.pipeline import QcPipeline
from sectionqc.schemas import BIN_KEYS, DENSITY_FIELD, REQUIRED_FILES
from sectionqc.settings import Settings
from sectionqc.sources.stored import AppendTable, KeyedTable
from sectionqc.sources.tables import Tables
from sectionqc.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_stream,
    upsert_stream,
    replace_and_compact,
)
from sectionqc.workspace import checkpoint, resolve_output_folder, stage_as_parquet


def stream_qc_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run QC on incoming requests and append one full record per request to ``outcomes``.

    Each batch evaluates only the experiments it references. Failures are stored with their reason.
    """
    tables = Tables(spark, data_dir)
    pipeline = QcPipeline(tables, resolve_output_folder(spark, out_dir))
    requests_df = tables.stream("run_requests", pace.files_per_batch)
    table = AppendTable(spark, f"{pipeline.out_dir}/outcomes")
    return append_stream(requests_df, table, pace, pipeline.evaluate).select(
        "request_id",
        "status",
        "barcode",
        "species",
        "gene_panel",
        "filtered_transcript_count",
        "n_genes",
        DENSITY_FIELD,
        "damage_percent",
        "detachment_percent",
    )


def stream_bundle_readiness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track files landing on the file share to detect when a folder has all required QC inputs.

    ``readiness`` holds every folder's status. Each ready folder is appended to ``work_list`` once.
    """
    folder = resolve_output_folder(spark, out_dir)
    file_no = array_position(lit(list(REQUIRED_FILES)), last_segment("file_path"))
    readiness_df = (
        Tables(spark, data_dir)
        .stream("bundle_files", pace.files_per_batch)
        .withColumn("file_no", file_no.cast("int"))
        .filter("file_no > 0 AND contains(file_path, '/')")
        .groupBy(parent_folder("file_path").alias("experiment_path"))
        .agg(
            F.min("modified_at").alias("first_file_at"),
            expr(
                "bit_count(bit_or(if(size_bytes > 0, shiftleft(1, file_no), 0))) AS n_present"
            ),
            F.max("modified_at").alias("last_file_at"),
        )
        .withColumn("is_ready", col("n_present") == len(REQUIRED_FILES))
        .withColumn("ready_at", expr("if(is_ready, last_file_at, null)"))
        .drop("last_file_at")
    )
    work_list = AppendTable(spark, f"{folder}/work_list")
    table = KeyedTable(spark, f"{folder}/readiness", one_row_per_key=True)

    def enqueue_ready_folders(batch_df: DataFrame, batch_no: int) -> DataFrame:
        changed_df = checkpoint(batch_df)
        ready_df = changed_df.filter("is_ready").select("experiment_path", "ready_at")
        if table.exists():
            ready_df = ready_df.join(
                table.read().filter("is_ready"), "experiment_path", "anti"
            )
        work_list.append(ready_df, batch_no)
        return changed_df

    return upsert_stream(readiness_df, table, pace, enqueue_ready_folders)


def _deduplicate_molecules(
    batch_df: DataFrame,
    buckets_df: DataFrame,
    previous_df: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Deduplicate molecules within the batch and against the ID bitsets in ``previous_df``.

    A single shuffle by ID bucket co-locates duplicates and previously seen IDs. It also keeps each
    bucket in one partition, so its counts are partially aggregated before the next shuffle.
    ``buckets_df`` holds the batch's row ``count`` per bucket.
    """
    n_rows, max_bucket_size = buckets_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    df = get_count_contributions(batch_df, settings, "transcript_id")
    if max_bucket_size > ingest.CROWDED_ROWS:
        # Deduplicate before repartitioning so a heavily duplicated molecule can't skew one task.
        df = df.distinct()
    if previous_df is not None:
        bitsets_df = previous_df.filter("word IS NOT NULL").selectExpr(
            "experiment_path", "shiftleft(word, 6) AS transcript_id", "ids AS seen"
        )
        df = df.unionByName(bitsets_df, allowMissingColumns=True)
        n_rows += bitsets_df.count()
    bucket_keys = ["experiment_path", "run"]
    molecules_df = with_id_bit(
        df.withColumn("run", ingest.transcript_id_bucket())
        .repartition(compute_task_count(batch_df.sparkSession, n_rows), *bucket_keys)
        .distinct()
    )
    if previous_df is None:
        return molecules_df
    seen_bits = bit_or("seen").over(Window.partitionBy("word", *bucket_keys))
    return molecules_df.withColumn("seen", seen_bits).filter(
        "passed IS NOT NULL AND coalesce(seen & bit, 0) = 0"
    )


def _aggregate_molecules(molecules_df: DataFrame) -> DataFrame:
    """Aggregate distinct molecules into per-bin counts, per-gene counts and ID bitsets.

    The bitsets store one bit per molecule ID in 64-bit words. They detect duplicate deliveries
    using a small fraction of the space a state store would need.
    """
    grouping_sets = [
        list(BIN_KEYS),
        ["experiment_path", "gene"],
        ["experiment_path", "word"],
    ]
    return molecules_df.groupingSets(grouping_sets, *BIN_KEYS, "gene", "word").agg(
        (grouping("bin_x") == 0).alias("by_bin"),
        F.sum("passed").alias("n"),
        when(grouping("word") == 0, bit_or("bit")).alias("ids"),
    )


def stream_transcript_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each experiment's transcript count, gene count and density.

    Each batch's new molecules are merged into the per-experiment aggregates in ``tallies``, which
    are rolled up into ``live_metrics``. Previously processed transcripts are never reread.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    aggregates_table = KeyedTable(spark, f"{folder}/tallies")

    def update_metrics(batch_df: DataFrame, batch_no: int) -> DataFrame:
        buckets_df = checkpoint(
            batch_df.groupBy("experiment_path", ingest.transcript_id_bucket()).count()
        )
        previous_df = None
        if aggregates_table.exists():
            affected_df = checkpoint(buckets_df.select("experiment_path").distinct())
            join_keys = ["experiment_path"]
            stored_df = build_experiment_prefilter(affected_df)(aggregates_table.read())
            previous_df = stage_as_parquet(
                broadcast_or_salted_join(
                    stored_df, affected_df, join_keys, stored_df.columns, "semi"
                )
            )
        merged_df = _aggregate_molecules(
            _deduplicate_molecules(batch_df, buckets_df, previous_df, tables.settings)
        )
        if previous_df is not None:
            merged_df = (
                merged_df.unionByName(previous_df)
                .groupBy(*BIN_KEYS, "gene", "word", "by_bin")
                .agg(F.sum("n").alias("n"), bit_or("ids").alias("ids"))
            )
        totals_df = (
            replace_and_compact(aggregates_table, merged_df)
            .groupBy("experiment_path")
            .agg(
                F.sum(bit_count("ids")).alias("n_molecules"),
                *transcript_count_aggregates(tables.settings),
            )
        )
        return with_densities(totals_df, "occupied_area").drop("transcript_density_um2")

    transcripts_df = tables.stream("transcripts", pace.files_per_batch).drop(
        "z_um", "fov_name"
    )
    table = KeyedTable(spark, f"{folder}/live_metrics", one_row_per_key=True)
    return upsert_stream(transcripts_df, table, pace, update_metrics)
