"""End-to-end QC runs, from requests or folder listings to records, tracker updates and figures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from sectionqc.operators.reports import end_of_run_report
from sectionqc.operators.skew import lookup_join
from sectionqc.operators.tracker import get_leading_rows
from sectionqc.pipeline import QcPipeline, Request, request_table
from sectionqc.schemas import RECORD_FIELDS
from sectionqc.sources.tables import Tables
from sectionqc.sources.tracker import Tracker
from sectionqc.workspace import resolve_output_folder, run_concurrently


def _create_pipeline(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> QcPipeline:
    return QcPipeline(Tables(spark, data_dir), resolve_output_folder(spark, out_dir))


def qc_run_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: Iterable[Request | str] | None = None,
) -> DataFrame:
    """Compute QC metrics for each request, reporting failures in ``status`` without aborting.

    ``requests`` lists the experiments and any overrides. Defaults to the ``run_requests`` table.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    run_requests = (
        pipeline.inputs["run_requests"]
        if requests is None
        else request_table(spark, requests)
    )
    return pipeline.run(run_requests, track=False).select(
        "request_id", "status", *RECORD_FIELDS
    )


def qc_run_to_tracker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tracker_dir: str | None = None,
) -> DataFrame:
    """Run all requests, upsert the results into the tracker and export it as CSV.

    Uses the tracker at ``tracker_dir`` if provided, and returns all tracker rows. Existing values
    are never overwritten.
    """
    tracker = None if tracker_dir is None else Tracker(spark, tracker_dir)
    pipeline = QcPipeline(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir), tracker
    )
    pipeline.run(pipeline.inputs["run_requests"])
    pipeline.export_tracker()
    return pipeline.tracker.read()


def qc_run_from_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: Iterable[Request | str] | None = None,
) -> DataFrame:
    """Decode stain images, generate masks, compute metrics, update the tracker and render figures.

    A mask is generated only if the request forces it or the experiment has none; ``mask_source``
    records which case applied. Unreadable transcripts or an unreadable required image fail only
    the affected request.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    run_requests = (
        pipeline.inputs["run_requests"]
        if requests is None
        else request_table(spark, requests)
    )
    results = pipeline.run(run_requests, from_images=True)
    run_concurrently(
        spark,
        pipeline.export_tracker,
        lambda: pipeline.draw_figures(pipeline.write_figures(results)),
    )
    return results.select("request_id", "status", "mask_source", *RECORD_FIELDS)


def qc_output_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and track all requests, and write records, figures and masks to one folder per barcode.

    Returns one row per file. The ``request_folders`` table maps each request to its folder.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    results = pipeline.run(pipeline.inputs["run_requests"])
    return run_concurrently(
        spark, lambda: pipeline.write_folders(results), pipeline.export_tracker
    )[0]


def qc_run_single(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request: Request | None = None,
    create_tracker: bool = False,
) -> DataFrame:
    """Run one experiment, update the tracker and return the newly computed record.

    Defaults to the experiment with the most transcripts. Returns no rows if the experiment has no
    transcripts.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    if request is None:
        transcript_counts = (
            pipeline.inputs["transcripts"].groupBy("experiment_path").count()
        )
        largest = transcript_counts.orderBy(desc("count"), "experiment_path").first()
        request = largest and Request(largest.experiment_path)
    if request is None:
        empty_results = pipeline.evaluate(request_table(spark, []))
        results = empty_results.withColumn("tracker_action", lit(""))
    else:
        results = pipeline.run_one(request, create_tracker)
    return results.filter("status = 'ok'").select(
        *RECORD_FIELDS, "tracker_action", "qc_output_path"
    )


def qc_run_fresh_deployment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a site: create its tracker if missing and run QC on every folder on the share."""
    folder = resolve_output_folder(spark, out_dir)
    pipeline = QcPipeline(
        Tables(spark, data_dir), folder, Tracker(spark, f"{folder}/tracker")
    )
    requests = pipeline.discover()
    pipeline.tracker.create()
    pipeline.run(requests)
    return pipeline.tracker.read()


def qc_run_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pause_at: str = "2025-01-01",
) -> DataFrame:
    """Process a backlog in two attempts, skipping already completed requests on the second.

    The first attempt processes requests made before ``pause_at``. Returns each request's attempt
    and status, joined to the final tracker values for its barcode.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    requests = pipeline.inputs["run_requests"]
    pipeline.resume(
        requests.filter(col("requested_at") < lit(pause_at).cast("timestamp_ntz"))
    )
    progress = pipeline.resume(requests)

    tracker_columns = ["tracker_seq", "filtered_transcript_count", "damage_percent"]
    tracker_rows = get_leading_rows(pipeline.tracker.read(), *tracker_columns[1:])
    return lookup_join(progress, tracker_rows, ["barcode"], ["request_id"]).selectExpr(
        *progress.columns,
        *(f"if(status = 'ok', {name}, null) AS {name}" for name in tracker_columns),
    )


def qc_run_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and track all requests, then compare each result with the species distributions.

    Returns one row per request, figure panel and cohort. The cohorts include the current batch.
    """
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    return pipeline.write_figures(pipeline.run(pipeline.inputs["run_requests"]))


def qc_figure_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run and track all requests, render their figures as SVG files, and return the file paths."""
    pipeline = _create_pipeline(spark, data_dir, out_dir)
    results = pipeline.run(pipeline.inputs["run_requests"])
    return pipeline.draw_figures(pipeline.write_figures(results))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key metrics of each successful request as human-readable text."""
    pipeline = _create_pipeline(spark, data_dir, None)
    return end_of_run_report(pipeline.evaluate(pipeline.inputs["run_requests"]))
