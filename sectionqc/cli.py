"""Command-line interface to run QC, maintain the tracker, plot figures, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sectionqc.distributions import Figure, save_distribution
from sectionqc.jobs import JOBS
from sectionqc.operators.reports import end_of_run_report
from sectionqc.pipeline import QcPipeline, Request, request_table
from sectionqc.session import build_session
from sectionqc.sources.tables import Tables
from sectionqc.streaming.runner import TriggerConfig
from sectionqc.upkeep import import_csv, get_quarantine_table, restore_csv, set_cell

_MAX_DISPLAY_ROWS = 20


def _build_pipeline(spark: SparkSession, args: argparse.Namespace) -> QcPipeline:
    tables = Tables(spark, args.data_dir)
    tracker = tables.tracker(f"{args.out_dir}/tracker", with_csv=True)
    pipeline = QcPipeline(tables, args.out_dir, tracker)
    if args.init_tracker:
        pipeline.tracker.create()
    pipeline.tracker.require()
    return pipeline


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> int:
    pipeline = _build_pipeline(spark, args)
    overrides = args.barcode, args.species, args.gene_panel
    flags = args.force_mask, args.pixel_classification, args.figures
    requests = request_table(
        spark, [Request(name, *overrides, *flags) for name in args.experiments]
    )
    has_tiles = pipeline.inputs.has("stain_tiles")
    from_images = pipeline.inputs.has_images() and not has_tiles
    if args.pixel_classification and not from_images and (args.force_mask or has_tiles):
        pipeline.refresh_masks(requests)
    outcomes = pipeline.run(requests, from_images=from_images)
    pipeline.write_folders(outcomes)
    folders = pipeline.table("request_folders").read().drop("barcode")
    report = (
        end_of_run_report(outcomes).drop("qc_output_path").join(folders, "request_id")
    )
    report.orderBy("request_id").show(
        len(args.experiments), truncate=False, vertical=True
    )
    print(f"Tracker as CSV: {pipeline.tracker.csv_folder()}")
    failures = pipeline.table("failures").read()
    if failures.isEmpty():
        return 0
    failures.show(len(args.experiments), truncate=False, vertical=True)
    return 1


def _set_cell(spark: SparkSession, args: argparse.Namespace) -> int:
    tracker = _build_pipeline(spark, args).tracker
    set_cell(tracker, args.barcode, args.field, args.value)
    print(f"Tracker as CSV: {tracker.csv_folder()}")
    return 0


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    tracker = _build_pipeline(spark, args).tracker
    n_quarantined = 0
    if args.restore:
        restore_csv(tracker, args.path)
    else:
        n_quarantined = import_csv(tracker, args.path, dict(args.rename)).count()
    print(f"Tracker as CSV: {tracker.csv_folder()}")
    if not n_quarantined:
        return 0
    versions = get_quarantine_table(tracker).versions
    print(
        f"{n_quarantined:,} lines could not be read: {versions.folder(versions.latest())}/rows"
    )
    return 1


def _save_figure(spark: SparkSession, args: argparse.Namespace) -> int:
    figure = Figure(args.metric, args.species, args.value, args.barcode, args.labels)
    save_distribution(Tables(spark, args.data_dir), figure, args.out_file)
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = JOBS[args.name]
    options = {"out_dir": args.out_dir, "pace": TriggerConfig(interval=args.every)}
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **{key: options[key] for key in options if key in job_params},
    )
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectionqc", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of input tables and lookups"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        if action not in (_run_job, _save_figure):
            subparser.add_argument(
                "--out-dir", required=True, help="folder for the results"
            )
            subparser.add_argument(
                "--init-tracker", action="store_true", help="create it if missing"
            )
        return subparser

    run_parser = add_command(
        "run", _run_pipeline, "run QC on output folders and record it in the tracker"
    )
    run_parser.add_argument(
        "experiments", nargs="+", help="folders, absolute or under the output root"
    )
    run_parser.add_argument("--barcode", help="instead of the one in the folder name")
    run_parser.add_argument(
        "--species", default="", help="instead of that of the gene panel"
    )
    run_parser.add_argument(
        "--gene-panel", default="", help="instead of the one in the summary file"
    )
    run_parser.add_argument(
        "--force-mask", action="store_true", help="make new masks from the stain"
    )
    run_parser.add_argument(
        "--pixel-classification", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--figures", action=argparse.BooleanOptionalAction, default=True
    )

    set_cell_parser = add_command(
        "set-cell", _set_cell, "overwrite one tracker cell; '' clears it"
    )
    for name in ("barcode", "field", "value"):
        set_cell_parser.add_argument(name)

    import_parser = add_command(
        "import-csv", _import_csv, "fill tracker CSV files into the tracker"
    )
    import_parser.add_argument("path", help="a CSV file, or a folder of them")
    import_parser.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("COLUMN", "FIELD")
    )
    import_parser.add_argument(
        "--restore", action="store_true", help="take a saved tracker's rows whole"
    )

    figure_parser = add_command(
        "figure", _save_figure, "draw the distribution of a numeric tracker field"
    )
    figure_parser.add_argument("metric")
    figure_parser.add_argument("out_file", help="a new SVG file")
    figure_parser.add_argument("--species", help="show only this one")
    figure_parser.add_argument("--value", type=float, help="mark this value")
    figure_parser.add_argument("--barcode", default="", help="name the mark")
    figure_parser.add_argument("--labels", action="store_true", help="name the species")

    job_parser = add_command(
        "job", _run_job, "start one job and show or save its result"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="as 'list' shows it"
    )
    job_parser.add_argument(
        "--out-dir", help="folder for the tables that the job stores"
    )
    job_parser.add_argument("--save-to", help="a new folder for the result as Parquet")
    job_parser.add_argument(
        "--every", help="keep a stream running, with a batch every e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if any experiment failed or any line was quarantined."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return 0
    try:
        return args.action(build_session(args.cores), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
