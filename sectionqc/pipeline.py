"""The QC pipeline: resolve requests, compute metrics, track them and compare with earlier runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, max_by, struct

from sectionqc.operators import catalog
from sectionqc.operators.curves import (
    compute_density_curves,
    build_figure_panels,
    with_labels_and_titles,
)
from sectionqc.operators.figures import draw_figures
from sectionqc.operators.folders import build_folder_contents
from sectionqc.operators.masks import (
    find_experiments_needing_masks,
    make_masks,
    with_stored_class,
)
from sectionqc.operators.metrics import (
    measure_experiments,
    with_metrics,
    with_metrics_by_mask,
)
from sectionqc.operators.ordering import with_row_number
from sectionqc.operators.skew import (
    broadcast_or_salted_join,
    build_experiment_prefilter,
    lookup_join,
    salted_join,
)
from sectionqc.schemas import RECORD_FIELDS, SUMMARY_FILE, TABLE_SCHEMAS, TILE_KEYS
from sectionqc.sources.files import replace_folders, save_files
from sectionqc.sources.images import decode_images
from sectionqc.sources.stored import AppendTable, KeyedTable, SnapshotTable
from sectionqc.sources.tables import Tables
from sectionqc.sources.tracker import Tracker
from sectionqc.sources.tracker_csv import export_csv
from sectionqc.upkeep import merge_records
from sectionqc.workspace import (
    checkpoint,
    create_local_dataframe,
    run_concurrently,
    stage_as_parquet,
)

# The JSON records stored for each barcode, and their fields.
BARCODE_RECORDS = {"paths": catalog.PATH_FIELDS, "info": catalog.INFO_FIELDS}


@dataclass(frozen=True)
class Request:
    """A request to run QC on one output folder. Omitted overrides are derived.

    ``force_mask`` applies to runs from images and to ``QcPipeline.refresh_masks``; other runs
    use the existing masks.
    """

    experiment_id: str | int
    barcode: str | int | None = None
    species: str = ""
    gene_panel: str = ""
    force_mask: bool = False
    run_pixel_classification: bool = True
    plot_figures: bool = True


def request_table(spark: SparkSession, requests: Iterable[Request | str]) -> DataFrame:
    """Build a ``run_requests`` table from requests or experiment IDs, numbered in input order."""
    rows = []
    for request_id, item in enumerate(requests, start=1):
        experiment_id, barcode, *rest = astuple(
            item if isinstance(item, Request) else Request(item)
        )
        rows.append(
            (
                request_id,
                str(experiment_id),
                None if barcode is None else str(barcode),
                *rest,
                None,
            )
        )
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["run_requests"])


class QcPipeline:
    """Runs any number of requests as one Spark job and stores the results under ``out_dir``.

    - ``tracker``, ``tracker_csv``: the shared tracker, and its export.
    - ``records``: every request's status and QC record, one version per run.
    - ``failures``: the requests that failed, with the reason.
    - ``paths``, ``info``: JSON records of each barcode's latest request.
    - ``qc_data/<barcode>``: those records, the figures and the mask images as plain files.
    - ``request_folders``: which of these folders each request's output was written to.
    - ``curves``, ``markers``, ``figures``: the distribution figures, as data and rendered files.
    - ``masks``, ``without_image``: regenerated masks, and the experiments that got none.
    - ``progress``: the request statuses from each attempt of a resumable batch.
    """

    def __init__(
        self, inputs: Tables, out_dir: str, tracker: Tracker | None = None
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.out_dir = str(out_dir).rstrip("/")
        self.tracker = tracker or inputs.tracker(f"{self.out_dir}/tracker")

    def barcode_records(self, record_type: str) -> KeyedTable:
        """Return the 'paths' or 'info' table; ``read(barcode)`` selects one barcode."""
        return KeyedTable(
            self.spark, f"{self.out_dir}/{record_type}", ["barcode"], file_format="json"
        )

    def markers(self) -> KeyedTable:
        """Return the experiments' figure markers; ``read(barcode)`` selects one barcode."""
        return KeyedTable(self.spark, f"{self.out_dir}/markers", ["barcode"])

    def figures(self) -> KeyedTable:
        """Return the table of rendered figure paths; ``read(barcode)`` selects one barcode."""
        return KeyedTable(self.spark, f"{self.out_dir}/figures", ["barcode"])

    def masks(self) -> KeyedTable:
        """Return the masks used by runs: those from ``refresh_masks``, else the input masks."""
        return KeyedTable(
            self.spark, f"{self.out_dir}/masks", base=self.inputs["mask_bins"]
        )

    def table(self, name: str) -> SnapshotTable:
        """Return table 'records', 'failures', 'without_image', 'curves' or 'request_folders'."""
        return SnapshotTable(self.spark, f"{self.out_dir}/{name}")

    def discover(self) -> DataFrame:
        """Build a request for every output folder on the share, ordered by modification time."""
        experiments = catalog.list_experiments_on_share(self.inputs["bundle_files"])
        return checkpoint(
            with_row_number(
                experiments, ["modified_at", "file_path"], "request_id"
            ).selectExpr(
                "request_id",
                "experiment_path AS experiment_id",
                *(
                    f"string(null) AS {name}"
                    for name in ("barcode", "species", "gene_panel")
                ),
                "false AS force_mask",
                "true AS run_pixel_classification",
                "true AS plot_figures",
                "modified_at AS requested_at",
            )
        )

    def refresh_masks(self, requests: DataFrame) -> DataFrame:
        """Generate masks from stain and transcripts where requests lack one or force a new one.

        Returns their bins, each with its ``previous_class``. Other masks are unchanged.
        """
        inputs, mask_table = self.inputs, self.masks()
        settings = inputs.settings
        resolved = catalog.resolve_experiment_paths(requests, settings)
        stored_masks = build_experiment_prefilter(resolved)(mask_table.read())
        pending = checkpoint(
            find_experiments_needing_masks(resolved, stored_masks).select(
                "experiment_path"
            )
        )
        prefilter = build_experiment_prefilter(pending)
        _, transcripts = inputs.bundles(pending)

        tiles = prefilter(inputs["stain_tiles"])
        tiles = broadcast_or_salted_join(
            tiles, pending, pending.columns, TILE_KEYS, "semi"
        )
        new_masks = make_masks(
            tiles, prefilter(transcripts), inputs.marker_genes(), settings
        )
        staged_masks = stage_as_parquet(
            with_stored_class(new_masks, prefilter(stored_masks), "previous_class")
        )
        without_image = pending.join(
            staged_masks.select("experiment_path").distinct(), "experiment_path", "anti"
        )
        run_concurrently(
            self.spark,
            lambda: mask_table.replace(staged_masks.drop("previous_class")),
            lambda: self.table("without_image").publish(without_image),
        )
        return staged_masks

    def evaluate(self, requests: DataFrame) -> DataFrame:
        """Return each request's outcome (status, paths and QC record) without writing anything."""
        enriched, transcripts, masks = self._inputs_of(requests)
        metrics = measure_experiments(transcripts, masks, self.inputs.settings)
        return _select_outcomes(
            with_metrics(enriched, metrics).withColumn("image_problem", lit(None))
        )

    def evaluate_from_images(self, requests: DataFrame) -> DataFrame:
        """Like ``evaluate``, but decode the stain image and store a new mask where a request lacks
        one or forces it. A new mask applies to that request and later ones, never earlier ones.
        """
        inputs = self.inputs
        settings = self.inputs.settings
        enriched, transcripts, masks = self._inputs_of(requests)
        enriched, stored_mask_metrics = run_concurrently(
            self.spark,
            lambda: checkpoint(enriched),
            lambda: checkpoint(measure_experiments(transcripts, masks, settings)),
        )
        pending = checkpoint(
            find_experiments_needing_masks(enriched, masks).join(
                stored_mask_metrics, "experiment_path", "semi"
            )
        )
        tiles, image_errors = decode_images(inputs.images(pending))
        pending_transcripts = build_experiment_prefilter(pending)(transcripts)
        new_masks = self.masks().replace(
            make_masks(tiles, pending_transcripts, inputs.marker_genes(), settings)
        )
        new_mask_metrics = checkpoint(
            measure_experiments(pending_transcripts, new_masks, settings).filter(
                "total_area > 0"
            )
        )

        status_sql = """CASE WHEN total_area > 0 THEN 'ok' WHEN problem IS NULL THEN 'missing_image'
                         ELSE 'unreadable_image' END AS image_status"""
        image_statuses = (
            pending.join(image_errors, "experiment_path", "left")
            .join(new_mask_metrics, "experiment_path", "left")
            .selectExpr(*pending.columns, status_sql, "problem AS image_problem")
        )
        return _select_outcomes(
            with_metrics_by_mask(
                enriched, image_statuses, stored_mask_metrics, new_mask_metrics
            ),
            "mask_source",
        )

    def run(
        self, requests: DataFrame, track: bool = True, from_images: bool = False
    ) -> DataFrame:
        """Evaluate the requests, store the outcomes, merge them into the tracker and return them.

        A request that fails is reported with its cause and doesn't affect the others. A missing
        tracker raises an error before anything is written, unless ``track`` is false.
        """
        if track:
            self.tracker.require()
        evaluate = self.evaluate_from_images if from_images else self.evaluate
        outcomes = self.table("records").publish(evaluate(requests))
        failures = outcomes.filter("status != 'ok'").select(
            "request_id", "experiment_id", "barcode", "status", "reason"
        )
        steps: list[Callable[[], object]] = [
            lambda: self.store_barcode_records("paths", outcomes),
            lambda: self.store_barcode_records("info", outcomes),
            lambda: self.table("failures").publish(failures),
        ]
        if track:
            completed = outcomes.filter("status = 'ok'")
            steps.append(lambda: merge_records(self.tracker, completed, "request_id"))
        run_concurrently(self.spark, *steps)
        return outcomes

    def run_one(self, request: Request, create_tracker: bool = False) -> DataFrame:
        """Run one experiment and write its figures and output folder.

        The outcome also includes ``tracker_action``: 'matched' if the barcode was already in the
        tracker, otherwise 'appended'.
        """
        if create_tracker:
            self.tracker.create()
        tracker_before = self.tracker.read()
        outcomes = self.run(request_table(self.spark, [request]))
        self.write_folders(outcomes)
        is_new = tracker_before.filter(
            col("barcode") == outcomes.first().barcode
        ).isEmpty()
        return outcomes.withColumn(
            "tracker_action", lit("appended" if is_new else "matched")
        )

    def resume(self, requests: DataFrame) -> DataFrame:
        """Run the requests that no earlier attempt completed, and return the overall progress.

        Progress is written after the tracker. An interruption between the two writes reprocesses
        some requests, which is safe because the merge is idempotent.
        """
        progress = AppendTable(self.spark, f"{self.out_dir}/progress")
        attempt = progress.versions.next_number() + 1
        if progress.exists():
            requests = requests.join(
                progress.read().filter("status = 'ok'"), "request_id", "anti"
            )
        outcomes = self.run(requests)
        progress.append(
            outcomes.selectExpr(
                "request_id", "barcode", "status", f"{attempt} AS attempt"
            )
        )
        return progress.read().filter(f"status = 'ok' OR attempt = {attempt}")

    def write_figures(self, outcomes: DataFrame) -> DataFrame:
        """Store the current tracker's curves and the outcomes' markers, and return the markers."""
        tracker_rows = self.tracker.read()
        titles = self.inputs.titles()
        markers, _ = run_concurrently(
            self.spark,
            lambda: self.markers().replace(
                build_figure_panels(outcomes, tracker_rows, titles)
            ),
            lambda: self.table("curves").publish(
                with_labels_and_titles(compute_density_curves(tracker_rows), titles)
            ),
        )
        return markers

    def draw_figures(self, markers: DataFrame) -> DataFrame:
        """Render the data stored by ``write_figures`` to SVG files, and return their paths."""
        rendered = draw_figures(markers, self.table("curves").read())
        return self.figures().replace(
            save_files(rendered, f"{self.out_dir}/figures", "barcode")
        )

    def export_tracker(self) -> str:
        """Export the tracker as CSV and return the output folder."""
        return export_csv(self.tracker.read(), f"{self.out_dir}/tracker_csv")

    def store_barcode_records(self, record_type: str, resolved: DataFrame) -> None:
        """Store the 'paths' or 'info' record of each barcode's latest request."""
        latest = max_by(
            struct("request_id", *BARCODE_RECORDS[record_type]), "request_id"
        )
        records = (
            resolved.groupBy("barcode").agg(latest.alias("record")).select("record.*")
        )
        self.barcode_records(record_type).replace(records)

    def write_folders(self, outcomes: DataFrame) -> DataFrame:
        """Write a folder for each barcode of a tracked run, and return one row per file written.

        Folder names are escaped to prevent path traversal outside ``out_dir``.
        """
        markers = self.write_figures(outcomes)
        files = build_folder_contents(
            outcomes, self.masks().read(), markers, self.table("curves").read()
        )
        written = replace_folders(files, f"{self.out_dir}/qc_data", "barcode")
        written = written.withColumn("folder", expr("'qc_data/' || folder_name"))
        path = concat(lit(f"{self.out_dir}/"), "folder").alias("folder")
        barcode_folders = written.select("barcode", path).distinct()
        requests = outcomes.select("request_id", "barcode")
        request_folders = lookup_join(
            requests, barcode_folders, ["barcode"], ["request_id"]
        )
        self.table("request_folders").publish(request_folders)
        return written.drop("folder_name")

    def _inputs_of(self, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the requests enriched with metadata, and their transcripts and masks.

        The transcripts and masks are only prefiltered and may include other experiments.
        """
        inputs = self.inputs
        resolved = catalog.resolve_experiment_paths(requests, inputs.settings)
        prefilter = build_experiment_prefilter(resolved)
        files, transcripts = inputs.bundles(resolved)
        summaries = prefilter(files, SUMMARY_FILE)
        enriched = catalog.with_experiment_info(
            resolved, summaries, inputs["panels"], inputs["instruments"]
        )
        enriched = catalog.with_paths(enriched, inputs.settings)
        if "problem" in files.columns:
            file_errors = files.selectExpr(
                "file_path AS transcripts_path", "problem"
            ).dropna()
            enriched = salted_join(
                enriched, file_errors, ["transcripts_path"], ["request_id"], "left"
            )
        else:
            enriched = enriched.withColumn("problem", lit(None).cast("string"))
        return enriched, prefilter(transcripts), prefilter(self.masks().read())


def _select_outcomes(records: DataFrame, *extra_cols: str) -> DataFrame:
    reason_sql = """CASE WHEN status = 'missing_transcripts'
                     THEN transcripts_path || ': ' || coalesce(problem, 'missing or without rows')
                     WHEN status != 'ok'
                     THEN image_path || ': ' || coalesce(image_problem, 'missing') END AS reason"""
    return records.selectExpr(
        "request_id",
        "status",
        *extra_cols,
        *RECORD_FIELDS,
        *(name for name in catalog.PATH_FIELDS if name != "barcode"),
        "run_pixel_classification",
        "plot_figures",
        reason_sql,
    )
