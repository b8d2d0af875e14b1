"""Metrics for QC records: counts, densities, areas and percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, grouping, lit

from sectionqc.operators.bins import (
    encode_mask_regions,
    in_region,
    get_count_contributions,
)
from sectionqc.operators.skew import salted_join
from sectionqc.schemas import (
    AREA_CLASSES,
    AREA_FIELDS,
    BIN_KEYS,
    DENSITY_FIELD,
    NUMERIC_FIELDS,
)
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.version import QC_VERSION


def _area_aggregates(settings: Settings) -> list[Column]:
    """Return aggregate expressions for the nine ``AREA_FIELDS``. Expects one row per bin."""
    bin_area = f"{settings.bin_area!r}D"
    bin_counts = {
        mask_class: f"count_if({in_region(mask_class)})" for mask_class in AREA_CLASSES
    }
    return [
        *(
            expr(f"{count_sql} * {bin_area} AS {mask_class}_area")
            for mask_class, count_sql in bin_counts.items()
        ),
        expr(f"count(region_no) * {bin_area} AS total_area"),
        *(
            expr(
                f"try_divide(100D * {count_sql}, count(region_no)) AS {mask_class}_percent"
            )
            for mask_class, count_sql in bin_counts.items()
        ),
    ]


def transcript_count_aggregates(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return filtered count, gene count and occupied area aggregates for ``_count_by_bin_and_gene``."""
    is_occupied = f"bin_x IS NOT NULL AND n >= {settings.min_bin_transcripts}"
    return [
        expr("sum(n) FILTER (WHERE by_bin) AS filtered_transcript_count"),
        expr("count(gene) AS n_genes"),
        expr(f"count_if({is_occupied}) * {settings.bin_area!r}D AS occupied_area"),
    ]


def _count_by_bin_and_gene(contributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``get_count_contributions`` rows as ``n``, per bin (``by_bin``) and per gene, in one scan."""
    return contributions.groupingSets(
        [list(BIN_KEYS), ["experiment_path", "gene"]], *BIN_KEYS, "gene"
    ).agg(
        (grouping("gene") == 1).alias("by_bin"), F.sum("passed").alias("n"), *extra_aggs
    )


def with_densities(df: DataFrame, area_sql: str) -> DataFrame:
    """Add overall and per-gene transcript density over ``area_sql``; a zero divisor gives null."""
    density = f"try_divide(filtered_transcript_count, {area_sql})"
    return df.withColumns(
        {
            "transcript_density_um2": expr(density),
            DENSITY_FIELD: expr(f"try_divide({density}, n_genes)"),
        }
    )


def compute_transcript_counts(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count filtered transcripts and distinct genes per experiment."""
    return (
        get_count_contributions(transcripts, settings)
        .groupBy("experiment_path")
        .agg(
            F.sum("passed").alias("filtered_transcript_count"),
            count_distinct("gene").alias("n_genes"),
        )
    )


def compute_transcript_densities(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each experiment's transcript and gene counts, and densities over its occupied area."""
    counts = _count_by_bin_and_gene(get_count_contributions(transcripts, settings))
    totals = counts.groupBy("experiment_path").agg(
        *transcript_count_aggregates(settings)
    )
    return with_densities(totals, "occupied_area")


def compute_mask_areas(
    masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the ``AREA_FIELDS`` for each mask."""
    bins = (
        encode_mask_regions(masks)
        .groupBy(*BIN_KEYS)
        .agg(F.max("region_no").alias("region_no"))
    )
    return bins.groupBy("experiment_path").agg(*_area_aggregates(settings))


def measure_experiments(
    transcripts: DataFrame, masks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute all counts and areas for every experiment that has transcript rows.

    This is the most expensive step of a QC run. It scans each table once, with no joins and two
    shuffles: one of per-bin and per-gene counts, and one of a single row per experiment and task.
    """
    combined = get_count_contributions(transcripts, settings).unionByName(
        encode_mask_regions(masks), allowMissingColumns=True
    )
    on_tissue_count = f"coalesce(sum(n) FILTER (WHERE {in_region('transcripts')}), 0)"
    return (
        _count_by_bin_and_gene(combined, F.max("region_no").alias("region_no"))
        .withColumn("region_no", expr("if(by_bin, region_no, null)"))
        .groupBy("experiment_path")
        .agg(
            *transcript_count_aggregates(settings),
            expr(f"{on_tissue_count} AS on_tissue_transcript_count"),
            *_area_aggregates(settings),
        )
        .filter("filtered_transcript_count IS NOT NULL")
    )


def with_metrics(
    requests: DataFrame, metrics: DataFrame, keys: Sequence[str] = ("experiment_path",)
) -> DataFrame:
    """Join metrics to resolved requests to produce QC records with a ``status``.

    Metrics are computed once per experiment and shared by its requests. Each request's
    ``run_pixel_classification`` flag determines whether the mask applies. Without a mask, density
    is computed over the occupied area.
    """
    uses_mask = "run_pixel_classification AND total_area > 0"
    mask_fields = ("on_tissue_transcript_count", *AREA_FIELDS)
    records = salted_join(requests, metrics, keys, ["request_id"], "left").withColumns(
        {
            **{name: expr(f"if({uses_mask}, {name}, null)") for name in mask_fields},
            "status": expr(
                "if(filtered_transcript_count IS NULL, 'missing_transcripts', 'ok')"
            ),
            "qc_version": lit(QC_VERSION),
        }
    )
    return with_densities(records, "coalesce(transcripts_area, occupied_area)").drop(
        "occupied_area"
    )


def with_metrics_by_mask(
    requests: DataFrame,
    mask_updates: DataFrame,
    stored_mask_metrics: DataFrame,
    new_mask_metrics: DataFrame,
) -> DataFrame:
    """Apply ``with_metrics`` to a batch, using new masks from the ``first_due`` request onwards.

    ``mask_updates`` is the output of ``find_experiments_needing_masks`` plus each experiment's
    ``image_status``. A request fails with that status if it needs a new mask that can't be
    generated. ``mask_source`` records which mask was used.
    """
    uses_new_mask = (
        "run_pixel_classification AND image_status = 'ok' AND request_id >= first_due"
    )
    flagged_requests = salted_join(
        requests, mask_updates, ["experiment_path"], ["request_id"], "left"
    )
    flagged_requests = flagged_requests.withColumn(
        "is_new", expr(f"coalesce({uses_new_mask}, false)")
    )
    metrics = stored_mask_metrics.withColumn("is_new", lit(False))
    metrics = metrics.unionByName(new_mask_metrics.withColumn("is_new", lit(True)))
    needs_new_mask = (
        "status = 'ok' AND run_pixel_classification AND (force_mask OR NOT had_mask)"
    )
    mask_source = "if(is_new, 'image', if(run_pixel_classification, 'stored', 'none'))"
    return (
        with_metrics(flagged_requests, metrics, ["experiment_path", "is_new"])
        .withColumn("status", expr(f"if({needs_new_mask}, image_status, status)"))
        .withColumn("mask_source", expr(mask_source))
        .withColumns(
            {
                name: expr(f"if(status = 'ok', {name}, null)")
                for name in (*NUMERIC_FIELDS, "mask_source")
            }
        )
    )
