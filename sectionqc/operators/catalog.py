"""Resolve experiment identifiers, paths and metadata from requests and file listings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    length,
    lit,
    try_element_at,
    when,
)

from sectionqc.functions.naming import extract_barcode, extract_imaging_date
from sectionqc.functions.paths import join_path, folder_name, resolve_path
from sectionqc.functions.values import empty_as_null
from sectionqc.operators.skew import (
    broadcast_or_salted_join,
    lookup_join,
    salted_join,
    collect_used_salts,
)
from sectionqc.operators.summaries import detect_panels, filter_files_by_name
from sectionqc.operators.tracker import get_leading_rows
from sectionqc.schemas import (
    DENSITY_FIELD,
    IMAGE_FILE,
    REQUIRED_FILES,
    SUMMARY_FILE,
    TRANSCRIPTS_FILE,
)
from sectionqc.settings import DEFAULT_SETTINGS, Settings

INFO_FIELDS = (
    "experiment_id",
    "experiment_path",
    "barcode",
    "gene_panel",
    "species",
    "instrument",
    "imaging_date",
)
PATH_FIELDS = (
    "barcode",
    "experiment_path",
    "transcripts_path",
    "image_path",
    "metrics_summary_path",
    "qc_output_path",
    "tracker_path",
)

# Lookup tables with at most this many rows are inlined as an expression; larger ones are joined.
MAX_INLINE_ENTRIES = 64


def parse_folder_names(requests: DataFrame) -> DataFrame:
    """Extract the folder, barcode and imaging date from each distinct ``experiment_id``."""
    experiment_id = col("experiment_id")
    return (
        requests.select("experiment_id")
        .distinct()
        .select(
            "experiment_id",
            folder_name(experiment_id).alias("folder"),
            extract_barcode(experiment_id).alias("barcode"),
            extract_imaging_date(experiment_id).alias("imaging_date"),
        )
    )


def resolve_experiment_paths(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each request's ``experiment_path``, and derive its ``barcode`` if it is null."""
    experiment_id = col("experiment_id")
    return requests.withColumns(
        {
            "experiment_path": resolve_path(settings.output_root, experiment_id),
            "barcode": coalesce("barcode", extract_barcode(experiment_id)),
        }
    )


def with_paths(
    resolved_requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the remaining ``PATH_FIELDS`` to requests with a resolved ``experiment_path``."""
    folder = col("experiment_path")
    qc_root = settings.qc_root.rstrip("/")
    return resolved_requests.withColumns(
        {
            "transcripts_path": join_path(folder, TRANSCRIPTS_FILE),
            "image_path": join_path(folder, IMAGE_FILE),
            "metrics_summary_path": join_path(folder, SUMMARY_FILE),
            "qc_output_path": resolve_path(f"{qc_root}/qc_data", col("barcode")),
            "tracker_path": lit(
                f"{qc_root}/qc_metadata_trackers/qc_metadata_tracker.csv"
            ),
        }
    )


def with_experiment_info(
    resolved_requests: DataFrame,
    files: DataFrame,
    panels: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Populate the ``INFO_FIELDS`` of resolved requests; values in a request take precedence."""
    detected = detect_panels(files).selectExpr(
        "experiment_path", "gene_panel AS _detected"
    )
    with_detected = salted_join(
        resolved_requests, detected, ["experiment_path"], ["request_id"], "left"
    )
    with_panel = with_detected.withColumn(
        "gene_panel", expr("coalesce(nullif(gene_panel, ''), _detected, '')")
    )
    enriched = with_panel_species(with_panel, panels, "_listed").withColumns(
        {
            "species": expr("coalesce(nullif(species, ''), _listed, '')"),
            "imaging_date": extract_imaging_date(col("experiment_id")),
        }
    )
    return with_instrument(
        enriched.drop("_detected", "_listed"),
        instruments,
        "experiment_path",
        "instrument",
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [column for column, dtype in df.dtypes if not dtype.startswith("map")]


def with_panel_species(df: DataFrame, panels: DataFrame, output_col: str) -> DataFrame:
    """Look up the species for each non-empty ``gene_panel`` and add it as ``output_col``."""
    lookup = panels.filter("panel != ''").selectExpr(
        "panel AS gene_panel", f"species AS {output_col}"
    )
    entries = lookup.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(entries) > MAX_INLINE_ENTRIES:
        joined = broadcast_or_salted_join(
            df, lookup, ["gene_panel"], _get_hashable_columns(df), "left"
        )
        return joined.select(*df.columns, output_col)
    species_map = from_json(lit(json.dumps(dict(entries))), "map<string, string>")
    return df.withColumn(output_col, try_element_at(species_map, "gene_panel"))


def with_instrument(
    df: DataFrame, instruments: DataFrame, search_col: str, output_col: str
) -> DataFrame:
    """Add the nickname of the first instrument, in lookup order, whose serial is in ``search_col``."""
    entries = instruments.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(entries) > MAX_INLINE_ENTRIES:
        return _join_instruments(df, instruments, search_col, output_col)
    entries.sort(key=lambda entry: (entry.lookup_order, entry.nickname))
    search_text = col(search_col)
    matches = (
        when(search_text.contains(entry.serial_no), entry.nickname) for entry in entries
    )
    return df.withColumn(output_col, coalesce(*matches, lit(None).cast("string")))


def _join_instruments(
    df: DataFrame, instruments: DataFrame, search_col: str, output_col: str
) -> DataFrame:
    """Look up instruments by an equi-join on all substrings whose length matches a serial number."""
    serial_lengths = instruments.agg(collect_set(length("serial_no"))).scalar()
    salt_cols = _get_hashable_columns(df)
    matches = (
        df.groupBy(search_col)
        .agg(collect_used_salts(salt_cols))
        .withColumn("_lengths", serial_lengths)
        .selectExpr(search_col, "_salts", "explode(_lengths) AS _length")
        .withColumn("_start", expr(f"explode(sequence(1, length({search_col}) + 1))"))
        .join(
            instruments, expr(f"substring({search_col}, _start, _length) = serial_no")
        )
        .groupBy(search_col, "_salts")
        .agg(expr(f"min(struct(lookup_order, nickname)).nickname AS {output_col}"))
    )
    return salted_join(df, matches, [search_col], salt_cols, "left").select(
        *df.columns, output_col
    )


def check_required_files(resolved_requests: DataFrame, files: DataFrame) -> DataFrame:
    """Flag each required file in each requested folder as 'OK' or 'MISSING'."""
    required_files = (
        resolved_requests.select("experiment_path")
        .distinct()
        .withColumn("file_name", explode(lit(list(REQUIRED_FILES))))
    )
    join_condition = expr("file_path = concat(experiment_path, '/', file_name)")
    return required_files.join(files, join_condition, "left").selectExpr(
        "experiment_path",
        "file_name",
        "if(file_path IS NULL, 'MISSING', 'OK') AS flag",
        "size_bytes",
    )


def find_barcode_collisions(resolved_requests: DataFrame) -> DataFrame:
    """Return one row per barcode and folder for barcodes that map to multiple folders."""
    barcode_paths = resolved_requests.groupBy("barcode", "experiment_path").agg(
        count("*").alias("n_requests"), F.min("request_id").alias("first_request_id")
    )
    collisions = (
        barcode_paths.groupBy("barcode")
        .agg(
            count("*").alias("n_paths"),
            F.min("first_request_id").alias("earliest"),
            collect_used_salts(["experiment_path"]),
        )
        .filter("n_paths > 1")
    )
    return salted_join(
        barcode_paths, collisions, ["barcode"], ["experiment_path"]
    ).selectExpr(
        "barcode",
        "experiment_path",
        "n_paths",
        "n_requests",
        "first_request_id",
        "first_request_id = earliest AS is_first",
    )


def list_experiments_on_share(files: DataFrame) -> DataFrame:
    """List the folders that contain a non-empty transcript file, with that file's metadata."""
    return (
        filter_files_by_name(files, TRANSCRIPTS_FILE)
        .filter("size_bytes > 0")
        .drop("file_text")
    )


def find_unprocessed(files: DataFrame, tracker: DataFrame) -> DataFrame:
    """Find folders on the file share whose barcode is untracked or has incomplete metrics."""
    reason_expr = f"""CASE
        WHEN filtered_transcript_count IS NULL OR {DENSITY_FIELD} IS NULL THEN 'no_transcript_metrics'
        WHEN damage_percent IS NULL OR detachment_percent IS NULL THEN 'no_mask_metrics' END"""
    metrics = (
        "filtered_transcript_count",
        DENSITY_FIELD,
        "damage_percent",
        "detachment_percent",
    )
    experiments = list_experiments_on_share(files).withColumn(
        "barcode", extract_barcode(col("experiment_path"))
    )
    tracked = empty_as_null(get_leading_rows(tracker, *metrics))
    return (
        lookup_join(experiments, tracked, ["barcode"], ["file_path"])
        .withColumn(
            "reason", expr(f"if(tracker_seq IS NULL, 'untracked', {reason_expr})")
        )
        .filter("reason IS NOT NULL")
        .select("experiment_path", "barcode", "reason", "size_bytes", "modified_at")
    )
