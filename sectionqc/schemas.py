"""Input table schemas and column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# The 21 fields of a QC record, in tracker column order.
RECORD_TYPES: dict[str, DataType] = {
    "barcode": _TEXT,
    "experiment_id": _TEXT,
    "species": _TEXT,
    "instrument": _TEXT,
    "gene_panel": _TEXT,
    "n_genes": _LONG,
    "imaging_date": _DATE,
    "filtered_transcript_count": _LONG,
    "transcript_density_um2": _DOUBLE,
    "transcript_density_um2_per_gene": _DOUBLE,
    "on_tissue_transcript_count": _LONG,
    "damage_area": _DOUBLE,
    "transcripts_area": _DOUBLE,
    "detachment_area": _DOUBLE,
    "ventricle_area": _DOUBLE,
    "total_area": _DOUBLE,
    "damage_percent": _DOUBLE,
    "transcripts_percent": _DOUBLE,
    "detachment_percent": _DOUBLE,
    "ventricle_percent": _DOUBLE,
    "qc_version": _TEXT,
}
RECORD_FIELDS = tuple(RECORD_TYPES)
VALUE_FIELDS = tuple(name for name in RECORD_FIELDS if name != "barcode")
NUMERIC_FIELDS = tuple(
    name for name, dtype in RECORD_TYPES.items() if dtype in (_LONG, _DOUBLE)
)

# Mask classes. "transcripts" means intact tissue; background has no area field.
AREA_CLASSES = ("damage", "transcripts", "detachment", "ventricle")
MASK_CLASSES = (*AREA_CLASSES, "background")
DEFECT_CLASSES = ("damage", "detachment")
AREA_FIELDS = (
    *(f"{name}_area" for name in AREA_CLASSES),
    "total_area",
    *(f"{name}_percent" for name in AREA_CLASSES),
)

DENSITY_FIELD = "transcript_density_um2_per_gene"
BIN_KEYS = ("experiment_path", "bin_x", "bin_y")
TILE_KEYS = ("experiment_path", "tile_x", "tile_y")

# Files required in an instrument's output folder for a QC run.
TRANSCRIPTS_FILE = "transcripts.parquet"
IMAGE_FILE = "morphology.ome.tif"
SUMMARY_FILE = "metrics_summary.csv"
REQUIRED_FILES = (TRANSCRIPTS_FILE, IMAGE_FILE, SUMMARY_FILE)

RECORD_SCHEMA = _schema(**RECORD_TYPES)
TRACKER_SCHEMA = _schema(tracker_seq=_LONG, **RECORD_TYPES)

TABLE_SCHEMAS: dict[str, StructType] = {
    "transcripts": _schema(
        transcript_id=_LONG,
        experiment_path=_TEXT,
        feature_name=_TEXT,
        is_gene=_FLAG,
        qv=_DOUBLE,
        x_um=_DOUBLE,
        y_um=_DOUBLE,
        z_um=_DOUBLE,
        fov_name=_TEXT,
    ),
    "mask_bins": _schema(
        experiment_path=_TEXT, bin_x=_LONG, bin_y=_LONG, mask_class=_TEXT
    ),
    "stain_tiles": _schema(
        experiment_path=_TEXT,
        tile_x=_LONG,
        tile_y=_LONG,
        z_plane=_INT,
        pixels=ArrayType(_INT),
    ),
    "bundle_files": _schema(
        file_path=_TEXT, size_bytes=_LONG, modified_at=_TIME, file_text=_TEXT
    ),
    "stain_files": _schema(file_path=_TEXT, content=BinaryType()),
    "run_requests": _schema(
        request_id=_LONG,
        experiment_id=_TEXT,
        barcode=_TEXT,
        species=_TEXT,
        gene_panel=_TEXT,
        force_mask=_FLAG,
        run_pixel_classification=_FLAG,
        plot_figures=_FLAG,
        requested_at=_TIME,
    ),
    "qc_tracker": TRACKER_SCHEMA,
    "qc_results": _schema(
        run_seq=_LONG, finished_at=_TIME, **RECORD_TYPES, worker_note=_TEXT
    ),
    "tracker_edits": _schema(
        edit_seq=_LONG,
        edited_at=_TIME,
        barcode=_TEXT,
        field_name=_TEXT,
        new_value=_TEXT,
    ),
    "tracker_csv_lines": _schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
    "panels": _schema(panel=_TEXT, species=_TEXT),
    "instruments": _schema(serial_no=_TEXT, lookup_order=_LONG, nickname=_TEXT),
    "qc_config": _schema(setting=_TEXT, value_json=_TEXT),
}
