"""Parse output folder names of the form ``output-<serial>__<slide>__<barcode>__<date>__<time>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from sectionqc.functions.paths import folder_name

# Match the instrument's timestamp and the preceding barcode, which may contain single underscores.
_TIMESTAMP_PATTERN = r"__([0-9]{8})__[0-9]{6}(?:\z|__)"
_BARCODE_PATTERN = r"__([^_]++(?:_[^_]++)*+)" + _TIMESTAMP_PATTERN


def extract_barcode(experiment_id: Column) -> Column:
    """Extract the barcode preceding the folder's timestamp, falling back to the full id."""
    barcode = regexp_extract(folder_name(experiment_id), _BARCODE_PATTERN, 1)
    return coalesce(nullif(barcode, lit("")), experiment_id)


def _parse_compact_date(text: Column) -> Column:
    iso_date = regexp_replace(text, r"\A(....)(..)", "$1-$2-")
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def extract_imaging_date(experiment_id: Column) -> Column:
    """Extract the date of the first timestamp in the folder name.

    Falls back to the first '__'-separated token that is a valid date.
    """
    folder = folder_name(experiment_id)
    candidates = array_prepend(
        split(folder, "__"), regexp_extract(folder, _TIMESTAMP_PATTERN, 1)
    )
    return get(array_compact(transform(candidates, _parse_compact_date)), 0)
