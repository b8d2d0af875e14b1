"""Locale-independent number formatting for reports, rounding the exact value half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from sectionqc.functions.values import all_finite

NOT_AVAILABLE = "NA"


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))


def format_thousands(name: str) -> Column:
    """Format a count with thousands separators, e.g. '12,480'."""
    return coalesce(format_number(name, 0), lit(NOT_AVAILABLE))


def format_six_decimals(name: str) -> Column:
    """Format a double with six decimal places, e.g. '0.000712'."""
    return when(all_finite(name), _format_number(col(name), "0.000000")).otherwise(
        NOT_AVAILABLE
    )


def format_three_significant_digits(name: str) -> Column:
    """Format a double like C's ``%.3g``, e.g. '0.000123', '5e-05' or '1.23e+03'."""
    value = col(name)
    # The JVM misses exact ties when rounding integer-valued doubles, so format those as longs.
    long_value = value.try_cast("long")
    scientific = when(
        long_value == value, _format_number(long_value, "0.##E00")
    ).otherwise(_format_number(value, "0.##E00"))
    exponent = substring_index(scientific, "E", -1).try_cast("int")
    return (
        when(~all_finite(name), NOT_AVAILABLE)
        .when(
            exponent.between(-4, 2),
            _format_number(scientific.try_cast("double"), "0.######"),
        )
        .otherwise(lower(regexp_replace(scientific, "E(?!-)", "E+")))
    )
