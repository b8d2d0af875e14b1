"""Strict RFC 4180 parsing of CSV text stored in a column.

Spark's CSV reader applies one header to all files and tolerates malformed quoting. Here each file
has its own header, and malformed quoting must be detected. The patterns use possessive quantifiers,
so matching takes linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_FIELD_UP_TO_LINE_END = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD_UP_TO_LINE_END}(?:,{_FIELD_UP_TO_LINE_END})*+"
_FIRST_TWO_RECORDS = (
    rf"\A\x{{FEFF}}?+(?:\r?\n)*+({_RECORD})(?:\z|(?:\r?\n)++({_RECORD})(?:\r?\n|\z))"
)


def header_record(file_text: Column | str) -> Column:
    """Extract the raw header record.

    Returns '' if the file is empty or either of the first two records has malformed quoting.
    """
    return regexp_extract(file_text, _FIRST_TWO_RECORDS, 1)


def first_data_record(file_text: Column | str) -> Column:
    """Extract the first raw record after the header.

    Returns '' if there is none or either of the first two records has malformed quoting.
    """
    return regexp_extract(file_text, _FIRST_TWO_RECORDS, 2)


def is_well_quoted(record: Column) -> Column:
    """Check whether a record, passed without its line terminator, has valid quoting."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record with valid quoting into unquoted fields, preserving whitespace."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, _unquote)
