"""Path manipulation on string columns, without filesystem access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, substring_index, when

_EMPTY_OR_DOT_COMPONENT = r"/\.?(?=/|\z)"


def _normalise_components(path: Column) -> Column:
    """Drop empty and '.' path components, and prefix each remaining one with '/'."""
    return regexp_replace(concat(lit("/"), path), _EMPTY_OR_DOT_COMPONENT, "")


def resolve_path(base: str, path: Column) -> Column:
    """Resolve ``path`` against ``base``. Absolute paths ignore ``base``, and '..' is preserved."""
    prefix = when(path.startswith("/"), "").otherwise(base.rstrip("/"))
    return regexp_replace(concat(prefix, _normalise_components(path)), r"\A\z", "/")


def join_path(folder: Column, file_name: str) -> Column:
    """Append a file name to a folder path returned by ``resolve_path``."""
    return concat(when(folder == "/", "").otherwise(folder), lit(f"/{file_name}"))


def folder_name(path: Column) -> Column:
    """Return the last path component that is neither empty nor '.', or '' if there is none."""
    return last_segment(_normalise_components(path))


def last_segment(path: Column | str) -> Column:
    """Return the substring after the last '/', or the whole path if it has no '/'."""
    return substring_index(path, "/", -1)


def parent_folder(file_path: Column | str) -> Column:
    """Return the substring before the last '/'."""
    return regexp_replace(file_path, r"/[^/]*+\z", "")
