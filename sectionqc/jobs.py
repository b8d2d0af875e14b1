"""Job registry and the reference SQL that defines the expected output of most jobs."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from sectionqc.plans import (
    audits,
    catalog,
    cohorts,
    learning,
    masks,
    runs,
    tissue,
    tracker,
    transcripts,
)
from sectionqc.streaming import arrivals, results
from sectionqc.version import QC_VERSION

_MODULES = (
    runs,
    catalog,
    tracker,
    audits,
    transcripts,
    masks,
    tissue,
    cohorts,
    learning,
    arrivals,
    results,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the named DuckDB reference query, or None if there is none.

    The queries run against views of the input tables and favour clarity over scalability. Tests
    compare job output against them. In the SQL files, ``{{other}}`` expands to the named query.
    """
    if name == "qc_version":
        return f"'{QC_VERSION}'"
    for package in ("plans", "streaming"):
        sql_file = files("sectionqc") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{get_reference_sql(match[1])}\n)",
                template,
            )
    return None
