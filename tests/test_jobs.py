"""Test that every job handles empty input tables and has a docstring."""

from __future__ import annotations

import pytest

from sectionqc.jobs import JOBS


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_except_totals(spark, name, empty_dir):
    expected = [("all", "", 0, 0, 0)] if name == "coverage_counts_approx" else []
    assert JOBS[name](spark, empty_dir).collect() == expected


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
