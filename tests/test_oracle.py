"""Every job that has a DuckDB statement returns the same rows as that statement,
on a sample and on the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from skycatalog import jobs
from skycatalog.sql import oracle
from tests.compare import assert_same

ORDERED = {"fetch_worklist", "discovery_summary"}


@pytest.mark.parametrize("name", sorted(oracle.statements()))
def test_job_matches_statement(spark, medium, name):
    df = getattr(jobs, name)(spark, medium)
    assert_same(df, medium, oracle.statements()[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(oracle.statements()))
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, oracle.statements()[name], ordered=name in ORDERED)
