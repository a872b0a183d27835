"""Audits and maintenance jobs equal their SQL statements of the result."""

from __future__ import annotations

import pytest

from emporia.operators import result_sql, result_sql_names
from emporia.plans import upkeep
from tests.compare import assert_same

JOBS = [n for n in result_sql_names() if hasattr(upkeep, n)]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_small(spark, sf_small, name):
    assert_same(getattr(upkeep, name)(spark, sf_small), sf_small, result_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same(getattr(upkeep, name)(spark, odd_dir), odd_dir, result_sql(name))
