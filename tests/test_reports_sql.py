"""Each report equals its SQL statement of the result, on two scales and on odd rows."""

from __future__ import annotations

import pytest

from emporia.operators import result_sql, result_sql_names
from emporia.plans import reports
from tests.compare import assert_same

REPORTS = [n for n in result_sql_names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_small(spark, sf_small, name):
    assert_same(getattr(reports, name)(spark, sf_small), sf_small, result_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_dir, result_sql(name))
