"""Physical plans of every batch job: no cartesian product, no nested-loop join, no Python UDF."""

from __future__ import annotations

import inspect

import pytest

from emporia.plans import dashboards, generation, models, orders, prices, reports, upkeep

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _jobs():
    for module in (reports, upkeep, orders, prices, generation, dashboards, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params == ["spark", "store_dir"] \
                    and fn.__annotations__["return"] == "DataFrame":
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_plan_has_no_cross_products(spark, sf_small, name, fn):
    df = fn(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [word for word in FORBIDDEN if word in plan]
    assert not found, f"{name}: {found}"
