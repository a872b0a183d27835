"""Price jobs equal their SQL statements; the log catches moves a snapshot diff misses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporia.operators import pricing, result_sql
from emporia.plans import prices
from emporia.schema import SCHEMAS
from emporia.sources.store import Store
from tests.compare import assert_same

NAMES = ["price_history_from_updates", "apply_price_updates", "capture_price_changes",
         "order_line_price_audit"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_price_job_matches_sql(spark, request, name, which):
    store_dir = request.getfixturevalue(which)
    assert_same(getattr(prices, name)(spark, store_dir), store_dir, result_sql(name))


def _tiny_store(spark, updates):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame(
        [(10, "Alpha", "A-1", None, Decimal("100.00"), 5, 1, None, None, when, True)], SCHEMAS["products"])
    feed = spark.createDataFrame(
        [(i + 1, 10, Decimal(p), when + dt.timedelta(days=i + 1)) for i, p in enumerate(updates)],
        SCHEMAS["price_updates"])
    return Store({"products": products, "price_updates": feed})


def test_round_trip_move_is_logged_but_not_captured(spark):
    store = _tiny_store(spark, ["100.00", "90.00", "90.00", "100.00"])
    log = [(r.old_price, r.new_price) for r in pricing.price_history_from_updates(store).collect()]
    assert log == [(Decimal("100.00"), Decimal("90.00")), (Decimal("90.00"), Decimal("100.00"))]
    after = pricing.apply_price_updates(store)
    assert pricing.capture_price_changes(store["products"], after).count() == 0
