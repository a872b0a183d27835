"""Checkout equals the one-request-at-a-time model on random, heavily contended stores."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from emporia.plans import orders
from emporia.schema import SCHEMAS
from tests.serial_checkout import serial_place_orders


def _random_store(spark, seed: int) -> str:
    # Made-up store for this test: few products, tiny stock, small promo caps.
    rng = random.Random(seed)
    when = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    tables = {
        "customers": [(c, "F", "L", f"{c}@x.example", None, "h" * 64, when, False) for c in (1, 2, 3)],
        "addresses": [(10 + c, c, "C", "S", "1", None, "123456", True) for c in (1, 2, 3)],
        "products": [(p, f"P{p}", f"S{p}", None, Decimal(rng.choice(["9.99", "25.00", "100.50"])),
                      rng.randrange(0, 7), 1, None, None, when, p != 4) for p in (1, 2, 3, 4, 5)],
        "promo_codes": [(1, "A", Decimal("10.00"), dt.date(2025, 1, 1), dt.date(2025, 12, 31), rng.randrange(1, 4), 0),
                        (2, "B", Decimal("0.00"), dt.date(2025, 1, 1), dt.date(2025, 12, 31), 1, 0),
                        (3, "C", Decimal("50.00"), dt.date(2025, 1, 1), dt.date(2025, 12, 31), None, 0)],
        "shop_orders": [(500, 1, None, None, "new", Decimal("1.00"), when, None, None)],
    }
    requests = []
    for r in range(1, 61):
        size = rng.randrange(1, 4)
        pids = [rng.choice([1, 1, 2, 3, 4, 5]) for _ in range(size)]
        qtys = [rng.choice([1, 1, 2, 3]) for _ in range(size)]
        if rng.random() < 0.05:
            qtys = qtys[:-1] or [1, 1]
        code = rng.choice([None, None, "A", "B", "C", "a"])
        requests.append((r, rng.choice([1, 2, 3, 9]), None, pids, qtys, code, when))
    tables["order_requests"] = requests
    for empty in ("brands", "categories", "order_items", "reviews", "wishlists", "price_updates"):
        tables[empty] = []
    root = tempfile.mkdtemp(prefix="run-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_contention_matches_serial_model(spark, seed):
    root = _random_store(spark, seed)
    expected = serial_place_orders(root)["outcomes"]
    got = {r.request_id: (r.outcome, r.order_id, r.total_amount) for r in orders.place_orders(spark, root).collect()}
    wrong = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not wrong, list(wrong.items())[:5]
    assert sum(1 for v in expected.values() if v[0] == "insufficient_stock") > 0
