"""The delete planner follows the declared references: restrict, cascade, set null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.operators.maintenance import delete_rows
from emporia.schema import SCHEMAS
from emporia.sources.store import Store

NOON = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)


def _store(spark):
    # A tiny store made up for this test.
    rows = {
        "categories": [(1, "Tech", "tech", None), (5, "Computers", "computers", 1),
                       (3, "Gaming", "gaming", 5), (7, "Home", "home", None)],
        "customers": [(c, f"F{c}", f"L{c}", f"c{c}@x.example", None, "h" * 64, NOON, c == 4)
                      for c in (1, 2, 3, 4)],
        "addresses": [(10 + c, c, "City", "Street", "1", None, "123456", True) for c in (1, 2, 3, 4)],
        "products": [(10, "Alpha", "A-10", None, Decimal("100.00"), 5, 5, None, None, NOON, True),
                     (13, "Delta", "D-13", None, Decimal("10.00"), 1, 7, None, None, NOON, True)],
        "shop_orders": [(100, 1, 11, None, "delivered", Decimal("100.00"), NOON, None, None)],
        "order_items": [(1000, 100, 10, 1, Decimal("100.00"))],
        "reviews": [(1, 10, 3, 4, None, NOON), (2, 10, 1, 5, None, NOON)],
        "wishlists": [(2, 13, NOON)],
    }
    return Store({t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})


def test_customer_with_orders_is_blocked(spark):
    store = _store(spark)
    keys = spark.createDataFrame([(1,)], "customer_id long")
    after, summary, blockers = delete_rows(store, "customers", keys)
    assert [(b.table_name, b.key, b.child_table, b.n_rows) for b in blockers.collect()] == \
        [("customers", 1, "shop_orders", 1)]
    assert after["customers"].count() == 4 and summary.count() == 0


def test_customer_delete_cascades(spark):
    store = _store(spark)
    after, summary, blockers = delete_rows(store, "customers", spark.createDataFrame([(3,)], "customer_id long"))
    assert blockers.count() == 0
    counts = {r.table_name: (r.rows_removed, r.rows_nulled) for r in summary.collect()}
    assert counts["customers"] == (1, 0) and counts["reviews"] == (1, 0) and counts["addresses"] == (1, 0)
    assert sorted(r.review_id for r in after["reviews"].collect()) == [2]


def test_category_delete_makes_children_roots(spark):
    store = _store(spark)
    after, summary, blockers = delete_rows(store, "categories", spark.createDataFrame([(1,)], "category_id long"))
    assert blockers.count() == 0
    parents = {r.category_id: r.parent_id for r in after["categories"].collect()}
    assert parents == {5: None, 3: 5, 7: None}


def test_category_with_products_is_blocked(spark):
    store = _store(spark)
    _, _, blockers = delete_rows(store, "categories", spark.createDataFrame([(5,)], "category_id long"))
    assert [(b.child_table, b.key) for b in blockers.collect()] == [("products", 5)]
