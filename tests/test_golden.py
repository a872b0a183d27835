"""Hand-computed expectations on a tiny store: ties, gaps, nulls, order and checkout reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from emporia.operators import checkout, customers, hierarchy, sales
from emporia.schema import SCHEMAS
from emporia.sources.store import Store


def _at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def golden(spark):
    # A tiny store made up for these tests.
    rows = {
        "brands": [(1, "Acme", None)],
        "categories": [(1, "Tech", "tech", None), (5, "Computers", "computers", 1),
                       (3, "Gaming", "gaming", 5), (7, "Home", "home", None)],
        "promo_codes": [(1, "SAVE15", D("15.00"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 1, 0)],
        "customers": [(1, "Ann", "Able", "a@x.example", None, "h" * 64, _at("2024-01-05"), False),
                      (2, "Bob", "Best", "b@x.example", None, "h" * 64, _at("2024-02-10"), False),
                      (3, "Cy", "Cole", "c@x.example", None, "h" * 64, _at("2024-01-20"), False),
                      (4, "Di", "Dunn", "d@x.example", None, "h" * 64, _at("2024-01-20"), True)],
        "addresses": [(1, 1, "City", "Street", "1", None, "123456", True)],
        "products": [(10, "Alpha", "A", None, D("100.00"), 5, 5, 1, None, _at("2023-01-01"), True),
                     (11, "Beta", "B", None, D("50.00"), 2, 5, None, None, _at("2023-01-02"), True),
                     (12, "Gamma", "G", None, D("19.99"), 9, 3, 1, None, _at("2023-01-03"), True),
                     (13, "Delta", "DL", None, D("10.00"), 1, 7, 1, None, _at("2023-01-04"), True),
                     (14, "Omega", "O", None, D("5.00"), 4, 7, 1, None, _at("2023-01-05"), False),
                     (15, "Sigma", "S", None, D("30.00"), 3, 7, 1, None, _at("2023-01-06"), True)],
        "shop_orders": [(100, 1, None, None, "delivered", D("200.00"), _at("2024-01-10"), None, None),
                        (101, 1, None, None, "shipped", D("150.00"), _at("2024-01-10"), None, None),
                        (102, 2, None, None, "new", D("19.99"), _at("2024-01-25"), None, None),
                        (103, 2, None, None, "cancelled", D("30.00"), _at("2024-02-15"), None, None),
                        (104, 1, None, None, "delivered", D("50.00"), _at("2024-04-01"), None, None)],
        "order_items": [(1, 100, 10, 1, D("100.00")), (2, 100, 11, 2, D("50.00")), (3, 101, 10, 1, D("100.00")),
                        (4, 101, 11, 1, D("50.00")), (5, 102, 12, 1, D("19.99")), (6, 103, 15, 1, D("30.00")),
                        (7, 104, 11, 1, D("50.00"))],
        "reviews": [(i, 10, c, r, None, _at("2024-03-01")) for i, (c, r) in enumerate([(1, 4), (2, 5), (3, 4), (4, 4)])],
        "wishlists": [],
        "price_updates": [],
        "order_requests": [
            (1, 1, None, [10], [4], None, _at("2024-05-01")), (2, 1, None, [10], [3], None, _at("2024-05-01")),
            (3, 1, None, [10], [1], None, _at("2024-05-01")), (4, 1, None, [12, 11], [1, 3], "SAVE15", _at("2024-05-01")),
            (5, 1, None, [12], [1], "SAVE15", _at("2024-05-01")), (6, 1, None, [12], [1], "SAVE15", _at("2024-05-01")),
            (7, 1, None, [11, 11], [1, 2], None, _at("2024-05-01")), (8, 1, None, [14], [1], None, _at("2024-05-01")),
            (9, 1, None, [10, 11], [1], None, _at("2024-05-01")), (10, 1, None, [], [], None, _at("2024-05-01")),
            (11, 1, None, [13], [0], None, _at("2024-05-01"))],
    }
    return Store({t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})


def test_rank_ties_share_rank(golden):
    got = [(r.product, r.revenue, r.rank_in_category) for r in sales.product_rank_in_category(golden).collect()]
    assert got == [("Alpha", D("200.00"), 1), ("Beta", D("200.00"), 1), ("Gamma", D("19.99"), 1)]


def test_moving_average_and_growth(golden):
    assert [r.moving_avg_7d for r in sales.revenue_moving_average(golden).collect()] == \
        [D("350.00"), D("185.00"), D("140.00")]
    growth = [(r.revenue, r.orders_count, r.growth_pct) for r in sales.monthly_growth(golden).collect()]
    assert growth == [(D("369.99"), 3, None), (D("50.00"), 1, D("-86.5"))]


def test_running_total_shares_equal_instants(golden):
    rows = [r for r in customers.customer_running_total(golden).collect() if r.customer_id == 1]
    assert [(r.running_total, r.diff_vs_prev) for r in rows] == \
        [(D("350.00"), None), (D("350.00"), D("-50.00")), (D("400.00"), D("-100.00"))]


def test_rfm_two_customers_fill_two_tiles(golden):
    got = {r.customer_id: (r.r, r.f, r.m, r.segment) for r in customers.rfm_segments(golden, as_of="2024-05-01").collect()}
    assert got == {1: (2, 2, 2, "lost"), 2: (1, 1, 1, "lost")}


def test_customer_stats_and_never_sold(golden):
    stats = {r.customer_id: (r.orders_count, r.total_spent, r.last_order_at is None)
             for r in customers.customer_stats(golden).collect()}
    assert stats == {1: (3, D("400.00"), False), 2: (2, D("49.99"), False), 3: (0, D("0.00"), True)}
    assert [r.name for r in sales.never_sold_products(golden).collect()] == ["Delta"]


def test_paths_tree_and_subtree(golden):
    ids = golden["categories"].sparkSession.createDataFrame([(3,), (99,)], "category_id long")
    paths = {r.category_id: r.path for r in hierarchy.category_paths(golden["categories"], ids).collect()}
    assert paths == {3: "Tech → Gaming → Computers", 99: None}
    tree = {r.category_id: (r.full_path, r.depth) for r in hierarchy.category_tree(golden["categories"]).collect()}
    assert tree[3] == ("Tech → Computers → Gaming", 3)
    sub = [(r.tree, r.products_count) for r in
           hierarchy.category_subtree(golden["categories"], golden["products"], "tech").collect()]
    assert sub == [("Tech", 0), ("        Gaming", 1), ("    Computers", 2)]


def test_checkout_sequence(golden):
    inp = checkout.CheckoutInputs(golden["order_requests"], golden["customers"], golden["addresses"],
                                  golden["products"], golden["promo_codes"])
    run = checkout.place_orders(inp, golden["shop_orders"])
    got = [(r.request_id, r.outcome, r.total_amount) for r in run["outcomes"].collect()]
    assert got == [
        (1, "accepted", D("400.00")), (2, "insufficient_stock", None), (3, "accepted", D("100.00")),
        (4, "insufficient_stock", None), (5, "accepted", D("16.99")), (6, "invalid_promo", None),
        (7, "insufficient_stock", None), (8, "product_unavailable", None), (9, "length_mismatch", None),
        (10, "empty_order", None), (11, "invalid_quantity", None)]
    stock = {r.product_id: r.stock_qty for r in checkout.decrement_stock(golden["products"], run["stock"]).collect()}
    assert (stock[10], stock[11], stock[12]) == (0, 2, 8)
    uses = {r.promo_id: r.times_used for r in checkout.record_promo_usage(golden["promo_codes"], run["promo_uses"]).collect()}
    assert uses == {1: 1}
    assert [r.order_id for r in run["outcomes"].collect() if r.order_id] == [105, 106, 107]


def test_paths_root_first(golden):
    ids = golden["categories"].sparkSession.createDataFrame([(3,)], "category_id long")
    rows = hierarchy.category_paths(golden["categories"], ids, order="depth").collect()
    assert rows[0].path == "Tech → Computers → Gaming"
