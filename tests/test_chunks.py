"""Chunked running aggregates equal brute force when groups span many chunks."""

from __future__ import annotations

import random

from emporia.functions.ordering import previous_in_order, running_before, with_positions
from emporia.operators import checkout, pricing
from emporia.plans.orders import inputs
from emporia.sources.store import Store
from tests.compare import normalized


def test_running_before_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up rows for the test: a hot group and several small ones.
    rows = [(("hot" if rng.random() < 0.5 else f"g{rng.randrange(5)}"), i, rng.randrange(-3, 10)) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, ts long, v long")
    pos = with_positions(df, ["ts"], out="seq")
    got = {(r.grp, r.ts): (r.s, r.m) for r in
           running_before(pos, ["grp"], "seq", {"s": ("v", "sum"), "m": ("v", "max")}, chunk=7).collect()}
    for g, t, _ in rows:
        earlier = [v for g2, t2, v in rows if g2 == g and t2 < t]
        assert got[(g, t)] == (sum(earlier), max(earlier) if earlier else None)


def test_previous_in_order(spark):
    df = spark.createDataFrame([("a", 3, 30), ("a", 1, 10), ("b", 2, 20), ("a", 2, 25)], "g string, t long, v long")
    got = {(r.g, r.t): (r.prev_v, r._first_in_group) for r in previous_in_order(df, ["g"], ["t"], ["v"]).collect()}
    assert got == {("a", 1): (None, True), ("a", 2): (10, False), ("a", 3): (25, False), ("b", 2): (None, True)}


def test_checkout_with_tiny_chunks(spark, sf_small):
    store = Store.open(spark, sf_small)
    default = checkout.place_orders(inputs(store), store["shop_orders"])["outcomes"].collect()
    tiny = checkout.place_orders(inputs(store), store["shop_orders"], chunk=5)["outcomes"].collect()
    assert normalized(tiny) == normalized(default)


def test_stale_price_log_with_tiny_chunks(spark, sf_small):
    store = Store.open(spark, sf_small)
    assert normalized(pricing.price_changes_dropping_stale(store, chunk=3).collect()) == \
        normalized(pricing.price_changes_dropping_stale(store).collect())


def test_price_audit_with_tiny_chunks(spark, sf_small):
    store = Store.open(spark, sf_small)
    assert normalized(pricing.order_line_price_audit(store, chunk=4).collect()) == \
        normalized(pricing.order_line_price_audit(store).collect())
