"""Checkout equals the one-request-at-a-time model, and its stateless steps equal SQL."""

from __future__ import annotations

import pytest

from emporia.operators import result_sql
from emporia.plans import orders
from tests.compare import assert_same
from tests.serial_checkout import serial_place_orders


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd_dir"])
def test_place_orders_matches_serial_model(spark, request, which):
    store_dir = request.getfixturevalue(which)
    expected = serial_place_orders(store_dir)["outcomes"]
    got = {r.request_id: (r.outcome, r.order_id, r.total_amount)
           for r in orders.place_orders(spark, store_dir).collect()}
    assert set(got) == set(expected)
    wrong = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not wrong, list(wrong.items())[:5]


def test_stock_and_promo_uses_match_serial_model(spark, sf_small):
    model = serial_place_orders(sf_small)
    stock = {r.product_id: r.stock_qty for r in orders.decrement_stock(spark, sf_small).collect()}
    assert stock == model["stock"]
    uses = {r.promo_id: r.times_used for r in orders.record_promo_usage(spark, sf_small).collect()}
    assert uses == model["uses"]


def test_allocation_accepts_exactly_the_accepted(spark, sf_small):
    model = serial_place_orders(sf_small)["outcomes"]
    got = {r.request_id: r.accepted for r in orders.allocate_stock(spark, sf_small).collect()}
    for request_id, accepted in got.items():
        assert accepted == (model[request_id][0] == "accepted")


@pytest.mark.parametrize("name", ["validate_order_requests", "resolve_promos", "price_order_lines"])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stateless_steps_match_sql(spark, request, name, which):
    store_dir = request.getfixturevalue(which)
    assert_same(getattr(orders, name)(spark, store_dir), store_dir, result_sql(name))
