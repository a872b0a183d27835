"""Streams equal their batch forms across micro-batch splits and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

from emporia.operators import maintenance, pricing
from emporia.plans import orders, reports
from emporia.sources.store import Store
from emporia.streaming import jobs
from tests.compare import normalized


def _split(src_dir: str, table: str, key: str | list, parts: int, dest: str, only: range | None = None) -> None:
    """Write a table as ``parts`` files in key order (oldest first), or only some of them."""
    frame = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(key)
    size = -(-frame.num_rows // parts)
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in only if only is not None else range(parts):
        pq.write_table(frame.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(1.1)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_daily_revenue_stream(spark, sf_small, scratch):
    _split(sf_small, "shop_orders", "order_id", 3, scratch)
    got = jobs.run_daily_revenue(spark, scratch, f"{scratch}/work", files_per_batch=1)
    daily = reports.revenue_moving_average(spark, sf_small).select("day", "revenue").collect()
    assert normalized([(r.day, r.revenue) for r in got.collect()]) == normalized(daily)


def test_ratings_and_wishlists_streams(spark, sf_small, scratch):
    _split(sf_small, "reviews", "review_id", 3, scratch)
    _split(sf_small, "wishlists", "added_at", 3, scratch)
    ratings = jobs.run_product_ratings(spark, scratch, f"{scratch}/w1", files_per_batch=1).collect()
    frame = pd.read_parquet(os.path.join(sf_small, "reviews.parquet"))
    frame = frame[(frame.rating >= 1) & (frame.rating <= 5)]
    expected = frame.groupby("product_id").rating.agg(["count", "sum"])
    assert {r.product_id: r.review_count for r in ratings} == expected["count"].to_dict()
    wishes = jobs.run_wishlist_dedupe(spark, scratch, f"{scratch}/w2", files_per_batch=1)
    store = Store.open(spark, sf_small)
    assert normalized(wishes.collect()) == normalized(maintenance.ingest_wishlists(store["wishlists"]).collect())


def test_price_stream_matches_batch_and_survives_restart(spark, sf_small, scratch):
    store = Store.open(spark, sf_small)
    expected = normalized(pricing.price_changes_dropping_stale(store).collect())
    _split(sf_small, "price_updates", "update_id", 4, scratch, only=range(0, 2))
    jobs.run_price_changes(spark, scratch, store, f"{scratch}/work", files_per_batch=1)
    _split(sf_small, "price_updates", "update_id", 4, scratch, only=range(2, 4))
    got = jobs.run_price_changes(spark, scratch, store, f"{scratch}/work", files_per_batch=1)
    assert normalized(got.collect()) == expected


def test_checkout_stream_matches_batch_and_survives_restart(spark, sf_small, scratch):
    expected = normalized(orders.place_orders(spark, sf_small).collect())
    store = Store.open(spark, sf_small)
    _split(sf_small, "order_requests", "request_id", 4, scratch, only=range(0, 1))
    jobs.run_place_orders(spark, scratch, store, f"{scratch}/work", files_per_batch=1, full_every=2)
    _split(sf_small, "order_requests", "request_id", 4, scratch, only=range(1, 4))
    got = jobs.run_place_orders(spark, scratch, store, f"{scratch}/work", files_per_batch=1, full_every=2)
    assert normalized(got.collect()) == expected


def _paid_orders(store_dir: str) -> list[tuple]:
    orders = pd.read_parquet(os.path.join(store_dir, "shop_orders.parquet")).drop_duplicates("order_id")
    paid = pd.read_parquet(os.path.join(store_dir, "payments.parquet")).drop_duplicates("payment_id")
    paid = paid[(paid.status == "completed") & paid.amount.notna()].merge(orders[["order_id", "total_amount"]], on="order_id")
    out = []
    for order_id, rows in paid.groupby("order_id"):
        total, amount, first = rows.total_amount.iloc[0], sum(rows.amount), rows.paid_at.min()
        out.append((order_id, total, amount, None if pd.isna(first) else first.to_pydatetime(), amount >= total))
    return out


def test_payments_before_and_after_their_orders(spark, sf_small, scratch):
    """Payments come in reverse, a batch of them repeats after a restart, and half of the orders come last."""
    _split(sf_small, "payments", [("payment_id", "descending")], 3, scratch, only=range(0, 2))
    _split(sf_small, "shop_orders", "order_id", 2, scratch, only=range(1, 2))
    jobs.run_order_payments(spark, scratch, f"{scratch}/work", files_per_batch=1)
    _split(sf_small, "payments", [("payment_id", "descending")], 3, scratch, only=range(2, 3))
    _split(sf_small, "shop_orders", "order_id", 2, scratch, only=range(0, 1))
    again = pq.read_table(f"{scratch}/payments.parquet/part-000.parquet")
    pq.write_table(again, f"{scratch}/payments.parquet/part-009.parquet")
    got = jobs.run_order_payments(spark, scratch, f"{scratch}/work", files_per_batch=1)
    assert normalized(got.collect()) == normalized(_paid_orders(sf_small))


def test_replayed_price_batch_adds_nothing(spark, sf_small, scratch):
    store = Store.open(spark, sf_small)
    expected = jobs.run_price_changes(spark, sf_small, store, f"{scratch}/first", history=f"{scratch}/log").collect()
    again = jobs.run_price_changes(spark, sf_small, store, f"{scratch}/second", history=f"{scratch}/log").collect()
    assert expected and again == expected
