"""Streaming jobs run over a stored snapshot's tables as their sources.

Each function streams one table of ``store_dir`` to completion, with its progress,
state and output in a fresh folder under the session's shared checkpoint folder, and
returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.sources.store import Store
from emporia.streaming import jobs
from emporia.streaming.sinks import work_dir


def stream_daily_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily revenue and order count of counted orders, late orders included."""
    return jobs.run_daily_revenue(spark, store_dir, work_dir(spark, "daily_revenue"))


def stream_product_ratings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Running review count and mean rating (1 to 5 only) per product."""
    return jobs.run_product_ratings(spark, store_dir, work_dir(spark, "product_ratings"))


def stream_wishlist_dedupe(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per (customer, product) with the earliest time seen, even if it arrives late."""
    return jobs.run_wishlist_dedupe(spark, store_dir, work_dir(spark, "wishlist_dedupe"))


def stream_price_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The price log from the update stream, keeping each product's last price as state."""
    return jobs.run_price_changes(spark, store_dir, Store.open(spark, store_dir), work_dir(spark, "price_changes"))


def stream_order_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders with completed payments, from both streams as they arrive, and whether they are paid in full."""
    return jobs.run_order_payments(spark, store_dir, work_dir(spark, "order_payments"))


def stream_place_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Checkout over a stream of requests, carrying stock and promo use between batches."""
    return jobs.run_place_orders(spark, store_dir, Store.open(spark, store_dir), work_dir(spark, "place_orders"))
