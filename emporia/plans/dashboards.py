"""Approximate dashboard jobs over a stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import approx
from emporia.sources.store import Store


def approx_distinct_buyers_per_product(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct buyers per product over lines of counted orders."""
    return approx.approx_distinct_buyers_per_product(Store.open(spark, store_dir))


def approx_order_value_percentiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of counted order totals per UTC month."""
    return approx.approx_order_value_percentiles(Store.open(spark, store_dir))


def approx_top_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products on the most order lines (at least 1% of them), with counts."""
    return approx.approx_top_products(Store.open(spark, store_dir))


def approx_monthly_active_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct customers with counted orders per UTC month and delivery city."""
    return approx.approx_monthly_active_customers(Store.open(spark, store_dir))
