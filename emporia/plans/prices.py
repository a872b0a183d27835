"""Price jobs: change log, price merge, snapshot comparison and list-price audit.

Query functions take ``(spark, store_dir)``; ``run_apply_price_updates`` writes the
merged products snapshot and appends the change log to the price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import pricing
from emporia.sources.snapshots import append_new, table_path, write_table
from emporia.sources.store import Store


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def price_history_from_updates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The change log: updates whose price differs from the price in force before them."""
    return pricing.price_history_from_updates(_store(spark, store_dir))


def apply_price_updates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The product table with every product at its latest price."""
    return pricing.apply_price_updates(_store(spark, store_dir)).select("product_id", "price") \
        .orderBy("product_id")


def capture_price_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products in both snapshots whose price differs, compared null-safely."""
    s = _store(spark, store_dir)
    return pricing.capture_price_changes(s["products"], pricing.apply_price_updates(s))


def order_line_price_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines whose paid price differs from the list price in force at the order time."""
    return pricing.order_line_price_audit(_store(spark, store_dir))


def run_apply_price_updates(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    """Write the merged products snapshot and append logged changes to the price history.

    Updates that the history already holds aren't appended again, so a rerun adds nothing.
    """
    s = _store(spark, store_dir)
    path = write_table(pricing.apply_price_updates(s), out_dir, "products")
    append_new(pricing.price_history_from_updates(s), table_path(out_dir, "price_history"), "update_id")
    return path
