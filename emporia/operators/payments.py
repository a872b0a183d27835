"""Stored payments against the orders they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import MONEY
from emporia.operators.maintenance import apply_promo_discounts, recompute_order_totals
from emporia.sources.store import Store


def payment_differences(store: Store) -> DataFrame:
    """Every order with its total, its stored payments and the amount a store load derives.

    A stored payment differs when its amount is null or not the order's total; an order without
    a payment is unpaid and has no difference. Payments of unknown orders are ignored.
    """
    orders = store.clean_orders().withColumn("order_total", F.col("total_amount").cast(MONEY))
    derived = apply_promo_discounts(recompute_order_totals(orders, store.clean_items()), store["promo_codes"])
    paid = (store["payments"].dropDuplicates(["payment_id"]).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.count("amount").alias("_known"),
                 F.sum("amount").alias("paid_amount"), F.min("amount").alias("_low"), F.max("amount").alias("_high")))
    total = F.col("order_total")
    off = (F.col("_known") < F.col("payments")) | (F.col("_low") != total) | (F.col("_high") != total)
    return (derived.join(paid, "order_id", "left")
            .select("order_id", "status", "order_total", F.coalesce("payments", F.lit(0)).alias("payments"),
                    "paid_amount", F.col("total_amount").alias("derived_amount"),
                    F.coalesce(off, F.lit(False)).alias("stored_differs"),
                    (F.col("total_amount") != total).alias("derived_differs"),
                    (F.col("paid_amount") - total * F.col("_known")).alias("stored_gap"),
                    (F.col("total_amount") - total).alias("derived_gap")))


def payment_reconciliation(store: Store) -> DataFrame:
    """Per order status: unpaid orders, orders whose payments differ, and the gaps in money."""
    count = lambda where: F.count(F.when(where, 1))
    return (payment_differences(store).groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), count(F.col("payments") == 0).alias("unpaid_orders"),
                 count(F.col("stored_differs")).alias("stored_differs"),
                 count(F.col("derived_differs")).alias("derived_differs"),
                 F.coalesce(F.sum("stored_gap"), F.lit(0)).cast(MONEY).alias("stored_gap"),
                 F.sum("derived_gap").cast(MONEY).alias("derived_gap"))
            .orderBy("status"))
