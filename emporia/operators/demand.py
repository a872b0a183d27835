"""Demand per product: forecasts, and stock that runs out before a restock arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import plus_days, utc_instant
from emporia.operators.sales import stock_days_of_cover
from emporia.sources.store import Store


def stock_reorder_alerts(store: Store, as_of: str = "2025-01-01T00:00:00+00:00", days: int = 90) -> DataFrame:
    """Active products whose stock lasts fewer days than their restock takes, by category."""
    terms = store["restock_terms"].dropDuplicates(["product_id"]).filter(F.col("lead_days").isNotNull())
    late = F.col("stock_qty").cast("long") * days < F.col("lead_days") * F.col("units_90d")
    return (stock_days_of_cover(store, as_of, days).filter(F.col("units_90d") > 0)
            .join(terms, "product_id").filter(late)
            .join(store["products"].select("product_id", "category_id"), "product_id")
            .select("category_id", "product_id", "stock_qty", "units_90d", "days_of_cover", "lead_days")
            .orderBy("category_id", "product_id"))


def forecast_product_demand(store: Store, as_of: str = "2025-01-01T00:00:00+00:00", days: int = 30,
                            periods: int = 12) -> DataFrame:
    """Units per active product in the next ``days`` days, with a forecast of the last period.

    A single period of one product is mostly chance, while the store as a whole grows steadily. So
    a product gets its share of all units of the ``periods`` periods before, at the store's level
    in the latest one. The backtest is made the same way and never sees its own period.
    """
    end = utc_instant(as_of)
    start = plus_days(end, -days * (periods + 1))
    age = F.floor((F.unix_micros(end) - F.unix_micros("created_at") - 1) / F.lit(days * 86_400_000_000))
    orders = (store.counted_orders((F.col("created_at") >= start) & (F.col("created_at") < end))
              .select("order_id", age.alias("_age")))
    units = (store.clean_items().join(orders, "order_id").groupBy("product_id")
             .agg(*(F.sum(F.when(F.col("_age") == i, F.col("quantity")).otherwise(0)).alias(f"_{i}") for i in range(periods + 1))))
    sold = (store["products"].filter(F.col("is_active")).select("product_id").join(units, "product_id", "left")
            .na.fill(0, [f"_{i}" for i in range(periods + 1)]))

    def past(first: int) -> Column:
        return sum((F.col(f"_{i}") for i in range(first + 1, first + periods)), F.col(f"_{first}"))

    def level(first: int) -> Column:
        every = F.sum(past(first))
        return F.when(every > 0, F.sum(f"_{first}") / every).otherwise(0.0)

    now, before = sold.agg(level(0), level(1)).first()
    return (sold.select("product_id", F.greatest(past(0) * F.lit(now), F.lit(0.0)).alias("forecast_units"),
                    F.greatest(past(1) * F.lit(before), F.lit(0.0)).alias("backtest_units"),
                    F.col("_0").cast("long").alias("last_units"))
            .orderBy("product_id"))
