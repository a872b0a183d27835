"""Customer reports: cohorts, running totals, RFM scores, lifetime value, repeat rate.

One customer (a wholesale account) can own a large share of all orders, so no plan
here sorts all orders of one customer in one task: per-customer aggregates use
map-side partial aggregation, and the ordered running total works on bounded
customer-minute chunks whose carries are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import month_index, plus_days, utc_date, utc_month
from emporia.functions.money import MONEY, ratio
from emporia.functions.ordering import ntile_of, with_positions
from emporia.sources.store import Store

# Default labels of the RFM segments, first matching rule wins.
RFM_LABELS = {"vip": "vip", "promising_new": "promising_new", "lapsing_loyal": "lapsing_loyal",
              "lost": "lost", "average": "average"}


def _full_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def cohort_retention(store: Store) -> DataFrame:
    """Share of each registration-month cohort ordering in each month offset (all statuses)."""
    # Collapse orders to distinct customer-months before joining customers, so a hot
    # customer's orders shrink to one row per month in the map-side aggregate.
    active_months = (store.clean_orders()
                     .select("customer_id", utc_month("created_at").alias("order_month"))
                     .distinct())
    cohorts = store.clean_customers().select(
        "customer_id", utc_month("registered_at").alias("cohort_month"))
    pairs = active_months.join(cohorts, "customer_id")
    sizes = pairs.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    active = pairs.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active"))
    months_since = (month_index("order_month") - month_index("cohort_month")).cast("int")
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "cohort_size", months_since.alias("months_since"), "active",
                    ratio("active", "cohort_size", 1, out="decimal(5,1)").alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))


def customer_running_total(store: Store, chunk_seconds: int = 60) -> DataFrame:
    """Per customer, counted orders in time order with running spend and change.

    Orders at the same instant share one running total. Work is split into
    (customer, time chunk) groups; each chunk's count, sum and last total are carried
    into later chunks through a table with one row per chunk.
    """
    orders = (store.counted_orders()
              .select("order_id", "customer_id", "created_at", "total_amount")
              .withColumn("_chunk", F.floor(F.unix_micros("created_at") / F.lit(chunk_seconds * 1_000_000)))
              # dealt out by chunk as well, or all orders of a customer would meet in one task
              .repartition("customer_id", "_chunk"))
    in_chunk = Window.partitionBy("customer_id", "_chunk")
    ordered = in_chunk.orderBy("created_at", "order_id")
    peers = in_chunk.orderBy("created_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = orders.select(
        "*",
        F.row_number().over(ordered).alias("_rn"),
        F.sum("total_amount").over(peers).alias("_run"),
        F.lag("total_amount").over(ordered).alias("_prev"),
        F.count(F.lit(1)).over(in_chunk).alias("_chunk_n"),
        F.sum("total_amount").over(in_chunk).alias("_chunk_sum"),
        F.last("total_amount").over(whole).alias("_chunk_last"),
    )
    chunks = local.filter(F.col("_rn") == 1).select("customer_id", "_chunk", "_chunk_n",
                                                   "_chunk_sum", "_chunk_last")
    # One row per customer-chunk; a customer has at most one chunk per minute of the
    # calendar, so this window's groups stay bounded however many orders there are. These rows
    # also take the customer's name to the orders, which never meet by customer alone.
    before = Window.partitionBy("customer_id").orderBy("_chunk")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    carries = chunks.select(
        "customer_id", "_chunk",
        F.coalesce(F.sum("_chunk_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_chunk_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.lag("_chunk_last").over(before).alias("_prev_chunk_last"),
    ).join(store.clean_customers().select("customer_id", "first_name", "last_name"), "customer_id")
    result = (local.join(carries, ["customer_id", "_chunk"])
              .select("customer_id", _full_name().alias("customer"), "order_id",
                      (F.col("_n_before") + F.col("_rn")).cast("int").alias("order_num"),
                      "total_amount",
                      (F.col("_sum_before") + F.col("_run")).cast(MONEY).alias("running_total"),
                      (F.col("total_amount") - F.coalesce("_prev", "_prev_chunk_last"))
                      .cast("decimal(13,2)").alias("diff_vs_prev"),
                      "last_name"))
    return result.orderBy("last_name", "customer_id", "order_num").drop("last_name")


def rfm_segments(store: Store, as_of: str = "2025-01-01", labels: dict | None = None,
                 tiles: int = 5) -> DataFrame:
    """Recency, frequency and spend tiles of counted orders, summed and segmented.

    Tiles are computed over every customer id with counted orders; the output keeps
    customers present in the customer table. Global tiles use distributed positions
    rather than an unpartitioned window.
    """
    names = dict(RFM_LABELS, **(labels or {}))
    per = (store.counted_orders()
           .groupBy("customer_id")
           .agg(F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum("total_amount").alias("monetary"))
           .withColumn("recency", F.datediff(F.lit(as_of).cast("date"), utc_date("_last"))))
    scored = per
    for col, out, descending in (("recency", "r", True), ("frequency", "f", False),
                                 ("monetary", "m", False)):
        key = F.desc(col) if descending else F.asc(col)
        scored = with_positions(scored, [key, F.asc("customer_id")], out="_pos", total="_n")
        scored = scored.withColumn(out, ntile_of("_pos", "_n", tiles)).drop("_pos", "_n")
    r, f = F.col("r"), F.col("f")
    segment = (F.when((r >= 4) & (f >= 4), names["vip"])
               .when((r >= 4) & (f <= 2), names["promising_new"])
               .when((r <= 2) & (f >= 4), names["lapsing_loyal"])
               .when((r <= 2) & (f <= 2), names["lost"])
               .otherwise(names["average"]))
    cust = store.clean_customers().select("customer_id", _full_name().alias("customer"))
    return (scored.join(cust, "customer_id")
            .select("customer_id", "customer", "r", "f", "m",
                    (r + f + F.col("m")).cast("int").alias("total"), segment.alias("segment"))
            .orderBy(F.desc("total"), F.asc("customer_id")))


def customer_stats(store: Store) -> DataFrame:
    """Per non-deleted customer: orders of any status, total spent, last order time."""
    per = (store.clean_orders().groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spent"),
                F.max("created_at").alias("last_order_at")))
    cust = store.clean_customers().filter(~F.col("is_deleted"))
    return (cust.join(per, "customer_id", "left")
            .select("customer_id", _full_name().alias("full_name"), "email",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("orders_count"),
                    F.coalesce("_spent", F.lit(0)).cast(MONEY).alias("total_spent"),
                    "last_order_at")
            .orderBy("customer_id"))


def customer_lifetime_value(store: Store) -> DataFrame:
    """Per customer: counted spend, orders, active span in days and average order value."""
    per = (store.counted_orders().groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spent"),
                F.min("created_at").alias("first_order_at"),
                F.max("created_at").alias("last_order_at")))
    spent = F.coalesce("_spent", F.lit(0)).cast(MONEY)
    avg_value = F.when(F.col("_n") > 0, F.round(F.col("_spent").cast("decimal(20,2)")
                                                / F.col("_n").cast("decimal(20,0)"), 2))
    return (store.clean_customers().select("customer_id").join(per, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("orders_count"),
                    spent.alias("total_spent"),
                    avg_value.cast(MONEY).alias("avg_order_value"),
                    "first_order_at", "last_order_at",
                    F.datediff(utc_date("last_order_at"), utc_date("first_order_at"))
                    .cast("int").alias("active_days"))
            .orderBy("customer_id"))


def repeat_purchase_rate(store: Store, within_days: int = 90) -> DataFrame:
    """Per first-order month: new buyers, those who ordered again, and again within 90 days."""
    orders = (store.counted_orders()
              .select("customer_id", F.struct("created_at", "order_id").alias("_key")))
    # every task keeps two orders per customer before the shuffle, however many there are
    early = (orders.withColumn("_pos", F.row_number().over(Window.partitionBy("customer_id").orderBy("_key")))
             .filter(F.col("_pos") <= 2))
    two = early.groupBy("customer_id").agg(F.min("_key").alias("_first"), F.max("_key").alias("_second"),
                                           F.count(F.lit(1)).alias("_n"))
    repeat = F.col("_n") == 2
    limit = plus_days(F.col("_first.created_at"), within_days)
    per_customer = two.select(utc_month(F.col("_first.created_at")).alias("first_month"), repeat.alias("_repeat"),
                              (repeat & (F.col("_second.created_at") <= limit)).alias("_fast"))
    per_month = (per_customer.groupBy("first_month")
                 .agg(F.count(F.lit(1)).alias("new_customers"),
                      F.count(F.when(F.col("_repeat"), 1)).alias("repeat_customers"),
                      F.count(F.when(F.col("_fast"), 1)).alias("repeat_90d")))
    return (per_month.withColumn("repeat_pct", ratio("repeat_customers", "new_customers", 1,
                                                     out="decimal(5,1)"))
            .orderBy("first_month"))


def wishlist_conversion(store: Store) -> DataFrame:
    """Share of wishlist entries later bought in a counted order, per month added."""
    entries = (store["wishlists"].groupBy("customer_id", "product_id")
               .agg(F.min("added_at").alias("added_at")))
    orders = store.counted_orders().select("order_id", "customer_id", "created_at")
    bought = (store.clean_items().select("order_id", "product_id")
              .join(orders, "order_id")
              .groupBy("customer_id", "product_id").agg(F.max("created_at").alias("_last_buy")))
    flagged = (entries.join(bought, ["customer_id", "product_id"], "left")
               .withColumn("_conv", F.coalesce(F.col("_last_buy") >= F.col("added_at"), F.lit(False))))
    per_month = (flagged.groupBy(utc_month("added_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("entries"),
                      F.count(F.when(F.col("_conv"), 1)).alias("converted")))
    return (per_month.withColumn("conversion_pct", ratio("converted", "entries", 2,
                                                         out="decimal(5,2)"))
            .orderBy("month"))
