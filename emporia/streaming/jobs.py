"""Streaming jobs: daily revenue, product ratings, wishlist dedupe, price log, checkout.

Each job reads a store table as a stream, keeps its state in the checkpoint folder,
and writes every micro-batch through a replay-safe sink, so stopping and restarting
neither loses nor repeats input. ``run_*`` functions process what the source holds and
return the job's current result as a batch DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.dates import utc_date
from emporia.functions.money import MONEY
from emporia.operators import checkout
from emporia.sources.snapshots import append_new
from emporia.sources.store import Store, counted
from emporia.streaming.sinks import batch_writer, read_batches, read_latest, run_available, table_stream

# Orders may arrive up to 30 days after they were placed; day totals stay open a day longer.
LATE_ORDERS = "31 days"

DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("revenue", T.DecimalType(18, 2)),
                             T.StructField("orders_count", T.LongType())])
RATING_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("review_count", T.LongType()),
                              T.StructField("rating_sum", T.LongType())])
WISH_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
                            T.StructField("added_at", T.TimestampType())])
PRICE_LOG_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("old_price", T.DecimalType(10, 2)), T.StructField("new_price", T.DecimalType(10, 2)),
    T.StructField("changed_at", T.TimestampType())])
PRICE_STEP_COLUMNS = ["update_id", "product_id", "old_price", "new_price", "changed_at"]
PAID_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("paid_amount", T.DecimalType(18, 2)), T.StructField("first_paid_at", T.TimestampType())])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("order_id", T.LongType()), T.StructField("total_amount", T.DecimalType(18, 2))])


def run_daily_revenue(spark: SparkSession, source_root: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily revenue and order count of counted orders, late orders included.

    Copies are dropped on (order_id, created_at) under a 31-day watermark, which also
    bounds the state; day totals are emitted in update mode.
    """
    orders = table_stream(spark, source_root, "shop_orders", files_per_batch)
    daily = (counted(orders.withWatermark("created_at", LATE_ORDERS).dropDuplicates(["order_id", "created_at"]))
             .groupBy(utc_date("created_at").alias("day"))
             .agg(F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders_count")))
    run_available(daily, batch_writer(f"{work}/out"), f"{work}/checkpoint", mode="update")
    return read_latest(spark, f"{work}/out", ["day"], DAILY_SCHEMA).orderBy("day")


def run_product_ratings(spark: SparkSession, source_root: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running review count and mean rating (1 to 5 only) per product."""
    reviews = table_stream(spark, source_root, "reviews", files_per_batch).filter(F.col("rating").between(1, 5))
    per = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"),
                                            F.sum("rating").cast("long").alias("rating_sum"))
    run_available(per, batch_writer(f"{work}/out"), f"{work}/checkpoint", mode="update")
    latest = read_latest(spark, f"{work}/out", ["product_id"], RATING_SCHEMA)
    avg = F.round(F.col("rating_sum").cast("decimal(20,0)") / F.col("review_count").cast("decimal(20,0)"), 2)
    return latest.select("product_id", "review_count", avg.cast("decimal(4,2)").alias("avg_rating")) \
        .orderBy("product_id")


def run_wishlist_dedupe(spark: SparkSession, source_root: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """One row per (customer, product) with the earliest time seen, even if it arrives late."""
    wishes = table_stream(spark, source_root, "wishlists", files_per_batch)
    first = wishes.groupBy("customer_id", "product_id").agg(F.min("added_at").alias("added_at"))
    run_available(first, batch_writer(f"{work}/out"), f"{work}/checkpoint", mode="update")
    return read_latest(spark, f"{work}/out", ["customer_id", "product_id"], WISH_SCHEMA) \
        .orderBy("customer_id", "product_id")


def _price_step(key, batches, state):
    """Apply one product's updates of a micro-batch in update-id order; prices are in hundredths, times in microseconds.

    Stale updates never raise the latest time, so it is the running maximum over all earlier ones.
    """
    rows = pd.concat(list(batches)).drop_duplicates("update_id").sort_values("update_id")
    last_id, last_price, latest = state.get if state.exists else (None, int(rows["stored_price"].iloc[0]), None)
    if last_id is not None:
        rows = rows[rows["update_id"] > last_id]
    if rows.empty:
        return
    times = rows["changed_at"].to_numpy()
    reached = np.maximum.accumulate(times if latest is None else np.maximum(times, latest))
    applied = rows[times == reached]
    before = np.concatenate([[last_price], applied["new_price"].to_numpy()])
    state.update((int(rows["update_id"].iloc[-1]), int(before[-1]), int(reached[-1])))
    yield applied.assign(old_price=before[:-1])[applied["new_price"].to_numpy() != before[:-1]][PRICE_STEP_COLUMNS]


def run_price_changes(spark: SparkSession, source_root: str, store: Store, work: str,
                      files_per_batch: int | None = None, history: str | None = None) -> DataFrame:
    """The price log from the update stream, keeping each product's last price as state.

    Updates apply per product in update-id order; one whose ``changed_at`` is earlier
    than the last applied update's is stale and dropped. Repeats of an update id
    already seen are skipped, so copies cost no extra state. Logged rows are appended to the price
    history at ``history`` (in ``work`` if not given), once each, however often a batch is replayed.
    """
    history = history or f"{work}/price_history.parquet"
    stored = store["products"].select("product_id", (F.col("price") * 100).cast("long").alias("stored_price"))
    updates = (table_stream(spark, source_root, "price_updates", files_per_batch)
               .filter(F.col("new_price").isNotNull())
               .select("update_id", "product_id", (F.col("new_price") * 100).cast("long").alias("new_price"),
                       F.unix_micros("changed_at").alias("changed_at"))
               .join(stored, "product_id"))
    steps = updates.groupBy("product_id").applyInPandasWithState(
        _price_step, ", ".join(f"{c} long" for c in PRICE_STEP_COLUMNS), "last_id long, last_price long, latest long", "append", "NoTimeout")
    log = steps.select("update_id", "product_id", *[(F.col(c) / 100).cast("decimal(10,2)").alias(c) for c in ("old_price", "new_price")],
                       F.timestamp_micros("changed_at").alias("changed_at"))
    run_available(log, lambda rows, _: append_new(rows, history, "update_id"), f"{work}/checkpoint", mode="append")
    return spark.read.schema(PRICE_LOG_SCHEMA).parquet(history).orderBy("update_id")


def run_order_payments(spark: SparkSession, source_root: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders with their completed payments, whichever of the two arrives first, and whether they are paid in full.

    Both streams feed one aggregate per order. Its state has no time limit, as a payment may come with
    any delay, and neither have the payment ids by which repeats are recognised.
    """
    paid = (table_stream(spark, source_root, "payments", files_per_batch)
            .filter((F.col("status") == "completed") & F.col("amount").isNotNull())
            .dropDuplicates(["payment_id"])
            .select("order_id", F.lit(None).cast("decimal(12,2)").alias("total_amount"), "amount", "paid_at"))
    orders = table_stream(spark, source_root, "shop_orders", files_per_batch).select(
        "order_id", "total_amount", F.lit(None).cast("decimal(12,2)").alias("amount"), F.lit(None).cast("timestamp").alias("paid_at"))
    matched = orders.union(paid).groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"), F.sum("amount").cast(MONEY).alias("paid_amount"),
        F.min("paid_at").alias("first_paid_at"))
    run_available(matched, batch_writer(f"{work}/out"), f"{work}/checkpoint", mode="update")
    return (read_latest(spark, f"{work}/out", ["order_id"], PAID_SCHEMA).dropna(subset=["total_amount", "paid_amount"])
            .withColumn("is_settled", F.col("paid_amount") >= F.col("total_amount")).orderBy("order_id"))




def run_place_orders(spark: SparkSession, source_root: str, store: Store, work: str,
                     files_per_batch: int | None = None, full_every: int = 20) -> DataFrame:
    """Checkout over a stream of requests, carrying stock and promo use between batches.

    Batch n writes the stock it took, the promos it used and the largest order id under
    ``state/batch_id=n``; every ``full_every``-th batch writes the sums since the start instead. A
    batch starts from the last full copy and the changes since, and never reads its own folder,
    so a replayed one starts from the same state and overwrites its own output.
    Request ids must arrive in increasing order across batches.
    """
    state_root, out_root = f"{work}/state", f"{work}/out"
    base_max = store["shop_orders"].agg(F.max("order_id")).first()[0] or 0
    customers, addresses = store["customers"], store["addresses"]

    def carried(kind: str, key: str, value: str, batch_id: int) -> DataFrame:
        """Sums over all batches before this one."""
        if batch_id == 0:
            return spark.createDataFrame([], f"{key} long, {value} long")
        full = (batch_id - 1) // full_every * full_every
        changes = spark.read.parquet(*[f"{state_root}/batch_id={i}/{kind}" for i in range(full, batch_id)])
        return changes.groupBy(key).agg(F.sum(value).cast("long").alias(value))

    def step(requests: DataFrame, batch_id: int) -> None:
        requests = requests.persist()
        taken, uses = carried("taken", "product_id", "taken", batch_id), carried("uses", "promo_id", "uses", batch_id)
        top = spark.read.parquet(f"{state_root}/batch_id={batch_id - 1}/meta").first()[0] if batch_id else base_max
        products = checkout.decrement_stock(store["products"], taken)
        promos = checkout.record_promo_usage(store["promo_codes"], uses)
        inp = checkout.CheckoutInputs(requests, customers, addresses, products, promos)
        run = checkout.place_orders(inp, spark.createDataFrame([(top,)], "order_id long"))
        here = f"{state_root}/batch_id={batch_id}"
        outcomes = run["outcomes"].persist()
        outcomes.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")
        run["orders"].write.mode("overwrite").parquet(f"{work}/orders/batch_id={batch_id}")
        run["lines"].write.mode("overwrite").parquet(f"{work}/lines/batch_id={batch_id}")
        for kind, key, value, new, before in (("taken", "product_id", "taken", run["stock"], taken),
                                              ("uses", "promo_id", "uses", run["promo_uses"], uses)):
            changes = new.select(key, F.col(value).cast("long").alias(value)).filter(F.col(key).isNotNull())
            if batch_id % full_every == 0:
                changes = changes.unionByName(before).groupBy(key).agg(F.sum(value).alias(value))
            changes.write.mode("overwrite").parquet(f"{here}/{kind}")
        new_top = outcomes.agg(F.max("order_id")).first()[0]
        spark.createDataFrame([(max(top, new_top or 0),)], "max_order_id long") \
            .write.mode("overwrite").parquet(f"{here}/meta")
        outcomes.unpersist()
        requests.unpersist()

    requests = table_stream(spark, source_root, "order_requests", files_per_batch)
    run_available(requests, step, f"{work}/checkpoint", mode="append")
    return read_batches(spark, out_root, OUTCOME_SCHEMA).drop("batch_id").orderBy("request_id")
