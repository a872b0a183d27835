"""Checkout jobs: validate, price and admit order requests against stock and promos.

Query functions take ``(spark, store_dir)``; ``run_place_orders`` also writes the
new snapshots (orders and lines appended, stock decremented, promo uses counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import checkout
from emporia.sources.snapshots import write_table
from emporia.sources.store import Store


def inputs(store: Store) -> checkout.CheckoutInputs:
    return checkout.CheckoutInputs(requests=store["order_requests"], customers=store["customers"],
                                   addresses=store["addresses"], products=store["products"],
                                   promos=store["promo_codes"])


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def validate_order_requests(spark: SparkSession, store_dir: str) -> DataFrame:
    """Requests failing a check that needs no stock or promo state, with the first reason."""
    s = _store(spark, store_dir)
    return checkout.validate_order_requests(s["order_requests"], s["customers"], s["addresses"], s["products"])


def resolve_promos(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each request's promo code matched exactly, and whether it is valid as stored."""
    s = _store(spark, store_dir)
    return checkout.resolve_promos(s["order_requests"], s["promo_codes"]).orderBy("request_id")


def price_order_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Priced lines at the current price of active products; null price otherwise."""
    s = _store(spark, store_dir)
    return checkout.price_order_lines(s["order_requests"], s["products"]).orderBy("request_id", "line_no")


def allocate_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """Which valid requests serial admission in request order accepts, against stock and promo caps."""
    return checkout.allocate_stock(inputs(_store(spark, store_dir)))


def place_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Checkout over all requests: outcome, new order id and total per request."""
    s = _store(spark, store_dir)
    return checkout.place_orders(inputs(s), s["shop_orders"])["outcomes"]


def apply_defaults(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order headers a checkout run appends, with the declared defaults filled in."""
    s = _store(spark, store_dir)
    return checkout.place_orders(inputs(s), s["shop_orders"])["orders"].orderBy("order_id")


def decrement_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """Product stock after the quantities of all accepted checkout requests."""
    s = _store(spark, store_dir)
    run = checkout.place_orders(inputs(s), s["shop_orders"])
    return checkout.decrement_stock(s["products"], run["stock"]).select("product_id", "stock_qty") \
        .orderBy("product_id")


def record_promo_usage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Promo use counters after the checkout run, one use per accepted discounted order."""
    s = _store(spark, store_dir)
    run = checkout.place_orders(inputs(s), s["shop_orders"])
    return checkout.record_promo_usage(s["promo_codes"], run["promo_uses"]).select("promo_id", "times_used") \
        .orderBy("promo_id")


class OrderRejected(ValueError):
    """A strict checkout met a request that can't be placed; nothing was written."""

    def __init__(self, request_id: int, reason: str, rejected: int) -> None:
        super().__init__(f"request {request_id}: {reason} ({rejected} rejected in all)")
        self.request_id, self.reason, self.rejected = request_id, reason, rejected


def run_place_orders(spark: SparkSession, store_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Place all requests and write the changed tables under ``out_dir``.

    New lines get item ids above the stored maximum, in (order id, line) order.
    Returns the outcomes as written. With ``strict``, a single request that can't be placed
    raises :class:`OrderRejected` for the first one, before anything is written.
    """
    from emporia.operators.maintenance import assign_surrogate_keys

    s = _store(spark, store_dir)
    run = checkout.place_orders(inputs(s), s["shop_orders"])
    if strict:
        run["outcomes"] = run["outcomes"].checkpoint()
        first, rejected = run["outcomes"].filter(F.col("outcome") != checkout.ACCEPTED).agg(
            F.min(F.struct("request_id", "outcome")), F.count(F.lit(1))).first()
        if rejected:
            raise OrderRejected(first.request_id, first.outcome, rejected)
    outcomes_path = f"{out_dir}/checkout_outcomes.parquet"
    run["outcomes"].write.mode("overwrite").parquet(outcomes_path)
    write_table(s["shop_orders"].unionByName(run["orders"]), out_dir, "shop_orders")
    lines = assign_surrogate_keys(run["lines"], s["order_items"], key="item_id", order_by=["order_id", "line_no"])
    write_table(s["order_items"].unionByName(lines.drop("line_no")), out_dir, "order_items")
    write_table(checkout.decrement_stock(s["products"], run["stock"]), out_dir, "products")
    write_table(checkout.record_promo_usage(s["promo_codes"], run["promo_uses"]), out_dir, "promo_codes")
    return spark.read.parquet(outcomes_path)
