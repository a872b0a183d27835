"""Price changes: the change log from the update feed, the price merge and price audits.

An update applies to a known product when it carries a price. Per product, updates
apply in order of ``changed_at`` then ``update_id``; an update is logged when its price
differs from the one in force (the stored price before the first update), so a move
A → B → A logs twice while comparing snapshots logs nothing.

"The previous update" and "the price in force at an instant" are found through dense
positions and equi-joins on (product, ordinal), never a window over one product's
whole history, so a product with a large share of all updates or order lines is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import utc_month
from emporia.functions.ordering import previous_in_order, running_before, with_positions
from emporia.sources.store import Store


def usable_updates(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct updates with a price, for known products, with the product's stored price."""
    stored = products.select("product_id", F.col("price").alias("stored_price"))
    return (updates.dropDuplicates(["update_id"])
            .filter(F.col("new_price").isNotNull())
            .join(stored, "product_id"))


def price_history_from_updates(store: Store) -> DataFrame:
    """The change log: updates whose price differs from the price in force before them."""
    ups = usable_updates(store["price_updates"], store["products"])
    chained = previous_in_order(ups, ["product_id"], ["changed_at", "update_id"], ["new_price"])
    old = F.coalesce(F.col("prev_new_price"), F.col("stored_price"))
    return (chained.withColumn("old_price", F.when(F.col("_first_in_group"), F.col("stored_price"))
                               .otherwise(old))
            .filter(~F.col("new_price").eqNullSafe(F.col("old_price")))
            .select("update_id", "product_id", "old_price", "new_price", "changed_at")
            .orderBy("update_id"))


def latest_prices(store: Store) -> DataFrame:
    """Each product's price after the merge: its last update's, or the stored one."""
    ups = usable_updates(store["price_updates"], store["products"])
    last = (ups.groupBy("product_id")
            .agg(F.max(F.struct("changed_at", "update_id", "new_price")).alias("_last")))
    return (store["products"].join(last, "product_id", "left")
            .withColumn("price", F.coalesce(F.col("_last.new_price"), F.col("price")))
            .drop("_last"))


def apply_price_updates(store: Store) -> DataFrame:
    """The product table with every product at its latest price."""
    return latest_prices(store)


def capture_price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products in both snapshots whose price differs, compared null-safely."""
    b = before.select("product_id", F.col("price").alias("old_price"))
    a = after.select("product_id", F.col("price").alias("new_price"))
    return (b.join(a, "product_id")
            .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .orderBy("product_id"))


def price_in_force(events: DataFrame, updates: DataFrame, key: str, at: str,
                   chunk: int = 1_000_000) -> DataFrame:
    """As-of join: for each event row, the latest update of its key at or before ``at``.

    ``updates`` has (``key``, changed_at, update_id, new_price); ties at one instant go
    to the largest update id. Adds ``asof_price`` (null when no update is that early).
    Events and updates are merged into one order per key; counting the updates before
    each event gives the ordinal of the update in force, matched by an equi-join.
    """
    ev = events.select("*", F.col(at).alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("long").alias("_uid"))
    up = updates.select(F.col(key), F.col("changed_at").alias("_t"), F.lit(0).alias("_kind"),
                        F.col("update_id").alias("_uid"))
    cols = [c for c in ev.columns]
    merged = ev.unionByName(up.select(*[F.col(c) if c in up.columns else F.lit(None).cast(ev.schema[c].dataType).alias(c)
                                        for c in cols]))
    # Updates sort before events at the same instant, and by update id among themselves.
    pos = with_positions(merged, [key, "_t", "_kind", "_uid", *[c for c in events.columns if c != key]],
                         out="_pos")
    counted = running_before(pos.withColumn("_is_up", 1 - F.col("_kind")), [key], "_pos",
                             {"_ups_before": ("_is_up", "sum")}, chunk)
    ordinals = (counted.filter(F.col("_kind") == 0)
                .select(key, (F.col("_ups_before") + 1).alias("_ord"), F.col("_uid").alias("update_id")))
    priced = updates.select("update_id", F.col("new_price").alias("asof_price"))
    wanted = counted.filter(F.col("_kind") == 1).withColumnRenamed("_ups_before", "_ord")
    return (wanted.join(ordinals.join(priced, "update_id"), [key, "_ord"], "left")
            .select(*events.columns, "asof_price"))


def order_line_price_audit(store: Store, chunk: int = 1_000_000) -> DataFrame:
    """Order lines whose paid price differs from the list price in force at the order time."""
    orders = store.clean_orders().select("order_id", F.col("created_at").alias("ordered_at"))
    prods = store["products"].select("product_id", F.col("price").alias("stored_price"))
    lines = (store.clean_items(F.col("unit_price").isNotNull())
             .join(orders, "order_id").join(prods, "product_id")
             .select("item_id", "order_id", "product_id", "unit_price", "ordered_at", "stored_price"))
    ups = usable_updates(store["price_updates"], store["products"]).select(
        "update_id", "product_id", "changed_at", "new_price")
    priced = price_in_force(lines, ups, "product_id", "ordered_at", chunk)
    list_price = F.coalesce(F.col("asof_price"), F.col("stored_price"))
    return (priced.withColumn("list_price", list_price)
            .filter(F.col("unit_price") != F.col("list_price"))
            .select("item_id", "order_id", "product_id", "unit_price", "list_price",
                    (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)").alias("diff"))
            .orderBy("item_id"))


def price_changes_dropping_stale(store: Store, chunk: int = 1_000_000) -> DataFrame:
    """The change log when updates apply in update-id order and late ones are dropped.

    An update is stale when its ``changed_at`` is earlier than that of an update
    applied before it; stale updates change nothing. This is the batch form of the
    streaming price log.
    """
    ups = usable_updates(store["price_updates"], store["products"])
    pos = with_positions(ups, ["product_id", "update_id"], out="_pos")
    seen = running_before(pos, ["product_id"], "_pos", {"_latest": ("changed_at", "max")}, chunk)
    applied = seen.filter(F.col("_latest").isNull() | (F.col("changed_at") >= F.col("_latest"))) \
        .drop("_pos", "_latest")
    chained = previous_in_order(applied, ["product_id"], ["update_id"], ["new_price"])
    old = F.when(F.col("_first_in_group"), F.col("stored_price")).otherwise(F.col("prev_new_price"))
    return (chained.withColumn("old_price", old)
            .filter(~F.col("new_price").eqNullSafe(F.col("old_price")))
            .select("update_id", "product_id", "old_price", "new_price", "changed_at")
            .orderBy("update_id"))


def category_price_bands(store: Store, first: str = "2021-06-01", last: str = "2024-12-01") -> DataFrame:
    """Quartiles of the prices in force at each month's end, per direct category.

    The change log is the stored price history and then the logged updates. A product has its
    last new price before the month's end, or the old price of its first change, or its stored
    price. It counts from the month in which it was created.
    """
    entry = ["product_id", "old_price", "new_price", "changed_at"]
    log = (store["price_history"].dropDuplicates(["id"]).select(*entry, F.lit(0).alias("_kind"), "id")
           .unionByName(price_history_from_updates(store).select(*entry, F.lit(1).alias("_kind"), F.col("update_id").alias("id"))))
    when = [F.col("changed_at"), F.col("_kind"), F.col("id")]
    month = F.greatest(utc_month("changed_at"), F.lit(first).cast("date"))
    # at most one row per product and month, then one per product
    changes = (log.groupBy("product_id", month.alias("month"))
               .agg(F.max(F.struct(*when, "new_price")).alias("_last"), F.min(F.struct(*when, "old_price")).alias("_first"))
               .groupBy("product_id")
               .agg(F.min("_first")["old_price"].alias("_before"),
                    F.collect_list(F.struct("month", F.col("_last.new_price").alias("price"))).alias("_changes")))
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    priced = (store["products"].join(changes, "product_id", "left")
              .select("category_id", "price", "_before", "_changes",
                      F.explode(F.filter(months, lambda m: m >= utc_month("created_at"))).alias("month"))
              .select("category_id", "month", F.coalesce(
                  F.array_max(F.filter("_changes", lambda c: c["month"] <= F.col("month")))["price"], "_before", "price").alias("price")))
    counts = priced.groupBy("category_id", "month", "price").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("category_id", "month")
    upto = F.sum("_n").over(group.orderBy("price"))
    quartile = lambda k: F.min(F.when(F.col("_upto") * 4 >= F.col("_all") * k, F.col("price"))).cast("decimal(10,2)")
    return (counts.withColumn("_upto", upto).withColumn("_all", F.sum("_n").over(group))
            .groupBy("category_id", "month")
            .agg(F.sum("_n").alias("products"), *(quartile(k).alias(f"p{25 * k}") for k in (1, 2, 3)))
            .orderBy("category_id", "month"))
