"""Table maintenance: totals, discounts, payments, idempotent loads, keys and deletes.

Parquet has no UPDATE, DELETE or MERGE, so every operator returns a new snapshot of
the table it changes; :mod:`emporia.sources.snapshots` writes it to a fresh folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.draws import draw_int
from emporia.functions.money import MONEY, apply_discount, line_revenue
from emporia.functions.ordering import with_positions
from emporia.functions.skew import lookup
from emporia.schema import PAID_STATUSES, PAYMENT_METHODS, PRIMARY_KEYS, REFERENTIAL_ACTIONS, SCHEMAS
from emporia.sources.store import Store


def recompute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total becomes the sum of its line revenue (prices missing: skipped).

    An order without lines keeps its stored total; an order whose lines all lack a
    price gets 0. Lines of unknown orders are ignored.
    """
    sums = (items.groupBy("order_id")
            .agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("_line_sum")))
    return (orders.join(sums, "order_id", "left")
            .withColumn("total_amount", F.coalesce(F.col("_line_sum").cast(MONEY),
                                                   F.col("total_amount").cast(MONEY)))
            .drop("_line_sum"))


def apply_promo_discounts(orders: DataFrame, promos: DataFrame) -> DataFrame:
    """Take the promo percentage off each order total, rounded once; no validity checks.

    Not idempotent: applying it twice discounts twice.
    """
    pct = F.broadcast(promos.select("promo_id", F.col("discount_pct").alias("_pct")))
    return (orders.join(pct, "promo_id", "left")
            .withColumn("total_amount", F.when(F.col("_pct").isNotNull(),
                                               apply_discount("total_amount", "_pct"))
                        .otherwise(F.col("total_amount").cast(MONEY)))
            .drop("_pct"))


def finalize_order_totals(store: Store) -> DataFrame:
    """Recompute totals from lines, then discount them: the load's step before payments."""
    base = recompute_order_totals(store.clean_orders(), store.clean_items())
    return apply_promo_discounts(base, store["promo_codes"])


def derive_payments(orders: DataFrame, seed: int = 1) -> DataFrame:
    """One payment per order for its total.

    Orders in progress or done are ``completed`` and paid 5 to 124 minutes after
    creation; others are ``pending`` without a paid time. The method is a
    repeatable draw. The payment id equals the order id, which is unique.
    """
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    paid = F.col("status").isin(*PAID_STATUSES)
    minutes = draw_int(seed, "payment_minutes", "order_id", 5, 124)
    return orders.select(
        F.col("order_id").alias("payment_id"), "order_id",
        F.element_at(methods, draw_int(seed, "payment_method", "order_id", 1, len(PAYMENT_METHODS)).cast("int"))
        .alias("method"),
        F.when(paid, F.lit("completed")).otherwise(F.lit("pending")).alias("status"),
        F.when(paid, F.col("created_at") + F.make_dt_interval(mins=minutes.cast("int"))).alias("paid_at"),
        F.col("total_amount").cast("decimal(12,2)").alias("amount"))


def first_per_key(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order_by``, picked by an aggregate, not a sort."""
    rest = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      F.struct(*rest).alias("_row"))
    return (rows.groupBy(*keys).agg(F.min(packed).alias("_best"))
            .select(*keys, "_best._row.*")
            .select(*rows.columns))


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: list[str],
                     order_by: list[str]) -> DataFrame:
    """Idempotent append: one incoming row per key, skipping keys the target holds."""
    fresh = first_per_key(rows, keys, order_by)
    if target is None:
        return fresh
    return target.unionByName(fresh.join(target.select(*keys), keys, "left_anti"))


def ingest_reviews(reviews: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Keep one review per (product, customer): the earliest, then the smallest id."""
    return insert_if_absent(target, reviews, ["product_id", "customer_id"], ["created_at", "review_id"])


def ingest_wishlists(wishlists: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Keep one wishlist row per (customer, product) with its earliest time."""
    return insert_if_absent(target, wishlists, ["customer_id", "product_id"], ["added_at"])


def assign_surrogate_keys(rows: DataFrame, existing: DataFrame, key: str, order_by: list[str],
                          out: str | None = None) -> DataFrame:
    """New ids above the existing maximum, increasing in ``order_by``, without gaps.

    Positions come from distributed numbering, so they do not depend on partitioning.
    """
    out = out or key
    top = existing.agg(F.max(key)).first()[0] or 0
    numbered = with_positions(rows, order_by, out="_pos")
    return numbered.withColumn(out, (F.lit(top) + F.col("_pos")).cast("long")).drop("_pos")


def delete_blockers(store: Store) -> DataFrame:
    """Child rows that forbid deleting soft-deleted customers and inactive products."""
    customers = store.clean_customers().filter(F.col("is_deleted")).select(F.col("customer_id").alias("key"))
    products = store["products"].filter(~F.col("is_active")).select(F.col("product_id").alias("key"))
    by_customer = (store["shop_orders"].groupBy(F.col("customer_id").alias("key"))
                   .agg(F.count_distinct("order_id").alias("n_rows")))
    by_product = (store["order_items"].groupBy(F.col("product_id").alias("key"))
                  .agg(F.count_distinct("item_id").alias("n_rows")))
    blocked_c = (customers.distinct().join(by_customer, "key")
                 .select(F.lit("customers").alias("table_name"), "key",
                         F.lit("shop_orders").alias("child_table"), "n_rows"))
    blocked_p = (products.distinct().join(by_product, "key")
                 .select(F.lit("products").alias("table_name"), "key",
                         F.lit("order_items").alias("child_table"), "n_rows"))
    return blocked_c.unionByName(blocked_p).orderBy("table_name", "key")


def delete_plan(store: Store, table: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Rows each table loses when ``keys`` (the primary-key values of ``table``) are deleted.

    Deletes cascade along the declared cascading references until nothing new is
    reached; the result maps each affected table to the key values it loses. The
    reference graph is fixed and small, so the walk is a short loop of joins.
    """
    pk = PRIMARY_KEYS[table][0]
    doomed = {table: keys.select(F.col(keys.columns[0]).alias(pk)).distinct()}
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for child, col, ref, action in REFERENTIAL_ACTIONS:
            if ref != parent or action != "cascade" or child not in store.tables:
                continue
            child_pk = PRIMARY_KEYS[child]
            hit = (store[child].join(doomed[parent].withColumnRenamed(PRIMARY_KEYS[parent][0], col), col, "left_semi")
                   .select(*child_pk).distinct())
            doomed[child] = doomed[child].unionByName(hit).distinct() if child in doomed else hit
            if child != parent and len(child_pk) == 1:
                frontier.append(child)
    return doomed


def delete_blockers_for(store: Store, doomed: dict[str, DataFrame]) -> DataFrame:
    """Rows that forbid a planned delete: restricting references to a deleted row.

    Returns ``(table_name, key, child_table, n_rows)``; a child row that is itself
    deleted does not block.
    """
    out = []
    for child, col, parent, action in REFERENTIAL_ACTIONS:
        if action != "restrict" or parent not in doomed or child not in store.tables:
            continue
        rows = store[child]
        if child in doomed:
            rows = rows.join(doomed[child], PRIMARY_KEYS[child], "left_anti")
        hits = (rows.join(doomed[parent].withColumnRenamed(PRIMARY_KEYS[parent][0], col), col, "left_semi")
                .groupBy(F.col(col).alias("key"))
                .agg(F.count_distinct(*PRIMARY_KEYS[child]).alias("n_rows")))
        out.append(hits.select(F.lit(parent).alias("table_name"), "key", F.lit(child).alias("child_table"), "n_rows"))
    if not out:
        return store[next(iter(doomed))].sparkSession.createDataFrame(
            [], "table_name string, key bigint, child_table string, n_rows bigint")
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


def delete_rows(store: Store, table: str, keys: DataFrame) -> tuple[Store, DataFrame, DataFrame]:
    """Delete rows of ``table`` by primary key, following the declared references.

    Returns the new store, the blockers and a summary ``(table_name, rows_removed,
    rows_nulled)``. Cascading references delete child rows, set-null references null
    the child column, and any restricting reference to a deleted row blocks the whole
    delete, which then changes nothing.
    """
    doomed = delete_plan(store, table, keys)
    blockers = delete_blockers_for(store, doomed)
    if blockers.limit(1).count() > 0:
        empty = blockers.sparkSession.createDataFrame([], "table_name string, rows_removed bigint, rows_nulled bigint")
        return store, empty, blockers
    changed, summary = {}, []
    nulled_cols: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent, action in REFERENTIAL_ACTIONS:
        if action == "set_null" and parent in doomed and child in store.tables:
            nulled_cols.setdefault(child, []).append((col, parent))
    for name in sorted(set(doomed) | set(nulled_cols)):
        rows = store[name]
        removed = F.lit(0).cast("long")
        if name in doomed:
            keys_of = doomed[name].withColumn("_gone", F.lit(True))
            rows = rows.join(keys_of, PRIMARY_KEYS[name], "left")
            removed = F.count(F.when(F.col("_gone"), 1))
        nulled = F.lit(False)
        for col, parent in nulled_cols.get(name, []):
            tag = f"_null_{col}"
            gone = doomed[parent].select(F.col(PRIMARY_KEYS[parent][0]).alias(col)).withColumn(tag, F.lit(True))
            rows = lookup(rows, gone, col).withColumn(col, F.when(F.col(tag).isNull(), F.col(col)))
            nulled = nulled | F.coalesce(F.col(tag), F.lit(False))
        rows = rows.withColumn("_nulled", nulled)
        if "_gone" not in rows.columns:
            rows = rows.withColumn("_gone", F.lit(None).cast("boolean"))
        counts = rows.agg(removed.alias("rows_removed"),
                          F.count(F.when(F.col("_nulled") & F.col("_gone").isNull(), 1)).alias("rows_nulled"))
        summary.append(counts.select(F.lit(name).alias("table_name"), F.col("rows_removed").cast("long"),
                                     F.col("rows_nulled").cast("long")))
        changed[name] = rows.filter(F.col("_gone").isNull()).select(*store[name].columns)
    report = summary[0]
    for frame in summary[1:]:
        report = report.unionByName(frame)
    return store.replace(**changed), report.orderBy("table_name"), blockers


def purge_deleted_customers(store: Store) -> tuple[Store, DataFrame]:
    """Hard-delete soft-deleted customers without orders, cascading to their rows.

    Returns the new store and a five-row summary of removed and nulled rows.
    Customers with orders would block the delete, so they are not targets.
    """
    ordered = store["shop_orders"].select("customer_id").distinct()
    targets = (store["customers"].filter(F.col("is_deleted")).select("customer_id").distinct()
               .join(ordered, "customer_id", "left_anti"))
    scoped = Store({t: store[t] for t in ("customers", "addresses", "reviews", "wishlists", "shop_orders")})
    new_store, summary, _ = delete_rows(scoped, "customers", targets)
    names = store["customers"].sparkSession.createDataFrame(
        [(t,) for t in ("customers", "addresses", "reviews", "wishlists", "shop_orders")], "table_name string")
    report = (names.join(summary, "table_name", "left")
              .select("table_name", F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
                      F.coalesce("rows_nulled", F.lit(0)).cast("long").alias("rows_nulled")))
    return store.replace(**new_store.tables), report


# Declared column defaults; ``as_of`` stands for the current time.
DEFAULTS: dict[str, dict[str, object]] = {
    "promo_codes": {"times_used": 0},
    "customers": {"registered_at": "as_of", "is_deleted": False},
    "addresses": {"is_default": False},
    "products": {"stock_qty": 0, "created_at": "as_of", "is_active": True},
    "product_images": {"sort_order": 0},
    "price_history": {"changed_at": "as_of"},
    "shop_orders": {"status": "new", "created_at": "as_of"},
    "payments": {"status": "pending"},
    "reviews": {"created_at": "as_of"},
    "wishlists": {"added_at": "as_of"},
}


def apply_defaults(rows: DataFrame, table: str, as_of: datetime | Column | None = None) -> DataFrame:
    """Add the table's omitted columns: declared defaults, else null.

    Only omitted columns are filled; an explicit null in a present column stays null.
    Columns come out in the declared order and types.
    """
    now = as_of if isinstance(as_of, Column) else (F.lit(as_of) if as_of is not None else F.current_timestamp())
    filled = rows
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = now if default == "as_of" else F.lit(default)
        filled = filled.withColumn(field.name, value.cast(field.dataType))
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
