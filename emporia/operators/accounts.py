"""Merging customer accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.maintenance import ingest_reviews, ingest_wishlists
from emporia.sources.store import Store

MOVED = {"addresses": "addresses", "shop_orders": "orders", "reviews": "reviews", "wishlists": "wishlists"}


def merged_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_id`` of every account that goes into another one.

    Emails match in lower case and without white space around them; null and blank ones match
    nobody. The smallest id among accounts that aren't deleted is kept, or else the smallest.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+\z", ""))
    rows = (customers.dropDuplicates(["customer_id"]).select("customer_id", "is_deleted", email.alias("_email"))
            .filter(F.col("_email") != ""))
    kept = rows.groupBy("_email").agg(F.min(F.struct("is_deleted", "customer_id")).alias("_kept"))
    return (rows.join(kept, "_email").select("customer_id", F.col("_kept.customer_id").alias("kept_id"))
            .filter(F.col("customer_id") != F.col("kept_id")))


def merge_duplicate_customers(store: Store) -> tuple[Store, DataFrame]:
    """The store after the merge, and per merged account the rows that carried its id.

    Rows move to the kept account; then one review and one wishlist entry stay per customer and
    product.
    """
    merged = merged_accounts(store["customers"])
    rows = {table: store[table].dropDuplicates() for table in MOVED}
    summary, moved = merged, {}
    for table, name in MOVED.items():
        carried = (rows[table].join(merged, "customer_id", "left_semi")
                   .groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)))
        summary = summary.join(carried, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
        moved[table] = (rows[table].join(merged, "customer_id", "left")
                        .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*store[table].columns))
    moved["reviews"] = ingest_reviews(moved["reviews"])
    moved["wishlists"] = ingest_wishlists(moved["wishlists"])
    customers = store["customers"].dropDuplicates(["customer_id"]).join(merged, "customer_id", "left_anti")
    return store.replace(customers=customers, **moved), summary.orderBy("customer_id")
