"""Audit and maintenance jobs over a stored snapshot.

Query functions take ``(spark, store_dir)`` and return the job's result lazily.
``run_*`` functions also write the new snapshots the job produces under an output
folder chosen by the caller.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators import accounts, hierarchy, maintenance, payments, quality
from emporia.plans import reports
from emporia.schema import AUDITED_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS
from emporia.session import checkpoint_dir
from emporia.sources.snapshots import write_table
from emporia.sources.store import Store

PAYMENT_SEED = 1


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def check_primary_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Primary keys present and held by one row only."""
    return quality.check_primary_keys(_store(spark, store_dir))


def check_unique(spark: SparkSession, store_dir: str) -> DataFrame:
    """Unique keys other than the primary key: no value held by two distinct rows' keys."""
    return quality.check_unique(_store(spark, store_dir))


def check_foreign_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every non-null reference points at an existing parent key."""
    return quality.check_foreign_keys(_store(spark, store_dir))


def check_not_null(spark: SparkSession, store_dir: str) -> DataFrame:
    """Required columns hold no null."""
    return quality.check_not_null(_store(spark, store_dir))


def check_ranges(spark: SparkSession, store_dir: str) -> DataFrame:
    """Declared value ranges; a rule whose operands are null passes."""
    return quality.check_ranges(_store(spark, store_dir))


def check_domains(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order statuses outside the allowed list, compared exactly."""
    return quality.check_domains(_store(spark, store_dir))


def check_type_bounds(spark: SparkSession, store_dir: str) -> DataFrame:
    """Declared string length limits, in characters."""
    return quality.check_type_bounds(_store(spark, store_dir))


def recompute_order_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each order's total becomes the sum of its line revenue (prices missing: skipped)."""
    s = _store(spark, store_dir)
    return (maintenance.recompute_order_totals(s.clean_orders(), s.clean_items())
            .select("order_id", "total_amount"))


def apply_promo_discounts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Take the promo percentage off each order total, rounded once; no validity checks."""
    s = _store(spark, store_dir)
    return (maintenance.apply_promo_discounts(s.clean_orders(), s["promo_codes"])
            .select("order_id", "total_amount"))


def finalize_order_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Recompute totals from lines, then discount them: the load's step before payments."""
    return maintenance.finalize_order_totals(_store(spark, store_dir)).select("order_id", "total_amount")


def derive_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """One payment per order for its total, paid or pending by status."""
    return maintenance.derive_payments(_store(spark, store_dir).clean_orders(), seed=PAYMENT_SEED)


def ingest_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Keep one review per (product, customer): the earliest, then the smallest id."""
    return maintenance.ingest_reviews(_store(spark, store_dir)["reviews"])


def ingest_wishlists(spark: SparkSession, store_dir: str) -> DataFrame:
    """Keep one wishlist row per (customer, product) with its earliest time."""
    return maintenance.ingest_wishlists(_store(spark, store_dir)["wishlists"])


def assign_surrogate_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """New order ids above the stored maximum, in request order, without gaps."""
    s = _store(spark, store_dir)
    return (maintenance.assign_surrogate_keys(s["order_requests"].select("request_id"), s["shop_orders"],
                                              key="order_id", order_by=["request_id"])
            .select("request_id", "order_id"))


def delete_blockers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Child rows that forbid deleting soft-deleted customers and inactive products."""
    return maintenance.delete_blockers(_store(spark, store_dir))


def purge_deleted_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Hard-delete soft-deleted customers without orders, cascading to their rows."""
    return maintenance.purge_deleted_customers(_store(spark, store_dir))[1]


def delete_empty_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Drop categories no product uses; children of a dropped category become roots."""
    s = _store(spark, store_dir)
    return hierarchy.delete_empty_categories(s["categories"], s["products"])


def run_finalize_order_totals(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    """Write an orders snapshot with recomputed, discounted totals and its payments."""
    orders = maintenance.finalize_order_totals(_store(spark, store_dir))
    path = write_table(orders, out_dir, "shop_orders")
    written = spark.read.parquet(path)
    write_table(maintenance.derive_payments(written, seed=PAYMENT_SEED), out_dir, "payments")
    return path


def run_derive_payments(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    """Write the payments table for the order totals as stored."""
    return write_table(derive_payments(spark, store_dir), out_dir, "payments")


def run_recompute_order_totals(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    s = _store(spark, store_dir)
    return write_table(maintenance.recompute_order_totals(s.clean_orders(), s.clean_items()),
                       out_dir, "shop_orders")


def run_ingest(spark: SparkSession, store_dir: str, out_dir: str) -> list[str]:
    """Write deduplicated reviews and wishlists tables."""
    s = _store(spark, store_dir)
    return [write_table(maintenance.ingest_reviews(s["reviews"]), out_dir, "reviews"),
            write_table(maintenance.ingest_wishlists(s["wishlists"]), out_dir, "wishlists")]


def run_purge_deleted_customers(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """Write the five changed tables and return the summary."""
    new_store, summary = maintenance.purge_deleted_customers(_store(spark, store_dir))
    for table in ("customers", "addresses", "reviews", "wishlists", "shop_orders"):
        write_table(new_store[table], out_dir, table)
    return summary


def run_delete_empty_categories(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    return write_table(delete_empty_categories(spark, store_dir), out_dir, "categories")


def store_load_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Violations per table and rule across every audit."""
    return (quality.audit_all(_store(spark, store_dir))
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
            .orderBy("table_name", "rule"))


def _broken_references(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds the rule of every reference whose parent isn't among the loaded ``parents``."""
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table and parent in parents:
            known = parents[parent].select(F.col(key).alias(column), F.lit(True).alias("_known"))
            missing = F.col(column).isNotNull() & F.col("_known").isNull()
            rows = (rows.join(known, column, "left")
                    .withColumn("rules", F.when(missing, F.array_append("rules", F.lit(f"fk:{column}"))).otherwise(F.col("rules")))
                    .drop("_known"))
    return rows


def _later_holders(rows: DataFrame, table: str) -> DataFrame:
    """Adds a rule to sound rows whose unique key an earlier sound row holds."""
    keys = PRIMARY_KEYS[table]
    others = sorted(set(rows.columns) - {*keys, "key", "rules"})
    for rule, columns in [("pk_duplicate", keys), *(("unique:" + ",".join(c), c) for t, c in UNIQUE_KEYS if t == table)]:
        present = reduce(and_, (F.col(c).isNotNull() for c in columns), F.size("rules") == 0)
        alone = F.when(~present, F.xxhash64(*keys, *others))  # rows without the key don't meet
        order = Window.partitionBy(*columns, alone).orderBy(*keys, *others)
        later = present & (F.row_number().over(order) > 1)
        rows = rows.withColumn("rules", F.when(later, F.array_append("rules", F.lit(rule))).otherwise(F.col("rules")))
    return rows


def run_store_load(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """Write validated snapshots of all tables, so that they pass every audit; returns row counts.

    Rows that repeat exactly are kept once. A row goes to quarantine, with the rules it broke, if
    its own values break one, if it refers to a row that wasn't loaded, or if an earlier row
    holds its unique key. Parents are written before the tables that refer to them.
    """
    checkpoint_dir(spark)
    given = Store.open(spark, store_dir, stored_decimals=True)
    store = Store({table: given[table].dropDuplicates() for table in AUDITED_TABLES})
    own = reduce(DataFrame.unionByName, [quality.check_not_null(store), quality.check_ranges(store),
                                         quality.check_domains(store), quality.check_type_bounds(store)])
    loaded: dict[str, DataFrame] = {}
    counts = []
    for table in AUDITED_TABLES:
        rules = (own.filter((F.col("table_name") == table) & F.col("key").isNotNull())
                 .groupBy("key").agg(F.array_sort(F.collect_set("rule")).alias("rules")))
        none = F.when(F.col("key").isNull(), F.array(F.lit("pk_null"))).otherwise(F.array().cast("array<string>"))
        rows = (store[table].withColumn("key", quality.key_text(table)).join(rules, "key", "left")
                .withColumn("rules", F.coalesce("rules", none)))
        rows = _later_holders(_broken_references(rows, table, loaded), table)
        if any(child == parent == table for child, _, parent, _ in FOREIGN_KEYS):
            # a tree: a row that goes may leave children behind, level by level
            before, sound = -1, rows.filter(F.size("rules") == 0).count()
            while sound != before:
                rows = _broken_references(rows, table, {table: rows.filter(F.size("rules") == 0)}).checkpoint()
                before, sound = sound, rows.filter(F.size("rules") == 0).count()
        rows = rows.checkpoint()
        write_table(rows.filter(F.size("rules") == 0), out_dir, table)
        (rows.filter(F.size("rules") > 0).withColumn("rules", F.array_distinct("rules"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}.parquet"))
        loaded[table] = spark.read.parquet(f"{out_dir}/{table}.parquet")
        counts.append(loaded[table].agg(F.count(F.lit(1)).alias("kept")).select(F.lit(table).alias("table_name"), "kept"))
    return reduce(DataFrame.unionByName, counts)


def audit_written_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Violations in payments, product images and the price log."""
    return quality.audit_written_tables(_store(spark, store_dir).with_files(spark, store_dir, list(quality.WRITTEN_PARENTS)))


def payment_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per order status, how stored and derived payments differ from the order totals."""
    return payments.payment_reconciliation(_store(spark, store_dir).with_files(spark, store_dir, ["payments"]))


def run_payment_reconciliation(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    """Write every order whose stored or derived payment differs, with its amounts."""
    rows = payments.payment_differences(_store(spark, store_dir).with_files(spark, store_dir, ["payments"]))
    return write_table(rows.filter(F.col("stored_differs") | F.col("derived_differs")), out_dir, "payment_differences")


def merge_duplicate_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Accounts that go into another one with the same email, and the rows that move."""
    return accounts.merge_duplicate_customers(_store(spark, store_dir))[1]


def run_merge_duplicate_customers(spark: SparkSession, store_dir: str, out_dir: str) -> list[str]:
    """Write customers without the merged accounts, and their rows under the kept ones."""
    merged = accounts.merge_duplicate_customers(_store(spark, store_dir))[0]
    return [write_table(merged[table], out_dir, table) for table in ("customers", *accounts.MOVED)]


VIEWS = {"v_product_catalog": reports.product_catalog, "v_customer_stats": reports.customer_stats,
         "v_category_tree": reports.category_tree}


def register_views(spark: SparkSession, store_dir: str) -> list[str]:
    """Make the store's views known to SQL users of this session, and return their names."""
    for name, report in VIEWS.items():
        report(spark, store_dir).createOrReplaceTempView(name)
    return list(VIEWS)


def sql_views(spark: SparkSession, store_dir: str) -> DataFrame:
    """Register the views, and profile each of their columns: rows, nulls, distinct values."""
    def profile(name: str) -> DataFrame:
        view = spark.table(name)
        counts = view.agg(F.count(F.lit(1)).alias("row_count"), *(
            F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("values")).alias(f"_{i}")
            for i, c in enumerate(view.columns)))
        rows = F.array(*(F.struct(F.lit(name).alias("view_name"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                  F.col("row_count"), F.col(f"_{i}.nulls").alias("null_count"),
                                  F.col(f"_{i}.values").alias("distinct_values")) for i, c in enumerate(view.columns)))
        return counts.select(F.inline(rows))

    return reduce(DataFrame.unionByName, map(profile, register_views(spark, store_dir)))
