"""Data-quality audits of the declared constraints.

Parquet cannot enforce keys, NOT NULL or CHECK clauses, so each rule is audited
after loading. Every audit returns ``(table_name, rule, key)`` with one row per
violation, where ``key`` is the offending row's primary key as decimal text
(``customer_id,product_id`` for wishlists). A valid store gives no rows.

Each table is scanned once per audit kind: the not-null, range and length rules of
a table are evaluated together and exploded from an array of failed rule names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from emporia.schema import (AUDITED_TABLES, FOREIGN_KEYS, LENGTH_LIMITS, NULLABLE,
                            ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, PRIMARY_KEYS, SCHEMAS, UNIQUE_KEYS)
from emporia.sources.store import Store

AUDIT_COLUMNS = ["table_name", "rule", "key"]

# Declared CHECK rules: (table, rule name, SQL condition that must hold).
RANGE_RULES: list[tuple[str, str, str]] = [
    ("promo_codes", "range:discount_pct", "discount_pct > 0 AND discount_pct <= 100"),
    ("promo_codes", "range:valid_until", "valid_until >= valid_from"),
    ("products", "range:price", "price > 0"),
    ("products", "range:stock_qty", "stock_qty >= 0"),
    ("order_items", "range:quantity", "quantity > 0"),
    ("reviews", "range:rating", "rating >= 1 AND rating <= 5"),
]


def key_text(table: str) -> Column:
    """The primary key of a row as decimal text; composite parts joined by a comma."""
    parts = [F.col(c).cast("string") for c in PRIMARY_KEYS[table]]
    return parts[0] if len(parts) == 1 else F.concat(*[p for c in parts for p in (c, F.lit(","))][:-1])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_failures(df: DataFrame, table: str, failures: list[Column]) -> DataFrame:
    """One row per (row, failed rule): ``failures`` yield a rule name or null."""
    rules = F.filter(F.array(*failures), lambda r: r.isNotNull())
    return (df.select(key_text(table).alias("key"), F.explode(rules).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "key")
            .distinct())


def check_primary_keys(store: Store, tables: list[str] = AUDITED_TABLES) -> DataFrame:
    """Primary keys present and held by one row only."""
    out = []
    for table in tables:
        keys = PRIMARY_KEYS[table]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counted = (store[table].select(*keys, any_null.alias("_null"))
                   .groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("_n")))
        rule = F.when(F.col("_null"), F.lit("pk_null")).when(F.col("_n") > 1, F.lit("pk_duplicate"))
        out.append(counted.select(F.lit(table).alias("table_name"), rule.alias("rule"),
                                  F.when(~F.col("_null"), key_text(table)).alias("key"))
                   .filter(F.col("rule").isNotNull()).distinct())
    return _union(out)


def check_unique(store: Store) -> DataFrame:
    """Unique keys other than the primary key: no value held by two distinct rows' keys."""
    out = []
    for table, cols in UNIQUE_KEYS:
        pk = PRIMARY_KEYS[table]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        value = F.col(cols[0]).cast("string") if len(cols) == 1 else \
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
        holders = (store[table].filter(present)
                   .groupBy(*cols).agg(F.count_distinct(*[F.col(k) for k in pk]).alias("_holders")))
        out.append(holders.filter(F.col("_holders") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                           value.alias("key")))
    return _union(out)


def check_foreign_keys(store: Store) -> DataFrame:
    """Every non-null reference points at an existing parent key."""
    out = []
    for child, col, parent, parent_key in FOREIGN_KEYS:
        # references are reduced to distinct values first, so that a busy parent is one row
        parents = store[parent].select(F.col(parent_key).alias(col))
        missing = store[child].select(col).filter(F.col(col).isNotNull()).distinct().join(parents, col, "left_anti")
        orphans = store[child].join(missing, col, "left_semi")
        out.append(orphans.select(F.lit(child).alias("table_name"), F.lit("fk:" + col).alias("rule"),
                                  key_text(child).alias("key")).distinct())
    return _union(out)


def check_not_null(store: Store, tables: list[str] = AUDITED_TABLES) -> DataFrame:
    """Required columns hold no null."""
    out = []
    for table in tables:
        required = [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE[table]]
        failures = [F.when(F.col(c).isNull(), F.lit("not_null:" + c)) for c in required]
        out.append(_explode_failures(store[table], table, failures))
    return _union(out)


def check_ranges(store: Store) -> DataFrame:
    """Declared value ranges; a rule whose operands are null passes."""
    out = []
    for table in sorted({t for t, _, _ in RANGE_RULES}):
        failures = [F.when(~F.coalesce(F.expr(cond), F.lit(True)), F.lit(rule))
                    for t, rule, cond in RANGE_RULES if t == table]
        out.append(_explode_failures(store[table], table, failures))
    return _union(out)


def check_domains(store: Store) -> DataFrame:
    """Order statuses outside the allowed list, compared exactly."""
    bad = store["shop_orders"].filter(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES))
    return (bad.select(F.lit("shop_orders").alias("table_name"), F.lit("domain:status").alias("rule"),
                       key_text("shop_orders").alias("key")).distinct())


def check_type_bounds(store: Store) -> DataFrame:
    """Declared string length limits, in characters, and decimals too large for their declared type.

    The latter exist only in a store that was opened with ``stored_decimals``.
    """
    out = []
    for table in [t for t in SCHEMAS if t in store.tables]:
        failures = [F.when(F.char_length(F.col(c)) > n, F.lit("length:" + c)) for c, n in LENGTH_LIMITS.get(table, {}).items()]
        failures += [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit("overflow:" + f.name))
                     for f in SCHEMAS[table] if isinstance(f.dataType, DecimalType) and store[table].schema[f.name].dataType != f.dataType]
        if not failures:
            continue
        out.append(_explode_failures(store[table], table, failures))
    return _union(out)


def audit_all(store: Store) -> DataFrame:
    """Every audit at once."""
    return _union([check_primary_keys(store), check_unique(store), check_foreign_keys(store),
                   check_not_null(store), check_ranges(store), check_domains(store),
                   check_type_bounds(store)])


# Rules of the tables that jobs write: (table, rule, SQL condition that a row must meet).
WRITTEN_RULES: list[tuple[str, str, str]] = [
    ("payments", "domain:method", f"method IN ({', '.join(map(repr, PAYMENT_METHODS))})"),
    ("payments", "domain:status", f"status IN ({', '.join(map(repr, PAYMENT_STATUSES))})"),
    ("product_images", "length:url", "char_length(url) <= 500"),
    ("price_history", "no_change", "old_price <> new_price"),
]
WRITTEN_PARENTS = {"payments": ("order_id", "shop_orders"), "product_images": ("product_id", "products"),
                   "price_history": ("product_id", "products")}


def _dealt(rows: DataFrame, column: str) -> DataFrame:
    """Rows that have the column, dealt by it to as many tasks as shuffles have.

    Adaptive execution would merge them into few tasks, as keys compress well, and a task that
    compares keys holds all of its own.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.filter(F.col(column).isNotNull()).repartition(parts, column)


def audit_written_tables(store: Store) -> DataFrame:
    """Every constraint of payments, product images and the price log.

    ``key`` is the first column as text. Exact repeats break the primary key only; a null breaks
    only its own rule.
    """
    out = []
    by_order = _dealt(store["payments"].select("payment_id", "order_id"), "order_id")
    for table, (column, parent) in WRITTEN_PARENTS.items():
        given = store[table]
        first = given.columns[0]
        found = lambda rows, rule: rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                               F.col(first).cast("string").alias("key"))
        out.append(found(_dealt(given.select(first), first).groupBy(first).count().filter("count > 1"), "pk_duplicate"))
        failures = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in given.columns if c != "paid_at"]
        failures += [F.when(~F.expr(holds), F.lit(rule)) for t, rule, holds in WRITTEN_RULES if t == table]
        out.append(given.select(F.lit(table).alias("table_name"), F.explode(F.array_compact(F.array(*failures))).alias("rule"),
                                F.col(first).cast("string").alias("key")))
        if table == "payments":  # an order has one payment, as a rule
            out.append(found(by_order.join(store[parent].select(column), column, "left_anti"), f"fk:{column}"))
            continue
        # references are reduced to distinct values first, so that a busy parent is one row
        orphans = (given.select(column).filter(F.col(column).isNotNull()).distinct()
                   .join(store[parent].select(column), column, "left_anti"))
        out.append(found(given.join(orphans, column, "left_semi"), f"fk:{column}"))
    shared = (by_order.groupBy("order_id")
              .agg(F.min("payment_id").alias("_low"), F.max("payment_id").alias("_high")).filter("_low < _high"))
    out.append(by_order.join(shared, "order_id", "left_semi").select(
        F.lit("payments").alias("table_name"), F.lit("unique:order_id").alias("rule"), F.col("payment_id").cast("string").alias("key")))
    return _union(out).distinct()
