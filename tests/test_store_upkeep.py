"""Forecasts, payments, written-table audits, views, merges and generated dimensions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from emporia.operators import accounts, generate, quality
from emporia.plans import generation, reports, upkeep
from emporia.schema import SCHEMAS
from emporia.sources.store import Store


def test_forecast_beats_repeating_the_last_period(spark, sf_small):
    rows = reports.forecast_product_demand(spark, sf_small).collect()
    end, period = "TIMESTAMP '2025-01-01 00:00:00 UTC'", "INTERVAL 30 DAYS"
    store = Store.open(spark, sf_small)
    orders = store.counted_orders(F.expr(f"created_at >= {end} - 2 * {period} AND created_at < {end} - {period}"))
    before = {r.product_id: r.units for r in store.clean_items().join(orders, "order_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()}
    error = sum(abs(r.backtest_units - r.last_units) for r in rows)
    assert error < 0.97 * sum(abs(before.get(r.product_id, 0) - r.last_units) for r in rows)
    assert all(r.forecast_units >= 0 for r in rows)


def test_payment_differences_by_status(spark, sf_small):
    rows = upkeep.payment_reconciliation(spark, sf_small).collect()
    store = Store.open(spark, sf_small).with_files(spark, sf_small, ["payments"])
    totals = {r.order_id: (r.status, r.total_amount) for r in store["shop_orders"].collect()}
    amounts: dict = {}
    for r in store["payments"].distinct().collect():
        amounts.setdefault(r.order_id, []).append(r.amount)
    for row in rows:
        mine = {i: t for i, (s, t) in totals.items() if s == row.status}
        assert row.orders == len(mine) and row.unpaid_orders == sum(i not in amounts for i in mine)
        assert row.stored_differs == sum(any(a != t for a in amounts.get(i, [])) for i, t in mine.items())
        assert row.stored_gap == sum(a - t for i, t in mine.items() for a in amounts.get(i, []) if a is not None)


def test_written_tables_audit(spark):
    # Made up for the test: each payment, image and log row breaks the rules named beside it.
    payments = [(1, 10, "card", "completed", None, 5), (2, 10, "card", "pending", None, 5),  # one order
                (3, 99, "Card", "lost", None, None), (3, 99, "Card", "lost", None, None)]  # all but the unique order
    store = Store({
        "payments": spark.createDataFrame(payments, "payment_id long, order_id long, method string, status string, paid_at timestamp, amount int"),
        "product_images": spark.createDataFrame([(1, 7, "u" * 501, None), (2, 8, "u", 1)], "image_id long, product_id long, url string, sort_order int"),
        "price_history": spark.createDataFrame([(1, 7, 3, 3), (2, 7, None, 3)], "id long, product_id long, old_price int, new_price int"),
        "shop_orders": spark.createDataFrame([(10,)], "order_id long"), "products": spark.createDataFrame([(7,)], "product_id long")})
    found = sorted((r.table_name, r.rule, r.key) for r in quality.audit_written_tables(store).collect())
    assert found == sorted([
        ("payments", "unique:order_id", "1"), ("payments", "unique:order_id", "2"), ("payments", "pk_duplicate", "3"),
        ("payments", "fk:order_id", "3"), ("payments", "domain:method", "3"), ("payments", "domain:status", "3"),
        ("payments", "not_null:amount", "3"), ("product_images", "length:url", "1"), ("product_images", "not_null:sort_order", "1"),
        ("product_images", "fk:product_id", "2"), ("price_history", "no_change", "1"), ("price_history", "not_null:old_price", "2")])


def test_views_answer_sql(spark, sf_small):
    rows = upkeep.sql_views(spark, sf_small).collect()
    assert len(rows) == 21
    row = next(r for r in rows if (r.view_name, r.column_name) == ("v_product_catalog", "brand"))
    counted = spark.sql("SELECT count(*), count_if(brand IS NULL), count(DISTINCT brand) FROM v_product_catalog").first()
    assert (row.row_count, row.null_count, row.distinct_values) == tuple(counted)


def test_second_merge_finds_nothing(spark, sf_small, tmp_path):
    upkeep.run_merge_duplicate_customers(spark, sf_small, str(tmp_path))
    tables = ["customers", *accounts.MOVED]
    merged = Store.open(spark, str(tmp_path), tables)
    assert accounts.merge_duplicate_customers(merged)[1].count() == 0
    for table in ("reviews", "wishlists"):
        assert merged[table].groupBy("customer_id", "product_id").count().filter("count > 1").count() == 0


def test_dimensions_of_any_size(spark):
    for n in (3, 4, 12, 40, 5000):
        parents = {r.category_id: r.parent_id for r in generate.gen_categories(spark, n).collect()}
        depth = lambda c: 1 if parents[c] is None else 1 + depth(parents[c])
        leaves = set(parents) - set(parents.values())
        assert len(parents) == n and {depth(c) for c in leaves} == {3}
        promos = generate.gen_promos(spark, n).collect()
        assert len({p.code for p in promos}) == n and all(0 < p.discount_pct <= 100 and p.max_uses > 0 for p in promos)


def test_generated_customers_fit_the_store(spark, sf_small):
    made = generation.gen_customers(spark, sf_small)
    assert made.columns == SCHEMAS["customers"].fieldNames()
    rows = made.collect()
    assert len({r.email.lower() for r in rows}) == len(rows) and not any(None in r for r in rows)


def test_audited_keys_are_spread_over_all_tasks(spark, sf_small):
    """Adaptive execution would merge well compressed keys into one task that holds them all."""
    plan = upkeep.audit_written_tables(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for key in ("payment_id", "order_id", "image_id", "id"):
        assert re.search(rf"hashpartitioning\({key}#\d+L?, \d+\), REPARTITION_BY_NUM", plan), key
