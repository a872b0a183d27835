"""Jobs that write snapshots: outputs are complete, consistent and re-loadable."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from emporia.operators import maintenance, quality
from emporia.operators.quality import check_type_bounds
from emporia.plans import generation, orders, prices, upkeep
from emporia.schema import AUDITED_TABLES
from emporia.sources.store import Store
from tests.compare import normalized


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_store_load_keeps_good_rows_and_passes_its_own_audit(spark, odd_dir, sf_small, out_dir):
    for store_dir in (odd_dir, sf_small):
        target = tempfile.mkdtemp(dir=out_dir)
        kept = {r.table_name: r.kept for r in upkeep.run_store_load(spark, store_dir, target).collect()}
        raw = Store.open(spark, store_dir)
        for table in AUDITED_TABLES:
            quarantined = spark.read.parquet(f"{target}/quarantine/{table}.parquet")
            assert quarantined.filter(F.size("rules") == 0).count() == 0
            # rows that repeat exactly keep one copy, in the table or in quarantine
            assert kept[table] + quarantined.count() == raw[table].dropDuplicates().count()
        assert quality.audit_all(Store.open(spark, target, names=AUDITED_TABLES)).count() == 0


def test_second_price_merge_adds_no_history(spark, sf_small, out_dir):
    prices.run_apply_price_updates(spark, sf_small, out_dir)
    first = spark.read.parquet(f"{out_dir}/price_history.parquet").count()
    prices.run_apply_price_updates(spark, sf_small, out_dir)
    assert first == spark.read.parquet(f"{out_dir}/price_history.parquet").count() > 0


def test_place_orders_snapshot(spark, sf_small, out_dir):
    outcomes = orders.run_place_orders(spark, sf_small, out_dir)
    accepted = outcomes.filter(F.col("outcome") == "accepted").count()
    before = spark.read.parquet(f"{sf_small}/shop_orders.parquet").count()
    assert spark.read.parquet(f"{out_dir}/shop_orders.parquet").count() == before + accepted
    items = spark.read.parquet(f"{out_dir}/order_items.parquet")
    assert items.select("item_id").distinct().count() == items.dropDuplicates().count()
    stock = {r.product_id: r.stock_qty for r in spark.read.parquet(f"{out_dir}/products.parquet").collect()}
    assert stock == {r.product_id: r.stock_qty for r in orders.decrement_stock(spark, sf_small).collect()}
    uses = {r.promo_id: r.times_used for r in spark.read.parquet(f"{out_dir}/promo_codes.parquet").collect()}
    assert uses == {r.promo_id: r.times_used for r in orders.record_promo_usage(spark, sf_small).collect()}


def test_ingest_is_idempotent(spark, odd_dir, out_dir):
    upkeep.run_ingest(spark, odd_dir, out_dir)
    reviews = spark.read.parquet(f"{out_dir}/reviews.parquet")
    again = maintenance.ingest_reviews(reviews, target=reviews)
    assert normalized(again.collect()) == normalized(reviews.collect())
    wishes = spark.read.parquet(f"{out_dir}/wishlists.parquet")
    assert normalized(maintenance.ingest_wishlists(wishes, target=wishes).collect()) == normalized(wishes.collect())


def test_purge_writes_consistent_tables(spark, odd_dir, out_dir):
    summary = {r.table_name: (r.rows_removed, r.rows_nulled)
               for r in upkeep.run_purge_deleted_customers(spark, odd_dir, out_dir).collect()}
    raw = Store.open(spark, odd_dir)
    assert spark.read.parquet(f"{out_dir}/customers.parquet").count() == \
        raw["customers"].count() - summary["customers"][0]
    orders_after = spark.read.parquet(f"{out_dir}/shop_orders.parquet")
    assert orders_after.count() == raw["shop_orders"].count()
    assert orders_after.filter(F.col("address_id").isNull()).count() == \
        raw["shop_orders"].filter(F.col("address_id").isNull()).count() + summary["shop_orders"][1]


def test_price_merge_snapshot_and_history(spark, sf_small, out_dir):
    prices.run_apply_price_updates(spark, sf_small, out_dir)
    written = {r.product_id: r.price for r in spark.read.parquet(f"{out_dir}/products.parquet").collect()}
    assert written == {r.product_id: r.price for r in prices.apply_price_updates(spark, sf_small).collect()}
    history = spark.read.parquet(f"{out_dir}/price_history.parquet")
    assert history.count() == prices.price_history_from_updates(spark, sf_small).count()


def test_finalized_totals_and_payments(spark, sf_small, out_dir):
    upkeep.run_finalize_order_totals(spark, sf_small, out_dir)
    pays = spark.read.parquet(f"{out_dir}/payments.parquet")
    heads = spark.read.parquet(f"{out_dir}/shop_orders.parquet")
    assert pays.count() == heads.count() == pays.select("payment_id").distinct().count()
    paid = pays.filter(F.col("status") == "completed").join(heads, "order_id")
    lag = (F.unix_seconds("paid_at") - F.unix_seconds("created_at")) / 60
    assert paid.filter((lag < 5) | (lag > 124)).count() == 0
    assert pays.filter((F.col("status") == "pending") & F.col("paid_at").isNotNull()).count() == 0


def test_generated_store_round_trip(spark, out_dir):
    generation.run_generate_store(spark, out_dir, customers=150, products=40, orders=300)
    store = Store.open(spark, out_dir, names=["brands", "categories", "promo_codes", "customers", "addresses",
                                               "products", "shop_orders", "order_items", "reviews", "wishlists"])
    assert quality.audit_all(store).count() == 0


def test_strict_checkout_writes_nothing_if_a_request_fails(spark, sf_small, tmp_path):
    outcomes = orders.place_orders(spark, sf_small).filter("outcome <> 'accepted'").collect()
    with pytest.raises(orders.OrderRejected) as error:
        orders.run_place_orders(spark, sf_small, str(tmp_path / "out"), strict=True)
    first = min(outcomes, key=lambda r: r.request_id)
    assert (error.value.request_id, error.value.reason, error.value.rejected) == (first.request_id, first.outcome, len(outcomes))
    assert not (tmp_path / "out").exists()


def test_payments_of_stored_totals(spark, sf_small, tmp_path):
    written = spark.read.parquet(upkeep.run_derive_payments(spark, sf_small, str(tmp_path)))
    assert normalized(written.collect()) == normalized(upkeep.derive_payments(spark, sf_small).collect())


def test_too_large_decimals_are_reported_and_set_aside(spark, sf_small, tmp_path):
    given = str(tmp_path / "given")
    store = Store.open(spark, sf_small)
    wide = store["products"].withColumn("price", F.when(F.col("product_id") == 7, F.lit("123456789012.50"))
                                        .otherwise(F.col("price").cast("string")).cast("decimal(20,2)"))
    for table, rows in store.replace(products=wide).tables.items():
        rows.write.parquet(f"{given}/{table}.parquet")
    found = check_type_bounds(Store.open(spark, given, stored_decimals=True))
    assert [tuple(r) for r in found.filter("rule like 'overflow%'").collect()] == [("products", "overflow:price", "7")]
    assert check_type_bounds(store).filter("rule like 'overflow%'").isEmpty()
    upkeep.run_store_load(spark, given, str(tmp_path / "out"))
    loaded = Store.open(spark, str(tmp_path / "out"), ["products"])["products"]
    assert not loaded.isEmpty() and loaded.filter("product_id = 7").isEmpty()
