"""Generated tables keep their promises, repeat exactly, and ignore partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporia.operators import result_sql
from emporia.plans import generation
from tests.compare import assert_same, normalized


def test_sample_orders_matches_sql(spark, sf_small, odd_dir):
    for store_dir in (sf_small, odd_dir):
        assert_same(generation.sample_orders(spark, store_dir), store_dir, result_sql("sample_orders"))


def test_generated_addresses(spark, sf_mid):
    rows = generation.gen_addresses(spark, sf_mid).collect()
    ids = [r.address_id for r in rows]
    assert len(ids) == len(set(ids))
    per = Counter(r.customer_id for r in rows)
    defaults = Counter(r.customer_id for r in rows if r.is_default)
    assert all(v == 1 for v in defaults.values()) and set(defaults) == set(per)
    assert max(per.values()) <= 2
    share = sum(1 for v in per.values() if v == 2) / len(per)
    assert abs(share - 0.4) < 0.05
    assert all(r.city and r.street and r.building and r.postal_code and len(r.postal_code) <= 10 for r in rows)


def test_generated_products(spark, sf_small):
    df = generation.gen_products(spark, sf_small)
    rows = df.collect()
    assert sorted(r.product_id for r in rows) == list(range(1, 1001))
    assert len({r.sku for r in rows}) == 1000
    assert all(500 <= r.price <= 200000 and 0 <= r.stock_qty <= 199 for r in rows)
    cats = {r.category_id for r in spark.read.parquet(f"{sf_small}/categories.parquet").collect()}
    assert {r.category_id for r in rows} <= cats


def test_generated_orders_and_lines(spark, sf_small):
    heads = generation.gen_orders(spark, sf_small).collect()
    assert sorted(r.order_id for r in heads) == list(range(1, 10001))
    shares = Counter(r.status for r in heads)
    assert abs(shares["delivered"] / len(heads) - 3 / 7) < 0.02
    assert abs(sum(1 for r in heads if r.promo_id is not None) / len(heads) - 0.2) < 0.02
    lines = generation.gen_order_items(spark, sf_small).collect()
    per_order = Counter(r.order_id for r in lines)
    assert 1 <= min(per_order.values()) and max(per_order.values()) <= 4
    assert len({(r.order_id, r.product_id) for r in lines}) == len(lines)
    assert len({r.item_id for r in lines}) == len(lines)


@pytest.mark.parametrize("name", ["gen_reviews", "gen_wishlists", "gen_product_images"])
def test_generated_pairs_unique(spark, sf_small, name):
    rows = getattr(generation, name)(spark, sf_small).collect()
    assert rows
    key = {"gen_reviews": lambda r: (r.product_id, r.customer_id),
           "gen_wishlists": lambda r: (r.customer_id, r.product_id),
           "gen_product_images": lambda r: (r.product_id, r.sort_order)}[name]
    assert len({key(r) for r in rows}) == len(rows)


def test_generation_ignores_partitioning(spark, sf_small):
    first = normalized(generation.gen_order_items(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = normalized(generation.gen_order_items(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == second


def test_generated_store_passes_audits(spark):
    from emporia.operators import quality

    store = generation.build_store(spark, customers=200, products=50, orders=400)
    assert quality.audit_all(store).filter(F.col("rule") != "pk_null").count() == 0
