"""Declared defaults fill omitted columns only; explicit nulls stay null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.operators.maintenance import apply_defaults


def test_order_defaults(spark):
    when = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, 7, None, Decimal("10.00"))],
                                 "order_id long, customer_id long, address_id long, total_amount decimal(12,2)")
    out = apply_defaults(rows, "shop_orders", as_of=when).collect()[0]
    assert out.status == "new" and out.promo_id is None and out.address_id is None
    assert out.created_at == when.replace(tzinfo=None)
    assert out.shipped_at is None and out.delivered_at is None


def test_explicit_null_is_kept(spark):
    rows = spark.createDataFrame([(1, "SAVE", Decimal("5.00"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), None, None)],
                                 "promo_id long, code string, discount_pct decimal(5,2), valid_from date, "
                                 "valid_until date, max_uses int, times_used int")
    out = apply_defaults(rows, "promo_codes").collect()[0]
    assert out.times_used is None and out.max_uses is None


def test_product_defaults(spark):
    rows = spark.createDataFrame([(5, "Lamp", "L-5", Decimal("9.90"), 3)],
                                 "product_id long, name string, sku string, price decimal(10,2), category_id long")
    out = apply_defaults(rows, "products").collect()[0]
    assert (out.stock_qty, out.is_active, out.brand_id) == (0, True, None) and out.created_at is not None
