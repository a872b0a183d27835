"""Declared schemas and constraints of the store, kept as data.

Parquet files cannot enforce keys, NOT NULL or CHECK clauses, so the constraints
below are audited by :mod:`emporia.operators.quality` instead of at write time.
Keys are 64-bit; money is decimal with the declared precision, never double.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(("brand_id", L), ("name", S), ("country", S)),
    "categories": _struct(("category_id", L), ("name", S), ("slug", S), ("parent_id", L)),
    "promo_codes": _struct(("promo_id", L), ("code", S), ("discount_pct", _dec(5, 2)),
                           ("valid_from", D), ("valid_until", D), ("max_uses", I),
                           ("times_used", I)),
    "customers": _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                         ("phone", S), ("password_hash", S), ("registered_at", TS),
                         ("is_deleted", B)),
    "addresses": _struct(("address_id", L), ("customer_id", L), ("city", S), ("street", S),
                         ("building", S), ("apartment", S), ("postal_code", S),
                         ("is_default", B)),
    "products": _struct(("product_id", L), ("name", S), ("sku", S), ("description", S),
                        ("price", _dec(10, 2)), ("stock_qty", I), ("category_id", L),
                        ("brand_id", L), ("weight_kg", _dec(7, 3)), ("created_at", TS),
                        ("is_active", B)),
    "shop_orders": _struct(("order_id", L), ("customer_id", L), ("address_id", L),
                           ("promo_id", L), ("status", S), ("total_amount", _dec(12, 2)),
                           ("created_at", TS), ("shipped_at", TS), ("delivered_at", TS)),
    "order_items": _struct(("item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
                           ("unit_price", _dec(10, 2))),
    "reviews": _struct(("review_id", L), ("product_id", L), ("customer_id", L),
                       ("rating", T.ShortType()), ("comment", S), ("created_at", TS)),
    "wishlists": _struct(("customer_id", L), ("product_id", L), ("added_at", TS)),
    "price_updates": _struct(("update_id", L), ("product_id", L), ("new_price", _dec(10, 2)),
                             ("changed_at", TS)),
    "order_requests": _struct(("request_id", L), ("customer_id", L), ("address_id", L),
                              ("product_ids", T.ArrayType(L)), ("quantities", T.ArrayType(I)),
                              ("promo_code", S), ("requested_at", TS)),
    # Tables the jobs produce.
    "product_images": _struct(("image_id", L), ("product_id", L), ("url", S),
                              ("sort_order", T.ShortType())),
    "price_history": _struct(("update_id", L), ("product_id", L), ("old_price", _dec(10, 2)),
                             ("new_price", _dec(10, 2)), ("changed_at", TS)),
    "payments": _struct(("payment_id", L), ("order_id", L), ("method", S), ("status", S),
                        ("paid_at", TS), ("amount", _dec(12, 2))),
    "restock_terms": _struct(("product_id", L), ("lead_days", I)),
}

# The twelve tables a store load receives.
INPUT_TABLES = ["brands", "categories", "promo_codes", "customers", "addresses", "products",
                "shop_orders", "order_items", "reviews", "wishlists", "price_updates",
                "order_requests"]

# Tables covered by the key, not-null and reference audits.
AUDITED_TABLES = ["brands", "categories", "promo_codes", "customers", "addresses", "products",
                  "shop_orders", "order_items", "reviews", "wishlists"]

PRIMARY_KEYS: dict[str, list[str]] = {
    "brands": ["brand_id"], "categories": ["category_id"], "promo_codes": ["promo_id"],
    "customers": ["customer_id"], "addresses": ["address_id"], "products": ["product_id"],
    "shop_orders": ["order_id"], "order_items": ["item_id"], "reviews": ["review_id"],
    "wishlists": ["customer_id", "product_id"], "price_updates": ["update_id"],
    "order_requests": ["request_id"], "product_images": ["image_id"],
    "price_history": ["update_id"], "payments": ["payment_id"],
}

# Unique keys other than the primary key.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("brands", ["name"]), ("categories", ["slug"]), ("promo_codes", ["code"]),
    ("customers", ["email"]), ("products", ["sku"]), ("reviews", ["product_id", "customer_id"]),
]

# (child table, child column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("categories", "parent_id", "categories", "category_id"),
    ("addresses", "customer_id", "customers", "customer_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "address_id", "addresses", "address_id"),
    ("shop_orders", "promo_id", "promo_codes", "promo_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
    ("wishlists", "product_id", "products", "product_id"),
    ("wishlists", "customer_id", "customers", "customer_id"),
]

# What deleting a parent row does to rows referring to it:
# (child table, child column, parent table, action).
REFERENTIAL_ACTIONS: list[tuple[str, str, str, str]] = [
    ("categories", "parent_id", "categories", "set_null"),
    ("addresses", "customer_id", "customers", "cascade"),
    ("products", "category_id", "categories", "restrict"),
    ("products", "brand_id", "brands", "set_null"),
    ("product_images", "product_id", "products", "cascade"),
    ("price_history", "product_id", "products", "cascade"),
    ("shop_orders", "customer_id", "customers", "restrict"),
    ("shop_orders", "address_id", "addresses", "set_null"),
    ("shop_orders", "promo_id", "promo_codes", "set_null"),
    ("order_items", "order_id", "shop_orders", "cascade"),
    ("order_items", "product_id", "products", "restrict"),
    ("payments", "order_id", "shop_orders", "cascade"),
    ("reviews", "product_id", "products", "cascade"),
    ("reviews", "customer_id", "customers", "cascade"),
    ("wishlists", "customer_id", "customers", "cascade"),
    ("wishlists", "product_id", "products", "cascade"),
]

# Columns that may hold NULL; every other column of an audited table is required.
NULLABLE: dict[str, set[str]] = {
    "brands": {"country"}, "categories": {"parent_id"}, "promo_codes": {"max_uses"},
    "customers": {"phone"}, "addresses": {"apartment"},
    "products": {"description", "brand_id", "weight_kg"},
    "shop_orders": {"address_id", "promo_id", "shipped_at", "delivered_at"},
    "order_items": set(), "reviews": {"comment"}, "wishlists": set(),
}

# Declared string length limits, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "brands": {"name": 100, "country": 60},
    "categories": {"name": 100, "slug": 100},
    "promo_codes": {"code": 30},
    "customers": {"first_name": 60, "last_name": 60, "email": 120, "phone": 20,
                  "password_hash": 256},
    "addresses": {"city": 100, "street": 200, "building": 20, "apartment": 20,
                  "postal_code": 10},
    "products": {"name": 200, "sku": 50},
}

# Allowed values of the enumerated text columns.
ORDER_STATUSES = ["new", "confirmed", "processing", "shipped", "delivered", "cancelled", "refunded"]
PAYMENT_METHODS = ["card", "cash", "online_wallet", "bank_transfer"]
PAYMENT_STATUSES = ["pending", "completed", "failed", "refunded"]

# Orders with these statuses are left out of revenue reports.
UNCOUNTED_STATUSES = ["cancelled", "refunded"]
# Orders with these statuses are paid.
PAID_STATUSES = ["confirmed", "processing", "shipped", "delivered"]
