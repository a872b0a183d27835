"""Generation jobs: repeatable synthetic stores sized from, or built on, a given store.

Query functions take ``(spark, store_dir)`` and generate on top of the given tables
(for example addresses for its customers, orders for its customers and addresses).
``run_generate_store`` writes a complete store under ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import generate, maintenance
from emporia.sources.snapshots import write_table
from emporia.sources.store import Store

SEED = 1
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
N_PRODUCTS = 1000
N_ORDERS = 10000
N_REVIEW_DRAWS = 1500
N_WISHLIST_DRAWS = 1200
IMAGES_PER_PRODUCT = 2
SAMPLE_SEED = 42
SAMPLE_SHARE = 0.1


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def gen_addresses(spark: SparkSession, store_dir: str) -> DataFrame:
    """One default address per customer and a second one for 40% of them."""
    return generate.gen_addresses(_store(spark, store_dir)["customers"], seed=SEED)


def gen_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products over the given categories (inner nodes too) and brands, repeatably."""
    s = _store(spark, store_dir)
    return generate.gen_products(spark, N_PRODUCTS, s["categories"], s["brands"], seed=SEED, as_of=AS_OF)


def gen_product_images(spark: SparkSession, store_dir: str) -> DataFrame:
    """Numbered image links per product with a SKU."""
    return generate.gen_product_images(_store(spark, store_dir)["products"], n=IMAGES_PER_PRODUCT)


def gen_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order headers for existing customers, at their smallest address."""
    s = _store(spark, store_dir)
    return generate.gen_orders(spark, N_ORDERS, s["customers"], s["addresses"], seed=SEED, as_of=AS_OF)


def gen_order_items(spark: SparkSession, store_dir: str) -> DataFrame:
    """One to four distinct products per order, quantity one to three, at the stored price."""
    s = _store(spark, store_dir)
    return generate.gen_order_items(s["shop_orders"], s["products"], seed=SEED)


def gen_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Reviews for drawn (product, customer) pairs, one per pair."""
    s = _store(spark, store_dir)
    return generate.gen_reviews(spark, N_REVIEW_DRAWS, s["products"], s["customers"], seed=SEED, as_of=AS_OF)


def gen_wishlists(spark: SparkSession, store_dir: str) -> DataFrame:
    """Wishlist entries for drawn (customer, product) pairs, one per pair."""
    s = _store(spark, store_dir)
    return generate.gen_wishlists(spark, N_WISHLIST_DRAWS, s["customers"], s["products"], seed=SEED, as_of=AS_OF)


def sample_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Repeatable sample of distinct orders."""
    return generate.sample_orders(_store(spark, store_dir)["shop_orders"], p=SAMPLE_SHARE, seed=SAMPLE_SEED)


def build_store(spark: SparkSession, customers: int, products: int, orders: int, seed: int = SEED,
                as_of: datetime = AS_OF, dims: Store | None = None) -> Store:
    """A complete generated store; ``dims`` may supply brands, categories and promo codes."""
    brands = dims["brands"] if dims else generate.gen_brands(spark)
    categories = dims["categories"] if dims else generate.gen_categories(spark)
    promos = dims["promo_codes"] if dims else generate.gen_promos(spark, as_of=as_of)
    cust = generate.gen_customers(spark, customers, seed, as_of)
    addr = generate.gen_addresses(cust, seed)
    prods = generate.gen_products(spark, products, categories, brands, seed, as_of)
    heads = generate.gen_orders(spark, orders, cust, addr, seed, as_of, promos=promos)
    lines = generate.gen_order_items(heads, prods, seed)
    totals = maintenance.apply_promo_discounts(maintenance.recompute_order_totals(heads, lines), promos)
    return Store({
        "brands": brands, "categories": categories, "promo_codes": promos, "customers": cust,
        "addresses": addr, "products": prods, "product_images": generate.gen_product_images(prods),
        "shop_orders": totals, "order_items": lines,
        "payments": maintenance.derive_payments(totals, seed),
        "reviews": generate.gen_reviews(spark, max(orders // 4, 1), prods, cust, seed, as_of),
        "wishlists": generate.gen_wishlists(spark, max(orders // 4, 1), cust, prods, seed, as_of),
    })


def generate_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Generate a store as large as the given one, on its dimensions; row counts per table."""
    given = _store(spark, store_dir)
    sizes = {name: given[name].select(key).distinct().count()
             for name, key in (("customers", "customer_id"), ("products", "product_id"),
                               ("shop_orders", "order_id"))}
    made = build_store(spark, sizes["customers"], sizes["products"], sizes["shop_orders"], dims=given)
    counts = [made[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
              for t in sorted(made.tables)]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def run_generate_store(spark: SparkSession, out_dir: str, customers: int, products: int, orders: int,
                       seed: int = SEED) -> list[str]:
    """Write a generated store of the given size under ``out_dir``; orders go first so
    lines, totals and payments derive from the written headers."""
    store = build_store(spark, customers, products, orders, seed)
    return [write_table(store[t], out_dir, t) for t in sorted(store.tables)]


def gen_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """As many invented customers as the store has, with unique emails and placeholder hashes."""
    n = _store(spark, store_dir)["customers"].select("customer_id").distinct().count()
    return generate.gen_customers(spark, n, seed=SEED, as_of=AS_OF)


def _dimensions(spark: SparkSession, n: int) -> dict[str, DataFrame]:
    return {"brands": generate.gen_brands(spark, n), "categories": generate.gen_categories(spark, n),
            "promo_codes": generate.gen_promos(spark, n, as_of=AS_OF)}


def gen_dimensions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Brands, categories and promo codes, each as many as the store has products, in one table."""
    made = _dimensions(spark, _store(spark, store_dir)["products"].count())
    brands = made["brands"].select(F.lit("brand").alias("kind"), F.col("brand_id").alias("id"), "name", "country")
    categories = made["categories"].select(F.lit("category").alias("kind"), F.col("category_id").alias("id"),
                                           "name", "slug", "parent_id")
    promos = made["promo_codes"].select(F.lit("promo_code").alias("kind"), F.col("promo_id").alias("id"), F.col("code").alias("name"),
                                        "discount_pct", "valid_from", "valid_until", "max_uses", "times_used")
    rows = (brands.unionByName(categories, allowMissingColumns=True).unionByName(promos, allowMissingColumns=True))
    return rows.select("kind", "id", "name", "slug", "country", "parent_id", "discount_pct", "valid_from", "valid_until",
                       "max_uses", "times_used")


def run_gen_dimensions(spark: SparkSession, out_dir: str, n: int) -> list[str]:
    """Write ``n`` brands, categories and promo codes."""
    return [write_table(rows, out_dir, table) for table, rows in _dimensions(spark, n).items()]
