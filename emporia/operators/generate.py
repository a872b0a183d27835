"""Repeatable data generation at any size.

Every random choice is a hash draw of (seed, column, row id) (see
:mod:`emporia.functions.draws`), so a generated table is the same on every run and
with any partitioning. Rows come from ``spark.range``; picking "a random customer" or
"a random product" draws a 1-based index and equi-joins it to the table numbered by
distributed positions, so no table passes through the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.dates import plus_days
from emporia.functions.draws import draw_int, draw_unit
from emporia.functions.ordering import with_positions
from emporia.functions.skew import lookup
from emporia.schema import SCHEMAS

# Word lists for generated text; the contents are invented and carry no meaning.
CITIES = ["Northgate", "Riverton", "Lakemoor", "Eastfield", "Stonebridge", "Ashford", "Millbrook",
          "Harborview", "Westvale", "Cedar Falls", "Brightwater", "Oakridge"]
STREETS = ["Maple", "Station", "Garden", "Mill", "Church", "Park", "Bridge", "Orchard", "Meadow",
           "Forest", "Harbor", "Hill", "Spring", "Willow", "Market"]
FIRST_NAMES = ["Alina", "Boris", "Clara", "Denis", "Elena", "Fedor", "Galina", "Igor", "Karina",
               "Leonid", "Marta", "Nikita", "Olga", "Pavel", "Raisa"]
LAST_NAMES = ["Antonov", "Belova", "Chernov", "Dmitrieva", "Egorov", "Frolova", "Gusev", "Ilina",
              "Kozlov", "Lebedeva", "Morozov", "Novikova", "Orlov", "Petrova", "Sokolov"]
PRODUCT_WORDS = ["Volt", "Nova", "Pulse", "Aero", "Core", "Flux", "Terra", "Lumen", "Orbit", "Quant"]
PRODUCT_KINDS = ["Speaker", "Kettle", "Monitor", "Router", "Headset", "Blender", "Camera", "Charger",
                 "Keyboard", "Heater"]
COMMENTS = ["Works as described.", "Good value for the price.", "Arrived quickly.",
            "Build quality could be better.", "Would buy again.", "Stopped working after a month."]
# Order status mix: delivered three times as often as each other open status.
STATUS_WEIGHTS = [("delivered", 3), ("new", 1), ("confirmed", 1), ("processing", 1), ("shipped", 1)]
IMAGE_PREFIX = "https://images.shop.invalid/products/"
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _pick(words: list[str], seed: int, name: str, key) -> F.Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        draw_int(seed, name, key, 1, len(words)).cast("int"))


def _days_before(as_of: datetime, seed: int, name: str, key, max_days: int) -> F.Column:
    return plus_days(F.lit(as_of), -draw_int(seed, name, key, 0, max_days))


def _numbered(ids: DataFrame, key: str) -> DataFrame:
    """Distinct ids with a dense 1-based ``_idx`` in id order."""
    return with_positions(ids.select(key).filter(F.col(key).isNotNull()).distinct(), [key], out="_idx")


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def gen_brands(spark: SparkSession, n: int = 10) -> DataFrame:
    rows = spark.range(1, n + 1).select(F.col("id").alias("brand_id"))
    return _typed(rows.select("brand_id", F.concat(F.lit("Brand "), F.col("brand_id")).alias("name"),
                              F.lit(None).cast("string").alias("country")), "brands")


def gen_categories(spark: SparkSession, n: int = 39) -> DataFrame:
    """A forest of ``n`` categories, three at least, whose leaves all lie on the third level.

    About one in 13 is a root and three in 13 lie between; the first root is electronics.
    """
    roots = max(1, n // 13)
    inner = max(roots, 3 * n // 13)
    k = F.col("id")
    parent = (F.when(k > roots + inner, (k - roots - inner - 1) % inner + roots + 1)
              .when(k > roots, (k - roots - 1) % roots + 1))
    first = k == 1
    return _typed(spark.range(1, n + 1).select(
        k.alias("category_id"), F.when(first, "Electronics").otherwise(F.concat(F.lit("Category "), k)).alias("name"),
        F.when(first, "electronics").otherwise(F.concat(F.lit("category-"), k)).alias("slug"), parent.alias("parent_id")),
        "categories")


def gen_promos(spark: SparkSession, n: int = 4, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = spark.range(1, n + 1).select(F.col("id").alias("promo_id"))
    return _typed(rows.select(
        "promo_id", F.concat(F.lit("SAVE"), F.col("promo_id") * 5).alias("code"),
        ((F.col("promo_id") - 1) % 20 * 5 + 5).cast("decimal(5,2)").alias("discount_pct"),
        F.lit(as_of.date().replace(year=as_of.year - 1)).alias("valid_from"),
        F.lit(as_of.date().replace(year=as_of.year + 1)).alias("valid_until"),
        F.greatest(F.lit(1000) / F.col("promo_id"), F.lit(1)).cast("int").alias("max_uses"), F.lit(0).alias("times_used")),
        "promo_codes")


def gen_customers(spark: SparkSession, n: int, seed: int = 1, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    k = "customer_id"
    first = _pick(FIRST_NAMES, seed, "first_name", k)
    last = _pick(LAST_NAMES, seed, "last_name", k)
    phone = F.concat(F.lit("+7"), F.lpad(draw_int(seed, "phone", k, 0, 9_999_999_999).cast("string"), 10, "0"))
    return _typed(rows.select(
        k, first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.col(k), F.lit("@mail.example")).alias("email"),
        phone.alias("phone"),
        F.md5(F.concat(F.lit(f"{seed}:password:"), F.col(k))).alias("password_hash"),
        _days_before(as_of, seed, "registered_at", k, 729).alias("registered_at"),
        F.lit(False).alias("is_deleted")), "customers")


def gen_addresses(customers: DataFrame, seed: int = 1, second_share: float = 0.4) -> DataFrame:
    """One default address per customer and a second one for ``second_share`` of them."""
    ids = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    both = ids.select("customer_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("_n"))
    kept = both.filter((F.col("_n") == 0) | (draw_unit(seed, "second_address", "customer_id") < second_share))
    aid = (F.col("customer_id") * 2 + F.col("_n"))
    return _typed(kept.select(
        aid.alias("address_id"), "customer_id",
        _pick(CITIES, seed, "city", aid).alias("city"),
        F.concat(_pick(STREETS, seed, "street", aid), F.lit(" Street")).alias("street"),
        draw_int(seed, "building", aid, 1, 120).cast("string").alias("building"),
        F.when(draw_unit(seed, "apartment_null", aid) < 0.3, F.lit(None))
        .otherwise(draw_int(seed, "apartment", aid, 1, 300).cast("string")).alias("apartment"),
        F.lpad(draw_int(seed, "postal_code", aid, 100000, 999999).cast("string"), 6, "0").alias("postal_code"),
        (F.col("_n") == 0).alias("is_default")), "addresses")


def gen_products(spark: SparkSession, n: int, categories: DataFrame, brands: DataFrame, seed: int = 1,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """``n`` products over the given categories (inner nodes too) and brands."""
    cats = _numbered(categories, "category_id")
    brs = _numbered(brands, "brand_id")
    n_cats = cats.count()
    n_brands = brs.count()
    k = "product_id"
    rows = spark.range(1, n + 1).select(F.col("id").alias(k))
    sku = F.concat(F.upper(F.substring(F.md5(F.concat(F.lit(f"{seed}:sku:"), F.col(k))), 1, 8)),
                   F.lit("-"), F.col(k))
    drawn = rows.select(
        k, F.concat(_pick(PRODUCT_WORDS, seed, "name_word", k), F.lit(" "),
                    _pick(PRODUCT_KINDS, seed, "name_kind", k), F.lit(" "), F.col(k)).alias("name"),
        sku.alias("sku"),
        F.concat(F.lit("Model "), F.col(k), F.lit(" for everyday use.")).alias("description"),
        (draw_int(seed, "price", k, 50_000, 20_000_000) / 100).cast("decimal(10,2)").alias("price"),
        draw_int(seed, "stock_qty", k, 0, 199).cast("int").alias("stock_qty"),
        draw_int(seed, "category", k, 1, max(n_cats, 1)).alias("_cat_idx"),
        draw_int(seed, "brand", k, 1, max(n_brands, 1)).alias("_brand_idx"),
        (draw_int(seed, "weight_kg", k, 100, 15_100) / 1000).cast("decimal(7,3)").alias("weight_kg"),
        _days_before(as_of, seed, "created_at", k, 729).alias("created_at"),
        F.lit(True).alias("is_active"))
    joined = (drawn.join(cats.withColumnRenamed("_idx", "_cat_idx"), "_cat_idx")
              .join(brs.withColumnRenamed("_idx", "_brand_idx"), "_brand_idx", "left"))
    return _typed(joined, "products")


def gen_product_images(products: DataFrame, n: int = 2) -> DataFrame:
    """``n`` numbered image links per product with a SKU."""
    rows = (products.filter(F.col("sku").isNotNull()).select("product_id", "sku")
            .select("product_id", "sku", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("sort_order")))
    return _typed(rows.select(
        (F.col("product_id") * n + F.col("sort_order") - 1).alias("image_id"), "product_id",
        F.concat(F.lit(IMAGE_PREFIX), F.col("sku"), F.lit("_"), F.col("sort_order"), F.lit(".webp")).alias("url"),
        "sort_order"), "product_images")


def gen_orders(spark: SparkSession, n: int, customers: DataFrame, addresses: DataFrame, seed: int = 1,
               as_of: datetime = DEFAULT_AS_OF, promos: DataFrame | None = None,
               promo_share: float = 0.2) -> DataFrame:
    """``n`` order headers for existing customers, at their smallest address.

    ``promo_share`` of them use one of ``promos``, or of the promos 1 to 4 if none are given.
    """
    cust = _numbered(customers, "customer_id")
    n_cust = cust.count()
    first_address = addresses.groupBy("customer_id").agg(F.min("address_id").alias("address_id"))
    k = "order_id"
    weights = [s for s, w in STATUS_WEIGHTS for _ in range(w)]
    rows = spark.range(1, n + 1).select(F.col("id").alias(k))
    promos = _numbered(spark.range(1, 5).toDF("promo_id") if promos is None else promos, "promo_id")
    promo = draw_int(seed, "promo", k, 1, max(promos.count(), 1))
    drawn = rows.select(
        k, draw_int(seed, "customer", k, 1, max(n_cust, 1)).alias("_idx"),
        F.when(draw_unit(seed, "has_promo", k) < promo_share, promo).alias("_promo_idx"),
        _pick(weights, seed, "status", k).alias("status"),
        F.lit(0).cast("decimal(12,2)").alias("total_amount"),
        _days_before(as_of, seed, "created_at", k, 364).alias("created_at"),
        F.lit(None).cast("timestamp").alias("shipped_at"), F.lit(None).cast("timestamp").alias("delivered_at"))
    with_promo = lookup(drawn, promos.withColumnRenamed("_idx", "_promo_idx"), "_promo_idx")
    return _typed(with_promo.join(cust, "_idx").join(first_address, "customer_id", "left"), "shop_orders")


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int = 1) -> DataFrame:
    """One to four distinct products per order, quantity one to three, at the stored price.

    Positions ``s, s+d, s+2d, s+3d`` (mod the product count) with ``3d`` below the
    count are always distinct.
    """
    prods = _numbered(products, "product_id")
    n_prod = prods.count()
    if n_prod == 0:
        return _typed(orders.limit(0).select("order_id").withColumn("item_id", F.lit(None))
                      .withColumn("product_id", F.lit(None)).withColumn("quantity", F.lit(None))
                      .withColumn("unit_price", F.lit(None)), "order_items")
    prices = products.select("product_id", F.col("price").alias("unit_price")).dropDuplicates(["product_id"])
    ids = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    k = "order_id"
    lines_wanted = F.least(draw_int(seed, "line_count", k, 1, 4), F.lit(max(n_prod, 0)))
    step = draw_int(seed, "product_step", k, 1, max(1, (n_prod - 1) // 3))
    start = draw_int(seed, "product_start", k, 0, max(n_prod - 1, 0))
    lines = (ids.select(k, lines_wanted.alias("_k"), step.alias("_d"), start.alias("_s"))
             .filter(F.col("_k") > 0)
             .select(k, "_d", "_s", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j")))
    item = F.col(k) * 4 + F.col("_j")
    with_idx = lines.select(k, "_j", ((F.col("_s") + F.col("_j") * F.col("_d")) % n_prod + 1).alias("_idx"),
                            draw_int(seed, "quantity", item, 1, 3).cast("int").alias("quantity"),
                            item.alias("item_id"))
    return _typed(with_idx.join(prods, "_idx").join(prices, "product_id"), "order_items")


def _pairs_drawn(spark: SparkSession, n: int, left: DataFrame, left_key: str, right: DataFrame,
                 right_key: str, seed: int, name: str) -> DataFrame:
    lnum = _numbered(left, left_key)
    rnum = _numbered(right, right_key)
    n_left, n_right = lnum.count(), rnum.count()
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("_draw"),
        draw_int(seed, f"{name}_{left_key}", "id", 1, max(n_left, 1)).alias("_li"),
        draw_int(seed, f"{name}_{right_key}", "id", 1, max(n_right, 1)).alias("_ri"))
    picked = (draws.join(lnum.withColumnRenamed("_idx", "_li"), "_li")
              .join(rnum.withColumnRenamed("_idx", "_ri"), "_ri"))
    # Repeated pairs keep their first draw.
    return (picked.groupBy(left_key, right_key).agg(F.min("_draw").alias("_draw")))


def gen_reviews(spark: SparkSession, n: int, products: DataFrame, customers: DataFrame, seed: int = 1,
                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reviews for ``n`` drawn (product, customer) pairs, one per pair."""
    pairs = _pairs_drawn(spark, n, products, "product_id", customers, "customer_id", seed, "review")
    k = "_draw"
    return _typed(pairs.select(
        F.col(k).alias("review_id"), "product_id", "customer_id",
        draw_int(seed, "rating", k, 1, 5).cast("short").alias("rating"),
        F.when(draw_unit(seed, "comment_null", k) < 1 / 9, F.lit(None))
        .otherwise(_pick(COMMENTS, seed, "comment", k)).alias("comment"),
        _days_before(as_of, seed, "review_created_at", k, 179).alias("created_at")), "reviews")


def gen_wishlists(spark: SparkSession, n: int, customers: DataFrame, products: DataFrame, seed: int = 1,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Wishlist entries for ``n`` drawn (customer, product) pairs, one per pair."""
    pairs = _pairs_drawn(spark, n, customers, "customer_id", products, "product_id", seed, "wishlist")
    return _typed(pairs.select("customer_id", "product_id",
                               _days_before(as_of, seed, "added_at", "_draw", 364).alias("added_at")),
                  "wishlists")


def sample_by_key(df: DataFrame, key: str, p: float, seed: int, name: str) -> DataFrame:
    """Repeatable Bernoulli sample: keep rows whose key's draw is below ``p``.

    The same key is kept on every run and partitioning, and the sample of a larger
    ``p`` contains that of a smaller one.
    """
    return df.filter(draw_unit(seed, name, key) < F.lit(p))


def sample_orders(orders: DataFrame, p: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample of distinct orders."""
    return sample_by_key(orders.dropDuplicates(["order_id"]), "order_id", p, seed, "shop_orders")

