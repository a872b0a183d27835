"""Revenue reports over orders and order lines.

Shared rules: exact copies of a row count once; counted orders are those whose
status, compared exactly, is neither ``cancelled`` nor ``refunded``; line revenue is
``quantity × unit_price`` and lines without a price are skipped; order revenue is the
stored ``total_amount``.

Plans aggregate facts before joining dimensions, so a hot product or customer is
collapsed by the map-side partial aggregate instead of landing in one join task.
Only the three fixed-size tables (brands, categories, promo codes) are broadcast by
hint; every other join is left to adaptive execution, which broadcasts a side only
after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import plus_days, utc_date, utc_instant, utc_month
from emporia.functions.money import MONEY, line_revenue, money_sum, ratio
from emporia.functions.ordering import rank_within
from emporia.functions.skew import lookup
from emporia.sources.store import Store


def counted_lines(store: Store, order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Priced lines of existing, counted orders, with ``revenue`` and chosen order columns."""
    orders = store.counted_orders().select("order_id", *order_cols)
    lines = store.clean_items(F.col("unit_price").isNotNull())
    return (lines.join(orders, "order_id")
            .withColumn("revenue", line_revenue()))


def product_revenue(store: Store) -> DataFrame:
    """Line revenue of counted orders per product id."""
    return counted_lines(store).groupBy("product_id").agg(money_sum("revenue").alias("revenue"))


def _products_in_categories(store: Store) -> DataFrame:
    cats = F.broadcast(store["categories"].select("category_id", F.col("name").alias("category")))
    prods = store["products"].select("product_id", F.col("name").alias("product"), "category_id")
    return prods.join(cats, "category_id")


def product_rank_in_category(store: Store) -> DataFrame:
    """Rank products by line revenue within their direct category (ties share a rank)."""
    rev = product_revenue(store).join(_products_in_categories(store), "product_id")
    ranked = rank_within(rev, ["category_id"], [("revenue", True)], ["product_id"],
                         out="rank_in_category")
    return (ranked.select("category_id", "category", "product_id", "product", "revenue",
                          "rank_in_category")
            .orderBy("category", "rank_in_category", "category_id", "product_id"))


def category_revenue_share(store: Store) -> DataFrame:
    """Each product's percentage of its direct category's line revenue."""
    rev = product_revenue(store).join(_products_in_categories(store), "product_id")
    totals = rev.groupBy("category_id").agg(F.sum("revenue").alias("_cat_total"))
    return (rev.join(totals, "category_id")
            .withColumn("pct_of_category", ratio("revenue", "_cat_total", 2, out="decimal(8,2)"))
            .select("category_id", "category", "product_id", "product", "revenue", "pct_of_category")
            .orderBy(F.col("category"), F.desc("revenue"), F.col("product_id")))


def revenue_moving_average(store: Store, window_days: int = 7) -> DataFrame:
    """Daily order revenue and its mean over the last ``window_days`` days that had sales.

    The window runs over the daily table, whose size is bounded by the calendar.
    """
    daily = (store.counted_orders()
             .groupBy(utc_date("created_at").alias("day"))
             .agg(money_sum("total_amount").alias("revenue")))
    w = Window.orderBy("day").rowsBetween(-(window_days - 1), 0)
    return (daily.withColumn("moving_avg_7d", F.round(F.avg("revenue").over(w), 2).cast(MONEY))
            .orderBy("day"))


def monthly_growth(store: Store) -> DataFrame:
    """Monthly revenue and orders with growth against the previous month that had sales."""
    monthly = (store.counted_orders()
               .groupBy(utc_month("created_at").alias("month"))
               .agg(money_sum("total_amount").alias("revenue"),
                    F.count(F.lit(1)).alias("orders_count")))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = F.when(F.col("prev_revenue") > 0,
                    ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 1,
                          out="decimal(10,1)"))
    return (monthly.withColumn("prev_revenue", prev.cast(MONEY))
            .withColumn("growth_pct", growth)
            .select("month", "revenue", "orders_count", "prev_revenue", "growth_pct")
            .orderBy("month"))


def never_sold_products(store: Store) -> DataFrame:
    """Active products on no order line at all, whatever the order's status."""
    sold = store["order_items"].select("product_id").distinct()
    return (store["products"].filter(F.col("is_active"))
            .join(sold, "product_id", "left_anti")
            .orderBy("created_at", "product_id")
            .select("product_id", "name", "sku", "price", "stock_qty"))


def top_products_by_revenue(store: Store, date_from: str, date_to: str,
                            limit: int = 10) -> DataFrame:
    """Top products by line revenue of counted orders created between two UTC dates.

    The date range is applied as bounds on ``created_at`` so it reaches the scan.
    """
    start = utc_instant(f"{date_from}T00:00:00+00:00")
    end = plus_days(utc_instant(f"{date_to}T00:00:00+00:00"), 1)
    orders = (store.counted_orders((F.col("created_at") >= start) & (F.col("created_at") < end))
              .select("order_id"))
    lines = store.clean_items(F.col("unit_price").isNotNull()).join(orders, "order_id")
    agg = (lines.groupBy("product_id")
           .agg(F.sum("quantity").cast("long").alias("total_qty"),
                money_sum(line_revenue()).alias("revenue")))
    prods = store["products"].select("product_id", F.col("name").alias("product_name"))
    return (agg.join(prods, "product_id")
            .orderBy(F.desc("revenue"), F.asc("product_id"))
            .limit(limit)
            .select("product_id", "product_name", "total_qty", "revenue"))


def brand_revenue_share(store: Store) -> DataFrame:
    """Line revenue per brand and month with its share of the month's revenue."""
    lines = counted_lines(store, ("created_at",)).withColumn("month", utc_month("created_at"))
    prods = store["products"].select("product_id", "brand_id")
    per_product = (lines.groupBy("month", "product_id")
                   .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    brands = F.broadcast(store["brands"].select("brand_id", F.col("name").alias("brand")))
    tagged = (per_product.join(prods, "product_id")
              .join(brands, "brand_id", "left")
              .withColumn("brand_id", F.when(F.col("brand").isNotNull(), F.col("brand_id")))
              .withColumn("brand", F.coalesce("brand", F.lit("unbranded"))))
    per_brand = (tagged.groupBy("month", "brand_id", "brand")
                 .agg(money_sum("revenue").alias("revenue"),
                      F.sum("units").cast("long").alias("units")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))  # a row for each brand
    return (per_brand.withColumn("_month_total", month_total)
            .withColumn("share_pct", ratio("revenue", "_month_total", 2, out="decimal(8,2)"))
            .select("month", "brand_id", "brand", "revenue", "units", "share_pct")
            .orderBy("month", "brand_id"))


def _order_city(store: Store, orders: DataFrame) -> DataFrame:
    addr = store["addresses"].select("address_id", "city").dropDuplicates(["address_id"])
    return lookup(orders, addr, "address_id")


def city_revenue_ranking(store: Store) -> DataFrame:
    """Revenue, orders and buyers of counted orders per delivery city, ranked by revenue."""
    orders = store.counted_orders().select("order_id", "customer_id", "address_id",
                                                  "total_amount")
    per_city = (_order_city(store, orders).groupBy("city")
                .agg(F.count(F.lit(1)).alias("orders_count"),
                     F.count_distinct("customer_id").alias("customers"),
                     money_sum("total_amount").alias("revenue")))
    # Cities are unique after grouping (a null city is one group), so the city itself
    # completes the order.
    ranked = rank_within(per_city, [], [("revenue", True)], ["city"], out="rank")
    return (ranked.select("city", "orders_count", "customers", "revenue", "rank")
            .orderBy("rank", "city"))


def order_status_funnel(store: Store) -> DataFrame:
    """Orders per month and status as stored, with each status's share of the month."""
    per_status = (store.clean_orders()
                  .groupBy(utc_month("created_at").alias("month"), "status")
                  .agg(F.count(F.lit(1)).alias("orders")))
    month_total = per_status.groupBy("month").agg(F.sum("orders").alias("_all"))
    share = F.round(F.col("orders").cast("decimal(20,0)") * 100 / F.col("_all").cast("decimal(20,0)"), 2)
    return (per_status.join(month_total, "month")
            .withColumn("share_pct", share.cast("decimal(5,2)"))
            .select("month", "status", "orders", "share_pct")
            .orderBy("month", "status"))


def promo_effectiveness(store: Store) -> DataFrame:
    """Per promo code: counted orders, buyers, revenue, line revenue and out-of-window orders."""
    promos = store["promo_codes"].select("promo_id", "code", "valid_from", "valid_until")
    orders = (store.counted_orders(F.col("promo_id").isNotNull())
              .select("order_id", "promo_id", "customer_id", "total_amount", "created_at"))
    lines = (store.clean_items(F.col("unit_price").isNotNull())
             .join(orders.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.sum(line_revenue()).alias("_line_rev")))
    day = utc_date("created_at")
    with_window = orders.join(F.broadcast(promos.select("promo_id", "valid_from", "valid_until")),
                              "promo_id")
    per_promo = (with_window.join(lines, "order_id", "left")
                 .groupBy("promo_id")
                 .agg(F.count(F.lit(1)).alias("orders_count"),
                      F.count_distinct("customer_id").alias("customers"),
                      money_sum("total_amount").alias("revenue"),
                      money_sum("_line_rev").alias("line_revenue"),
                      F.sum(F.when((day < F.col("valid_from")) | (day > F.col("valid_until")), 1)
                            .otherwise(0)).cast("long").alias("out_of_window")))
    zero = F.lit(0).cast(MONEY)
    return (promos.join(per_promo, "promo_id", "left")
            .select("promo_id", "code",
                    F.coalesce("orders_count", F.lit(0)).cast("long").alias("orders_count"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("revenue", zero).alias("revenue"),
                    F.coalesce("line_revenue", zero).alias("line_revenue"),
                    F.coalesce("out_of_window", F.lit(0)).cast("long").alias("out_of_window"))
            .orderBy("promo_id"))


def stock_days_of_cover(store: Store, as_of: str = "2025-01-01T00:00:00+00:00",
                        days: int = 90) -> DataFrame:
    """Units sold in the last ``days`` days per active product and how long its stock lasts."""
    end = utc_instant(as_of)
    start = plus_days(end, -days)
    orders = (store.counted_orders((F.col("created_at") >= start) & (F.col("created_at") < end))
              .select("order_id"))
    units = (store.clean_items().join(orders, "order_id")
             .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("_units")))
    prods = store["products"].filter(F.col("is_active")).select("product_id", "stock_qty")
    cover = F.when(F.col("units_90d") > 0,
                   F.round(F.col("stock_qty").cast("decimal(20,0)") * days
                           / F.col("units_90d").cast("decimal(20,0)"), 1))
    return (prods.join(units, "product_id", "left")
            .withColumn("units_90d", F.coalesce("_units", F.lit(0)).cast("long"))
            .withColumn("days_of_cover", cover.cast("decimal(18,1)"))
            .select("product_id", "stock_qty", "units_90d", "days_of_cover")
            .orderBy("product_id"))
