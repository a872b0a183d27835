"""Report jobs: open a stored snapshot and run one report over it.

Every function takes a session and the folder holding the store's tables
(``<store_dir>/<table>.parquet``) and returns a lazy DataFrame. Report parameters
default to the values the store's standard dashboards use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import catalog, customers, demand, hierarchy, pricing, sales, search
from emporia.sources.snapshots import write_table
from emporia.sources.store import Store

# Date range and size of the standard top-products report.
TOP_PRODUCTS_FROM = "2024-11-01"
TOP_PRODUCTS_TO = "2024-11-30"
TOP_PRODUCTS_LIMIT = 10
# Reporting date for scores that depend on "now".
AS_OF_DATE = "2025-01-01"
AS_OF_INSTANT = "2025-01-01T00:00:00+00:00"


def _store(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def product_rank_in_category(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rank products by line revenue within their direct category (ties share a rank)."""
    return sales.product_rank_in_category(_store(spark, store_dir))


def revenue_moving_average(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily order revenue and its mean over the last seven days that had sales."""
    return sales.revenue_moving_average(_store(spark, store_dir))


def cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of each registration-month cohort ordering in each month offset (all statuses)."""
    return customers.cohort_retention(_store(spark, store_dir))


def category_subtree(spark: SparkSession, store_dir: str) -> DataFrame:
    """The 'electronics' category and its descendants, indented 4 spaces per level."""
    s = _store(spark, store_dir)
    return hierarchy.category_subtree(s["categories"], s["products"], slug="electronics")


def customer_running_total(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer, counted orders in time order with running spend and change."""
    return customers.customer_running_total(_store(spark, store_dir))


def bought_together(spark: SparkSession, store_dir: str) -> DataFrame:
    """The fifteen product pairs found together in the most orders, all statuses."""
    return catalog.bought_together(_store(spark, store_dir), min_orders=2, k=15)


def rfm_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Recency, frequency and spend tiles of counted orders, summed and segmented."""
    return customers.rfm_segments(_store(spark, store_dir), as_of=AS_OF_DATE)


def category_revenue_share(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each product's percentage of its direct category's line revenue."""
    return sales.category_revenue_share(_store(spark, store_dir))


def never_sold_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Active products on no order line at all, whatever the order's status."""
    return sales.never_sold_products(_store(spark, store_dir))


def monthly_growth(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly revenue and orders with growth against the previous month that had sales."""
    return sales.monthly_growth(_store(spark, store_dir))


def product_catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Active products with category, optional brand, mean rating and review count."""
    return catalog.product_catalog(_store(spark, store_dir))


def customer_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per non-deleted customer: orders of any status, total spent, last order time."""
    return customers.customer_stats(_store(spark, store_dir))


def category_tree(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every category reached from a root with its name path and depth (root depth 1)."""
    return hierarchy.category_tree(_store(spark, store_dir)["categories"])


def category_paths(spark: SparkSession, store_dir: str) -> DataFrame:
    """Names of each category and its ancestors joined by arrows."""
    s = _store(spark, store_dir)
    return hierarchy.category_paths(s["categories"], s["products"].select("category_id"))


def top_products_by_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Top ten products by line revenue of counted orders created in November 2024 (UTC)."""
    return sales.top_products_by_revenue(_store(spark, store_dir), TOP_PRODUCTS_FROM,
                                         TOP_PRODUCTS_TO, TOP_PRODUCTS_LIMIT)


def category_rollup_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Line revenue of counted orders per category, alone and with all its descendants."""
    return hierarchy.category_rollup_revenue(_store(spark, store_dir))


def category_ancestor_closure(spark: SparkSession, store_dir: str) -> DataFrame:
    """All (ancestor, descendant, distance) pairs, each category with itself at 0."""
    return hierarchy.category_ancestor_closure(_store(spark, store_dir)["categories"])


def brand_revenue_share(spark: SparkSession, store_dir: str) -> DataFrame:
    """Line revenue per brand and month with its share of the month's revenue."""
    return sales.brand_revenue_share(_store(spark, store_dir))


def city_revenue_ranking(spark: SparkSession, store_dir: str) -> DataFrame:
    """Revenue, orders and buyers of counted orders per delivery city, ranked by revenue."""
    return sales.city_revenue_ranking(_store(spark, store_dir))


def order_status_funnel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders per month and status as stored, with each status's share of the month."""
    return sales.order_status_funnel(_store(spark, store_dir))


def promo_effectiveness(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per promo code: counted orders, buyers, revenue, line revenue and out-of-window orders."""
    return sales.promo_effectiveness(_store(spark, store_dir))


def stock_days_of_cover(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units sold in the last 90 days per active product and how long its stock lasts."""
    return sales.stock_days_of_cover(_store(spark, store_dir), as_of=AS_OF_INSTANT)


def customer_lifetime_value(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer: counted spend, orders, active span in days and average order value."""
    return customers.customer_lifetime_value(_store(spark, store_dir))


def repeat_purchase_rate(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per first-order month: new buyers, those who ordered again, and again within 90 days."""
    return customers.repeat_purchase_rate(_store(spark, store_dir))


def wishlist_conversion(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of wishlist entries later bought in a counted order, per month added."""
    return customers.wishlist_conversion(_store(spark, store_dir))


def fulfillment_lead_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly mean hours to shipment and to delivery of delivered orders, and skewed ones."""
    return catalog.fulfillment_lead_times(_store(spark, store_dir))


def review_rating_by_category_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly review count, mean rating and share of low ratings per direct category."""
    return catalog.review_rating_by_category_month(_store(spark, store_dir))


def also_bought_recommendations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Up to three unbought products per customer, scored by co-purchase counts."""
    return catalog.also_bought_recommendations(_store(spark, store_dir))


def stock_reorder_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Active products whose stock runs out before a restock ordered now would arrive."""
    return demand.stock_reorder_alerts(_store(spark, store_dir).with_files(spark, store_dir, ["restock_terms"]), AS_OF_INSTANT)


def forecast_product_demand(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units per active product in the next 30 days, with a backtest on the last 30."""
    return demand.forecast_product_demand(_store(spark, store_dir), AS_OF_INSTANT)


def category_price_bands(spark: SparkSession, store_dir: str) -> DataFrame:
    """Quartiles of the prices in force at each month's end, per direct category."""
    return pricing.category_price_bands(_store(spark, store_dir).with_files(spark, store_dir, ["price_history"]))


def product_search_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Terms of the names and descriptions of active products, with their counts."""
    return search.product_search_index(_store(spark, store_dir)["products"])


def run_product_search_index(spark: SparkSession, store_dir: str, out_dir: str) -> str:
    """Write the index in term order, so that a lookup by prefix reads only the files that hold it."""
    index = product_search_index(spark, store_dir)
    return write_table(index.repartitionByRange("term").sortWithinPartitions("term", "product_id"), out_dir, "product_search_index")
