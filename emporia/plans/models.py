"""Model jobs over a stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import learn
from emporia.sources.store import Store

CLUSTERS = 4


def customer_rfm_clusters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cluster customers on standardized recency, log order count and log spend."""
    return learn.customer_rfm_clusters(Store.open(spark, store_dir), k=CLUSTERS)


def product_rating_model(spark: SparkSession, store_dir: str) -> DataFrame:
    """Predicted ratings of held-out reviews, and the best unreviewed products on each wishlist."""
    return learn.product_rating_model(Store.open(spark, store_dir))
