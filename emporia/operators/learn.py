"""Models learned from the store: customer segments by clustering, product ratings by ALS.

Both train with Spark ML's distributed estimators. Features are aggregated per
customer with map-side partial aggregation; ids are mapped to dense integers through
distributed positions because ALS needs integer ids.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import utc_date
from emporia.functions.draws import draw_unit
from emporia.functions.ordering import with_positions
from emporia.sources.store import Store


def rfm_features(store: Store, as_of: str = "2025-01-01") -> DataFrame:
    """Recency in days, order count and spend of counted orders, per customer id."""
    return (store.counted_orders().groupBy("customer_id")
            .agg(F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").cast("double").alias("monetary"))
            .select("customer_id",
                    F.datediff(F.lit(as_of).cast("date"), utc_date("_last")).alias("recency"),
                    "frequency", "monetary"))


def customer_rfm_clusters(store: Store, k: int = 4, seed: int = 1, as_of: str = "2025-01-01") -> DataFrame:
    """Cluster customers on standardized recency, log order count and log spend."""
    feats = (rfm_features(store, as_of)
             .withColumn("_f", F.log1p("frequency")).withColumn("_m", F.log1p(F.greatest("monetary", F.lit(0.0)))))
    vec = VectorAssembler(inputCols=["recency", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return (model.transform(scaled)
            .select("customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"))
            .orderBy("customer_id"))


def _dense_ids(df: DataFrame, key: str, out: str) -> DataFrame:
    ids = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return with_positions(ids, [key], out=out).withColumn(out, F.col(out).cast("int"))


def rating_data(store: Store, holdout: float = 0.2, seed: int = 1) -> DataFrame:
    """Reviews with ratings 1 to 5, dense integer ids and a repeatable train/test split."""
    reviews = (store["reviews"].dropDuplicates(["review_id"])
               .filter(F.col("rating").between(1, 5))
               .select("review_id", "customer_id", "product_id", F.col("rating").cast("float")))
    users = _dense_ids(reviews, "customer_id", "_user")
    items = _dense_ids(reviews, "product_id", "_item")
    split = F.when(draw_unit(seed, "review_split", "review_id") < holdout, F.lit("test")).otherwise(F.lit("train"))
    return reviews.join(users, "customer_id").join(items, "product_id").withColumn("split", split)


def unreviewed_products(data: DataFrame, wishlists: DataFrame, model: ALSModel, k: int) -> DataFrame:
    """The ``k`` products with the best factors among those that a customer wished for but hasn't reviewed."""
    pairs = ["customer_id", "product_id"]
    wished = (wishlists.select(*pairs).distinct().join(data.select(*pairs), pairs, "left_anti")
              .join(data.select("_user", "customer_id").distinct(), "customer_id")
              .join(data.select("_item", "product_id").distinct(), "product_id"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("_over"), "product_id")
    return (model.transform(wished).withColumn("_over", F.nanvl("prediction", F.lit(0.0)))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def product_rating_model(store: Store, rank: int = 4, reg: float = 0.8, iters: int = 10, k: int = 5,
                         seed: int = 1) -> DataFrame:
    """Learn customer and product factors from ratings; predict held-out ones and recommend products.

    A prediction is the mean rating plus the product of both factors; customers and products that
    the training reviews lack get the mean. Rows with a ``rating`` are the held-out reviews. Rows
    with a ``rank`` are the ``k`` best products on a customer's wishlist, by prediction, that the customer hasn't reviewed.
    Spark's factorisation takes int ids, so there can be at most 2^31 customers or products.
    """
    data = rating_data(store, seed=seed).checkpoint()
    train = data.filter(F.col("split") == "train")
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    model = ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="_user", itemCol="_item", ratingCol="_over",
                coldStartStrategy="nan").fit(train.withColumn("_over", (F.col("rating") - mean).cast("float")))
    tested = model.transform(data.filter(F.col("split") == "test")).select(
        "customer_id", "product_id", F.col("rating").cast("double"), F.lit(None).cast("int").alias("rank"),
        F.nanvl("prediction", F.lit(0.0)).alias("_over"))
    advised = unreviewed_products(data, store["wishlists"], model, k).select(
        "customer_id", "product_id", F.lit(None).cast("double").alias("rating"), "rank", F.col("_over").cast("double"))
    guess = F.least(F.greatest(F.col("_over") + mean, F.lit(1.0)), F.lit(5.0))
    return (tested.union(advised).select("customer_id", "product_id", "rating", guess.alias("prediction"), "rank")
            .orderBy("customer_id", F.col("rank").asc_nulls_first(), "product_id"))
