"""Models: clusters cover every buyer; held-out rating error stays near or below the mean guess."""

from __future__ import annotations

import math
import random

from emporia.operators import learn
from emporia.plans import models
from tests.compare import duck_rows


def test_clusters_cover_buyers(spark, sf_small):
    rows = models.customer_rfm_clusters(spark, sf_small).collect()
    assert rows and {r.cluster for r in rows} <= set(range(models.CLUSTERS))
    assert len({r.customer_id for r in rows}) == len(rows)


def test_rating_model_held_out_error_near_or_below_mean(spark, sf_mid):
    rows = [r for r in models.product_rating_model(spark, sf_mid).collect() if r.rank is None]
    assert rows
    rmse = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))
    _, train = duck_rows(sf_mid, "SELECT avg(rating) FROM reviews WHERE rating BETWEEN 1 AND 5")
    constant = float(train[0][0])
    baseline = math.sqrt(sum((r.rating - constant) ** 2 for r in rows) / len(rows))
    assert all(1.0 <= r.prediction <= 5.0 for r in rows)
    # The review ratings carry little signal beyond their mean, so the model must not
    # lose more than 2% to always predicting it.
    assert rmse <= 1.02 * baseline


def test_factors_learn_tastes_and_recommend_unreviewed_products(spark):
    # Made up for the test: customers like the products that are even or odd as they are.
    draw = random.Random(1)
    reviews = [(i * 1000 + j, i, j, 5 if (i + j) % 2 == 0 else 1) for i in range(60) for j in range(40) if draw.random() < 0.4]
    reviews += [(90_000 + j, 99, j, 5 if j % 2 else 1) for j in range(38)]  # has reviewed all but two
    table = spark.createDataFrame(reviews, "review_id long, customer_id long, product_id long, rating int")
    wishes = table.select("customer_id").distinct().join(table.select("product_id").distinct(), how="cross")
    rows = learn.product_rating_model({"reviews": table, "wishlists": wishes}, k=3).collect()
    tested = [r for r in rows if r.rank is None]
    assert all((r.prediction > 3) == (r.rating == 5) for r in tested)
    advised = {(r.customer_id, r.product_id): r.rank for r in rows if r.rank}
    assert not advised.keys() & {(c, p) for _, c, p, _ in reviews}
    assert len(advised) == 60 * 3 + 2 and advised[99, 39] == 1
    assert all((c + p) % 2 == 0 for c, p in advised if c != 99)
