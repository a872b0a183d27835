"""Jobs with partition-level logic give the same rows under any shuffle partition count."""

from __future__ import annotations

import pytest

from emporia.plans import orders, prices, reports
from tests.compare import normalized

JOBS = [reports.product_rank_in_category, reports.rfm_segments, reports.customer_running_total,
        reports.city_revenue_ranking, reports.also_bought_recommendations, prices.order_line_price_audit,
        prices.price_history_from_updates, orders.place_orders]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, sf_small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = normalized(job(spark, sf_small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = normalized(job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven
