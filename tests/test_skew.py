"""Joins with heavy keys equal plain ones, and no step brings a heavy key's rows together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporia.functions.skew import lookup
from emporia.operators.customers import customer_running_total
from emporia.sources.store import Store
from tests.compare import normalized


@pytest.fixture
def no_broadcasts(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lookup_equals_left_join(spark, no_broadcasts):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") % 40).alias("key"))
    entries = spark.range(30).select(F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value"))
    expected = normalized(rows.join(entries, "key", "left").select("id", "key", "value").collect())
    for task_rows in (100, 10**6):
        joined = lookup(rows, entries, "key", task_rows)
        assert normalized(joined.select("id", "key", "value").collect()) == expected
    spread = lookup(rows, entries, "key", 100).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert spread < 2500  # of 5000 rows, a third have key 1 and another third none


def test_running_totals_of_one_customer_are_spread(spark, sf_mid, no_broadcasts):
    """With a single customer, every join and window still deals its orders to all tasks."""
    store = Store.open(spark, sf_mid)
    one = store.replace(shop_orders=store["shop_orders"].withColumn("customer_id", F.lit(1).cast("long")))
    plan = customer_running_total(one)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    # one join by customer and minute, for each order; the one by customer has a row for each minute
    assert sorted("_chunk" in line for line in joins) == [False, True] and "_chunk" in joins[0]
