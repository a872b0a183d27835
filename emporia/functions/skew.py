"""Joins whose large side has keys, or nulls, that hold a good share of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000
NULL_TASKS = 1024


def lookup(rows: DataFrame, entries: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Left join of ``rows`` with ``entries``, one for each value of ``key``, that no heavy key slows down.

    The rows of a key with more than ``task_rows`` of them are dealt to several tasks, each of
    which gets a copy of the entry. Rows with a null key match nothing and are dealt to all
    tasks. Spark can split heavy keys itself only where neither side is an aggregate of the key.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # at most one row per partition: keys further down hold less than an even share of all rows
    heavy = F.broadcast(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                        .filter(F.col("_rows") > task_rows).orderBy(F.desc("_rows"), key).limit(parts)
                        .select(key, F.ceil(F.col("_rows") / task_rows).cast("int").alias("_copies")))
    copies = F.when(F.col(key).isNull(), NULL_TASKS).otherwise(F.coalesce("_copies", F.lit(1)))
    dealt = rows.join(heavy, key, "left").withColumn("_share", F.pmod(F.xxhash64(*rows.columns), copies).cast("int"))
    copied = entries.join(heavy, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1)))
    return dealt.drop("_copies").join(copied.drop("_copies"), [key, "_share"], "left").drop("_share")
