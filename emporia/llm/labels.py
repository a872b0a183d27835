"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, size: int) -> DataFrame:
    """At most ``size`` labelled training rows with their texts, as (doc_id, label, text).

    ``training`` is a condition on ``doc_id``. Rows are taken in the order of a hash of
    their id, so every run and every partitioning draws the same ones. Null ids and null
    labels drop out; an id with several labels takes the highest.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & training)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    # the limit bounds the broadcast side: two numbers for each of ``size`` rows
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
