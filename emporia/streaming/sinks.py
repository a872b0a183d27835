"""Replay-safe streaming sinks and readers for their results.

Each micro-batch is written to ``<root>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own output and nothing is counted twice.
Aggregates emitted in update mode are read back as the latest row per key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.schema import SCHEMAS
from emporia.session import checkpoint_dir


def table_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a store table stored as ``<root>/<table>.parquet`` (file or folder of files)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root}/{table}.parquet*")


def batch_writer(root: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def run_available(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    """Process everything the source holds now, then stop; progress is checkpointed."""
    query: StreamingQuery = (stream.writeStream.outputMode(mode).foreachBatch(sink)
                             .option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every row written by the sink, with its ``batch_id``; empty if nothing was written."""
    try:
        return spark.read.option("basePath", root).parquet(f"{root}/batch_id=*")
    except AnalysisException:
        # No batch has been written yet, so the folder does not exist.
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))


def read_latest(spark: SparkSession, root: str, keys: list[str], schema) -> DataFrame:
    """The last version of each key written by an update-mode aggregate."""
    rows = read_batches(spark, root, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output and progress, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/emporia-streams/{name}-{uuid.uuid4().hex}"
