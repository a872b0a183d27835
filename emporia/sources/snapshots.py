"""Writing table snapshots.

A job never overwrites a folder it may be reading: each snapshot goes to a new
folder under the caller's output root, written by all executors in parallel. A
rerun of the same job writes the same folder again (overwrite), so a retried job
leaves one complete copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.schema import SCHEMAS


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` doesn't hold yet, so that a repeated run adds nothing.

    Only the part of the table from the smallest new key on is read.
    """
    rows = rows.persist()
    rows.limit(0).write.mode("append").parquet(path)  # an empty table on the first run
    lowest = rows.agg(F.min(key)).first()[0]
    known = rows.sparkSession.read.schema(rows.schema).parquet(path).filter(F.col(key) >= F.lit(lowest)).select(key)
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    rows.unpersist()


def write_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``<root>/<table>.parquet`` in the declared column order and types."""
    if table in SCHEMAS:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields
                         if f.name in df.columns])
    path = table_path(root, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
