"""The store: the twelve raw tables, read with their declared schemas.

A :class:`Store` is a plain container of lazy DataFrames. Reading never infers a
schema, so column pruning and filter pushdown reach the Parquet scan. The ``clean_*``
accessors give the row sets most reports agree on: exact repeated copies collapse to
one row, keyed on the column whose equal values the feed marks as copies.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from emporia.schema import INPUT_TABLES, SCHEMAS


def read_table(spark: SparkSession, path: str, table: str, stored_decimals: bool = False) -> DataFrame:
    """Read one table file or folder with its declared schema.

    With ``stored_decimals``, decimals keep the type they have in the files, so that values too
    large for the declared one can be found instead of stopping the read.
    """
    if not stored_decimals:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    rows = spark.read.parquet(path)
    return rows.select(*[F.col(f.name) if isinstance(f.dataType, DecimalType) and isinstance(rows.schema[f.name].dataType, DecimalType)
                         else F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]])


@dataclass
class Store:
    """Named DataFrames of one store snapshot."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, names: list[str] | None = None,
             stored_decimals: bool = False) -> "Store":
        """Open the tables stored as ``<root>/<name>.parquet`` (file or folder)."""
        tables = {}
        for name in names or INPUT_TABLES:
            path = os.path.join(root, f"{name}.parquet")
            tables[name] = read_table(spark, path, name, stored_decimals)
        return cls(tables)

    def with_files(self, spark: SparkSession, root: str, names: list[str]) -> "Store":
        """Adds further tables of the folder, with the columns that their files have."""
        return self.replace(**{name: spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in names})

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def replace(self, **frames: DataFrame) -> "Store":
        """A new store with some tables swapped; the original is unchanged."""
        merged = dict(self.tables)
        merged.update(frames)
        return Store(merged)

    # Deduplicated views. Copies of one key are promised identical, so collapsing
    # on the key keeps exactly one of them and hashes on one column only. Row filters
    # go below the collapse (equivalent for identical copies), so they reach the scan.
    def clean_orders(self, where: Column | None = None) -> DataFrame:
        rows = self["shop_orders"] if where is None else self["shop_orders"].filter(where)
        return rows.dropDuplicates(["order_id"])

    def counted_orders(self, where: Column | None = None) -> DataFrame:
        """Distinct orders that revenue reports count (see :func:`counted`)."""
        cond = counted_condition() if where is None else counted_condition() & where
        return self.clean_orders(cond)

    def clean_items(self, where: Column | None = None) -> DataFrame:
        # Hash on order_id once: the same exchange serves the dedupe (order_id, item_id)
        # and the join to orders that nearly every line report does next.
        rows = self["order_items"] if where is None else self["order_items"].filter(where)
        return rows.repartition("order_id").dropDuplicates(["order_id", "item_id"])

    def clean_customers(self) -> DataFrame:
        return self["customers"].dropDuplicates(["customer_id"])

    def clean_price_updates(self) -> DataFrame:
        return self["price_updates"].dropDuplicates(["update_id"])


def counted_condition() -> Column:
    """Status, compared exactly, is neither cancelled nor refunded; malformed statuses count."""
    return ~F.col("status").isin("cancelled", "refunded")


def counted(orders: DataFrame) -> DataFrame:
    """Orders that revenue reports count. A null status is not counted."""
    return orders.filter(counted_condition())
