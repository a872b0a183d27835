"""Repeatable random draws that do not depend on partitioning.

A share is drawn from the first 8 hex digits of ``md5('<seed>:<name>:<id>')`` read as an
unsigned 32-bit integer, a number from the first 15. The same seed, name and id always give the same value, on any
cluster and with any partitioning, and DuckDB computes the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_bits(seed: int, name: str, key) -> Column:
    """Unsigned 32-bit integer drawn for ``key`` (a column) under ``seed`` and ``name``."""
    text = F.concat(F.lit(f"{seed}:{name}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def draw_unit(seed: int, name: str, key) -> Column:
    """Uniform draw in [0, 1)."""
    return draw_bits(seed, name, key) / F.lit(TWO_32)


def draw_int(seed: int, name: str, key, low: int, high: int) -> Column:
    """Integer in [low, high], inclusive, each as likely as the others but for one part in 2**60 / (high - low).

    It comes from the first 15 digits of the same hash, so that rows of any table can be drawn by number.
    """
    text = F.concat(F.lit(f"{seed}:{name}:"), _col(key).cast("string"))
    wide = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    return F.lit(low).cast("long") + wide % F.lit(high - low + 1).cast("long")
