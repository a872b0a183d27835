"""Exact decimal arithmetic for money and percentages.

Spark narrows the scale of wide decimal divisions, so ratios are taken between
operands cast to a moderate precision; the quotient then keeps at least 16 places
before the final half-away-from-zero rounding (``round`` on decimals rounds half up).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity × unit_price as decimal(18,2); null when the price is null."""
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price)).cast(MONEY)


def money_sum(c) -> Column:
    """Sum of a money column, typed decimal(18,2)."""
    return F.sum(_col(c)).cast(MONEY)


def ratio(numer, denom, places: int, scale: int = 100, out: str | None = None) -> Column:
    """round(numer × scale / denom, places), half away from zero; null if denom is 0 or null."""
    n = _col(numer).cast("decimal(20,2)") * F.lit(scale).cast("decimal(5,0)")
    d = _col(denom).cast("decimal(20,2)")
    value = F.when(d != 0, F.round(n / d, places))
    return value.cast(out) if out else value


def apply_discount(total, discount_pct) -> Column:
    """total × (1 − pct / 100), rounded once to 2 places, half away from zero."""
    factor = (F.lit(100).cast("decimal(5,0)") - _col(discount_pct).cast("decimal(5,2)"))
    return F.round(_col(total).cast("decimal(18,2)") * factor / F.lit(100).cast("decimal(5,0)"), 2).cast(MONEY)
