"""Exact money arithmetic.

Means are computed as ``round(sum / count, scale)`` on decimals.  The sum of a
``decimal(12,2)`` is ``decimal(22,2)`` and dividing it by a count gives
``decimal(38,18)``; a quotient of a count below 10^16 can never sit within
10^-18 of a half-cent without being one, so the single rounding to cents is
exact.  ``avg`` on a decimal keeps only four extra places and rounds twice.
Rounding is half away from zero (``F.round``), never banker's rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(price: Column | str) -> Column:
    """decimal(12,2) roubles as whole cents (bigint)."""
    return (_col(price) * F.lit(100)).cast("long")


def cents_to_price(cents: Column | str, precision: int = 12) -> Column:
    return (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def money_mean(total: Column, count: Column, scale: int = 2, precision: int = 12) -> Column:
    """Exact mean of money values given their decimal(22,2) sum and row count."""
    quotient = total.cast("decimal(22,2)") / count.cast("long")
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def whole_mean(total: Column, count: Column) -> Column:
    """Exact mean of integers, from their bigint sum, rounded to a whole number."""
    quotient = total.cast("decimal(20,0)") / count.cast("long")
    return F.round(quotient, 0).cast("int")


def share_pct(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """100 * part / whole, rounded half away from zero."""
    quotient = (part.cast("decimal(20,0)") * F.lit(100)) / whole.cast("long")
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def ratio_pct(num: Column, den: Column, scale: int = 2, precision: int = 10) -> Column:
    """100 * num / den for decimals, rounded; NULL when den is 0 or the result has too many digits."""
    q = F.when(den != 0, (num.cast("decimal(22,2)") * F.lit(100)) / den.cast("decimal(22,2)"))
    return F.round(q, scale).try_cast(f"decimal({precision},{scale})")
