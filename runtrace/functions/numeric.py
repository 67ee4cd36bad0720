"""Null-safe numeric column expressions.

Spark runs with ANSI mode on, where dividing by zero raises and NaN sorts above
every number.  These helpers keep NaN and infinities out of aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is not NULL, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL."""
    c = col(c)
    return F.when(is_finite(c), c)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(num, den) -> Column:
    return F.try_divide(col(num), col(den))
