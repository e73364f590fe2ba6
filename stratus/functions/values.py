"""Column helpers for measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value with NaN turned into null.

    Spark orders NaN above every number and lets it take over ``avg`` and
    ``max``; sensor gaps must instead behave like missing values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def round_to_int(c: Column) -> Column:
    """Nearest integer (half away from zero); null for NaN, null or overflow."""
    return F.round(finite(c)).try_cast("int")


def truncate_to_int(c: Column) -> Column:
    """Integer part, dropping the fraction toward zero; null for NaN or overflow."""
    return c.try_cast("int")
