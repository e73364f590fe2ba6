"""Row filters of the saved searches.

Each filter is a plain predicate on a column, so Catalyst pushes it into the
Parquet scan (``PushedFilters``) and prunes row groups by their statistics.
NaN never matches a range: sensor gaps are not values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_timestamp


def _value(column: str) -> Column:
    return F.col(column)


def between(column: str, low: float | None = None, high: float | None = None,
            low_inclusive: bool = True, high_inclusive: bool = True) -> Column:
    """Range predicate on a numeric column; missing and NaN values never match."""
    c = _value(column)
    cond = c.isNotNull() & ~F.isnan(c)
    if low is not None:
        cond = cond & ((c >= low) if low_inclusive else (c > low))
    if high is not None:
        cond = cond & ((c <= high) if high_inclusive else (c < high))
    return cond


def range_filter(df: DataFrame, column: str = "temperature_2m",
                 low: float = 20.0, high: float = 30.0) -> DataFrame:
    """Rows with ``low <= column <= high``."""
    return df.where(between(column, low, high))


def threshold_filter(df: DataFrame, column: str = "rain",
                     threshold: float = 0.0) -> DataFrame:
    """Rows with ``column > threshold`` strictly."""
    return df.where(between(column, low=threshold, low_inclusive=False))


def _as_utc(now: str | _dt.datetime) -> _dt.datetime:
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return now


def recent_window(now: str | _dt.datetime, days: int = 30) -> tuple[str, str]:
    """``[lower, upper)`` as UTC wall-clock text for the last ``days`` days plus today.

    The lower bound rounds down to midnight and the upper bound rounds up to
    the next midnight, so the window always spans ``days + 1`` calendar days.
    """
    day0 = _as_utc(now).replace(hour=0, minute=0, second=0, microsecond=0)
    lower = day0 - _dt.timedelta(days=days)
    upper = day0 + _dt.timedelta(days=1)
    fmt = "%Y-%m-%d %H:%M:%S"
    return lower.strftime(fmt), upper.strftime(fmt)


def recent_days(column: str, now: str | _dt.datetime, days: int = 30) -> Column:
    """Predicate for :func:`recent_window`; the bounds are literals, so it is pushed down."""
    lower, upper = recent_window(now, days)
    c = F.col(column)
    return (c >= as_timestamp(lower)) & (c < as_timestamp(upper))


def recent_days_filter(df: DataFrame, now: str | _dt.datetime,
                       column: str = "date", days: int = 30) -> DataFrame:
    return df.where(recent_days(column, now, days))
