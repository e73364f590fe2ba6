"""Calendar and time-grid functions used by the backfill and the searches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import TIMESTAMP_FORMAT

# Wire timestamps: year-month-day hour:minute:second, one space, no zone;
# fields may be unpadded.
_WIRE_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
_WIRE_TIMESTAMP_PATTERN = "yyyy-M-d H:m:s"


def day_sequence(start: Column, end: Column) -> Column:
    """Every date from start to end, both included; empty when reversed or open.

    ``sequence`` would count down for a reversed range, so it is guarded.
    """
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def time_grid_offsets(start_s: Column, end_s: Column, step_s: Column) -> Column:
    """Epoch seconds start, start+step, ... strictly before end."""
    return F.when(
        end_s > start_s,
        F.sequence(start_s, end_s - F.lit(1), step_s.cast("bigint")),
    ).otherwise(F.array().cast("array<bigint>"))


def grid_size(start_s: Column, end_s: Column, step_s: Column) -> Column:
    """Number of instants on the left-closed grid: ceil((end - start) / step)."""
    span = end_s - start_s
    return F.when(span > 0, F.ceil(span / step_s.cast("double")).cast("int")).otherwise(0)


def format_timestamp(ts: Column) -> Column:
    """Timestamp to wire text, ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(ts, TIMESTAMP_FORMAT)


def parse_timestamp(text: Column) -> Column:
    """Wire text to a UTC instant; null unless it names a real calendar instant."""
    return F.when(
        text.rlike(_WIRE_TIMESTAMP_SHAPE),
        F.try_to_timestamp(text, F.lit(_WIRE_TIMESTAMP_PATTERN)),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def local_day(ts: Column, zone: Column | str) -> Column:
    """Calendar day of an instant on the wall clock of ``zone``, DST included."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_date(F.from_utc_timestamp(ts, z))


def as_timestamp(value: str | _dt.datetime) -> Column:
    """A UTC instant literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))
