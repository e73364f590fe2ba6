"""Frequent values from small mergeable sketches, kept per day.

A day's sketch tracks a bounded number of values, however many distinct ones there
are, and those of any period merge into one.  Estimates are off by at most about
3.5 / ``TRACKED`` of all counted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACKED = 4096


def daily_sketches(df: DataFrame, value: str, day: Column, tracked: int = TRACKED) -> DataFrame:
    """(day, sketch) of the non-null values of ``value``.  Tasks sketch their own rows first."""
    rows = df.where(F.col(value).isNotNull()).select(day.alias("day"), F.col(value).alias("_value"))
    return rows.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(_value, {int(tracked)})").alias("sketch"))


def frequent_values(sketches: DataFrame, value: str, size: int, tracked: int = TRACKED) -> DataFrame:
    """The ``size`` most frequent values over all ``sketches``: rank, ``value`` and doc_count (estimated).

    Equal estimates are ranked by value.  No sketches give no rows.
    """
    # Grouped by a constant, as merging no sketches at all fails.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(size)})").alias("found"))
    ranked = F.array_sort(F.transform("found", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("item"))))
    return found.select(F.posexplode(ranked).alias("place", "x")).select(
        (F.col("place") + 1).cast("int").alias("rank"), F.col("x.item").alias(value), (-F.col("x.less")).cast("bigint").alias("doc_count")
    )
