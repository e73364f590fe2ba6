"""Sorts, limits and top-k.

A global top-k plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows, so only k rows per task reach the final merge.  A per-group top-k
uses a ranked window with a rank filter, which Spark turns into a
``WindowGroupLimit`` ahead of the shuffle, so a hot group sends at most k rows
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import finite


def _order(column: str, tie: str) -> list[Column]:
    # NaN and null sort last: NaN is turned into null first.
    return [finite(column).desc_nulls_last(), F.asc(tie)]


def top_k(df: DataFrame, column: str = "rain", k: int = 5, tie: str = "id") -> DataFrame:
    """The k rows with the largest ``column`` (rank 1..k), then every column."""
    order = _order(column, tie)
    best = df.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns
    )


def top_k_per_group(df: DataFrame, group: str, column: str = "rain", k: int = 5,
                    tie: str = "id") -> DataFrame:
    """Each group's k rows with the largest ``column``, with rank 1..k."""
    w = Window.partitionBy(group).orderBy(*_order(column, tie))
    return (
        df.where(F.col(group).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def first_rows(df: DataFrame, n: int = 10, order: str = "id") -> DataFrame:
    """The n rows with the smallest ``order`` key."""
    return df.orderBy(F.asc(order)).limit(n)
