"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import hadoop_delete, run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Jobs in here drop their shuffle files as they end, not when the driver next runs short of memory.

    For results that are read once: a second action on the same DataFrame would shuffle again.
    """
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts the lineage: a lost executor costs a read of this table, not the work
    before it.  The files stay under the folder named by ``spark.checkpoint.dir``.
    """
    path = run_dir(df.sparkSession, job)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def least_count(table: DataFrame, most: int) -> int:
    """A value of the column ``n`` that no more than ``most`` rows of ``table`` reach.

    Values are taken by their three leading binary digits, so few rows reach the driver.
    """
    kind = F.expr("shiftleft(shiftright(n, greatest(length(bin(n)) - 3, 0)), greatest(length(bin(n)) - 3, 0))")
    least, rows = (1 << 63) - 1, 0
    for n, count in sorted(table.groupBy(kind.alias("n")).count().collect(), reverse=True):
        rows += count
        if rows > most:
            break
        least = n
    return least


class Steps:
    """Intermediate tables that their job removes once their result is written."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def written(self, df: DataFrame, job: str) -> DataFrame:
        path = run_dir(df.sparkSession, job)
        self._made.append((df, path))
        with shuffles_dropped(df.sparkSession):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        for df, path in self._made:
            hadoop_delete(df.sparkSession, path)
        self._made.clear()
