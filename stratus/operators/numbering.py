"""Gapless row numbers in a given order, made by all tasks together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import run_dir

_IN_PARTITION = 33  # bits that monotonically_increasing_id gives to the place within a partition


def numbered(df: DataFrame, *order: Column, name: str = "number", job: str = "numbered") -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, as the column ``name``.

    Rows are dealt out by ranges of ``order`` and sorted there, so no task sees
    them all; each one's number is its place in its range plus the rows before
    that range.  Only one count per range reaches the driver.  Rows that are
    equal in ``order`` are numbered arbitrarily among themselves, and may meet in
    one task, so end ``order`` with something that tells rows apart.  The
    rows are written once to the shared folder, which fixes their numbers.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    place = F.monotonically_increasing_id()
    df.drop(name).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place).write.parquet(path)
    rows = spark.read.parquet(path)
    part = F.shiftright(name, _IN_PARTITION)
    before, starts = 0, []
    for number, count in sorted(rows.groupBy(part.alias("part")).count().collect()):
        starts.append((number, before + 1 - (number << _IN_PARTITION)))
        before += count
    shift = spark.createDataFrame(starts, "_part long, _shift long")
    return rows.join(F.broadcast(shift), part == F.col("_part")).withColumn(name, F.col(name) + F.col("_shift")).drop("_part", "_shift")
