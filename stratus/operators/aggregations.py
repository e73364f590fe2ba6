"""Bucket aggregations: counts and metrics per bucket, with gap filling.

All of them share one shape: a bucket expression, a ``doc_count`` and named
metrics.  Grouping runs as a partial (map-side) aggregate followed by a final
aggregate, so a hot bucket costs no more than a cold one.  Gap filling expands
the small aggregated result by integer bucket index, without a second read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_day, utc_day
from ..functions.values import finite


def mean_of(column: str) -> Column:
    """Mean ignoring null and NaN; null when nothing is left."""
    return F.avg(finite(column))


def doc_count() -> Column:
    return F.count(F.lit(1)).alias("doc_count")


def _metric_columns(metrics: Mapping[str, Column] | None) -> list[Column]:
    return [m.alias(name) for name, m in (metrics or {}).items()]


def histogram(df: DataFrame, column: str = "temperature_2m", width: float = 5.0) -> DataFrame:
    """Counts per bucket ``floor(v / width) * width``, empty inner buckets as 0.

    Columns: key double, doc_count bigint.  No rows when there is no value.
    """
    counts = (
        df.select(bucket_index(column, width).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(doc_count())
    )
    return histogram_fill(counts, width)


# Largest run of empty buckets one row expands to.
SPINE_CHUNK = 1 << 20


def fill_gaps(stats: DataFrame, bucket: str, by: Sequence[str] = (), counts: Sequence[str] = ("doc_count",)) -> DataFrame:
    """Add the missing buckets between each group's first and last one.

    ``stats`` holds one row per group and integer ``bucket``, and is read once:
    each row brings forth the empty buckets up to the next one.  They get 0 in the
    ``counts`` columns and null in every other metric.  A gap wider than
    ``SPINE_CHUNK`` is cut into chunks, which are dealt out over tasks.
    """
    keys, size = list(by), F.lit(SPINE_CHUNK).cast("bigint")
    following = F.lead(bucket).over(Window.partitionBy(*keys).orderBy(bucket))
    last = F.coalesce(following - F.col(bucket) - F.lit(1), F.lit(0)).cast("bigint")
    chunks = stats.withColumn("_last", last).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_last") / size))))
    start = F.col("_chunk") * size
    steps = chunks.withColumn("_step", F.explode(F.sequence(start, F.least(start + size - F.lit(1), F.col("_last")))))
    real = F.col("_step") == 0
    out = []
    for c in stats.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == bucket:
            out.append((F.col(c) + F.col("_step")).alias(c))
        elif c in counts:
            out.append(F.when(real, F.col(c)).otherwise(0).cast("bigint").alias(c))
        else:
            out.append(F.when(real, F.col(c)).alias(c))
    return steps.select(*out)


def fill_days(stats: DataFrame, by: Sequence[str] = (), day: str = "day",
              counts: Sequence[str] = ("doc_count",)) -> DataFrame:
    """Add the missing days between each group's first and last day, as :func:`fill_gaps` does."""
    epoch = F.lit("1970-01-01").cast("date")
    numbered = stats.withColumn(day, F.date_diff(day, epoch))
    filled = fill_gaps(numbered, day, by, counts)
    metrics = [c for c in stats.columns if c not in (*by, day)]
    return filled.select(*by, F.date_add(epoch, F.col(day).cast("int")).alias(day), *metrics)


def date_histogram(df: DataFrame, ts: str = "date", metrics: Mapping[str, Column] | None = None,
                   by: Sequence[str] = (), zone: str | None = None,
                   fill: bool = True) -> DataFrame:
    """Count and metrics per calendar day (UTC, or ``zone``'s wall clock).

    With ``fill`` the empty days between each group's first and last day appear
    with ``doc_count`` 0 and null metrics.
    """
    day = utc_day(F.col(ts)) if zone is None else local_day(F.col(ts), zone)
    stats = df.groupBy(*by, day.alias("day")).agg(doc_count(), *_metric_columns(metrics))
    return fill_days(stats, by) if fill else stats


def rank_terms(counts: DataFrame, key: str, size: int = 10,
               metrics: Sequence[str] = ()) -> DataFrame:
    """Top ``size`` rows of per-key counts (``key``, ``doc_count``, metrics).

    Columns: rank int, key, doc_count bigint, sum_other_doc_count bigint, then
    the metrics.  The total over all keys comes from the same pass as one more
    grouping set; ties go to the smaller key.
    """
    both = counts.rollup(key).agg(
        F.grouping(key).alias("_total"), F.sum("doc_count").alias("doc_count"), *[F.first(m).alias(m) for m in metrics]
    )
    top = both.orderBy(F.desc("_total"), F.desc("doc_count"), F.asc(key)).limit(size + 1)
    order = Window.orderBy("_total", F.desc("doc_count"), F.asc(key))
    all_of_it = Window.partitionBy()
    other = F.sum(F.when(F.col("_total") == 1, F.col("doc_count")).otherwise(-F.col("doc_count"))).over(all_of_it)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        key,
        F.col("doc_count").cast("bigint").alias("doc_count"),
        other.cast("bigint").alias("sum_other_doc_count"),
        *metrics,
        "_total",
    ).where("_total = 0").drop("_total")


def terms(df: DataFrame, key: str, size: int = 10,
          metrics: Mapping[str, Column] | None = None) -> DataFrame:
    """The ``size`` most frequent non-null keys, ties to the smaller key, plus what is left."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(doc_count(), *_metric_columns(metrics))
    )
    return rank_terms(counts, key, size, list((metrics or {}).keys()))


def histogram_fill(counts: DataFrame, width: float) -> DataFrame:
    """Gap-filled histogram from per-bucket-index counts (``bucket``, ``doc_count``)."""
    return fill_gaps(counts.select("bucket", "doc_count"), "bucket").select(
        (F.col("bucket") * F.lit(float(width))).alias("key"), F.col("doc_count").cast("bigint").alias("doc_count")
    )


def bucket_index(column: str, width: float) -> Column:
    """Integer bucket of a value: ``floor(v / width)``; null for null, NaN and infinite values."""
    value = F.when(F.abs(F.col(column)) < F.lit(float("inf")), finite(column))
    return F.floor(value / F.lit(float(width)))


def extremes(df: DataFrame, value: str, day: Column, by: Sequence[str] = (),
             max_name: str = "max_temperature", min_name: str = "min_temperature") -> DataFrame:
    """Largest and smallest non-NaN value per group and day; empty days absent."""
    v = finite(value)
    return (
        df.select(*by, day.alias("day"), v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "day")
        .agg(F.max("_v").alias(max_name), F.min("_v").alias(min_name))
    )


def trailing_mean(df: DataFrame, by: str, ts: str = "date", value: str = "temperature_2m",
                  hours: int = 24) -> DataFrame:
    """Mean of ``value`` over the ``hours`` hours ending at each hour that has rows.

    Columns: ``by``, hour, readings (values in the window, null and NaN left
    out) and rolling_mean_temperature (null when there are none).  Rows are
    first reduced to one sum and count per group-hour (partial aggregation
    absorbs a hot group), so the window sorts hours, not rows.
    """
    v = finite(value)
    hourly = df.groupBy(by, F.date_trunc("hour", ts).alias("hour")).agg(
        F.sum(v).alias("_s"), F.count(v).alias("_c")
    )
    w = (
        Window.partitionBy(by)
        .orderBy(F.unix_timestamp("hour"))
        .rangeBetween(-(hours - 1) * 3600, 0)
    )
    readings = F.sum("_c").over(w)
    return hourly.select(
        by, "hour",
        readings.cast("bigint").alias("readings"),
        F.when(readings > 0, F.sum("_s").over(w) / readings).alias("rolling_mean_temperature"),
    )
