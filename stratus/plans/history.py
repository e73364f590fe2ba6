"""One hourly history per station, merged from the store and the archive, and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import finite, round_to_int
from ..operators import blocks as blk
from ..schema import FIELDS, MEASURES
from ..session import prepare, run_dir
from ..sources.tables import read_table, stored_observations
from .backfill import BLOCK_TO_ROWS_SQL

_WHOLE = [f.name for f in FIELDS if f.table_type == "int"]


def hourly_history(stored: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per station and UTC hour that either side holds.

    Of stored rows for one hour the largest id wins, of archived ones the latest
    fetch.  A measure comes from the stored winner, or where it has none from the
    archived one.  Both sides are reduced to hours on the keys they are joined by,
    so the join itself moves nothing.
    """
    hour = F.date_trunc("hour", "date").alias("hour")
    ours = stored.where(F.col("station_id").isNotNull()).groupBy("station_id", hour).agg(
        *[F.max_by(m, "id").alias(f"s_{m}") for m in MEASURES]
    )
    rows = blk.expand(blocks, carry=("block_id", "station_id", "fetched_at"))
    winner = F.max(F.struct("fetched_at", "block_id", "step", *MEASURES)).alias("a")
    theirs = rows.groupBy("station_id", hour).agg(winner)
    both = ours.withColumn("stored", F.lit(True)).join(theirs, ["station_id", "hour"], "full")
    merged = []
    for m in MEASURES:
        archived = F.col("a").getField(m)
        mine = F.col(f"s_{m}") if m in _WHOLE else finite(f"s_{m}")
        merged.append(F.coalesce(mine, round_to_int(archived) if m in _WHOLE else archived).alias(m))
    source = F.when(F.col("a").isNull(), "stored").when(F.col("stored").isNull(), "archive").otherwise("both")
    return both.select("station_id", "hour", source.alias("source"), *merged)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return hourly_history(stored_observations(prepare(spark), root), read_table(spark, root, "archive_blocks"))


def complete_hourly_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged hourly history as a table, the base of reports."""
    path = run_dir(prepare(spark), "hourly-history")
    _history(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def monthly_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per station beside those of the same month a year earlier."""
    months = _history(spark, root).groupBy("station_id", F.trunc("hour", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.sum("rain").alias("total_rain"),
        F.sum("snowfall").alias("total_snowfall"),
    )
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("station_id").orderBy(number).rangeBetween(-12, -12)
    return months.select(
        "*",
        *[F.max(c).over(year_before).alias(f"{c}_year_before") for c in ("avg_temperature", "total_rain")],
    )


def rain_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of rainy hours per station, with their length and amount."""
    rainy = _history(spark, root).where("rain > 0").select("station_id", "hour", "rain")
    # Successive hours rise in step with their rank, so a run shares the difference.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("hour"))
    run = (F.unix_timestamp("hour") / 3600).cast("bigint") - rank
    return rainy.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("hour").alias("start"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("rain").alias("total_rain"),
        F.max("rain").alias("max_rain"),
    ).drop("run")


def _stored_sql(m: str) -> str:
    return m if m in _WHOLE else f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"


_HISTORY_SQL = f"""
WITH s AS (
  SELECT station_id, date_trunc('hour', timezone('UTC', date)) AS hour, true AS stored, {", ".join(map(_stored_sql, MEASURES))}
  FROM stored_observations WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', timezone('UTC', date)) ORDER BY id DESC) = 1),
a AS (
  SELECT r.station_id, date_trunc('hour', timezone('UTC', r.date)) AS hour, true AS archived, {", ".join(f"r.{m}" for m in MEASURES)}
  FROM ({BLOCK_TO_ROWS_SQL}) r JOIN archive_blocks k ON r.block_id = k.block_id
  QUALIFY row_number() OVER (PARTITION BY r.station_id, date_trunc('hour', timezone('UTC', r.date))
                             ORDER BY k.fetched_at DESC, r.block_id DESC, r.step DESC) = 1),
h AS (
  SELECT station_id, hour, CASE WHEN archived IS NULL THEN 'stored' WHEN stored IS NULL THEN 'archive' ELSE 'both' END AS source,
         {", ".join(f"coalesce(s.{m}, a.{m}) AS {m}" for m in MEASURES)}
  FROM s FULL JOIN a USING (station_id, hour))
"""

COMPLETE_HOURLY_HISTORY_SQL = _HISTORY_SQL + "SELECT * FROM h"

MONTHLY_STATION_REPORT_SQL = _HISTORY_SQL + """
, m AS (SELECT station_id, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS hours,
               avg(temperature_2m) AS avg_temperature, max(temperature_2m) AS max_temperature,
               min(temperature_2m) AS min_temperature, sum(rain) AS total_rain, sum(snowfall) AS total_snowfall
        FROM h GROUP BY 1, 2)
SELECT m.*, y.avg_temperature AS avg_temperature_year_before, y.total_rain AS total_rain_year_before
FROM m LEFT JOIN m y ON m.station_id = y.station_id AND y.month + INTERVAL 12 MONTH = m.month
"""

RAIN_SPELLS_SQL = _HISTORY_SQL + """
, r AS (SELECT station_id, hour, rain, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) AS before FROM h WHERE rain > 0),
n AS (SELECT *, sum(CASE WHEN before = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END)
                OVER (PARTITION BY station_id ORDER BY hour) AS spell FROM r)
SELECT station_id, min(hour) AS start, count(*) AS hours, sum(rain) AS total_rain, max(rain) AS max_rain
FROM n GROUP BY station_id, spell
"""
