"""Data-quality reports over the observation tables.

These answer the operational questions behind the ingest: where sensors went
quiet, how late messages arrive, and how much of a backfill the archive can
actually serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import finite
from ..operators import aggregations as agg
from ..operators import blocks as blk
from ..operators import validation as val
from ..schema import MEASURES
from ..session import prepare
from ..sources.tables import read_table, stored_observations
from .backfill import request_days


def station_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: stored rows, hours with a reading and hours missing.

    Days run from each station's first to its last day, so a day with no
    reading at all shows 24 missing hours; a row without any measure, null or NaN,
    is no reading.  Rows are first collapsed per
    station and hour (partial aggregation absorbs a hot station), then per day.
    """
    obs = stored_observations(prepare(spark), root).where(F.col("station_id").isNotNull())
    read = F.greatest(*[finite(F.col(m).cast("double")).isNotNull() for m in MEASURES])
    hours = obs.groupBy("station_id", F.date_trunc("hour", "date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.max(read).alias("observed")
    )
    per_day = hours.groupBy("station_id", F.to_date("hour").alias("day")).agg(
        F.sum("n").alias("doc_count"), F.count_if("observed").alias("hours_observed")
    )
    filled = agg.fill_days(per_day, by=["station_id"], counts=("doc_count", "hours_observed"))
    return filled.select(
        "station_id", "day", "doc_count",
        F.col("hours_observed").cast("int").alias("hours_observed"),
        (F.lit(24) - F.col("hours_observed")).cast("int").alias("missing_hours"),
    )


STATION_HOUR_GAPS_SQL = """
WITH h AS (SELECT station_id, date_trunc('hour', timezone('UTC', date)) AS hour, count(*) AS n,
           bool_or(""" + " OR ".join(f"({m} IS NOT NULL AND NOT isnan(CAST({m} AS DOUBLE)))" for m in MEASURES) + """) AS observed
           FROM stored_observations WHERE station_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT station_id, CAST(hour AS DATE) AS day, sum(n) AS doc_count, count(*) FILTER (WHERE observed) AS hours_observed
      FROM h GROUP BY 1, 2),
s AS (SELECT station_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP),
             CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY station_id)
SELECT s.station_id, s.day, CAST(coalesce(d.doc_count, 0) AS BIGINT) AS doc_count,
       CAST(coalesce(d.hours_observed, 0) AS INTEGER) AS hours_observed,
       CAST(24 - coalesce(d.hours_observed, 0) AS INTEGER) AS missing_hours
FROM s LEFT JOIN d ON s.station_id = d.station_id AND s.day = d.day
"""


def arrival_lateness(spark: SparkSession, root: str, late_after_s: int = 3600,
                     very_late_after_s: int = 30 * 86400) -> DataFrame:
    """Per UTC day of observation: accepted records, how many arrived late, and the worst delay.

    Lateness is the producer timestamp minus the observed hour.  ``late``
    counts records more than ``late_after_s`` seconds behind, ``very_late``
    those more than ``very_late_after_s``; ``max_lateness_hours`` is the
    largest delay.  Resent messages count again, records captured twice once.
    """
    records = read_table(prepare(spark), root, "topic_records")
    stamped = val.parse_accepted(records, carry=("timestamp",))
    lateness = F.unix_timestamp("timestamp") - F.unix_timestamp("date")
    return (
        stamped.select(F.to_date("date").alias("day"), lateness.alias("_late"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_late") > late_after_s).alias("late"),
            F.count_if(F.col("_late") > very_late_after_s).alias("very_late"),
            (F.max("_late") / F.lit(3600.0)).alias("max_lateness_hours"),
        )
    )


def backfill_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill request: days asked for, and how many the archive can serve.

    ``usable_days`` have a latest block whose arrays fit its grid,
    ``set_aside_days`` have a latest block that does not, and ``missing_days``
    have no block.  Reversed or open ranges ask for no days.
    """
    prepare(spark)
    requests = read_table(spark, root, "backfill_requests")
    blocks = read_table(spark, root, "archive_blocks")
    days = request_days(requests).select("request_id", "station_id", "day")
    # Only whether a block fits is shuffled, not its arrays.
    latest = blk.latest_blocks(
        blocks.select("station_id", "day", "block_id", "fetched_at", blk.arrays_fit_grid().alias("_fits"))
    ).select("station_id", "day", "_fits")
    per_day = days.join(latest, ["station_id", "day"], "left")
    counts = per_day.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("requested_days"),
        F.count_if(F.col("_fits")).alias("usable_days"),
        F.count_if(~F.col("_fits")).alias("set_aside_days"),
        F.count_if(F.col("_fits").isNull()).alias("missing_days"),
    )
    out = requests.select("request_id").join(counts, "request_id", "left")
    return out.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("requested_days", "usable_days", "set_aside_days", "missing_days")],
    )


BACKFILL_COVERAGE_SQL = """
WITH d AS (
  SELECT request_id, station_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
         CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM backfill_requests WHERE end_date IS NOT NULL AND start_date <= end_date),
b AS (
  SELECT station_id, day,
         len(list_filter(values, lambda x: len(x) != CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) = 0 AS fits,
         row_number() OVER (PARTITION BY station_id, day ORDER BY fetched_at DESC, block_id DESC) AS rn
  FROM archive_blocks),
c AS (
  SELECT d.request_id, count(*) AS requested_days,
         count(*) FILTER (WHERE b.fits) AS usable_days,
         count(*) FILTER (WHERE NOT b.fits) AS set_aside_days,
         count(*) FILTER (WHERE b.fits IS NULL) AS missing_days
  FROM d LEFT JOIN (SELECT * FROM b WHERE rn = 1) b ON d.station_id = b.station_id AND d.day = b.day
  GROUP BY 1)
SELECT r.request_id, CAST(coalesce(requested_days, 0) AS BIGINT) AS requested_days,
       CAST(coalesce(usable_days, 0) AS BIGINT) AS usable_days,
       CAST(coalesce(set_aside_days, 0) AS BIGINT) AS set_aside_days,
       CAST(coalesce(missing_days, 0) AS BIGINT) AS missing_days
FROM backfill_requests r LEFT JOIN c ON r.request_id = c.request_id
"""


def station_rolling_mean(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Trailing mean temperature per station over the ``hours`` hours ending at each hour.

    One row per station and UTC hour that has stored rows; see
    :func:`stratus.operators.aggregations.trailing_mean`.
    """
    obs = stored_observations(prepare(spark), root).where(F.col("station_id").isNotNull())
    return agg.trailing_mean(obs, "station_id", "date", "temperature_2m", hours)


STATION_ROLLING_MEAN_SQL = """
WITH h AS (
  SELECT station_id, date_trunc('hour', timezone('UTC', date)) AS hour,
         sum(t) AS s, count(t) AS c
  FROM (SELECT station_id, date,
               CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t
        FROM stored_observations WHERE station_id IS NOT NULL)
  GROUP BY 1, 2)
SELECT station_id, hour, CAST(sum(c) OVER w AS BIGINT) AS readings,
       CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS rolling_mean_temperature
FROM h
WINDOW w AS (PARTITION BY station_id ORDER BY hour
             RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""


def _arrival_lateness_sql() -> str:
    from .messages import _CLASSIFIED_RECORDS_SQL

    return _CLASSIFIED_RECORDS_SQL + """
, l AS (
  SELECT CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         CAST(floor(epoch("timestamp")) AS BIGINT)
           - CAST(epoch(try_strptime(date_text, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS late
  FROM c WHERE status = 'accepted')
SELECT day, count(*) AS records, count(*) FILTER (WHERE late > 3600) AS late,
       count(*) FILTER (WHERE late > 2592000) AS very_late, max(late) / 3600e0 AS max_lateness_hours
FROM l GROUP BY 1
"""


ARRIVAL_LATENESS_SQL = _arrival_lateness_sql()
