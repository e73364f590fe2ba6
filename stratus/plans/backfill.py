"""Archive backfill: requested station-days to published hourly messages.

A backfill request names a station, an inclusive range of local days and the
hourly variables wanted.  The job enumerates the days, picks each requested
station-day's latest archived block once, sets aside blocks whose arrays do
not fit their grid, expands the rest into hourly rows, keeps the requested
variables, validates each row against the message schema and publishes the
valid ones as JSON.

Runs are resumable: each run records the request days it finished next to
the messages it published and commits both with one marker file, so a
restarted job skips finished days and a crash mid-run leaves nothing behind
that a reader would see.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_sequence
from ..functions.values import finite
from ..operators import blocks as blk
from ..operators import validation as val
from ..schema import DAILY_MAX, DAILY_MIN, MEASURES
from ..session import hadoop_list, hadoop_touch, prepare, run_dir
from ..sinks.topic import publish
from ..sources.archive import fetch_blocks, land_blocks, station_days, stored_transport, with_stored_answers
from ..sources.tables import read_table


def request_days(requests: DataFrame) -> DataFrame:
    """request_id, station_id, day, hourly and daily for every requested day."""
    return requests.select(
        "request_id", "station_id", "hourly", "daily",
        F.explode(day_sequence(F.col("start_date"), F.col("end_date"))).alias("day"),
    )


_BLOCK_COLUMNS = ("block_id", "station_id", "day", "start_s", "end_s", "step_s",
                  "variables", "values", "fetched_at")


def chosen_blocks(days: DataFrame, blocks: DataFrame) -> DataFrame:
    """The latest block of every requested station-day, each station-day once."""
    wanted = days.select("station_id", "day").distinct()
    needed = blocks.select(*_BLOCK_COLUMNS).join(wanted, ["station_id", "day"], "left_semi")
    return blk.latest_blocks(needed)


def valid_hours(days: DataFrame, blocks: DataFrame) -> DataFrame:
    """The hourly rows that can be sent as messages for the given request days.

    Blocks are matched to request days one row per block, and only then
    expanded to hours, so the join moves blocks rather than hourly rows.
    Each candidate row is checked against the message schema; rows lacking a
    required measure (absent, not requested or NaN) are skipped.

    Columns: request_id, block_id, date and the twelve measures.
    """
    chosen = chosen_blocks(days, blocks)
    matched = days.select("request_id", "station_id", "day", "hourly").join(
        chosen, ["station_id", "day"]
    )
    rows = blk.expand(matched, carry=("request_id", "block_id", "hourly"))
    kept = [F.when(F.array_contains("hourly", m), F.col(m)).alias(m) for m in MEASURES]
    return rows.select("request_id", "block_id", "date", *kept).where(val.row_conforms())


def backfill_messages(days: DataFrame, blocks: DataFrame) -> DataFrame:
    """Valid hourly messages: request_id, block_id, date, value (JSON text)."""
    return valid_hours(days, blocks).select(
        "request_id", "block_id", "date", val.encode_message().alias("value")
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, root, "backfill_requests"), read_table(spark, root, "archive_blocks")


def archive_backfill_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every requested day's valid hourly rows; returns what was published."""
    requests, blocks = _inputs(spark, root)
    out = run_dir(spark, "backfill") + "/messages"
    publish(backfill_messages(request_days(requests), blocks), out)
    return spark.read.parquet(out)


class BackfillLedger:
    """Committed runs of a resumable backfill under one folder.

    ``runs/<n>/done`` holds the request days run n finished and
    ``runs/<n>/messages`` what it published; ``runs/<n>/_COMMITTED`` makes
    both visible.  Uncommitted runs are ignored and their days redone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _runs(self) -> list[int]:
        return sorted(int(n) for n in hadoop_list(self.spark, f"{self.folder}/runs") if n.isdigit())

    def committed(self) -> list[int]:
        return [
            n for n in self._runs()
            if "_COMMITTED" in hadoop_list(self.spark, f"{self.folder}/runs/{n}")
        ]

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/runs/{n}/{part}" for n in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def done(self) -> DataFrame:
        return self._read("done", "request_id bigint, day date")

    def messages(self) -> DataFrame:
        return self._read("messages", "request_id bigint, block_id bigint, date timestamp, value string")

    def run(self, requests: DataFrame, blocks: DataFrame,
            max_request_days: int | None = None) -> bool:
        """Publish all unfinished request days, or the earliest ``max_request_days`` of
        them by (request_id, day); False if none were left."""
        todo = request_days(requests).join(self.done(), ["request_id", "day"], "left_anti")
        if max_request_days is not None:
            todo = todo.orderBy("request_id", "day").limit(max_request_days)
        runs = self._runs()
        run = f"{self.folder}/runs/{(runs[-1] + 1) if runs else 0}"
        todo.select("request_id", "day").write.mode("overwrite").parquet(f"{run}/done")
        # The finished set is read back from its files, so the messages are
        # computed from exactly the days recorded, without recomputing them.
        done = self.spark.read.parquet(f"{run}/done")
        if done.isEmpty():
            return False
        days = request_days(requests).join(done, ["request_id", "day"], "left_semi")
        publish(backfill_messages(days, blocks), f"{run}/messages", mode="overwrite")
        hadoop_touch(self.spark, f"{run}/_COMMITTED")
        return True


def archive_backfill_resume(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Backfill in ``runs`` bounded runs, each resuming the last, then one empty run.

    Returns every message published across the runs; they equal one
    uninterrupted run.
    """
    requests, blocks = _inputs(spark, root)
    ledger = BackfillLedger(spark, run_dir(spark, "backfill-resume"))
    total = request_days(requests).count()
    chunk = max(1, math.ceil(total / max(1, runs)))
    while ledger.run(requests, blocks, max_request_days=chunk):
        pass
    return ledger.messages()


def archive_fetch(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the archive's answer for every requested station-day, each asked for once.

    The stored blocks answer as the archive does, with a day's latest block.  Blocks are
    landed in ``folder`` (default: a new one); given again, its days aren't fetched again.
    """
    requests, blocks = _inputs(spark, root)

    def fetch(days: DataFrame) -> DataFrame:
        return fetch_blocks(with_stored_answers(days, chosen_blocks(days, blocks)), stored_transport)

    landed = land_blocks(requests, fetch, folder or run_dir(spark, "archive-fetch") + "/blocks")
    return station_days(requests).select("station_id", "day").join(landed, ["station_id", "day"], "left").select(
        "station_id", "day", F.col("block_id").isNotNull().alias("found"),
        "block_id", "start_s", "end_s", "step_s", "variables", "values",
    )


def _asking_for_extremes(requests: DataFrame) -> DataFrame:
    daily = F.coalesce(F.col("daily"), F.array().cast("array<string>"))
    return requests.where(F.array_contains(daily, DAILY_MAX) | F.array_contains(daily, DAILY_MIN))


def archive_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Daily maximum and minimum temperature for requests that ask for them."""
    requests, blocks = _inputs(spark, root)
    days = request_days(_asking_for_extremes(requests))
    # Only the figures of each block are shuffled, not its arrays.
    figures = blocks.select(
        "station_id", "day", "block_id", "fetched_at", blk.arrays_fit_grid().alias("fits"), *blk.temperature_extremes()
    )
    ext = blk.latest_blocks(figures).where("fits")
    want = F.coalesce(F.col("daily"), F.array().cast("array<string>"))
    return days.join(ext, ["station_id", "day"]).select(
        "request_id", "day",
        F.when(F.array_contains(want, DAILY_MAX), F.col("temperature_2m_max")).alias("temperature_2m_max"),
        F.when(F.array_contains(want, DAILY_MIN), F.col("temperature_2m_min")).alias("temperature_2m_min"),
    )


def request_extremes_vs_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Delivered daily extremes beside those of the hours published for the same request day.

    Delivered extremes must enclose the published hours; ``consistent`` is null
    where nothing can be compared.
    """
    requests, blocks = _inputs(spark, root)
    days = request_days(_asking_for_extremes(requests))
    latest = blk.latest_blocks(blocks.select("station_id", "day", "block_id", "fetched_at")).drop("fetched_at")
    delivered = read_table(spark, root, "archive_daily").select(
        "block_id", *[finite(blk.variable_array(v).cast("double")).alias(v) for v in (DAILY_MAX, DAILY_MIN)]
    )
    published = valid_hours(days, blocks).groupBy("request_id", "block_id").agg(
        F.count(F.lit(1)).alias("published_hours"),
        F.max("temperature_2m").alias("published_max"),
        F.min("temperature_2m").alias("published_min"),
    )
    high = F.col("published_max") <= F.col("delivered_max")
    low = F.col("published_min") >= F.col("delivered_min")
    both = days.join(latest, ["station_id", "day"]).join(delivered, "block_id", "left").join(
        published, ["request_id", "block_id"], "left"
    )
    return both.select(
        "request_id", "day", "block_id",
        F.when(F.array_contains("daily", DAILY_MAX), F.col(DAILY_MAX)).alias("delivered_max"),
        F.when(F.array_contains("daily", DAILY_MIN), F.col(DAILY_MIN)).alias("delivered_min"),
        "published_max", "published_min",
        F.coalesce("published_hours", F.lit(0).cast("bigint")).alias("published_hours"),
    ).withColumn("consistent", F.coalesce(high & low, high, low))


REQUEST_EXTREMES_VS_HOURLY_SQL = """
WITH d AS (
  SELECT request_id, station_id, hourly, daily,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
              INTERVAL 1 DAY)) AS DATE) AS day
  FROM backfill_requests
  WHERE end_date IS NOT NULL AND start_date <= end_date
    AND (list_contains(daily, 'temperature_2m_max') OR list_contains(daily, 'temperature_2m_min'))),
b AS (
  SELECT *, len(list_filter(values, lambda x: len(x) != CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) = 0 AS fits,
         row_number() OVER (PARTITION BY station_id, day ORDER BY fetched_at DESC, block_id DESC) AS rn
  FROM archive_blocks),
j AS (SELECT d.*, b.block_id, b.variables, b.values, b.fits
      FROM d JOIN b ON d.station_id = b.station_id AND d.day = b.day AND b.rn = 1),
h AS (SELECT request_id, block_id, unnest(values[list_position(variables, 'temperature_2m')]) AS t,
             unnest(values[list_position(variables, 'relative_humidity_2m')]) AS humidity
      FROM j WHERE fits AND list_has_all(hourly, ['temperature_2m', 'relative_humidity_2m'])
               AND list_has_all(variables, ['temperature_2m', 'relative_humidity_2m'])),
p AS (SELECT request_id, block_id, count(*) AS n, CAST(max(t) AS DOUBLE) AS hi, CAST(min(t) AS DOUBLE) AS lo
      FROM h WHERE NOT isnan(t) AND NOT isnan(humidity) GROUP BY 1, 2),
e AS (SELECT block_id, CAST(values[list_position(variables, 'temperature_2m_max')] AS DOUBLE) AS hi,
             CAST(values[list_position(variables, 'temperature_2m_min')] AS DOUBLE) AS lo FROM archive_daily),
r AS (SELECT j.request_id, j.day, j.block_id,
             CASE WHEN list_contains(daily, 'temperature_2m_max') AND NOT isnan(e.hi) THEN e.hi END AS delivered_max,
             CASE WHEN list_contains(daily, 'temperature_2m_min') AND NOT isnan(e.lo) THEN e.lo END AS delivered_min,
             p.hi AS published_max, p.lo AS published_min, coalesce(p.n, 0) AS published_hours
      FROM j LEFT JOIN e ON j.block_id = e.block_id
             LEFT JOIN p ON j.block_id = p.block_id AND j.request_id = p.request_id)
SELECT *, coalesce(published_max <= delivered_max AND published_min >= delivered_min,
                   published_max <= delivered_max, published_min >= delivered_min) AS consistent
FROM r
"""


def day_sequence_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every day of every request's range, both ends included."""
    requests, _ = _inputs(spark, root)
    return request_days(requests).select("request_id", "day")


DAY_SEQUENCE_SQL = """
SELECT request_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
       CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
FROM backfill_requests WHERE end_date IS NOT NULL AND start_date <= end_date
"""


def time_grid(spark: SparkSession, root: str) -> DataFrame:
    """UTC instants of each archive block's grid, start included, end excluded."""
    _, blocks = _inputs(spark, root)
    return blk.grid(blocks)


TIME_GRID_SQL = """
SELECT block_id, CAST(i AS INTEGER) AS step, to_timestamp(start_s + i * step_s) AS ts
FROM archive_blocks,
     LATERAL (SELECT unnest(range(0, CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) AS i)
WHERE end_s > start_s
"""


def block_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly typed rows of every archived block whose arrays fit its grid."""
    _, blocks = _inputs(spark, root)
    return blk.to_rows(blocks)


def _block_measure_sql(m: str) -> str:
    pos = f"coalesce(list_position(variables, '{m}'), 0)"
    raw = f"CAST(values[{pos}][i + 1] AS DOUBLE)"
    fin = f"CASE WHEN {pos} = 0 OR isnan({raw}) THEN NULL ELSE {raw} END"
    if m == "weather_code":
        return f"CAST(round({fin}) AS INTEGER) AS {m}"
    return f"{fin} AS {m}"


BLOCK_TO_ROWS_SQL = f"""
WITH b AS (SELECT *, CAST(ceil((end_s - start_s) / step_s) AS BIGINT) AS n FROM archive_blocks),
ok AS (SELECT * FROM b WHERE len(list_filter(values, lambda x: len(x) != n)) = 0),
r AS (SELECT block_id, station_id, variables, values, start_s, step_s, i
      FROM ok, LATERAL (SELECT unnest(range(0, n)) AS i))
SELECT block_id, station_id, CAST(i AS INTEGER) AS step, to_timestamp(start_s + i * step_s) AS date,
       {", ".join(_block_measure_sql(m) for m in MEASURES)}
FROM r
"""


def archive_block_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose arrays disagree with their time grid, and which arrays do."""
    _, blocks = _inputs(spark, root)
    return blk.rejects(blocks)


ARCHIVE_BLOCK_REJECTS_SQL = """
WITH b AS (SELECT *, CAST(ceil((end_s - start_s) / step_s) AS INTEGER) AS n FROM archive_blocks)
SELECT block_id, station_id, day, n AS expected_steps,
       [variables[i] for i in range(1, len(values) + 1) if len(values[i]) != n] AS bad_variables
FROM b WHERE len(list_filter(values, lambda x: len(x) != n)) > 0
"""


ARCHIVE_DAILY_EXTREMES_SQL = """
WITH d AS (
  SELECT request_id, station_id, coalesce(daily, []::VARCHAR[]) AS want,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
              INTERVAL 1 DAY)) AS DATE) AS day
  FROM backfill_requests
  WHERE end_date IS NOT NULL AND start_date <= end_date
    AND (list_contains(coalesce(daily, []::VARCHAR[]), 'temperature_2m_max')
         OR list_contains(coalesce(daily, []::VARCHAR[]), 'temperature_2m_min'))),
b AS (
  SELECT station_id, day, variables, values,
         len(list_filter(values, lambda x: len(x) != CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) = 0 AS fits,
         row_number() OVER (PARTITION BY station_id, day ORDER BY fetched_at DESC, block_id DESC) AS rn
  FROM archive_blocks),
t AS (
  SELECT station_id, day,
         list_filter(values[list_position(variables, 'temperature_2m')], lambda x: NOT isnan(x)) AS temps
  FROM b WHERE rn = 1 AND fits)
SELECT d.request_id, d.day,
       CASE WHEN list_contains(want, 'temperature_2m_max') THEN CAST(list_max(t.temps) AS DOUBLE) END
         AS temperature_2m_max,
       CASE WHEN list_contains(want, 'temperature_2m_min') THEN CAST(list_min(t.temps) AS DOUBLE) END
         AS temperature_2m_min
FROM d JOIN t ON d.station_id = t.station_id AND d.day = t.day
"""
