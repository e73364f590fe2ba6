"""Distributed fetch of hourly day blocks from a weather archive service.

The days that backfill requests ask for are spread over tasks, each station-day
once, and every task asks the archive for its days, one call per day as the
service is queried, so fetching scales with the cluster instead of one loop.  A
failed call is repeated up to five times.  The transport is pluggable:
:func:`http_transport` calls a JSON archive endpoint, :func:`with_stored_answers`
and :func:`stored_transport` replay an archive kept as a table.  Fetched blocks are
landed as a table that the backfill reads, and later runs ask only for days that it
lacks.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_sequence
from ..schema import HOURLY_VARIABLES
from ..session import hadoop_path_exists

BLOCK_DDL = (
    "station_id bigint, day date, start_s bigint, end_s bigint, step_s int, "
    "variables array<string>, values array<array<float>>, fetched_at timestamp"
)
_BLOCK = pa.schema([
    ("station_id", pa.int64()), ("day", pa.date32()), ("start_s", pa.int64()), ("end_s", pa.int64()), ("step_s", pa.int32()),
    ("variables", pa.list_(pa.string())), ("values", pa.list_(pa.list_(pa.float32()))), ("fetched_at", pa.timestamp("us", "UTC")),
])
# More days than the calendar has up to the year 9999.
_DAYS = 4_000_000
_ANSWERS_AT_ONCE = 256
RETRIES = 5

# A transport takes one station-day and returns its block fields
# (start_s, end_s, step_s, variables, values), or None when the archive has no data.
Transport = Callable[[dict], dict | None]


def http_transport(url: str, timeout_s: float = 30.0,
                   opener: Callable[[str, float], bytes] | None = None) -> Transport:
    """Transport for a JSON archive endpoint taking latitude, longitude, dates,
    hourly variables and a time zone, answering with unix times and one array
    per variable under ``hourly``.  A failed call raises; :func:`fetch_blocks` repeats it."""

    def _open(full: str, t: float) -> bytes:
        with urllib.request.urlopen(full, timeout=t) as resp:
            return resp.read()

    get = opener or _open

    def fetch(req: dict) -> dict | None:
        day = req["day"].isoformat()
        params = {
            "latitude": req["latitude"], "longitude": req["longitude"],
            "start_date": day, "end_date": day,
            "hourly": ",".join(req["hourly"]), "timeformat": "unixtime",
        }
        if req.get("timezone"):
            params["timezone"] = req["timezone"]
        full = f"{url}?{urllib.parse.urlencode(params)}"
        body = json.loads(get(full, timeout_s))
        hourly = body.get("hourly") or {}
        times = hourly.get("time") or []
        if not times:
            return None
        step = int(times[1] - times[0]) if len(times) > 1 else 3600
        names = [v for v in req["hourly"] if v in hourly]
        values = [[float("nan") if x is None else float(x) for x in hourly[v]] for v in names]
        return {"start_s": int(times[0]), "end_s": int(times[-1]) + step, "step_s": step,
                "variables": names, "values": values}

    return fetch


def with_stored_answers(days: DataFrame, blocks: DataFrame) -> DataFrame:
    """``days`` with what an archive kept as a table has for each: its row of ``blocks``, or null.

    ``blocks`` has at most one row per station_id and day.
    """
    answer = F.struct("start_s", "end_s", "step_s", "variables", "values").alias("answer")
    return days.join(blocks.select("station_id", "day", answer), ["station_id", "day"], "left")


def stored_transport(req: dict) -> dict | None:
    """Transport for days that carry their answer, see :func:`with_stored_answers`."""
    return req["answer"]


def _ask(transport: Transport, req: dict, backoff_s: float) -> dict | None:
    for attempt in range(RETRIES):
        try:
            return transport(req)
        except Exception:
            time.sleep(backoff_s * 2**attempt)
    return transport(req)


def _fetcher(transport: Transport, backoff_s: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ANSWERS_AT_ONCE):
                out = []
                for req in batch.slice(start, _ANSWERS_AT_ONCE).to_pylist():
                    block = _ask(transport, {**req, "hourly": list(HOURLY_VARIABLES)}, backoff_s)
                    if block is not None:
                        now = _dt.datetime.now(_dt.timezone.utc)
                        out.append({"station_id": req["station_id"], "day": req["day"], **block, "fetched_at": now})
                yield pa.RecordBatch.from_pylist(out, _BLOCK)

    return run


def station_days(requests: DataFrame) -> DataFrame:
    """Every station-day that ``requests`` ask for, once, with its place and time zone.

    Reversed and open ranges ask for none.
    """
    days = requests.select(
        "station_id", F.struct("timezone", "latitude", "longitude").alias("place"),
        F.explode(day_sequence(F.col("start_date"), F.col("end_date"))).alias("day"),
    )
    # Of several requests, one that names a time zone wins.
    return days.groupBy("station_id", "day").agg(F.max("place").alias("place")).select("station_id", "day", "place.*")


def fetch_blocks(days: DataFrame, transport: Transport, tasks: int | None = None, backoff_s: float = 0.2) -> DataFrame:
    """One block with all hourly variables per station-day that the archive can serve.

    ``days`` comes from :func:`station_days`; it is spread over ``tasks`` partitions
    (default: the cluster's parallelism) and fetched inside the tasks.  A failed fetch is
    repeated up to five times, after ``backoff_s`` seconds at first and twice as long each
    time; if the last one fails too, so does the task.
    """
    n = tasks or days.sparkSession.sparkContext.defaultParallelism
    return days.repartition(n, "station_id", "day").mapInArrow(_fetcher(transport, backoff_s), BLOCK_DDL)


def land_blocks(requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Fetch the requested station-days that ``folder`` lacks; returns all blocks landed there.

    ``fetch`` takes station-days and returns their blocks, such as
    :func:`fetch_blocks` with a transport.  Days without an answer are asked for
    again next time.  ``block_id`` numbers the station-days, so it is unique.
    """
    spark, schema = requests.sparkSession, f"block_id bigint, {BLOCK_DDL}"
    days = station_days(requests)
    if hadoop_path_exists(spark, folder):
        landed = spark.read.schema(schema).parquet(folder).select("station_id", "day")
        days = days.join(landed, ["station_id", "day"], "left_anti")
    number = F.col("station_id") * F.lit(_DAYS) + F.date_diff("day", F.lit("0001-01-01").cast("date"))
    names = [c.split()[0] for c in schema.split(", ")]
    fetch(days).withColumn("block_id", number).select(*names).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
