"""The distributed archive fetch, with transports that need no network."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stratus.operators import blocks as blk
from stratus.plans import backfill
from stratus.sources.archive import fetch_blocks, http_transport, land_blocks, station_days


# Ship this module's fake transport to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _requests(spark):
    rows = [
        (1, 10, 52.5, 13.4, dt.date(2021, 3, 1), dt.date(2021, 3, 3), ["temperature_2m", "rain"], "UTC"),
        (2, 11, 40.7, -74.0, dt.date(2021, 3, 5), dt.date(2021, 3, 4), ["rain"], None),
        (3, 12, 40.7, -74.0, dt.date(2021, 3, 5), None, ["rain"], None),
    ]
    return spark.createDataFrame(rows, "request_id bigint, station_id bigint, latitude double, "
                                 "longitude double, start_date date, end_date date, "
                                 "hourly array<string>, timezone string")


def _fake_transport(req):
    start = int(dt.datetime(req["day"].year, req["day"].month, req["day"].day,
                            tzinfo=dt.timezone.utc).timestamp())
    if req["day"].day == 2:
        return None
    return {"start_s": start, "end_s": start + 3 * 3600, "step_s": 3600,
            "variables": req["hourly"], "values": [[1.0, 2.0, float(req["day"].day)]] * len(req["hourly"])}


def test_fetched_blocks_are_landed_once_and_published(spark, tmp_path):
    requests, folder, asked = _requests(spark), str(tmp_path / "blocks"), []

    def fetch(days):
        asked.append(sorted((r.station_id, r.day) for r in days.collect()))
        return fetch_blocks(days, _fake_transport, tasks=3)

    twice = requests.union(requests.withColumn("request_id", F.col("request_id") + 10))
    blocks = land_blocks(twice, fetch, folder)
    got = sorted((r.station_id, r.day) for r in blocks.collect())
    assert got == [(10, dt.date(2021, 3, 1)), (10, dt.date(2021, 3, 3))]
    assert blocks.where("block_id IS NOT NULL").select("block_id").distinct().count() == 2
    assert land_blocks(twice, fetch, folder).count() == 2
    assert asked == [[(10, dt.date(2021, 3, d)) for d in (1, 2, 3)], [(10, dt.date(2021, 3, 2))]]
    rows = blk.to_rows(blocks)
    assert sorted(r.rain for r in rows.collect()) == [1.0, 1.0, 1.0, 2.0, 2.0, 3.0]
    wanted = twice.withColumns({"hourly": F.array(F.lit("temperature_2m"), F.lit("relative_humidity_2m")), "daily": F.array()})
    assert backfill.backfill_messages(backfill.request_days(wanted), blocks).count() == 12


def test_landed_blocks_publish_what_the_archive_does(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/backfill_requests.parquet")
    fetched = backfill.archive_fetch(spark, sf0001)
    landed = fetched.where("found").withColumn("fetched_at", F.current_timestamp())
    days = backfill.request_days(requests)
    got = backfill.backfill_messages(days, landed).select("request_id", "date", "value")
    want = backfill.archive_backfill_publish(spark, sf0001).select("request_id", "date", "value")
    assert fetched.count() == days.select("station_id", "day").distinct().count()
    assert want.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_http_transport_reads_unix_time_answers():
    # A made-up archive answer for the test.
    answer = {"hourly": {"time": [1614556800, 1614560400], "temperature_2m": [1.5, None],
                         "rain": [0.0, 0.2]}}
    seen = []

    def opener(url, timeout):
        seen.append(url)
        return json.dumps(answer).encode()

    fetch = http_transport("https://archive.invalid/v1/archive", opener=opener)
    block = fetch({"day": dt.date(2021, 3, 1), "latitude": 52.5, "longitude": 13.4,
                   "hourly": ["temperature_2m", "rain", "snowfall"], "timezone": "UTC"})
    assert block["start_s"] == 1614556800 and block["end_s"] == 1614564000 and block["step_s"] == 3600
    assert block["variables"] == ["temperature_2m", "rain"]
    assert block["values"][0][0] == 1.5 and block["values"][0][1] != block["values"][0][1]
    assert "start_date=2021-03-01" in seen[0] and "timeformat=unixtime" in seen[0]


def test_a_fetch_that_fails_five_times_succeeds_on_the_last_retry(spark):
    tries = {}

    def flaky(failures):
        def transport(req):
            tries[req["day"]] = tries.get(req["day"], 0) + 1
            if tries[req["day"]] <= failures:
                raise OSError("temporarily unreachable")
            return _fake_transport(req)

        return transport

    days = station_days(_requests(spark))
    assert fetch_blocks(days, flaky(5), tasks=1, backoff_s=0.0).count() == 2
    with pytest.raises(PythonException, match="temporarily unreachable"):
        fetch_blocks(days, flaky(6), tasks=1, backoff_s=0.0).count()


def test_a_rerun_fetches_no_landed_day_again(spark, sf0001, tmp_path):
    folder = str(tmp_path / "blocks")
    first = backfill.archive_fetch(spark, sf0001, folder).collect()
    landed = spark.read.parquet(folder).select("block_id", "fetched_at").collect()
    assert sorted(map(repr, backfill.archive_fetch(spark, sf0001, folder).collect())) == sorted(map(repr, first))
    again = spark.read.parquet(folder).select("block_id", "fetched_at").collect()
    assert landed and sorted(again) == sorted(landed)


def test_answers_are_landed_as_given(spark, sf0001):
    """Gaps stay NaN and arrays keep their length."""
    stored = backfill.chosen_blocks(station_days(spark.read.parquet(f"{sf0001}/backfill_requests.parquet")),
                                    spark.read.parquet(f"{sf0001}/archive_blocks.parquet"))
    columns = ["station_id", "day", "start_s", "end_s", "step_s", "variables", "values"]
    got = backfill.archive_fetch(spark, sf0001).where("found").select(columns).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, stored.select(columns).collect()))
