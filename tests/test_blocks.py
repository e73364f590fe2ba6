"""Archive blocks, day sequences and the backfill, against brute-force versions."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq

from stratus.operators import blocks as blk
from stratus.plans import backfill
from stratus.schema import MEASURES

NAMES = list(MEASURES)


def _block(block_id, start, end, variables, values, station=1, day=dt.date(2021, 3, 14),
           fetched=dt.datetime(2021, 3, 20)):
    return (block_id, station, day, start, end, 3600, variables, values, fetched)


BLOCK_SCHEMA = ("block_id bigint, station_id bigint, day date, start_s bigint, end_s bigint, "
                "step_s int, variables array<string>, values array<array<float>>, fetched_at timestamp")


def test_grid_handles_daylight_saving_days(spark):
    start = 1615680000
    rows = [_block(1, start, start + 23 * 3600, ["rain"], [[0.0] * 23]),
            _block(2, start, start + 25 * 3600, ["rain"], [[0.0] * 25])]
    df = spark.createDataFrame(rows, BLOCK_SCHEMA)
    counts = {r.block_id: r["count"] for r in blk.grid(df).groupBy("block_id").count().collect()}
    assert counts == {1: 23, 2: 25}
    got = sorted(r.ts for r in blk.grid(df).where("block_id = 1").collect())
    assert got[0] == dt.datetime(2021, 3, 14) and got[-1] == dt.datetime(2021, 3, 14, 22)



def test_time_grid_example(spark):
    df = spark.createDataFrame([_block(1, 1614834000, 1614920400, [], [])], BLOCK_SCHEMA)
    ts = sorted(r.ts for r in blk.grid(df).collect())
    assert len(ts) == 24
    assert ts[0] == dt.datetime(2021, 3, 4, 5) and ts[-1] == dt.datetime(2021, 3, 5, 4)


def test_rows_bind_by_name_and_turn_nan_into_null(spark):
    start = 1614834000
    nan = float("nan")
    variables = ["weather_code", "temperature_2m", "rain"]
    values = [[2.5, 3.4], [1.5, nan], [0.1, 0.0]]
    df = spark.createDataFrame([_block(7, start, start + 7200, variables, values)], BLOCK_SCHEMA)
    rows = sorted(blk.to_rows(df).collect(), key=lambda r: r.step)
    assert [r.step for r in rows] == [0, 1]
    assert rows[0].temperature_2m == 1.5 and rows[1].temperature_2m is None
    assert rows[0].weather_code == 3 and rows[1].weather_code == 3
    assert math.isclose(rows[0].rain, 0.10000000149011612)
    assert rows[0].snowfall is None


def test_short_array_sets_block_aside_whole(spark):
    start = 1614834000
    df = spark.createDataFrame(
        [_block(9, start, start + 3 * 3600, ["rain", "snowfall", "cloud_cover"],
                [[0.0, 1.0, 2.0], [0.0, 1.0], [1.0]]),
         _block(10, start, start + 3 * 3600, ["rain"], [[0.0, float("nan"), 2.0]])],
        BLOCK_SCHEMA,
    )
    assert {r.block_id for r in blk.to_rows(df).collect()} == {10}
    rej = blk.rejects(df).collect()
    assert [(r.block_id, r.expected_steps, r.bad_variables) for r in rej] == [
        (9, 3, ["snowfall", "cloud_cover"])
    ]


def test_rejected_blocks_are_exactly_those_without_rows(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/archive_blocks.parquet")
    with_rows = {r.block_id for r in blk.to_rows(blocks).select("block_id").distinct().collect()}
    rejected = {r.block_id for r in blk.rejects(blocks).collect()}
    every = {r.block_id for r in blocks.select("block_id").collect()}
    assert not with_rows & rejected and with_rows | rejected == every


def test_day_sequence_law(spark, sf001):
    got = {}
    for r in backfill.day_sequence_rows(spark, sf001).collect():
        got[r.request_id] = got.get(r.request_id, 0) + 1
    for r in pq.read_table(f"{sf001}/backfill_requests.parquet").to_pylist():
        if r["end_date"] is None or r["start_date"] > r["end_date"]:
            assert r["request_id"] not in got
        else:
            assert got[r["request_id"]] == (r["end_date"] - r["start_date"]).days + 1


def _latest_blocks(root):
    best = {}
    for b in pq.read_table(f"{root}/archive_blocks.parquet").to_pylist():
        k = (b["station_id"], b["day"])
        if k not in best or (b["fetched_at"], b["block_id"]) > (best[k]["fetched_at"], best[k]["block_id"]):
            best[k] = b
    return best


def _fits(b):
    n = math.ceil((b["end_s"] - b["start_s"]) / b["step_s"])
    return all(v is not None and len(v) == n for v in b["values"]), n


def _request_days(root):
    for r in pq.read_table(f"{root}/backfill_requests.parquet").to_pylist():
        if r["end_date"] is None or r["start_date"] > r["end_date"]:
            continue
        d = r["start_date"]
        while d <= r["end_date"]:
            yield r, d
            d += dt.timedelta(days=1)


def brute_force_backfill(root):
    best = _latest_blocks(root)
    out = {}
    for r, d in _request_days(root):
        b = best.get((r["station_id"], d))
        if b is None:
            continue
        ok, n = _fits(b)
        if not ok:
            continue
        for i in range(n):
            msg = {}
            for name, arr in zip(b["variables"], b["values"]):
                if name in r["hourly"] and name in NAMES and not math.isnan(arr[i]):
                    msg[name] = arr[i]
            if "temperature_2m" in msg and "relative_humidity_2m" in msg:
                ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=b["start_s"] + i * b["step_s"])
                out[(r["request_id"], ts)] = (b["block_id"], msg)
    return out


def _published(df):
    got = {}
    for r in df.collect():
        key = (r.request_id, r.date)
        assert key not in got
        obj = json.loads(r.value)
        assert obj.pop("date") == r.date.strftime("%Y-%m-%d %H:%M:%S")
        got[key] = (r.block_id, obj)
    return got


def test_backfill_publish_matches_brute_force(spark, sf001):
    assert _published(backfill.archive_backfill_publish(spark, sf001)) == brute_force_backfill(sf001)


def test_backfill_publish_matches_brute_force_on_odd_tables(spark):
    import pytest

    from compare import odd_root

    root = odd_root()
    if root is None:
        pytest.skip("no odd tables")
    assert _published(backfill.archive_backfill_publish(spark, root)) == brute_force_backfill(root)


def test_backfill_resume_equals_one_run(spark, sf001):
    assert _published(backfill.archive_backfill_resume(spark, sf001, runs=4)) == brute_force_backfill(sf001)


def test_backfill_final_run_publishes_nothing(spark, sf0001, tmp_path):
    requests = spark.read.parquet(f"{sf0001}/backfill_requests.parquet")
    blocks = spark.read.parquet(f"{sf0001}/archive_blocks.parquet")
    ledger = backfill.BackfillLedger(spark, str(tmp_path / "ledger"))
    assert ledger.run(requests, blocks, max_request_days=5)
    while ledger.run(requests, blocks, max_request_days=5):
        pass
    before = ledger.messages().count()
    assert not ledger.run(requests, blocks)
    assert ledger.messages().count() == before


def test_daily_extremes_match_brute_force(spark, sf001):
    best = _latest_blocks(sf001)
    want = {}
    for r, d in _request_days(sf001):
        daily = r["daily"] or []
        if "temperature_2m_max" not in daily and "temperature_2m_min" not in daily:
            continue
        b = best.get((r["station_id"], d))
        if b is None or not _fits(b)[0]:
            continue
        temps = []
        if "temperature_2m" in b["variables"]:
            temps = [x for x in b["values"][b["variables"].index("temperature_2m")] if not math.isnan(x)]
        hi = max(temps) if temps and "temperature_2m_max" in daily else None
        lo = min(temps) if temps and "temperature_2m_min" in daily else None
        want[(r["request_id"], d)] = (hi, lo)
    got = {(r.request_id, r.day): (r.temperature_2m_max, r.temperature_2m_min)
           for r in backfill.archive_daily_extremes(spark, sf001).collect()}
    assert got == want
