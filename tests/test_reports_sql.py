"""Archive and report jobs against their DuckDB reference SQL."""

import pytest

import compare
from compare import odd_root
from stratus.plans import backfill, history, messages, reports

CASES = [
    (backfill, "day_sequence", backfill.day_sequence_rows),
    (backfill, "time_grid", backfill.time_grid),
    (backfill, "block_to_rows", backfill.block_to_rows),
    (backfill, "archive_block_rejects", backfill.archive_block_rejects),
    (backfill, "archive_daily_extremes", backfill.archive_daily_extremes),
    (backfill, "request_extremes_vs_hourly", backfill.request_extremes_vs_hourly),
    (history, "complete_hourly_history", history.complete_hourly_history),
    (history, "monthly_station_report", history.monthly_station_report),
    (history, "rain_spells", history.rain_spells),
    (reports, "station_hour_gaps", reports.station_hour_gaps),
    (reports, "backfill_coverage", reports.backfill_coverage),
    (reports, "station_rolling_mean", reports.station_rolling_mean),
    (reports, "arrival_lateness", reports.arrival_lateness),
    (messages, "message_validation", messages.message_validation),
    (messages, "quarantine_rejects", messages.quarantine_rejects),
    (messages, "ingest_metrics", messages.ingest_metrics),
    (messages, "parse_accepted_messages", messages.parse_accepted_messages),
    (messages, "daily_mean_from_messages", messages.daily_mean_from_messages),
    (messages, "infer_schema", messages.infer_schema),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,job", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, which, module, name, job):
    root = sf001 if which == "sf0.01" else odd_root()
    if root is None:
        pytest.skip("no odd tables")
    compare.assert_same(job(spark, root), compare.duck(root), getattr(module, name.upper() + "_SQL"))


def test_gaps_count_missing_hours(spark, sf001):
    rows = reports.station_hour_gaps(spark, sf001).collect()
    assert all(r.hours_observed + r.missing_hours == 24 for r in rows)
    assert all(0 <= r.hours_observed <= 24 for r in rows)


def test_coverage_days_add_up(spark, sf001):
    for r in reports.backfill_coverage(spark, sf001).collect():
        assert r.requested_days == r.usable_days + r.set_aside_days + r.missing_days


def test_rolling_mean_window_by_brute_force(spark):
    import datetime as dt

    from stratus.operators.aggregations import trailing_mean

    base = dt.datetime(2023, 1, 1)
    temps = [(1, base + dt.timedelta(hours=h, minutes=m), float(h)) for h in (0, 1, 5, 23, 24, 30)
             for m in (0, 30)] + [(1, base + dt.timedelta(hours=2), float("nan"))]
    df = spark.createDataFrame(temps, "station_id bigint, date timestamp, temperature_2m double")
    hourly = {}
    for _, d, t in temps:
        if t == t:
            hourly.setdefault(d.replace(minute=0), []).append(t)
    want = {}
    for h in sorted({d.replace(minute=0) for _, d, _ in temps}):
        window = [t for k, v in hourly.items() if h - dt.timedelta(hours=23) <= k <= h for t in v]
        want[h] = (len(window), sum(window) / len(window) if window else None)
    got = {x.hour: (x.readings, x.rolling_mean_temperature)
           for x in trailing_mean(df, "station_id").collect()}
    assert got == want
