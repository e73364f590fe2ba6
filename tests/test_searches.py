"""Saved searches: DuckDB reference SQL on the tables, and small built cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import compare
from compare import odd_root
from stratus.operators import aggregations as agg
from stratus.operators import filters, ranking
from stratus.operators.dedup import collapse_copies
from stratus.plans import catalog, searches

SQL_QUERIES = sorted(
    n[:-4].lower() for n in dir(searches) if n.endswith("_SQL") and not n.startswith("_")
)
ROOTS = ["sf0.01", "odd"]


def _root(name, sf001):
    if name == "odd":
        root = odd_root()
        if root is None:
            pytest.skip("no odd tables")
        return root
    return sf001


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("query", SQL_QUERIES)
def test_search_matches_sql(spark, sf001, root_name, query):
    root = _root(root_name, sf001)
    df = getattr(searches, query)(spark, root)
    compare.assert_same(df, compare.duck(root), getattr(searches, query.upper() + "_SQL"))


def test_list_tables_matches_sql(spark, sf001):
    compare.assert_same(catalog.list_tables(spark, sf001), compare.duck(sf001), catalog.LIST_TABLES_SQL)


def _temps(spark, values):
    return spark.createDataFrame([(v,) for v in values], "temperature_2m double")


def test_histogram_buckets_floor_and_fill(spark):
    df = _temps(spark, [-0.25, 0.0, 4.75, 20.0, None])
    got = sorted(tuple(r) for r in agg.histogram(df, "temperature_2m", 5).collect())
    assert got == [(-5.0, 1), (0.0, 2), (5.0, 0), (10.0, 0), (15.0, 0), (20.0, 1)]


def test_histogram_ignores_nan_and_is_empty_without_values(spark):
    assert agg.histogram(_temps(spark, [None, float("nan")]), "temperature_2m", 5).count() == 0
    assert agg.histogram(_temps(spark, []), "temperature_2m", 5).count() == 0


def test_histogram_counts_sum_to_values(spark):
    vals = [((i * 37) % 91) - 45.5 for i in range(300)] + [None, float("nan")]
    got = agg.histogram(_temps(spark, vals), "temperature_2m", 5).collect()
    assert sum(r.doc_count for r in got) == 300
    keys = [r.key for r in sorted(got)]
    assert keys == [keys[0] + 5 * i for i in range(len(keys))]


def test_date_histogram_fills_empty_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 1, 1), 2.0), (dt.datetime(2021, 3, 1, 5), 4.0),
         (dt.datetime(2021, 3, 3, 7), 9.0)],
        "date timestamp, temperature_2m double",
    )
    got = sorted(tuple(r) for r in agg.date_histogram(
        df, "date", {"avg_temperature": agg.mean_of("temperature_2m")}).collect())
    assert got == [(dt.date(2021, 3, 1), 2, 3.0), (dt.date(2021, 3, 2), 0, None),
                   (dt.date(2021, 3, 3), 1, 9.0)]


def test_date_histogram_empty_input(spark):
    df = spark.createDataFrame([], "date timestamp, temperature_2m double")
    assert agg.date_histogram(df, "date").count() == 0


def test_global_metrics_on_empty_input_are_null(spark, tmp_path):
    df = spark.createDataFrame([], "temperature_2m double")
    row = df.agg(agg.mean_of("temperature_2m").alias("a")).collect()
    assert row == [(None,)]


def test_local_day_follows_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 4, 4), 1.0), (dt.datetime(2021, 3, 4, 5), 2.0)],
        "date timestamp, temperature_2m double",
    )
    from stratus.functions.dates import local_day

    got = sorted(tuple(r) for r in agg.extremes(
        df, "temperature_2m", local_day(F.col("date"), "America/New_York")).collect())
    assert got == [(dt.date(2021, 3, 3), 1.0, 1.0), (dt.date(2021, 3, 4), 2.0, 2.0)]


def test_range_filter_is_inclusive_and_skips_missing(spark):
    df = _temps(spark, [19.75, 20.0, 30.0, 30.25, None, float("nan")])
    got = sorted(r[0] for r in filters.range_filter(df, "temperature_2m", 20, 30).collect())
    assert got == [20.0, 30.0]


def test_recent_window_rounds_both_ends(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 10, 23, 59, 59),), (dt.datetime(2024, 1, 11),),
         (dt.datetime(2024, 2, 10, 23, 59, 59),), (dt.datetime(2024, 2, 11),)],
        "date timestamp",
    )
    got = sorted(r[0] for r in filters.recent_days_filter(df, "2024-02-10 12:00:00").collect())
    assert got == [dt.datetime(2024, 1, 11), dt.datetime(2024, 2, 10, 23, 59, 59)]


def test_top_k_puts_nan_and_null_last(spark):
    df = spark.createDataFrame(
        [(1, float("nan")), (2, None), (3, 0.5), (4, 2.0), (5, 2.0)], "id bigint, rain double"
    )
    got = [(r["rank"], r["id"]) for r in ranking.top_k(df, "rain", 4).collect()]
    # NaN and null both rank as missing, so the smaller id decides between them.
    assert sorted(got) == [(1, 4), (2, 5), (3, 3), (4, 1)]


def test_top_k_per_group_keeps_at_most_k(spark):
    rows = [(s, i, float(i % 7)) for s in (1, 2) for i in range(20)] + [(3, 99, 1.0)]
    df = spark.createDataFrame(rows, "station_id bigint, id bigint, rain double")
    got = ranking.top_k_per_group(df, "station_id", "rain", 5).collect()
    by = {}
    for r in got:
        by.setdefault(r.station_id, []).append(r)
    assert {k: len(v) for k, v in by.items()} == {1: 5, 2: 5, 3: 1}
    best = sorted(by[1], key=lambda r: r["rank"])
    expected = sorted(range(20), key=lambda i: (-(i % 7), i))[:5]
    assert [r.id for r in best] == expected
    assert [r["rank"] for r in best] == [1, 2, 3, 4, 5]


def test_terms_ties_go_to_smaller_key_and_remainder_adds_up(spark):
    rows = [(c,) for c, n in [(5, 3), (2, 3), (9, 1), (7, 2), (1, 1)] for _ in range(n)] + [(None,)]
    df = spark.createDataFrame(rows, "weather_code int")
    got = [tuple(r) for r in agg.terms(df, "weather_code", 3).orderBy("rank").collect()]
    assert got == [(1, 2, 3, 2), (2, 5, 3, 2), (3, 7, 2, 2)]


def test_terms_approx_is_within_bounds(spark, sf001):
    approx = {r.weather_code: r.doc_count for r in searches.terms_approx(spark, sf001).collect()}
    exact = {r.weather_code: r.doc_count for r in searches.terms(spark, sf001).collect()}
    obs = spark.read.parquet(f"{sf001}/stored_observations.parquet").where("weather_code is not null")
    n = obs.count()
    counts = {r.weather_code: r["count"] for r in obs.groupBy("weather_code").count().collect()}
    t = sorted(exact.values())[0]
    assert len(approx) <= 10
    for code, est in approx.items():
        assert abs(est - counts[code]) <= 0.005 * n
        assert counts[code] >= t - 0.01 * n
    for code, c in counts.items():
        if c > t + 0.01 * n:
            assert code in approx


def test_collapse_copies_treats_nan_and_null_as_equal_and_is_idempotent(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(3, 1, nan, None), (1, 1, nan, None), (2, 1, 0.5, None), (4, 2, nan, None), (5, 1, nan, 1.0)],
        "id bigint, station_id bigint, rain double, snowfall double",
    )
    once = collapse_copies(df)
    got = sorted(r.id for r in once.collect())
    assert got == [1, 2, 4, 5]
    assert sorted(r.id for r in collapse_copies(once).collect()) == got


def test_index_profile_types(spark):
    from stratus.operators.coerce import to_index_profile

    df = spark.createDataFrame(
        [(2, 359.9, 0.1, float("nan"))],
        "weather_code int, wind_direction_10m double, rain double, wind_direction_100m double",
    )
    r = to_index_profile(df).collect()[0]
    assert r.weather_code == 2 and r.wind_direction_10m == 359 and r.wind_direction_100m is None
    assert math.isclose(r.rain, 0.10000000149011612)


def test_histogram_spine_spans_chunks(spark, monkeypatch):
    monkeypatch.setattr(agg, "SPINE_CHUNK", 4)
    df = _temps(spark, [-51.0, 0.1, 48.0, None])
    got = sorted(tuple(r) for r in agg.histogram(df, "temperature_2m", 5).collect())
    assert [k for k, _ in got] == [float(k) for k in range(-55, 50, 5)]
    assert sum(n for _, n in got) == 3 and dict(got)[-55.0] == 1 and dict(got)[45.0] == 1


def test_day_spine_spans_chunks(spark, monkeypatch):
    monkeypatch.setattr(agg, "SPINE_CHUNK", 3)
    df = spark.createDataFrame(
        [(dt.datetime(2021, 2, 26, 1), 1.0), (dt.datetime(2021, 3, 9, 2), 2.0)],
        "date timestamp, temperature_2m double",
    )
    days = [r.day for r in agg.date_histogram(df, "date").orderBy("day").collect()]
    assert days == [dt.date(2021, 2, 26) + dt.timedelta(days=i) for i in range(12)]


def test_index_and_table_profiles_differ_as_the_stores_do(spark):
    from stratus.operators.coerce import to_index_profile, to_table_profile

    df = spark.createDataFrame([(2.5, 359.9)], "weather_code double, wind_direction_10m double")
    idx = to_index_profile(df).collect()[0]
    tab = to_table_profile(df).collect()[0]
    assert (idx.weather_code, idx.wind_direction_10m) == (2, 359)
    assert (tab.weather_code, tab.wind_direction_10m) == (3, 359.9)
