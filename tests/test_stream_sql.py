"""Stream jobs' stores against DuckDB statements of what they must hold."""

import pytest

import compare
from stratus.plans import ingest, messages

JOBS = ["raw_topic_landing", "topic_to_document_store", "topic_to_relational_table", "fan_out_ingest",
        "live_daily_aggregates", "live_histogram", "live_station_daily_mean", "live_terms",
        "live_terms_avg", "live_global_metrics", "live_station_latest", "live_station_daily_extremes"]


@pytest.mark.parametrize("name", JOBS)
def test_stream_job_matches_sql(spark, sf001, name):
    df = getattr(ingest, name)(spark, sf001)
    compare.assert_same(df, compare.duck(sf001), getattr(ingest, name.upper() + "_SQL"))


def test_rebuilt_table_matches_sql(spark, sf001):
    compare.assert_same(messages.relational_rebuild(spark, sf001), compare.duck(sf001), messages.RELATIONAL_REBUILD_SQL)
