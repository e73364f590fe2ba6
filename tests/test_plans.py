"""Physical plans: filters reach the scan, no Python runs per row, parsing happens once."""

import pytest

from stratus.plans import backfill, messages, reports, searches
from stratus.sources.tables import table_path
from stratus.streaming.ingest import prepare_stream
from stratus.streaming.stores import CsvArchive, DocumentStore, RejectsStore, RelationalTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(searches.range_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(temperature_2m), GreaterThanOrEqual(temperature_2m,20.0)" in plan


def test_recent_window_bounds_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(searches.recent_days_filter(spark, sf001))
    assert "GreaterThanOrEqual(date,2023-11-20" in plan and "LessThan(date,2023-12-21" in plan


def test_aggregates_read_only_their_columns(spark, sf001):
    plan = _plan(searches.global_avg(spark, sf001))
    assert "ReadSchema: struct<temperature_2m:double>" in plan


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(searches.top_k(spark, sf001))


def test_per_station_top_k_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(searches.station_top_rain_hours(spark, sf001))


@pytest.mark.parametrize("job", [
    searches.histogram, searches.terms, searches.station_daily_mean, messages.message_validation,
    messages.parse_accepted_messages, messages.quarantine_rejects, messages.infer_schema,
    backfill.block_to_rows,
])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [
    messages.message_validation, messages.parse_accepted_messages, messages.quarantine_rejects,
    messages.ingest_metrics, messages.infer_schema,
])
def test_payload_is_parsed_once_per_row(spark, sf001, job):
    # One parse of the text plus the two wrapped parses of the one-value check.
    assert _plan(job(spark, sf001)).count("parseJson") <= 3


def test_ingest_projection_parses_once(spark, sf001):
    records = spark.read.parquet(table_path(sf001, "topic_records"))
    stores = [CsvArchive("/x"), DocumentStore("/y"), RejectsStore("/z"), RelationalTable("t.t")]
    assert _plan(prepare_stream(records, stores)).count("parseJson") <= 3


@pytest.mark.parametrize("job", [
    searches.histogram, searches.date_histogram_avg, searches.station_daily_mean, searches.recent_daily_mean,
    searches.terms_avg, searches.terms_approx, searches.rainy_hours_by_code, messages.daily_mean_from_messages,
    reports.station_hour_gaps,
])
def test_aggregations_read_their_table_once(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and plan.count("parseJson") <= 3


@pytest.mark.parametrize("job", [backfill.archive_daily_extremes, reports.backfill_coverage])
def test_no_value_array_is_shuffled(spark, sf001, job):
    exchanges = [e for e in job(spark, sf001)._jdf.queryExecution().sparkPlan().toString().split("\n") if "Aggregate" in e]
    assert exchanges and not any("values#" in e for e in exchanges)
