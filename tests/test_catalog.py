"""Table lifecycle: describe, list and drop."""

import pytest

from stratus.plans import catalog
from stratus.sinks.tables import register_tables, root_namespace


def test_describe_lists_columns_in_order(spark, sf001):
    rows = [tuple(r) for r in catalog.describe_table(spark, sf001).orderBy("position").collect()]
    assert rows[:4] == [(1, "id", "bigint"), (2, "station_id", "bigint"), (3, "date", "timestamp"),
                        (4, "temperature_2m", "double")]
    assert (8, "weather_code", "int") in rows and len(rows) == 15


def test_list_tables_counts_rows(spark, sf001):
    got = {r.table_name: r.row_count for r in catalog.list_tables(spark, sf001).collect()}
    assert got["stored_observations"] == spark.read.parquet(
        f"{sf001}/stored_observations.parquet").count()
    assert set(got) == {"stations", "backfill_requests", "archive_blocks", "topic_records",
                        "stored_observations"}


def test_registration_never_replaces_a_table(spark, sf001, sf0001):
    register_tables(spark, sf0001, "lifecycle", ("stations",))
    with pytest.raises(ValueError, match="already registered"):
        register_tables(spark, sf001, "lifecycle", ("stations",))
    assert spark.table("lifecycle.stations").count() == spark.read.parquet(f"{sf0001}/stations.parquet").count()


def test_a_users_own_table_survives_every_job(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS weather")
    spark.range(3).write.mode("overwrite").saveAsTable("weather.stored_observations")
    catalog.describe_table(spark, sf0001)
    catalog.list_tables(spark, sf0001)
    catalog.drop_table(spark, sf0001)
    assert spark.table("weather.stored_observations").count() == 3


def test_only_tables_of_the_root_are_listed(spark, sf0001, tmp_path):
    catalog.list_tables(spark, sf0001)
    spark.range(2).write.parquet(f"{tmp_path}/stations.parquet")
    assert [tuple(r) for r in catalog.list_tables(spark, str(tmp_path)).collect()] == [("stations", 2)]


def test_drop_removes_only_the_jobs_own_table(spark, sf0001):
    row = catalog.drop_table(spark, sf0001).collect()[0]
    assert row.exists_after is False
    assert row.rows_before == spark.read.parquet(f"{sf0001}/stored_observations.parquet").count()
    assert spark.catalog.tableExists(f"{root_namespace(sf0001)}.stored_observations")
    assert not spark.catalog.tableExists(f"weather_store.{row.table_name}")


def test_list_tables_ignores_tables_the_jobs_own(spark, sf001, sf0001):
    from stratus.plans import ingest

    ingest.topic_to_relational_table(spark, sf0001)
    names = {r.table_name for r in catalog.list_tables(spark, sf001).collect()}
    assert names == {"stations", "backfill_requests", "archive_blocks", "topic_records",
                     "stored_observations"}
