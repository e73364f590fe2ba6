"""Adaptive helpers: the dimension join and partition spreading."""

from pyspark.sql import functions as F

from stratus.operators.validation import spread
from stratus.plans import searches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimension_is_broadcast_by_its_bytes(spark, sf001):
    assert "BroadcastHashJoin" in _plan(searches.station_local_daily_extremes(spark, sf001))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(searches.station_local_daily_extremes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_spread_widens_narrow_input_only(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_spread_leaves_streams_alone(spark, sf0001):
    from stratus.sources.topic import topic_stream

    stream = topic_stream(spark, f"{sf0001}/topic_records.parquet")
    assert spread(stream) is stream
    assert spread(stream.select(F.col("offset"))).isStreaming


def test_frequent_values_of_many_distinct_ones(spark):
    from stratus.operators.sketches import daily_sketches, frequent_values

    # Value v < 20 stands in 1000 - 40 v rows, besides 60,000 values that stand alone.
    common = spark.range(20).selectExpr("id AS v", "explode(sequence(1, 1000 - 40 * id)) AS i")
    rows = common.union(spark.range(100, 60_100).selectExpr("id", "id")).selectExpr("v", "CAST(i % 9 AS INT) AS day").union(spark.sql("SELECT NULL, 1"))
    n = rows.count() - 1
    found = frequent_values(daily_sketches(rows, "v", F.col("day")), "v", 10).collect()
    assert [r["rank"] for r in found] == list(range(1, 11))
    assert all(abs(r.doc_count - (1000 - 40 * r.v)) <= 0.005 * n for r in found)
    assert frequent_values(daily_sketches(rows.where("v IS NULL"), "v", F.col("day")), "v", 10).count() == 0
