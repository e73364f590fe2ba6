"""Streaming ingest jobs over the observation topic.

Each job reads the topic as a stream (here, the record table stands in for
the broker), runs until everything available is delivered, and returns the
store read back, so its contents can be checked like any query result.
Writes go under a fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import MEASURES
from ..session import prepare, run_dir
from .messages import _ACCEPTED_ROWS_SQL, _CLASSIFIED_RECORDS_SQL
from ..sources.tables import read_table, table_path
from ..sources.topic import topic_stream
from ..streaming import live
from ..streaming.ingest import run_available
from ..streaming.landing import start_landing
from ..streaming.once import INTERVALS
from ..streaming.stores import (
    CsvArchive,
    DocumentStore,
    RejectsStore,
    RelationalTable,
    new_table_name,
)


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return topic_stream(prepare(spark), table_path(root, "topic_records"))


def raw_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every distinct record from the earliest offset as a raw table."""
    base = run_dir(spark, "raw-landing")
    start_landing(_stream(spark, root), f"{base}/raw", f"{base}/checkpoint", dedupe=INTERVALS).awaitTermination()
    return spark.read.parquet(f"{base}/raw")


def topic_to_csv_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every distinct record, parsed but unvalidated, as headerless CSV."""
    base = run_dir(spark, "csv-archive")
    store = CsvArchive(f"{base}/csv")
    run_available(spark, _stream(spark, root), [store], f"{base}/checkpoint")
    return store.read(spark)


def topic_to_document_store(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records as typed documents by day; rejects set aside with reasons."""
    base = run_dir(spark, "documents")
    docs, rejects = DocumentStore(f"{base}/documents"), RejectsStore(f"{base}/rejects")
    run_available(spark, _stream(spark, root), [docs, rejects], f"{base}/checkpoint")
    return docs.read(spark)


def topic_to_relational_table(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records loaded into a typed table with surrogate ids; rejects set aside."""
    base = run_dir(spark, "relational")
    table = RelationalTable(new_table_name(), f"{base}/table")
    rejects = RejectsStore(f"{base}/rejects")
    run_available(spark, _stream(spark, root), [table, rejects], f"{base}/checkpoint")
    return table.read(spark)


def fan_out_stores(spark: SparkSession, base: str) -> list:
    return [
        CsvArchive(f"{base}/csv"),
        DocumentStore(f"{base}/documents"),
        RelationalTable(new_table_name(), f"{base}/table"),
        RejectsStore(f"{base}/rejects"),
    ]


def store_counts(spark: SparkSession, stores: list) -> DataFrame:
    """One row per store with its row count, each counted by a distributed aggregate."""
    counts = [
        s.read(spark).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.name).alias("store"), "row_count"
        )
        for s in stores
    ]
    return reduce(DataFrame.unionByName, counts)


def fan_out_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One read of the topic delivered to all four stores; their row counts."""
    base = run_dir(spark, "fan-out")
    stores = fan_out_stores(spark, base)
    run_available(spark, _stream(spark, root), stores, f"{base}/checkpoint")
    return store_counts(spark, stores)


def _live(spark: SparkSession, root: str, spec: live.LiveAggregate, job: str) -> DataFrame:
    base = run_dir(spark, job)
    spec.start(spark, _stream(spark, root), f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return spec.read(spark, f"{base}/updates")


def live_daily_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and mean temperature kept current over the stream, gaps filled."""
    return _live(spark, root, live.daily_aggregate(), "live-daily")


def live_histogram(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    """Five-degree temperature histogram kept current over the stream."""
    return _live(spark, root, live.histogram_aggregate(width), "live-histogram")


def live_station_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per-station daily count and mean temperature kept current over the stream."""
    return _live(spark, root, live.station_daily_aggregate(), "live-station-daily")


def live_terms(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Top weather codes of accepted messages kept current over the stream."""
    return _live(spark, root, live.terms_aggregate(size), "live-terms")


def live_terms_avg(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Mean temperature of the top weather codes kept current over the stream."""
    return _live(spark, root, live.terms_avg_aggregate(size), "live-terms-avg")


def live_global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean temperature and humidity extremes kept current over the stream."""
    return _live(spark, root, live.global_aggregate(), "live-global")


def live_station_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each station's newest observation kept current; late messages never replace it."""
    return _live(spark, root, live.station_latest_aggregate(), "live-station-latest")


def live_station_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest temperature per station and local day kept current over the stream."""
    stations = read_table(prepare(spark), root, "stations")
    return _live(spark, root, live.station_extremes_aggregate(stations), "live-station-extremes")


# DuckDB statements of what each stream job's store holds after the run.  They
# build on the message rules stated in DuckDB SQL beside the batch jobs.
RAW_TOPIC_LANDING_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
       "timestamp", timestampType
FROM topic_records
"""

FAN_OUT_INGEST_SQL = _CLASSIFIED_RECORDS_SQL + """
SELECT 'csv' AS store, count(*) AS row_count FROM c
UNION ALL SELECT 'document', count(*) FILTER (WHERE status = 'accepted') FROM c
UNION ALL SELECT 'relational', count(*) FILTER (WHERE status = 'accepted') FROM c
UNION ALL SELECT 'rejects', count(*) FILTER (WHERE status <> 'accepted') FROM c
"""

TOPIC_TO_RELATIONAL_TABLE_SQL = _ACCEPTED_ROWS_SQL + (
    'SELECT CAST("partition" AS BIGINT) * 1099511627776 + "offset" AS id, date, '
    + ", ".join(MEASURES) + " FROM a"
)


def _index_sql(m: str) -> str:
    if m in ("wind_direction_10m", "wind_direction_100m"):
        return f"CAST(trunc({m}) AS INTEGER) AS {m}"
    if m == "weather_code":
        return m
    return f"CAST({m} AS FLOAT) AS {m}"


TOPIC_TO_DOCUMENT_STORE_SQL = (
    _ACCEPTED_ROWS_SQL.replace(" FROM c WHERE status = 'accepted') ", ", txt FROM c WHERE status = 'accepted') ")
    + 'SELECT topic, "partition", "offset", CAST(date AS DATE) AS day, date, '
    + ", ".join(_index_sql(m) for m in MEASURES) + ", txt AS payload FROM a"
)

LIVE_DAILY_AGGREGATES_SQL = _ACCEPTED_ROWS_SQL + """
, d AS (SELECT CAST(date AS DATE) AS day, count(*) AS doc_count, avg(temperature_2m) AS avg_temperature
        FROM a GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
             INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, CAST(coalesce(d.doc_count, 0) AS BIGINT) AS doc_count, d.avg_temperature
FROM s LEFT JOIN d ON s.day = d.day
"""

LIVE_HISTOGRAM_SQL = _ACCEPTED_ROWS_SQL + """
, h AS (SELECT CAST(floor(temperature_2m / 5) AS BIGINT) AS b, count(*) AS n FROM a GROUP BY 1),
s AS (SELECT unnest(generate_series(min(b), max(b))) AS b FROM h)
SELECT CAST(s.b * 5 AS DOUBLE) AS key, CAST(coalesce(h.n, 0) AS BIGINT) AS doc_count
FROM s LEFT JOIN h ON s.b = h.b
"""

LIVE_TERMS_SQL = _ACCEPTED_ROWS_SQL + """
, codes AS (SELECT weather_code, count(*) AS doc_count FROM a WHERE weather_code IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, weather_code) AS rk FROM codes)
SELECT CAST(rk AS INTEGER) AS rank, weather_code, doc_count,
       CAST((SELECT sum(doc_count) FROM codes) - (SELECT sum(doc_count) FROM ranked WHERE rk <= 10)
            AS BIGINT) AS sum_other_doc_count
FROM ranked WHERE rk <= 10
"""

LIVE_STATION_DAILY_MEAN_SQL = _ACCEPTED_ROWS_SQL + """
SELECT station_code, CAST(date AS DATE) AS day, count(*) AS doc_count, avg(temperature_2m) AS avg_temperature
FROM a WHERE station_code IS NOT NULL GROUP BY 1, 2
"""

LIVE_TERMS_AVG_SQL = _ACCEPTED_ROWS_SQL + """
, codes AS (SELECT weather_code, count(*) AS doc_count, avg(temperature_2m) AS avg_temperature
            FROM a WHERE weather_code IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, weather_code) AS rk FROM codes)
SELECT CAST(rk AS INTEGER) AS rank, weather_code, doc_count,
       CAST((SELECT sum(doc_count) FROM codes) - (SELECT sum(doc_count) FROM ranked WHERE rk <= 10)
            AS BIGINT) AS sum_other_doc_count, avg_temperature
FROM ranked WHERE rk <= 10
"""

LIVE_GLOBAL_METRICS_SQL = _ACCEPTED_ROWS_SQL + """
SELECT count(*) AS doc_count, avg(temperature_2m) AS avg_temperature,
       max(relative_humidity_2m) AS max_humidity, min(relative_humidity_2m) AS min_humidity FROM a
"""

LIVE_STATION_LATEST_SQL = _ACCEPTED_ROWS_SQL + f"""
SELECT station_code, date, {", ".join(MEASURES)}, topic, "partition", "offset"
FROM (SELECT a.*, row_number() OVER (PARTITION BY station_code
        ORDER BY date DESC, r."timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
      FROM a JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records) r
      USING (topic, "partition", "offset") WHERE station_code IS NOT NULL)
WHERE rn = 1
"""

LIVE_STATION_DAILY_EXTREMES_SQL = _ACCEPTED_ROWS_SQL + """
SELECT s.station_id, CAST(timezone(coalesce(s.timezone, 'UTC'), CAST(a.date AS TIMESTAMPTZ)) AS DATE) AS day,
       max(temperature_2m) AS max_temperature, min(temperature_2m) AS min_temperature
FROM a JOIN stations s ON a.station_code = s.station_code GROUP BY 1, 2
"""
