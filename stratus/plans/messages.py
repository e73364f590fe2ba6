"""Batch jobs over the raw observation topic log.

The log holds records as a stream reader delivers them (key and value bytes
plus broker metadata).  A record captured twice (same topic, partition and
offset) counts once; a message resent at another offset counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import aggregations as agg
from ..operators import validation as val
from ..operators.numbering import numbered
from ..operators.schema_inference import infer_fields
from ..schema import FIELDS, MEASURES, RECORD_ID, observation_columns_ddl
from ..session import prepare, run_dir
from ..sinks.tables import ensure_namespace, ensure_table
from ..sources.tables import read_table
from ..streaming.stores import new_table_name


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "topic_records")


def message_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status of every distinct record: accepted or the first failed check."""
    return val.record_status(_records(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct rejected record with its reason and original bytes."""
    return val.rejects(_records(spark, root))


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per outcome; the counts add up to the distinct input."""
    return val.outcome_counts(_records(spark, root))


def parse_accepted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted distinct records as typed observation rows."""
    return val.parse_accepted(_records(spark, root))


def _arrivals(records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """When each distinct record had arrived: the latest timestamp up to its offset in its topic partition.

    Maxima of offset blocks are carried on first, so no task sorts a whole partition.
    """
    each = records.groupBy(*RECORD_ID).agg(F.max("timestamp").alias("timestamp")).withColumn("_block", F.floor(F.col("offset") / block))
    blocks = each.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_latest"))
    before = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "_block", F.max("_latest").over(before).alias("_before"))
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    running = each.withColumn("_running", F.max("timestamp").over(within)).join(blocks, ["topic", "partition", "_block"])
    return running.select(*RECORD_ID, F.greatest("_running", "_before").alias("arrival"))


def relational_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The relational table made anew from the whole topic, with gapless ids in order of arrival.

    Every rebuild gives a record the same id; later records only add ids.  Rejected
    records are set aside with their reason.
    """
    records, base = _records(spark, root), run_dir(spark, "rebuild")
    val.rejects(records).write.parquet(f"{base}/rejects")
    accepted = val.parse_accepted(records).drop("station_code").join(_arrivals(records), list(RECORD_ID))
    rows = numbered(accepted, *map(F.col, ("arrival", *RECORD_ID)), name="id", job="rebuild-order")
    columns = ["id", *RECORD_ID, *[f.name for f in FIELDS]]
    table = new_table_name(prefix="rebuilt")
    ensure_namespace(spark, table.split(".")[0])
    ensure_table(spark, table, f"id bigint, topic string, partition int, offset bigint, {observation_columns_ddl()}", f"{base}/table")
    rows.select(columns).write.insertInto(table)
    return spark.table(table)


def daily_mean_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted observations and their mean temperature per UTC day, gaps filled."""
    parsed = val.parse_accepted(_records(spark, root)).select("date", "temperature_2m")
    return agg.date_histogram(parsed, "date", {"avg_temperature": agg.mean_of("temperature_2m")})


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields and their inferred types across the topic's JSON objects."""
    return infer_fields(_records(spark, root))


def stored_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """Republish stored rows as unkeyed JSON messages; returns what was written.

    A row is sent only when it conforms to the message schema (both required
    measures present and not NaN); null and NaN measures are left out.
    """
    from ..session import run_dir
    from ..sinks.topic import publish
    from ..sources.tables import stored_observations

    prepare(spark)
    obs = stored_observations(spark, root)
    cleaned = obs.select(
        "id", "date", *[F.when(~F.isnan(F.col(m)), F.col(m)).alias(m) for m in MEASURES]
    )
    messages = cleaned.where(val.row_conforms()).select("id", val.encode_message().alias("value"))
    out = run_dir(spark, "republish") + "/messages"
    publish(messages, out)
    return spark.read.parquet(out)


# The message rules in DuckDB SQL over the record table.  DuckDB's JSON reader
# accepts bare NaN and repeated keys, so both are checked explicitly: NaN and
# Infinity tokens outside string literals, and top-level keys seen twice.
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_WRONG_MEASURE = " OR ".join(
    f"(json_type(doc, '$.{m}') IS NOT NULL AND json_type(doc, '$.{m}') NOT IN {_NUMBER_TYPES})"
    for m in MEASURES
)
_CLASSIFIED_RECORDS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
  FROM topic_records),
t AS (SELECT *, try(decode(value)) AS txt FROM r),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS doc,
         regexp_replace(coalesce(txt, ''), '"(\\\\.|[^"\\\\])*"', '""', 'g') AS bare
  FROM t),
c AS (
  SELECT *, json_extract_string(doc, '$.date') AS date_text, CASE
    WHEN value IS NULL THEN 'null_payload'
    WHEN txt IS NULL THEN 'bad_encoding'
    WHEN doc IS NULL OR regexp_matches(bare, 'NaN|Infinity')
         OR (json_type(doc) = 'OBJECT' AND len(json_keys(doc)) <> len(list_distinct(json_keys(doc))))
      THEN 'malformed_json'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(doc, '$.date') IS NULL OR json_type(doc, '$.temperature_2m') IS NULL
         OR json_type(doc, '$.relative_humidity_2m') IS NULL THEN 'missing_required'
    WHEN json_type(doc, '$.date') <> 'VARCHAR' OR {_WRONG_MEASURE} THEN 'wrong_type'
    WHEN NOT regexp_full_match(json_extract_string(doc, '$.date'),
                               '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         OR try_strptime(json_extract_string(doc, '$.date'), '%Y-%m-%d %H:%M:%S') IS NULL
      THEN 'bad_timestamp'
    ELSE 'accepted' END AS status
  FROM j)
"""

MESSAGE_VALIDATION_SQL = _CLASSIFIED_RECORDS_SQL + 'SELECT topic, "partition", "offset", status FROM c'

QUARANTINE_REJECTS_SQL = (
    _CLASSIFIED_RECORDS_SQL
    + "SELECT value, status AS reason, topic, \"partition\", \"offset\" FROM c WHERE status <> 'accepted'"
)

INGEST_METRICS_SQL = _CLASSIFIED_RECORDS_SQL + "SELECT status AS outcome, count(*) AS records FROM c GROUP BY 1"


def _typed_sql(m: str) -> str:
    x = f"CAST(json_extract(doc, '$.{m}') AS DOUBLE)"
    return f"CAST(round({x}) AS INTEGER) AS {m}" if m == "weather_code" else f"{x} AS {m}"


_ACCEPTED_ROWS_SQL = (
    _CLASSIFIED_RECORDS_SQL
    + ", a AS (SELECT topic, \"partition\", \"offset\", try(decode(key)) AS station_code, "
    + "try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS date, "
    + ", ".join(_typed_sql(m) for m in MEASURES)
    + " FROM c WHERE status = 'accepted') "
)

PARSE_ACCEPTED_MESSAGES_SQL = _ACCEPTED_ROWS_SQL + "SELECT * FROM a"

DAILY_MEAN_FROM_MESSAGES_SQL = _ACCEPTED_ROWS_SQL + """
, d AS (SELECT CAST(date AS DATE) AS day, count(*) AS doc_count, avg(temperature_2m) AS avg_temperature
        FROM a GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
             INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, CAST(coalesce(d.doc_count, 0) AS BIGINT) AS doc_count, d.avg_temperature
FROM s LEFT JOIN d ON s.day = d.day
"""


INFER_SCHEMA_SQL = _CLASSIFIED_RECORDS_SQL + f"""
, m AS (
  SELECT unnest(json_keys(doc)) AS field, doc FROM c
  WHERE status IN ('missing_required', 'wrong_type', 'bad_timestamp', 'accepted')),
k AS (
  SELECT field, CASE json_type(doc, '$."' || field || '"')
      WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
      ELSE CASE WHEN json_type(doc, '$."' || field || '"') IN {_NUMBER_TYPES} THEN 'double' ELSE 'string' END
    END AS kind
  FROM m)
SELECT field,
       CASE WHEN count(DISTINCT kind) = 0 THEN 'void' WHEN count(DISTINCT kind) = 1 THEN max(kind)
            ELSE 'string' END AS type,
       count(*) AS records, count(*) FILTER (WHERE kind IS NULL) AS nulls
FROM k GROUP BY field
"""

RELATIONAL_REBUILD_SQL = _ACCEPTED_ROWS_SQL + f"""
, sent AS (SELECT topic, "partition", "offset", max("timestamp") AS ts FROM topic_records GROUP BY 1, 2, 3),
arrived AS (SELECT topic, "partition", "offset", max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival FROM sent)
SELECT row_number() OVER (ORDER BY arrival, topic, "partition", "offset") AS id, topic, "partition", "offset",
       date, {", ".join(MEASURES)}
FROM a JOIN arrived USING (topic, "partition", "offset")
"""
