"""Encoding a typed row as a message and parsing it back returns the row."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.dates import format_timestamp, parse_timestamp
from stratus.operators import validation as val
from stratus.schema import FIELDS, MEASURES

_finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
_row = st.fixed_dictionaries(
    {
        "date": st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
            lambda d: d.replace(microsecond=0)),
        **{m: (st.none() | st.integers(-1000, 1000)) if m == "weather_code" else
           (_finite if m in ("temperature_2m", "relative_humidity_2m") else st.none() | _finite)
           for m in MEASURES},
    }
)
DDL = ", ".join(f"{f.name} {f.table_type}" for f in FIELDS)


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(_row, min_size=5, max_size=40))
def test_encode_then_parse_returns_the_row(spark, rows):
    df = spark.createDataFrame([tuple(r[f.name] for f in FIELDS) for r in rows], DDL)
    encoded = df.where(val.row_conforms()).select(
        F.monotonically_increasing_id().alias("offset"), *[f.name for f in FIELDS],
        val.encode_message().alias("value"),
    )
    records = encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
    )
    parsed = {r.offset: r for r in val.parse_accepted(records).collect()}
    originals = {r.offset: r for r in encoded.collect()}
    assert parsed.keys() == originals.keys() and len(parsed) == len(rows)
    for off, want in originals.items():
        got = parsed[off]
        for f in FIELDS:
            assert got[f.name] == want[f.name], (f.name, got[f.name], want[f.name])


def test_wire_timestamp_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 26, 1, 0, 5),), (dt.datetime(1999, 12, 31, 23, 59, 59),)],
                               "ts timestamp")
    back = df.select("ts", parse_timestamp(format_timestamp(F.col("ts"))).alias("back")).collect()
    assert all(r.ts == r.back for r in back)


def test_stored_to_messages_round_trips(spark, sf001):
    import math

    from stratus.plans import messages

    published = messages.stored_to_messages(spark, sf001)
    records = published.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
    )
    statuses = {r.status for r in val.record_status(records).collect()}
    assert statuses == {"accepted"}
    back = {r.offset: r for r in val.parse_accepted(records).collect()}
    stored = spark.read.parquet(f"{sf001}/stored_observations.parquet").collect()
    sent = 0
    for row in stored:
        t, h = row.temperature_2m, row.relative_humidity_2m
        ok = t is not None and h is not None and not math.isnan(t) and not math.isnan(h)
        assert (row.id in back) == ok
        if not ok:
            continue
        sent += 1
        got = back[row.id]
        assert got.date == row.date
        for m in MEASURES:
            v = row[m]
            want = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            assert got[m] == want and (want is None or math.copysign(1, got[m]) == math.copysign(1, want))
    assert sent == len(back)
