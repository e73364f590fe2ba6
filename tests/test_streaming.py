"""Streaming ingest: stream results equal batch results; restarts add nothing."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from stratus.operators import aggregations as agg
from stratus.operators import validation as val
from stratus.operators.coerce import to_index_profile
from stratus.plans import ingest, messages
from stratus.schema import FIELDS, MEASURES, RECORD_ID, TOPIC_SCHEMA
from stratus.sources.topic import topic_stream
from stratus.streaming import live
from stratus.streaming.ingest import run_available
from stratus.streaming.landing import start_landing
from stratus.streaming.stores import CsvArchive, DocumentStore, RejectsStore, RelationalTable


def _rows(df, cols=None):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, (bytes, bytearray)):
            return bytes(v)
        return v
    return sorted((tuple(norm(x) for x in r) for r in df.select(*(cols or df.columns)).collect()),
                  key=repr)


def _topic(root):
    return f"{root}/topic_records.parquet"


def test_raw_landing_restart_adds_nothing(spark, sf0001, tmp_path):
    out, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    start_landing(topic_stream(spark, _topic(sf0001)), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    start_landing(topic_stream(spark, _topic(sf0001)), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == first
    distinct = spark.read.parquet(_topic(sf0001)).dropDuplicates(list(RECORD_ID)).count()
    assert first == distinct


def test_csv_archive_equals_batch_parse(spark, sf0001):
    got = ingest.topic_to_csv_archive(spark, sf0001)
    batch = val.distinct_records(
        val.archive_rows(spark.read.parquet(_topic(sf0001)), RECORD_ID)
    )
    names = [f.name for f in FIELDS]
    assert _rows(got, names) == _rows(batch, names)


def test_document_store_equals_batch_parse(spark, sf0001):
    got = ingest.topic_to_document_store(spark, sf0001)
    parsed = to_index_profile(messages.parse_accepted_messages(spark, sf0001))
    want = parsed.select(*RECORD_ID, F.to_date("date").alias("day"), "date", *MEASURES)
    assert _rows(got, [*RECORD_ID, "day", "date", *MEASURES]) == _rows(want)
    payloads = got.select("payload").where("payload is null").count()
    assert payloads == 0


def test_relational_table_equals_batch_parse_and_ids_are_unique(spark, sf0001):
    got = ingest.topic_to_relational_table(spark, sf0001)
    assert got.columns == ["id", *[f.name for f in FIELDS]]
    assert got.select("id").distinct().count() == got.count()
    want = messages.parse_accepted_messages(spark, sf0001).select(*[f.name for f in FIELDS])
    assert _rows(got.drop("id")) == _rows(want)


def test_relational_replayed_batch_adds_nothing(spark, sf0001, tmp_path):
    table = RelationalTable("weather_store.replay_check", str(tmp_path / "table"))
    batch = val.distinct_records(
        val.classify(spark.read.parquet(_topic(sf0001))).select(
            *RECORD_ID, "status", *[c.alias(n) for n, c in table.columns().items()]
        )
    )
    table.write(batch, 0)
    first = table.read(spark).count()
    table.write(batch, 0)
    assert table.read(spark).count() == first > 0


def test_fan_out_laws_and_restart(spark, sf0001, tmp_path):
    base = str(tmp_path)
    stores = ingest.fan_out_stores(spark, base)
    metrics = run_available(spark, topic_stream(spark, _topic(sf0001)), stores, f"{base}/checkpoint")
    counts = {r.store: r.row_count for r in ingest.store_counts(spark, stores).collect()}
    assert counts["document"] == counts["relational"]
    assert counts["document"] + counts["rejects"] == counts["csv"]
    assert sum(m["records"] for m in metrics) == counts["csv"]
    run_available(spark, topic_stream(spark, _topic(sf0001)), stores, f"{base}/checkpoint")
    again = {r.store: r.row_count for r in ingest.store_counts(spark, stores).collect()}
    assert again == counts


def test_rejects_store_equals_batch_rejects(spark, sf0001, tmp_path):
    store = RejectsStore(str(tmp_path / "rejects"))
    run_available(spark, topic_stream(spark, _topic(sf0001)), [store], str(tmp_path / "ck"))
    assert _rows(store.read(spark)) == _rows(messages.quarantine_rejects(spark, sf0001))


def test_live_daily_equals_batch(spark, sf0001):
    got = ingest.live_daily_aggregates(spark, sf0001)
    want = messages.daily_mean_from_messages(spark, sf0001)
    g = {r.day: (r.doc_count, r.avg_temperature) for r in got.collect()}
    w = {r.day: (r.doc_count, r.avg_temperature) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in g:
        assert g[k][0] == w[k][0]
        assert (g[k][1] is None and w[k][1] is None) or math.isclose(g[k][1], w[k][1], rel_tol=1e-12)


def test_live_histogram_and_terms_equal_batch(spark, sf0001):
    parsed = messages.parse_accepted_messages(spark, sf0001)
    assert _rows(ingest.live_histogram(spark, sf0001)) == _rows(agg.histogram(parsed, "temperature_2m", 5))
    assert _rows(ingest.live_terms(spark, sf0001)) == _rows(agg.terms(parsed, "weather_code", 10))


def test_live_station_daily_equals_batch(spark, sf0001):
    parsed = messages.parse_accepted_messages(spark, sf0001).where("station_code is not null")
    want = agg.date_histogram(parsed, "date", {"avg_temperature": agg.mean_of("temperature_2m")},
                              by=["station_code"], fill=False)
    got = ingest.live_station_daily_mean(spark, sf0001)
    g = {(r.station_code, r.day): (r.doc_count, r.avg_temperature) for r in got.collect()}
    w = {(r.station_code, r.day): (r.doc_count, r.avg_temperature) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in g:
        assert g[k][0] == w[k][0]
        assert (g[k][1] is None and w[k][1] is None) or math.isclose(g[k][1], w[k][1], rel_tol=1e-12)


def test_live_state_survives_restart(spark, sf0001, tmp_path):
    landing, updates, ck = str(tmp_path / "in"), str(tmp_path / "up"), str(tmp_path / "ck")
    records = spark.read.parquet(_topic(sf0001))
    spec = live.terms_aggregate(10)
    for k in range(2):
        records.where(F.col("offset") % 2 == k).write.mode("append").parquet(landing)
        spec.start(spark, topic_stream(spark, landing), updates, ck).awaitTermination()
    parsed = messages.parse_accepted_messages(spark, sf0001)
    assert _rows(spec.read(spark, updates)) == _rows(agg.terms(parsed, "weather_code", 10))


def test_document_store_prunes_day_partitions(spark, sf0001, tmp_path):
    from stratus.streaming.stores import DocumentStore

    store = DocumentStore(str(tmp_path / "docs"))
    run_available(spark, topic_stream(spark, _topic(sf0001)), [store], str(tmp_path / "ck"))
    recent = store.recent(spark, "2023-06-15 08:00:00")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2023-05-16" in plan
    whole = store.read(spark)
    want = whole.where("date >= timestamp'2023-05-16 00:00:00' and date < timestamp'2023-06-16 00:00:00'")
    assert _rows(recent) == _rows(want) and recent.count() > 0


def test_live_snapshots_bound_the_read_and_keep_results(spark, sf0001, tmp_path):
    landing, updates, ck = str(tmp_path / "in"), str(tmp_path / "up"), str(tmp_path / "ck")
    records = spark.read.parquet(_topic(sf0001))
    spec = live.terms_aggregate(10)
    spec.snapshot_every = 2
    for k in range(5):
        records.where(F.col("offset") % 5 == k).write.mode("append").parquet(landing)
        spec.start(spark, topic_stream(spark, landing), updates, ck).awaitTermination()
    assert spec._snapshots(spark, updates) == [1, 3]
    parsed = messages.parse_accepted_messages(spark, sf0001)
    assert _rows(spec.read(spark, updates)) == _rows(agg.terms(parsed, "weather_code", 10))
    plan = spec._latest(spark, updates)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_folder_streams_are_deduplicated_by_default(spark, sf0001):
    from stratus.sources.topic import delivers_each_offset_once

    assert not delivers_each_offset_once(topic_stream(spark, _topic(sf0001)))
    assert not delivers_each_offset_once(spark.read.parquet(_topic(sf0001)))


def _messages(spark, values, topic="t", first=0):
    """Topic records made up for the tests, with the given texts as payloads."""
    now = dt.datetime(2023, 1, 1)
    rows = [(None, v.encode(), topic, 0, first + i, now, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _message(**fields):
    return json.dumps({"date": "2023-01-01 00:00:00", "temperature_2m": 1.5, "relative_humidity_2m": 50} | fields)


def test_topics_with_equal_positions_keep_every_row(spark, tmp_path):
    table = RelationalTable("weather_store.two_topics", str(tmp_path / "table"))
    texts = [_message(), _message(rain=1), _message(rain=2)]
    for i, topics in enumerate((["a"], ["b"], ["c", "d"], ["a"])):
        for topic in topics:
            _messages(spark, texts, topic).write.mode("append").parquet(f"{tmp_path}/landing{i}")
        run_available(spark, topic_stream(spark, f"{tmp_path}/landing{i}"), [table], f"{tmp_path}/ck{i}")
    rows = table.read(spark)
    assert rows.count() == rows.select("id").distinct().count() == 12


def test_documents_drop_the_fraction(spark, tmp_path):
    _messages(spark, [_message(weather_code=61.7, wind_direction_10m=-3.9)]).write.parquet(f"{tmp_path}/landing")
    store = DocumentStore(f"{tmp_path}/docs")
    run_available(spark, topic_stream(spark, f"{tmp_path}/landing"), [store], f"{tmp_path}/ck")
    row = store.read(spark).first()
    assert (row.weather_code, row.wind_direction_10m) == (61, -3)


def test_csv_archive_keeps_date_text_as_written(spark, tmp_path):
    dates = ["  padded  ", "", 'a "quoted" one', "back\\slash\\", "two\nlines", "a,b", "\r\n", None]
    _messages(spark, [json.dumps({"date": d, "rain": 1}) for d in dates]).write.parquet(f"{tmp_path}/landing")
    store = CsvArchive(f"{tmp_path}/csv")
    run_available(spark, topic_stream(spark, f"{tmp_path}/landing"), [store], f"{tmp_path}/ck")
    rows = store.read(spark).collect()
    assert sorted((r.date for r in rows), key=repr) == sorted(dates, key=repr) and all(r.rain == 1 for r in rows)


def test_an_infinite_temperature_leaves_the_histogram_alive(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("-inf"),), (12.0,), (float("nan"),)], "temperature_2m double")
    assert [tuple(r) for r in agg.histogram(df).orderBy("key").collect()] == [(0.0, 1), (5.0, 0), (10.0, 1)]


def test_a_backlog_is_read_in_bounded_batches(spark, tmp_path):
    for i in range(3):
        _messages(spark, [_message(rain=i)], first=i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    store = CsvArchive(f"{tmp_path}/csv")
    batches = run_available(spark, topic_stream(spark, f"{tmp_path}/landing", batch_bytes=1), [store], f"{tmp_path}/ck")
    assert len([b for b in batches if b["records"]]) >= 3 and store.read(spark).count() == 3


def test_old_updates_go_once_a_later_snapshot_covers_them(spark, tmp_path):
    for i in range(6):
        _messages(spark, [_message(weather_code=i % 2)], first=i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    spec = live.terms_aggregate(10)
    spec.snapshot_every = 2
    spec.start(spark, topic_stream(spark, f"{tmp_path}/landing", batch_bytes=1), f"{tmp_path}/up", f"{tmp_path}/ck").awaitTermination()
    assert not (tmp_path / "up" / "ingest_batch=0").exists() and (tmp_path / "up" / "ingest_batch=5").exists()
    assert {(r.weather_code, r.doc_count) for r in spec.read(spark, f"{tmp_path}/up").collect()} == {(0, 3), (1, 3)}


def test_one_large_day_is_written_by_several_tasks(spark, tmp_path):
    store, key = DocumentStore(f"{tmp_path}/docs"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    _messages(spark, [_message(rain=i) for i in range(4000)]).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")
    try:
        run_available(spark, topic_stream(spark, f"{tmp_path}/landing"), [store], f"{tmp_path}/ck")
    finally:
        spark.conf.set(key, before)
    assert len(list((tmp_path / "docs").glob("ingest_batch=0/day=2023-01-01/*.parquet"))) > 1
    assert store.read(spark).count() == 4000
