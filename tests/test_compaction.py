"""Compaction keeps every document, through stops and later batches; empty stores read as empty."""

import pytest
from pyspark.sql import functions as F

from stratus.plans import ingest, messages
from stratus.schema import RECORD_ID
from stratus.sources.topic import topic_stream
from stratus.streaming import compaction
from stratus.streaming.ingest import run_available
from stratus.streaming.stores import DOCUMENT_DDL, DeliveryReports, DocumentStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_compaction_keeps_documents_and_later_batches(spark, sf0001, tmp_path, monkeypatch):
    records, landing, ck = spark.read.parquet(f"{sf0001}/topic_records.parquet"), str(tmp_path / "in"), str(tmp_path / "ck")
    store, reports = DocumentStore(str(tmp_path / "documents")), str(tmp_path / "reports")

    def run(k):
        records.where(F.col("offset") % 4 == k).write.mode("append").parquet(landing)
        run_available(spark, topic_stream(spark, landing), [store, DeliveryReports(reports)], ck)

    run(0)
    run(1)
    before = rows(store.read(spark))
    # A stop before the manifest appears leaves readers with the batches.
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "hadoop_rename", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            compaction.compact(spark, store.path, DOCUMENT_DDL)
    assert rows(store.read(spark)) == before
    # What the stopped run wrote is not in the way of the next one.
    first = compaction.compact(spark, store.path, DOCUMENT_DDL).collect()
    assert rows(store.read(spark)) == before
    assert all(r.files_after == 1 <= r.files_before for r in first) and max(r.files_before for r in first) > 1
    assert sum(r.doc_count for r in first) == len(before)
    again = compaction.compact(spark, store.path, DOCUMENT_DDL).collect()
    assert {(r.day, r.files_before, r.files_after) for r in again} == {(r.day, 1, 1) for r in first}
    run(2)
    run(3)
    compaction.compact(spark, store.path, DOCUMENT_DDL)
    want = rows(messages.parse_accepted_messages(spark, sf0001).select(*RECORD_ID))
    assert rows(store.read(spark).select(*RECORD_ID)) == want
    summed = {r["run"]: r.n for r in DeliveryReports(reports).read(spark).groupBy("run").agg(F.sum("records").alias("n")).collect()}
    assert set(summed) == {1, 2, 3, 4} and sum(summed.values()) == records.select(*RECORD_ID).distinct().count()


@pytest.mark.parametrize("condition", ["false", "value IS NULL"])
def test_stores_without_accepted_records(spark, sf0001, tmp_path, condition):
    spark.read.parquet(f"{sf0001}/topic_records.parquet").where(condition).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert ingest.topic_to_document_store(spark, str(tmp_path)).count() == 0
    counts = {r.store: r.row_count for r in ingest.fan_out_ingest(spark, str(tmp_path)).collect()}
    assert counts["document"] == counts["relational"] == 0 and counts["csv"] == counts["rejects"]
    assert compaction.compact(spark, str(tmp_path / "nothing"), DOCUMENT_DDL).count() == 0
