"""One read of the topic delivered to several stores.

The stream is collapsed by record identity, which also spreads it over the
cluster, classified row by row, narrowed to the columns the stores need,
observed for per-batch outcome counts, and handed to ``foreachBatch``.  Each micro-batch is cached once and written
to every store.  Each store keeps its own commit log under the checkpoint
folder: after a failure the batch is replayed and only the stores that had
not committed it write it, and their writes replace rather than add.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import validation as val
from ..schema import RECORD_ID
from ..session import hadoop_path_exists, hadoop_touch
from .config import adaptive, start_with_state_partitions
from .once import each_record_once

METRICS_NAME = "ingest_outcomes"


def outcome_metrics() -> list:
    """Per-batch counts by outcome, for ``DataFrame.observe``."""
    status = F.col("status")
    return [F.count(F.lit(1)).alias("records")] + [
        F.count_if(status == F.lit(o)).alias(o) for o in (val.ACCEPTED, *val.REASONS)
    ]


def needs_status(stores: Sequence) -> bool:
    return any(getattr(s, "needs_status", True) for s in stores)


def prepare_stream(records: DataFrame, stores: Sequence, dedupe: bool | str | None = None) -> DataFrame:
    """Narrowed and collapsed records carrying every store's columns.

    Records are validated only when some store needs their status; an
    unvalidated archive alone skips that work.  ``dedupe`` defaults to
    collapsing copies unless the source is Kafka, which never repeats an offset.
    """
    records = each_record_once(records, dedupe)
    with_status = needs_status(stores)
    prepared = val.classify(records) if with_status else records
    for store in stores:
        if hasattr(store, "prepare"):
            prepared = store.prepare(prepared)
    cols: dict = {}
    for store in stores:
        cols.update(store.columns())
    status = ["status"] if with_status else []
    return prepared.select(*RECORD_ID, *status, *[c.alias(n) for n, c in cols.items()])


def _commit_marker(checkpoint: str, store_name: str, batch_id: int) -> str:
    return f"{checkpoint}/stores/{store_name}/commits/{batch_id}"


def start_ingest(spark: SparkSession, records: DataFrame, stores: Sequence, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None,
                 dedupe: bool | str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start one streaming query that delivers ``records`` to all ``stores``."""
    prepared = prepare_stream(records, stores, dedupe)
    metrics = outcome_metrics() if needs_status(stores) else [F.count(F.lit(1)).alias("records")]
    prepared = prepared.observe(METRICS_NAME, *metrics)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        pending = [
            s for s in stores
            if not hadoop_path_exists(spark, _commit_marker(checkpoint, s.name, batch_id))
        ]
        if not pending:
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for store in pending:
                with adaptive(batch.sparkSession):
                    store.write(batch, batch_id)
                hadoop_touch(spark, _commit_marker(checkpoint, store.name, batch_id))
        finally:
            batch.unpersist()

    writer = prepared.writeStream.foreachBatch(deliver).option(
        "checkpointLocation", f"{checkpoint}/query"
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(spark, writer.start, state_partitions)


def run_available(spark: SparkSession, records: DataFrame, stores: Sequence, checkpoint: str,
                  dedupe: bool | str | None = None) -> list[dict]:
    """Deliver everything available now, then stop; returns the per-batch metrics."""
    q = start_ingest(spark, records, stores, checkpoint, available_now=True, dedupe=dedupe)
    q.awaitTermination()
    return [
        p["observedMetrics"].get(METRICS_NAME, {})
        for p in q.recentProgress
        if p.get("observedMetrics")
    ]
