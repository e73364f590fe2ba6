"""Readers of the observation topic, as a stream or as a batch.

With Kafka options the topic is read through Spark's Kafka source.  Without
them a folder (or file) of Parquet records with the same seven columns stands
in for the topic: new files are new records, as new offsets are on a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..schema import TOPIC_SCHEMA
from .tables import stream_glob


def topic_stream(spark: SparkSession, path: str | None = None,
                 kafka: Mapping[str, str] | None = None,
                 starting_offsets: str = "earliest",
                 batch_bytes: int = 32 << 30, batch_records: int = 100_000_000) -> DataFrame:
    """Streaming DataFrame of topic records (key, value, topic, partition, offset, ...).

    ``starting_offsets`` applies to Kafka on the first run only; afterwards
    the checkpoint decides.  For a folder, see ``position_at_latest`` in the
    streaming package.  A backlog is read in micro-batches of about ``batch_bytes``
    of files, or ``batch_records`` Kafka records; nothing is skipped.
    """
    if kafka:
        return (
            spark.readStream.format("kafka")
            .options(**{"maxOffsetsPerTrigger": str(batch_records), **kafka})
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*[f.name for f in TOPIC_SCHEMA.fields])
        )
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxBytesPerTrigger", str(batch_bytes))
    return reader.parquet(stream_glob(path))


def delivers_each_offset_once(records: DataFrame) -> bool:
    """True for a Kafka stream: a query reads every offset exactly once, so no
    record can arrive twice and deduplicating by identity would only add state.
    Any other source (such as a folder of captured records) may hold copies."""
    plan = records._jdf.queryExecution().logical().toString()
    return records.isStreaming and "org.apache.spark.sql.kafka010" in plan
