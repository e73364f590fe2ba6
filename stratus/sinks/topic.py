"""Publishing observation messages.

Messages are unkeyed JSON text.  With Kafka options they go to the topic
through Spark's Kafka sink; otherwise they land as Parquet files in a folder,
which a file stream can read like a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, path: str | None = None,
            kafka: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Write ``messages`` (a ``value`` string column plus any identifying columns)."""
    if kafka:
        (
            messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
            .write.format("kafka")
            .options(**kafka)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    messages.write.mode(mode).parquet(path)
