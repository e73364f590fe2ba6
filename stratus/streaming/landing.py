"""Raw landing of the topic: every record once, bytes and broker metadata kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import TOPIC_SCHEMA
from .config import start_with_state_partitions
from .once import each_record_once


def start_landing(records: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True, dedupe: bool | str | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Append each distinct record to a Parquet table through the exactly-once file sink.

    Nothing is validated here.  The file sink's commit log and the
    checkpointed offsets make a restart continue where the last run stopped.
    """
    rows = each_record_once(records, dedupe).select(*[f.name for f in TOPIC_SCHEMA.fields])
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state_partitions(records.sparkSession, writer.start, state_partitions)


def position_at_latest(spark: SparkSession, records: DataFrame, path: str, checkpoint: str,
                       dedupe: bool | str | None = None) -> bool:
    """On a first start, mark everything already in a folder source as read.

    A folder source has no "latest offset" option; this runs the landing once
    with every row filtered out, so the checkpoint records the files present
    now and later runs deliver only newer ones.  With an existing checkpoint
    it does nothing and returns False: a restart resumes from saved positions.
    """
    from ..session import hadoop_path_exists

    if hadoop_path_exists(spark, f"{checkpoint}/offsets"):
        return False
    start_landing(records.where(F.lit(False)), path, checkpoint, True, dedupe).awaitTermination()
    return True
