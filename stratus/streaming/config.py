"""Settings applied when a streaming query starts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


_STATE_STORE = {
    # State lies on disk, so its size isn't bound by executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_state_partitions(spark: SparkSession, start: Callable[[], T],
                                partitions: int | None = None) -> T:
    """Run ``start`` with the state settings a new stream is created with.

    A stateful stream keeps its number of state partitions and its state store
    for its whole life, so they are chosen here, the number from the cluster's
    parallelism, rather than inherited from the session's batch settings.  The
    session's own settings are restored afterwards; a query restarted from a
    checkpoint keeps what was recorded there.
    """
    width = partitions or spark.sparkContext.defaultParallelism
    wanted = {"spark.sql.shuffle.partitions": str(width), **_STATE_STORE}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution size the writes of a micro-batch.

    Stateful streams turn it off in their session, as their state needs a fixed
    width; what is written from a finished batch does not.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
