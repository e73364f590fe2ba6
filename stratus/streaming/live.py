"""Aggregates kept current while topic messages stream in.

Accepted, deduplicated records feed a stateful streaming aggregation with no
watermark, so a record arriving months late still updates its bucket; the
state (one row per bucket) is checkpointed for restarts.  In update mode each
micro-batch emits only the buckets it changed; they are appended under the
batch's own partition (a replayed batch overwrites its partition), and the
current result is the latest row per bucket.  Every ``snapshot_every``
batches the current rows are also written as a snapshot, so a reader takes
the latest snapshot plus only the batches after it, however long the stream
has run.  Updates that an older snapshot covers are removed by the run that
wrote them.  Gap filling and top-N ranking apply when the result is read, as
they depend on all buckets together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import local_day
from ..operators import aggregations as agg
from ..operators import validation as val
from ..schema import FIELDS, MEASURES, RECORD_ID
from ..session import hadoop_delete, hadoop_list
from .config import start_with_state_partitions
from .once import each_record_once
from .stores import BATCH_COLUMN, _write_batch_partition


def accepted_stream(records: DataFrame, extra: dict[str, Column] | None = None,
                    dedupe: bool | str | None = None) -> DataFrame:
    """Typed accepted observations of a record stream, each record once.

    Records that are not accepted keep null observation columns.  They fall
    into a null bucket that is dropped when the result is read, so no filter
    sits in the streaming plan where it could be pushed into the parse.
    """
    classified = val.classify(each_record_once(records, dedupe))
    accepted = F.col("status") == val.ACCEPTED
    typed = {f.name: F.when(accepted, c) for f, c in zip(FIELDS, val.typed_fields())}
    for n, c in (extra or {}).items():
        typed[n] = F.when(accepted, c)
    return classified.select(*RECORD_ID, "status", *[c.alias(n) for n, c in typed.items()])


SNAPSHOTS = "_snapshots"


@dataclass
class LiveAggregate:
    """A streaming aggregation and how its current result is read."""

    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]  # accepted stream -> grouped aggregate
    finish: Callable[[DataFrame], DataFrame]  # latest rows -> final result
    extra: dict[str, Column] | None = None
    snapshot_every: int = 50

    def start(self, spark: SparkSession, records: DataFrame, path: str, checkpoint: str,
              available_now: bool = True, dedupe: bool | str | None = None,
              state_partitions: int | None = None):
        aggregated = self.build(accepted_stream(records, self.extra, dedupe))

        mine: list[int] = []

        def append(batch: DataFrame, batch_id: int) -> None:
            _write_batch_partition(batch, batch_id, path, "parquet")
            mine.append(batch_id)
            if self.snapshot_every and batch_id % self.snapshot_every == self.snapshot_every - 1:
                self._snapshot(batch.sparkSession, path, batch_id)
                # Readers may still use the snapshot before this one, and the updates after it.
                while mine and mine[0] <= batch_id - self.snapshot_every:
                    hadoop_delete(batch.sparkSession, f"{path}/{BATCH_COLUMN}={mine.pop(0)}")

        writer = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(append)
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return start_with_state_partitions(spark, writer.start, state_partitions)

    def _snapshots(self, spark: SparkSession, path: str) -> list[int]:
        """Snapshot ids whose write completed (Spark's ``_SUCCESS`` marker)."""
        base = f"{path}/{SNAPSHOTS}"
        return sorted(
            int(n) for n in hadoop_list(spark, base)
            if n.isdigit() and "_SUCCESS" in hadoop_list(spark, f"{base}/{n}")
        )

    def _latest(self, spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
        snaps = [s for s in self._snapshots(spark, path) if upto is None or s <= upto]
        updates = spark.read.parquet(path)
        if upto is not None:
            updates = updates.where(F.col(BATCH_COLUMN) <= upto)
        if snaps:
            base = spark.read.parquet(f"{path}/{SNAPSHOTS}/{snaps[-1]}")
            updates = base.withColumn(BATCH_COLUMN, F.lit(snaps[-1])).unionByName(
                updates.where(F.col(BATCH_COLUMN) > snaps[-1])
            )
        values = [c for c in updates.columns if c not in (*self.keys, BATCH_COLUMN)]
        return updates.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_r")
        ).select(*self.keys, *[F.col("_r").getField(v).alias(v) for v in values])

    def _snapshot(self, spark: SparkSession, path: str, batch_id: int) -> None:
        self._latest(spark, path, upto=batch_id).write.mode("overwrite").parquet(
            f"{path}/{SNAPSHOTS}/{batch_id}"
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.finish(self._latest(spark, path))


def _daily(acc: DataFrame) -> DataFrame:
    return acc.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("doc_count"),
        agg.mean_of("temperature_2m").alias("avg_temperature"),
    )


def daily_aggregate() -> LiveAggregate:
    return LiveAggregate(
        keys=("day",),
        build=_daily,
        finish=lambda latest: agg.fill_days(
            latest.where(F.col("day").isNotNull()).select("day", "doc_count", "avg_temperature")
        ),
    )


def _station_daily(acc: DataFrame) -> DataFrame:
    return acc.groupBy("station_code", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("doc_count"), agg.mean_of("temperature_2m").alias("avg_temperature")
    )


def station_daily_aggregate() -> LiveAggregate:
    return LiveAggregate(
        keys=("station_code", "day"),
        build=_station_daily,
        finish=lambda latest: latest.where(
            F.col("station_code").isNotNull() & F.col("day").isNotNull()
        ).select(
            "station_code", "day", F.col("doc_count").cast("bigint").alias("doc_count"),
            "avg_temperature",
        ),
        extra={"station_code": F.col("key").cast("string")},
    )


def histogram_aggregate(width: float = 5.0) -> LiveAggregate:
    def build(acc: DataFrame) -> DataFrame:
        return acc.groupBy(agg.bucket_index("temperature_2m", width).alias("bucket")).agg(
            F.count(F.lit(1)).alias("doc_count")
        )

    return LiveAggregate(
        keys=("bucket",), build=build,
        finish=lambda latest: agg.histogram_fill(latest.where(F.col("bucket").isNotNull()), width),
    )


def terms_aggregate(size: int = 10) -> LiveAggregate:
    def build(acc: DataFrame) -> DataFrame:
        return acc.groupBy("weather_code").agg(F.count(F.lit(1)).alias("doc_count"))

    return LiveAggregate(
        keys=("weather_code",), build=build,
        finish=lambda latest: agg.rank_terms(
            latest.where(F.col("weather_code").isNotNull()), "weather_code", size
        ),
    )


def terms_avg_aggregate(size: int = 10) -> LiveAggregate:
    def build(acc: DataFrame) -> DataFrame:
        return acc.groupBy("weather_code").agg(
            F.count(F.lit(1)).alias("doc_count"), agg.mean_of("temperature_2m").alias("avg_temperature")
        )

    return LiveAggregate(
        keys=("weather_code",), build=build,
        finish=lambda latest: agg.rank_terms(
            latest.where(F.col("weather_code").isNotNull()), "weather_code", size, ["avg_temperature"]
        ),
    )


def global_aggregate() -> LiveAggregate:
    def build(acc: DataFrame) -> DataFrame:
        return acc.groupBy().agg(
            F.count("date").alias("doc_count"),
            agg.mean_of("temperature_2m").alias("avg_temperature"),
            F.max("relative_humidity_2m").alias("max_humidity"),
            F.min("relative_humidity_2m").alias("min_humidity"),
        )

    return LiveAggregate(
        keys=(), build=build,
        finish=lambda latest: latest.withColumn("doc_count", F.coalesce("doc_count", F.lit(0).cast("bigint"))),
    )


def station_latest_aggregate() -> LiveAggregate:
    """The record with the latest date per station; ties go to the one sent last."""
    order = ("date", "timestamp", *RECORD_ID)

    def build(acc: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*order, *MEASURES)).alias("latest")
        return acc.groupBy("station_code").agg(latest).select("station_code", "latest.*")

    return LiveAggregate(
        keys=("station_code",), build=build,
        finish=lambda latest: latest.where(F.col("station_code").isNotNull()).select(
            "station_code", "date", *MEASURES, *RECORD_ID
        ),
        extra={"station_code": F.col("key").cast("string"), "timestamp": F.col("timestamp")},
    )


def station_extremes_aggregate(stations: DataFrame) -> LiveAggregate:
    """Temperature extremes per station and day in its own zone; UTC where it has none.

    ``stations`` has station_id, station_code and timezone; those that share a code all count.
    """
    zones = stations.select("station_id", F.col("station_code").alias("_code"), F.coalesce("timezone", F.lit("UTC")).alias("_zone"))

    def build(acc: DataFrame) -> DataFrame:
        # An outer join, so that no filter on the code is pushed into the parse.
        joined = acc.join(zones, F.col("station_code") == F.col("_code"), "left")
        return joined.groupBy("station_id", local_day(F.col("date"), F.col("_zone")).alias("day")).agg(
            F.max("temperature_2m").alias("max_temperature"), F.min("temperature_2m").alias("min_temperature")
        )

    return LiveAggregate(
        keys=("station_id", "day"), build=build,
        finish=lambda latest: latest.where("station_id IS NOT NULL AND day IS NOT NULL").select(
            "station_id", "day", "max_temperature", "min_temperature"
        ),
        extra={"station_code": F.col("key").cast("string")},
    )
