"""The stores an ingest stream delivers to.

Every store takes one deduplicated micro-batch at a time and writes it so
that writing the same batch again replaces, never adds: file stores keep each
batch in its own ``ingest_batch=<id>`` folder and overwrite just that folder;
the relational table skips ids it already holds.  Each store
declares the columns it needs, computed row by row.  A store that no batch has
reached yet reads as empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import validation as val
from ..operators.coerce import index_value
from ..schema import FIELDS, MEASURES, RECORD_ID, csv_archive_schema, observation_columns_ddl, relational_ddl
from ..session import hadoop_path_exists
from ..sinks.tables import ensure_namespace, ensure_table
from . import compaction
from .compaction import BATCH_COLUMN


def _accepted() -> Column:
    return F.col("status") == val.ACCEPTED


def _write_batch_partition(df: DataFrame, batch_id: int, path: str, fmt: str,
                           partition_by: tuple[str, ...] = (), **options: str) -> None:
    """Write one micro-batch to ``<path>/ingest_batch=<id>``, replacing any earlier attempt.

    The batch folder is overwritten as a whole, so a replayed batch replaces
    its own files and nothing else; readers of ``path`` see ``ingest_batch``
    (and any ``partition_by`` columns) as partitions.
    """
    if partition_by:
        # Few files per value; adaptive execution splits a value that is large.
        df = df.hint("rebalance", *partition_by)
    (
        df.write.format(fmt)
        .mode("overwrite")
        .options(**options)
        .partitionBy(*partition_by)
        .save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    )


def _read_batches(spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """All batches under ``path``; no rows where nothing has been written."""
    if not hadoop_path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def _typed_columns() -> dict[str, Column]:
    """The typed observation of accepted records; null for the others."""
    names = [f.name for f in FIELDS]
    return {f"typed_{n}": F.when(_accepted(), c) for n, c in zip(names, val.typed_fields())}


OFFSET_BITS = 40


def surrogate_id(numbers: dict[tuple[str, int], int]) -> Column:
    """Unique id rising with offset within each topic partition: its number * 2^40 + offset.

    It is a pure function of the record's position, so a replayed batch produces
    the same ids and can be recognised.  An offset of 2^40 or more fails the batch.
    """
    number = F.create_map(*[F.lit(x) for (t, p), n in numbers.items() for x in (f"{t}/{p}", n)])
    at = F.concat_ws("/", "topic", F.col("partition").cast("string"))
    sound = F.col("offset").between(0, (1 << OFFSET_BITS) - 1)
    return F.when(sound, number[at] * F.lit(1 << OFFSET_BITS) + F.col("offset")).otherwise(
        F.raise_error(F.lit("an offset doesn't fit the surrogate id")).cast("bigint")
    )


@dataclass
class CsvArchive:
    """Every distinct record, parsed leniently and unvalidated, as headerless CSV."""

    path: str
    name: str = "csv"
    needs_status: bool = False

    # Texts come back as they were: blanks, quotes, backslashes and line breaks stay.
    _AS_WRITTEN: ClassVar[dict[str, str]] = {
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
        "lineSep": "\n",  # else a line break within a text may be taken for the file's own
    }

    def prepare(self, df: DataFrame) -> DataFrame:
        return val.with_archive_parse(df)

    def columns(self) -> dict[str, Column]:
        return {f"csv_{f.name}": c for c, f in zip(val.archive_fields(), FIELDS)}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f"csv_{f.name}").alias(f.name) for f in FIELDS])
        _write_batch_partition(rows, batch_id, self.path, "csv", header="false", **self._AS_WRITTEN)

    def read(self, spark: SparkSession) -> DataFrame:
        names = [f.name for f in FIELDS]
        options = {"header": "false", "multiLine": "true", "nullValue": "\0", "emptyValue": "", **self._AS_WRITTEN}
        return _read_batches(spark, self.path, csv_archive_schema(), "csv", **options).select(*names)


DOCUMENT_DDL = f"topic string, partition int, offset bigint, {observation_columns_ddl(index_profile=True)}, payload string, day date"


@dataclass
class DocumentStore:
    """Accepted records as typed documents (index profile) plus the raw payload, by UTC day.

    Each batch leaves small files in every day it touches; ``compact`` in the module
    ``compaction`` gathers them, and readers follow it.
    """

    path: str
    name: str = "document"
    needs_status: bool = True

    def columns(self) -> dict[str, Column]:
        raw = {
            f"doc_{f.name}": F.when(_accepted(), F.try_variant_get(F.col("_v"), f"$.{f.name}", "double"))
            for f in FIELDS if f.table_type == "int"
        }
        return {"doc_payload": F.when(_accepted(), F.col("_text")), **raw, **_typed_columns()}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        date = F.col("typed_date")
        docs = batch.where(_accepted()).select(
            *RECORD_ID,
            F.to_date(date).alias("day"),
            date.alias("date"),
            # The typed column is rounded already where a document drops the fraction.
            *[
                index_value(m, F.col(f"doc_{m}" if f"doc_{m}" in batch.columns else f"typed_{m}")).alias(m)
                for m in MEASURES
            ],
            F.col("doc_payload").alias("payload"),
        )
        _write_batch_partition(docs, batch_id, self.path, "parquet", partition_by=("day",))

    def read(self, spark: SparkSession) -> DataFrame:
        return compaction.live_rows(spark, self.path, DOCUMENT_DDL).select(*RECORD_ID, "day", "date", *MEASURES, "payload")

    def recent(self, spark: SparkSession, now, days: int = 30) -> DataFrame:
        """Documents of the recent-days window, pruning ``day`` partitions first.

        The bound on ``day`` lets the scan skip whole partitions; the bound on
        ``date`` keeps the exact window.
        """
        import datetime as _dt

        from ..operators.filters import recent_days, recent_window

        lower, upper = recent_window(now, days)
        first = _dt.date.fromisoformat(lower[:10])
        last = _dt.date.fromisoformat(upper[:10]) - _dt.timedelta(days=1)
        docs = self.read(spark)
        return docs.where(F.col("day").between(F.lit(first), F.lit(last))).where(
            recent_days("date", now, days)
        )


@dataclass
class RejectsStore:
    """Rejected records with their reason and original bytes."""

    path: str
    name: str = "rejects"
    needs_status: bool = True

    def columns(self) -> dict[str, Column]:
        return {"rej_value": F.when(~_accepted(), F.col("value"))}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(~_accepted()).select(
            F.col("rej_value").alias("value"), F.col("status").alias("reason"), *RECORD_ID
        )
        _write_batch_partition(bad, batch_id, self.path, "parquet")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "value binary, reason string, topic string, partition int, offset bigint"
        return _read_batches(spark, self.path, schema).select("value", "reason", *RECORD_ID)


@dataclass
class DeliveryReports:
    """What each run accepted and rejected, per topic partition: counts and offset ranges.

    The reports outlast the stream.  A batch repeated after a stop replaces its own
    report, and counts for the run that repeats it.
    """

    path: str
    name: str = "reports"
    needs_status: bool = True
    _run: int = field(default=0, repr=False)

    _DDL: ClassVar[str] = "run int, topic string, partition int, outcome string, records bigint, first_offset bigint, last_offset bigint"

    def columns(self) -> dict[str, Column]:
        return {}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not self._run:
            earlier = _read_batches(spark, self.path, f"{self._DDL}, {BATCH_COLUMN} bigint").where(F.col(BATCH_COLUMN) < batch_id)
            self._run = 1 + (earlier.agg(F.max("run")).first()[0] or 0)
        report = batch.groupBy("topic", "partition", F.col("status").alias("outcome")).agg(
            F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
        )
        _write_batch_partition(report.withColumn("run", F.lit(self._run)), batch_id, self.path, "parquet")

    def read(self, spark: SparkSession) -> DataFrame:
        """The reports, one row per run, topic, partition and outcome."""
        return _read_batches(spark, self.path, self._DDL).groupBy("run", "topic", "partition", "outcome").agg(
            F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
        )


@dataclass
class RelationalTable:
    """Accepted records in a typed catalog table with a surrogate id.

    The namespace and table are created when missing.  A small table beside it
    gives every topic partition a number, from which ids are made.  A batch inserts
    only the ids the table does not hold yet, looked up within the batch's own
    offset range per topic partition, so a replayed batch adds nothing.  Inserts are
    range-partitioned and sorted by id, so that lookup prunes files and row groups by
    their statistics as the table grows.
    """

    table: str
    location: str | None = None
    name: str = "relational"
    needs_status: bool = True
    _ready: bool = field(default=False, repr=False)

    def columns(self) -> dict[str, Column]:
        return _typed_columns()

    def _ensure(self, spark: SparkSession) -> None:
        if self._ready:
            return
        if "." in self.table:
            ensure_namespace(spark, self.table.split(".", 1)[0])
        ensure_table(spark, self.table, relational_ddl(), self.location)
        sources = f"{self.location.rstrip('/')}_sources" if self.location else None
        ensure_table(spark, self._sources, "topic string, partition int, number bigint", sources)
        self._ready = True

    @property
    def _sources(self) -> str:
        return f"{self.table}_sources"

    def _numbers(self, spark: SparkSession, found: set[tuple[str, int]]) -> dict[tuple[str, int], int]:
        """The number of every topic partition, given to those of ``found`` that have none."""
        known = {(r["topic"], r["partition"]): r["number"] for r in spark.table(self._sources).collect()}
        new = {key: max(known.values(), default=-1) + 1 + i for i, key in enumerate(sorted(found - known.keys()))}
        if new:
            rows = [(t, p, n) for (t, p), n in new.items()]
            spark.createDataFrame(rows, "topic string, partition int, number bigint").coalesce(1).write.insertInto(self._sources)
        return known | new

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._ensure(spark)
        ranges = batch.where(_accepted()).groupBy("topic", "partition").agg(
            F.min("offset").alias("lo"), F.max("offset").alias("hi")
        ).collect()
        if not ranges:
            return
        numbers = self._numbers(spark, {(r["topic"], r["partition"]) for r in ranges})
        rows = batch.where(_accepted()).select(
            surrogate_id(numbers).alias("id"), *[F.col(f"typed_{f.name}").alias(f.name) for f in FIELDS]
        )
        within = F.lit(False)
        for r in ranges:
            first = numbers[r["topic"], r["partition"]] << OFFSET_BITS
            within = within | F.col("id").between(first + r["lo"], first + r["hi"])
        held = spark.table(self.table).where(within).select("id")
        fresh = rows.join(held, "id", "left_anti")
        # Files and row groups cover tight id ranges, so the lookup above is
        # answered from Parquet statistics instead of scanning the table.
        # Without a fixed number, adaptive execution sizes the ranges by volume.
        fresh.repartitionByRange("id").sortWithinPartitions("id").write.insertInto(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        self._ensure(spark)
        return spark.table(self.table)


# Namespace of the tables the jobs create and own, kept apart from the
# namespace where the source tables are registered.
STORE_NAMESPACE = "weather_store"


def new_table_name(namespace: str = STORE_NAMESPACE, prefix: str = "observations") -> str:
    return f"{namespace}.{prefix}_{uuid.uuid4().hex[:10]}"
