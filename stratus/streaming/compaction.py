"""Gathers the small files that streaming leaves in a store partitioned by day.

A store's folder holds a folder per micro-batch and, in ``_compacted``, one per
compaction; each has its files by day.  A manifest says, for each compacted day,
which compaction holds it and the last batch that went into it.  Readers take that
compaction's files and those of later batches.  The next manifest appears by a rename,
in one step, so a reader sees a day either before or after, and a stop at any moment
leaves the earlier manifest in force.  The stream keeps writing batches as before;
one that it repeats after a stop is in its compaction already and isn't read again.

Replaced files stay where they are, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import hadoop_list, hadoop_path_exists, hadoop_rename, hadoop_write_text

BATCH_COLUMN = "ingest_batch"
_COMPACTION = "compaction"


def _manifests(path: str) -> str:
    return f"{path}/_manifests"


def _manifest(spark: SparkSession, path: str) -> tuple[int, dict[str, tuple[int, int]]]:
    """The newest manifest's number, and each compacted day's compaction and last batch."""
    numbers = [int(name) for name in hadoop_list(spark, _manifests(path)) if name.isdigit()]
    if not numbers:
        return 0, {}
    text = spark.read.text(f"{_manifests(path)}/{max(numbers)}", wholetext=True).first()[0]
    return max(numbers), {day: tuple(x) for day, x in json.loads(text).items()}


def _of_day(days: dict[str, tuple[int, int]], place: int) -> Column:
    """The day's entry, or -1; only over partition columns, so that it prunes folders."""
    known = F.create_map(*[F.lit(x) for day, entry in days.items() for x in (day, entry[place])])
    return F.coalesce(known[F.coalesce(F.col("day").cast("string"), F.lit(""))], F.lit(-1))


def live_rows(spark: SparkSession, path: str, ddl: str, upto: int | None = None) -> DataFrame:
    """The rows of the store at ``path`` with the columns ``ddl`` (``day`` among them), each once.

    ``upto`` leaves out later batches.
    """
    if not hadoop_path_exists(spark, path):
        return spark.createDataFrame([], ddl).withColumn("_file", F.lit(""))
    _, days = _manifest(spark, path)

    def files(folder: str, column: str) -> DataFrame:
        rows = spark.read.schema(f"{ddl}, {column} bigint").parquet(folder)
        return rows.withColumn("_file", F.col("_metadata.file_path")).withColumn("_size", F.col("_metadata.file_size"))

    batches = files(path, BATCH_COLUMN)
    if days:
        batches = batches.where(F.col(BATCH_COLUMN) > _of_day(days, 1))
    if upto is not None:
        batches = batches.where(F.col(BATCH_COLUMN) <= upto)
    if not days:
        return batches
    compacted = files(f"{path}/_compacted", _COMPACTION).where(F.col(_COMPACTION) == _of_day(days, 0))
    return batches.drop(BATCH_COLUMN).unionByName(compacted.drop(_COMPACTION))


def _finished_batches(spark: SparkSession, path: str) -> list[int]:
    names = [x for x in hadoop_list(spark, path) if x.startswith(f"{BATCH_COLUMN}=")]
    return sorted(int(x.split("=")[1]) for x in names if hadoop_path_exists(spark, f"{path}/{x}/_SUCCESS"))


def _files(rows: DataFrame) -> DataFrame:
    each = rows.groupBy("day", "_file").agg(F.count("*").alias("rows"), F.first("_size").alias("size"))
    return each.groupBy("day").agg(F.sum("rows").alias("doc_count"), F.count("*").alias("files"), F.sum("size").alias("size"))


def compact(spark: SparkSession, path: str, ddl: str, target_size: int = 128 << 20) -> DataFrame:
    """Rewrite each day of the store at ``path`` that has more files than its size needs.

    Returns day, doc_count, files_before and files_after, as readers see them.  Days that
    have no more files than ``target_size`` (bytes) calls for stay as they are, so a second
    compaction changes nothing.  Only one compaction may run at a time; of two, the later fails.
    """
    done = _finished_batches(spark, path)
    if not done:
        return spark.createDataFrame([], "day date, doc_count bigint, files_before bigint, files_after bigint")
    number, days = _manifest(spark, path)
    rows = live_rows(spark, path, ddl, upto=done[-1])
    # One row per day reaches the driver, as in the manifest.
    before = {r["day"]: r for r in _files(rows).collect()}
    needed = {day: -(-r["size"] // target_size) for day, r in before.items() if r["files"] > -(-r["size"] // target_size)}
    if needed:
        parts = F.create_map(*[F.lit(x) for day, n in needed.items() for x in (str(day), n)])[F.col("day").cast("string")]
        old = rows.where(F.col("day").isin(list(needed))).drop("_file", "_size", BATCH_COLUMN)
        old = old.withColumn("_part", F.pmod(F.xxhash64(*[c for c in old.columns if c != "day"]), parts))
        # A stopped compaction may have left a folder that no manifest names.
        place = 1 + max((int(x.split("=")[1]) for x in hadoop_list(spark, f"{path}/_compacted") if "=" in x), default=0)
        old.repartition("day", "_part").drop("_part").write.partitionBy("day").parquet(f"{path}/_compacted/{_COMPACTION}={place}")
        days = days | {str(day): (place, done[-1]) for day in needed}
        draft = f"{_manifests(path)}/_{uuid.uuid4().hex}"
        hadoop_write_text(spark, draft, json.dumps(days))
        hadoop_rename(spark, draft, f"{_manifests(path)}/{number + 1}")
    after = _files(live_rows(spark, path, ddl, upto=done[-1])).select("day", "doc_count", F.col("files").alias("files_after"))
    counts = spark.createDataFrame([(day, r["files"]) for day, r in before.items()], "day date, files_before bigint")
    return after.join(counts, "day").select("day", "doc_count", "files_before", "files_after")
