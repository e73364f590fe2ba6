"""Batch access to the stored tables.

Tables live as ``<root>/<name>.parquet``.  Readers return plain DataFrames so
Catalyst can push filters and column pruning down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OWN_TABLES: tuple[str, ...] = (
    "stations",
    "backfill_requests",
    "archive_blocks",
    "topic_records",
    "stored_observations",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_observations")


def stream_glob(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder.

    The streaming file source lists a folder or a glob; a plain file path is
    turned into a one-file glob by bracketing its last character.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path
