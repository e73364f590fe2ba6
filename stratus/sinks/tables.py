"""Catalog tables: namespaces, typed tables, registration and drops."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ..session import shared_dir
from ..sources.tables import table_path


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace when missing, with its files under the shared folder."""
    location = f"{shared_dir(spark)}/stratus/warehouse/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def ensure_table(spark: SparkSession, name: str, columns_ddl: str,
                 location: str | None = None, partitioned_by: str | None = None) -> None:
    """Create a Parquet table with the given columns when it is missing."""
    loc = f" LOCATION '{location}'" if location else ""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{part}{loc}")


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def root_namespace(root: str) -> str:
    """The namespace in which the tables of ``root`` are registered: one for each root."""
    return f"stratus_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def register_tables(spark: SparkSession, root: str, namespace: str,
                    names: tuple[str, ...]) -> list[str]:
    """Register ``<root>/<name>.parquet`` files as external tables of ``namespace``.

    No table is ever dropped or re-pointed: a name that already stands for other
    files raises an error.  Returns the qualified names of the tables whose files
    exist.
    """
    from ..session import hadoop_path_exists

    ensure_namespace(spark, namespace)
    registered = []
    for name in names:
        path = table_path(root, name)
        if not hadoop_path_exists(spark, path):
            continue
        qualified = f"`{namespace}`.`{name}`"
        if spark.catalog.tableExists(f"{namespace}.{name}"):
            loc = _location(spark, qualified) or ""
            if loc.rstrip("/").split(":", 1)[-1] != path.rstrip("/").split(":", 1)[-1]:
                raise ValueError(f"{qualified} is already registered for {loc}, not {path}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
        registered.append(f"{namespace}.{name}")
    return registered
