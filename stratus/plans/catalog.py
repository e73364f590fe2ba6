"""Table lifecycle jobs: describe, list with counts, copy and drop."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import hadoop_path_exists, prepare
from ..sinks.tables import ensure_namespace, register_tables, root_namespace
from ..sources.tables import OWN_TABLES

# Tables the jobs create for themselves live apart from the registered ones.
OWNED_NAMESPACE = "weather_store"


def describe_table(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Columns of the registered observation table: position, name and type."""
    prepare(spark)
    namespace = namespace or root_namespace(root)
    register_tables(spark, root, namespace, ("stored_observations",))
    schema = spark.table(f"{namespace}.stored_observations").schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def list_tables(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """The tables that ``root`` holds with their row counts, repeated rows included.

    Each count is a distributed aggregate; the per-table results are unioned
    into one DataFrame, so nothing is counted on the driver.
    """
    prepare(spark)
    namespace = namespace or root_namespace(root)
    names = [n.split(".")[1] for n in register_tables(spark, root, namespace, OWN_TABLES)]
    counts = [
        spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n.lower()).alias("table_name"), "row_count")
        for n in sorted(names)
    ]
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts)


LIST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in OWN_TABLES
)


def drop_table(spark: SparkSession, root: str, namespace: str | None = None,
               owned_namespace: str = OWNED_NAMESPACE) -> DataFrame:
    """Copy the observation table into a table of its own, then drop it with its files.

    Returns the copy's name, its row count before the drop and whether the
    table (catalog entry or files) still exists afterwards.
    """
    prepare(spark)
    namespace = namespace or root_namespace(root)
    register_tables(spark, root, namespace, ("stored_observations",))
    ensure_namespace(spark, owned_namespace)
    name = f"observations_copy_{uuid.uuid4().hex[:10]}"
    qualified = f"`{owned_namespace}`.`{name}`"
    spark.table(f"{namespace}.stored_observations").write.format("parquet").saveAsTable(
        f"{owned_namespace}.{name}"
    )
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(
        "col_name = 'Location'"
    ).collect()[0]["data_type"]
    rows_before = spark.table(qualified).count()
    spark.sql(f"DROP TABLE {qualified}")
    exists_after = spark.catalog.tableExists(f"{owned_namespace}.{name}") or hadoop_path_exists(
        spark, location
    )
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("exists_after", T.BooleanType()),
    ])
    return spark.createDataFrame([(name, rows_before, exists_after)], schema)
