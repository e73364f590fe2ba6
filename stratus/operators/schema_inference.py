"""Schema inference over JSON payloads, as a store without a mapping does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import RECORD_ID
from .validation import classify, is_number_kind

_OBJECT_STATUSES = ("missing_required", "wrong_type", "bad_timestamp", "accepted")


def _kind_name(kind):
    return (
        F.when(kind == "VOID", F.lit(None))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(is_number_kind(kind), F.lit("double"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("struct"))
        .otherwise(F.lit("string"))
    )


def infer_fields(records: DataFrame) -> DataFrame:
    """One row per top-level key over the distinct records holding a JSON object.

    Columns: field, type, records (objects holding the key), nulls (those
    where it is null).  ``type`` is the common kind of the non-null values,
    ``string`` when kinds mix and ``void`` when all are null.  The
    record-identity shuffle carries one row per record with its keys and kinds;
    they are exploded after it, and the per-key totals aggregate partially.
    """
    # Non-objects explode to no members (null map), so no filter on status is
    # needed; a filter there would be pushed into the parse and repeat it.
    classified = classify(records)
    is_object = F.col("status").isin(*_OBJECT_STATUSES)
    obj = F.when(is_object, F.variant_get(F.col("_v"), "$", "map<string,variant>"))
    kinds_of = F.transform(
        F.map_entries(obj),
        lambda m: F.struct(m["key"].alias("field"), _kind_name(F.schema_of_variant(m["value"])).alias("kind")),
    )
    # Copies of a record agree on every key and kind, so a plain distinct
    # collapses them with a hash aggregate.  The outer form keeps Spark from adding a
    # filter on the members, which would be pushed below and repeat the parse.
    distinct = classified.select(*RECORD_ID, kinds_of.alias("_members")).distinct()
    distinct = distinct.select(F.inline_outer("_members")).where("field IS NOT NULL")
    per_field = distinct.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind").isNull()).alias("nulls"),
        F.collect_set("kind").alias("_kinds"),
    )
    kinds = F.col("_kinds")
    return per_field.select(
        "field",
        F.when(F.size(kinds) == 0, F.lit("void"))
        .when(F.size(kinds) == 1, kinds[0])
        .otherwise(F.lit("string"))
        .alias("type"),
        F.col("records").cast("bigint").alias("records"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )
