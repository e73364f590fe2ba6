"""The observation record: one field list drives every schema in the library.

The wire message, the relational table, the search-index profile and the CSV
archive all derive their columns from ``FIELDS`` so that they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    table_type: str  # Spark SQL type of the relational column
    index_type: str  # Spark SQL type of the search-index profile
    required: bool


# The observation's fields in wire and table order.  The three required keys
# must be present in every message; the other ten are optional numbers.
FIELDS: tuple[Field, ...] = (
    Field("date", "timestamp", "timestamp", True),
    Field("temperature_2m", "double", "float", True),
    Field("relative_humidity_2m", "double", "float", True),
    Field("rain", "double", "float", False),
    Field("snowfall", "double", "float", False),
    Field("weather_code", "int", "int", False),
    Field("surface_pressure", "double", "float", False),
    Field("cloud_cover", "double", "float", False),
    Field("cloud_cover_low", "double", "float", False),
    Field("cloud_cover_high", "double", "float", False),
    Field("wind_direction_10m", "double", "int", False),
    Field("wind_direction_100m", "double", "int", False),
    Field("soil_temperature_28_to_100cm", "double", "float", False),
)

MEASURES: tuple[str, ...] = tuple(f.name for f in FIELDS if f.name != "date")
REQUIRED: tuple[str, ...] = tuple(f.name for f in FIELDS if f.required)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Columns of the stored observation table, in table order.
STORED_COLUMNS: tuple[str, ...] = ("id", "station_id", "date", *MEASURES)

# Hourly variable names of the archive, in the order the backfill requests them.
HOURLY_VARIABLES: tuple[str, ...] = MEASURES

# Daily aggregates the backfill can deliver.
DAILY_MAX = "temperature_2m_max"
DAILY_MIN = "temperature_2m_min"


def observation_columns_ddl(index_profile: bool = False) -> str:
    """``name type, ...`` for the thirteen observation columns."""
    return ", ".join(
        f"{f.name} {f.index_type if index_profile else f.table_type}" for f in FIELDS
    )


def relational_ddl() -> str:
    """Column list of the relational table: surrogate id plus the observation."""
    return "id bigint, " + observation_columns_ddl()


def csv_archive_schema() -> T.StructType:
    """Schema of the headerless CSV archive: date as text, measures as numbers."""
    fields = [T.StructField("date", T.StringType())]
    for f in FIELDS[1:]:
        dtype = T.IntegerType() if f.table_type == "int" else T.DoubleType()
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID: tuple[str, ...] = ("topic", "partition", "offset")
