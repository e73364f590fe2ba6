"""Casts of observations to a store's column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import round_to_int, truncate_to_int
from ..schema import FIELDS


def index_value(name: str, c: Column) -> Column:
    """The search-index profile: 32-bit floats; integer fields lose their fraction."""
    f = next(x for x in FIELDS if x.name == name)
    if f.index_type == "float":
        return c.cast("float")
    if f.index_type == "int":
        return truncate_to_int(c)
    return c


def table_value(name: str, c: Column) -> Column:
    """The relational profile: doubles; integer fields round to nearest."""
    f = next(x for x in FIELDS if x.name == name)
    if f.table_type == "int":
        return round_to_int(c.cast("double"))
    if f.table_type == "double":
        return c.cast("double")
    return c


def to_index_profile(df: DataFrame) -> DataFrame:
    """Cast every observation column present in ``df`` to the index profile."""
    names = {f.name for f in FIELDS if f.name != "date"}
    return df.select(
        *[index_value(c, F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns]
    )


def to_table_profile(df: DataFrame) -> DataFrame:
    """Cast every observation column present in ``df`` to the relational profile."""
    names = {f.name for f in FIELDS if f.name != "date"}
    return df.select(
        *[table_value(c, F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns]
    )
