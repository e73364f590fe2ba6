"""Collapse replayed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def collapse_copies(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one row per distinct content: the copy with the smallest id, unchanged.

    Grouping on every other column treats null as equal to null and NaN as
    equal to NaN.  Grouping normalises floating-point keys (-0.0 becomes 0.0),
    so each floating column is taken from the smallest-id copy with
    ``min_by``, whose fixed-width buffer keeps the aggregation hash-based.
    The partial aggregate collapses copies inside each task before the
    shuffle, so a content repeated many times ships as one row per task.
    """
    content = [c for c in df.columns if c != id_col]
    floating = {f.name for f in df.schema.fields
                if f.name != id_col and isinstance(f.dataType, _FLOATING)}
    kept = [F.min_by(c, id_col).alias(f"_kept_{c}") for c in content if c in floating]
    grouped = df.groupBy(*content).agg(F.min(id_col).alias(id_col), *kept)
    return grouped.select(
        *[F.col(f"_kept_{c}").alias(c) if c in floating else F.col(c) for c in df.columns]
    )
