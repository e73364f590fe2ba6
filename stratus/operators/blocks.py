"""Archived day blocks: one row per station-day holding parallel hourly arrays.

A block carries its time grid (start, end, step in epoch seconds) and one
32-bit array per variable, named by ``variables``.  Arrays are bound to
measures by name, never by position.  Expansion zips the grid with the
selected arrays into structs and inlines them, so each output row carries
only its own step's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import grid_size, time_grid_offsets
from ..functions.values import finite, round_to_int
from ..schema import FIELDS, MEASURES


def expected_steps() -> Column:
    return grid_size(F.col("start_s"), F.col("end_s"), F.col("step_s"))


def arrays_fit_grid() -> Column:
    """True when every array of the block holds exactly one value per grid step."""
    n = expected_steps()
    return F.forall(F.col("values"), lambda a: F.coalesce(F.size(a) == n, F.lit(False)))


def bad_variables() -> Column:
    """Names of the arrays whose length differs from the grid, in block order."""
    n = expected_steps()
    idx = F.sequence(F.lit(1), F.size("values"))
    return F.transform(
        F.filter(idx, lambda i: F.coalesce(F.size(F.element_at("values", i)) != n, F.lit(True))),
        lambda i: F.element_at("variables", i),
    )


def variable_array(name: str) -> Column:
    """The block's array for ``name``; null when the block lacks it."""
    pos = F.array_position(F.col("variables"), name).cast("int")
    return F.when(pos > 0, F.element_at(F.col("values"), pos))


def latest_blocks(blocks: DataFrame) -> DataFrame:
    """One block per station and day: the latest fetch, ties to the larger block id."""
    keep = [c for c in blocks.columns if c not in ("station_id", "day")]
    best = F.max(F.struct("fetched_at", "block_id", *[c for c in keep if c not in ("fetched_at", "block_id")]))
    return blocks.groupBy("station_id", "day").agg(best.alias("_b")).select(
        "station_id", "day", *[F.col("_b").getField(c).alias(c) for c in keep]
    )


def expand(blocks: DataFrame, carry: tuple[str, ...] = ("block_id", "station_id")) -> DataFrame:
    """One row per grid step of each block whose arrays fit its grid.

    Columns: ``carry``, step int, date timestamp and the twelve measures as
    doubles (32-bit values widened, NaN as null, absent variables null).
    The named arrays are selected once per block; only the time grid is
    exploded, and each step picks its element by index.
    """
    named = blocks.where(arrays_fit_grid()).select(
        *carry, "start_s", "end_s", "step_s", *[variable_array(m).alias(m) for m in MEASURES]
    )
    offsets = time_grid_offsets(F.col("start_s"), F.col("end_s"), F.col("step_s"))
    exploded = named.select(*carry, *MEASURES, F.posexplode(offsets).alias("step", "_t"))
    i = F.col("step") + F.lit(1)
    return exploded.select(
        *carry,
        F.col("step").cast("int").alias("step"),
        F.timestamp_seconds(F.col("_t")).alias("date"),
        *[finite(F.element_at(F.col(m), i).cast("double")).alias(m) for m in MEASURES],
    )


def to_rows(blocks: DataFrame) -> DataFrame:
    """Typed hourly rows: measures as doubles, ``weather_code`` rounded to an integer."""
    rows = expand(blocks)
    out = []
    for f in FIELDS[1:]:
        c = F.col(f.name)
        out.append((round_to_int(c) if f.table_type == "int" else c).alias(f.name))
    return rows.select("block_id", "station_id", "step", "date", *out)


def rejects(blocks: DataFrame) -> DataFrame:
    """Blocks whose arrays disagree with their grid, naming the offending variables."""
    return blocks.where(~arrays_fit_grid()).select(
        "block_id", "station_id", "day",
        expected_steps().alias("expected_steps"),
        bad_variables().alias("bad_variables"),
    )


def grid(blocks: DataFrame) -> DataFrame:
    """block_id, step and UTC instant of every step of each block's grid."""
    g = time_grid_offsets(F.col("start_s"), F.col("end_s"), F.col("step_s"))
    return blocks.select("block_id", F.posexplode(g).alias("step", "_t")).select(
        "block_id", F.col("step").cast("int").alias("step"), F.timestamp_seconds("_t").alias("ts")
    )


def temperature_extremes() -> list[Column]:
    """A block's largest and smallest non-NaN temperature, widened to double."""
    t = F.filter(variable_array("temperature_2m"), lambda x: ~F.isnan(x))
    return [
        F.array_max(t).cast("double").alias("temperature_2m_max"),
        F.array_min(t).cast("double").alias("temperature_2m_min"),
    ]
