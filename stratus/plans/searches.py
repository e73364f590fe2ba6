"""Saved searches over the stored observation table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.  The ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import local_day
from ..functions.values import finite
from ..operators import aggregations as agg
from ..operators import filters, ranking
from ..operators.coerce import to_index_profile
from ..operators.dedup import collapse_copies
from ..operators.sketches import daily_sketches, frequent_values
from ..schema import MEASURES, STORED_COLUMNS
from ..session import prepare
from ..sources.tables import read_table, stored_observations

DEFAULT_NOW = "2023-12-20 12:00:00"


def _fin(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return stored_observations(prepare(spark), root).select(*STORED_COLUMNS)


# -- counts and metrics -----------------------------------------------------

def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored rows, replays and rows with nulls included."""
    return _obs(spark, root).agg(F.count(F.lit(1)).alias("doc_count"))


ROW_COUNT_SQL = "SELECT count(*) AS doc_count FROM stored_observations"


def global_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature over all rows, ignoring null and NaN."""
    return _obs(spark, root).agg(agg.mean_of("temperature_2m").alias("avg_temperature"))


GLOBAL_AVG_SQL = (
    f"SELECT avg({_fin('temperature_2m')}) AS avg_temperature FROM stored_observations"
)


def global_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest relative humidity in one pass."""
    h = finite("relative_humidity_2m")
    return _obs(spark, root).agg(F.max(h).alias("max_humidity"), F.min(h).alias("min_humidity"))


GLOBAL_MIN_MAX_SQL = (
    f"SELECT max({_fin('relative_humidity_2m')}) AS max_humidity, "
    f"min({_fin('relative_humidity_2m')}) AS min_humidity FROM stored_observations"
)


def histogram(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    """Temperatures in buckets ``width`` degrees wide, empty inner buckets as 0."""
    return agg.histogram(_obs(spark, root), "temperature_2m", width)


HISTOGRAM_SQL = f"""
WITH c AS (
  SELECT CAST(floor(t / 5) AS BIGINT) AS b, count(*) AS n
  FROM (SELECT {_fin('temperature_2m')} AS t FROM stored_observations)
  WHERE t IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(generate_series(min(b), max(b))) AS b FROM c)
SELECT CAST(s.b * 5 AS DOUBLE) AS key, CAST(coalesce(c.n, 0) AS BIGINT) AS doc_count
FROM s LEFT JOIN c ON s.b = c.b
"""


def date_histogram_avg(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean temperature per UTC day, empty inner days included."""
    return agg.date_histogram(
        _obs(spark, root), "date", {"avg_temperature": agg.mean_of("temperature_2m")}
    )


def _day_spine_sql(stats: str, by: str = "") -> str:
    group = f" GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return (
        f"SELECT {sel}CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), "
        f"CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM {stats}{group}"
    )


DATE_HISTOGRAM_AVG_SQL = f"""
WITH c AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS doc_count,
         avg({_fin('temperature_2m')}) AS avg_temperature
  FROM stored_observations GROUP BY 1),
s AS ({_day_spine_sql('c')})
SELECT s.day, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count, c.avg_temperature
FROM s LEFT JOIN c ON s.day = c.day
"""


def terms(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The ``size`` most frequent weather codes and the count left over."""
    return agg.terms(_obs(spark, root), "weather_code", size)


def _terms_sql(key: str, source: str, metric: str = "", size: int = 10) -> str:
    m_in = f", {metric}" if metric else ""
    m_out = ", avg_temperature" if metric else ""
    return f"""
WITH c AS (SELECT {key}, count(*) AS doc_count{m_in} FROM {source}
           WHERE {key} IS NOT NULL GROUP BY {key}),
r AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, {key}) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, {key}, doc_count,
       CAST((SELECT sum(doc_count) FROM c) - (SELECT sum(doc_count) FROM r WHERE rk <= {size})
            AS BIGINT) AS sum_other_doc_count{m_out}
FROM r WHERE rk <= {size}
"""


TERMS_SQL = _terms_sql("weather_code", "stored_observations")


def terms_avg(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Mean temperature of the ``size`` most frequent weather codes, ranked by count."""
    return agg.terms(
        _obs(spark, root), "weather_code", size,
        {"avg_temperature": agg.mean_of("temperature_2m")},
    )


TERMS_AVG_SQL = _terms_sql(
    "weather_code", "stored_observations", f"avg({_fin('temperature_2m')}) AS avg_temperature"
)


def terms_approx(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The ``size`` most frequent weather codes with estimated counts, for very large tables.

    The sketches are one small row per day; kept, they answer for any period without
    another look at the observations.
    """
    return frequent_values(daily_sketches(_obs(spark, root), "weather_code", F.to_date("date")), "weather_code", size)


def daily_extremes(spark: SparkSession, root: str, zone: str = "America/New_York") -> DataFrame:
    """Highest and lowest temperature per local calendar day in ``zone``."""
    return agg.extremes(_obs(spark, root), "temperature_2m", local_day(F.col("date"), zone))


DAILY_EXTREMES_SQL = f"""
SELECT CAST(timezone('America/New_York', date) AS DATE) AS day,
       max(t) AS max_temperature, min(t) AS min_temperature
FROM (SELECT date, {_fin('temperature_2m')} AS t FROM stored_observations)
WHERE t IS NOT NULL GROUP BY 1
"""


# -- row searches -----------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with every column, unchanged."""
    return _obs(spark, root)


TABLE_SCAN_SQL = "SELECT * FROM stored_observations"


def range_filter(spark: SparkSession, root: str, low: float = 20.0, high: float = 30.0) -> DataFrame:
    """Rows with ``low <= temperature_2m <= high``."""
    return filters.range_filter(_obs(spark, root), "temperature_2m", low, high)


RANGE_FILTER_SQL = (
    "SELECT * FROM stored_observations "
    "WHERE temperature_2m BETWEEN 20 AND 30 AND NOT isnan(temperature_2m)"
)


def threshold_filter(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Rainy hours: rows with ``rain > threshold``."""
    return filters.threshold_filter(_obs(spark, root), "rain", threshold)


THRESHOLD_FILTER_SQL = "SELECT * FROM stored_observations WHERE rain > 0 AND NOT isnan(rain)"


def _window_sql(now: str = DEFAULT_NOW, days: int = 30) -> str:
    lower, upper = filters.recent_window(now, days)
    return f"date >= TIMESTAMPTZ '{lower}+00' AND date < TIMESTAMPTZ '{upper}+00'"


def recent_days_filter(spark: SparkSession, root: str,
                       now: str | _dt.datetime = DEFAULT_NOW, days: int = 30) -> DataFrame:
    """Rows dated in the last ``days`` whole UTC days plus the day of ``now``."""
    return filters.recent_days_filter(_obs(spark, root), now, "date", days)


RECENT_DAYS_FILTER_SQL = f"SELECT * FROM stored_observations WHERE {_window_sql()}"


def recent_rain_hours(spark: SparkSession, root: str, now: str | _dt.datetime = DEFAULT_NOW,
                      threshold: float = 0.0, days: int = 30) -> DataFrame:
    """Rainy hours of the recent-days window."""
    recent = filters.recent_days_filter(_obs(spark, root), now, "date", days)
    return filters.threshold_filter(recent, "rain", threshold)


RECENT_RAIN_HOURS_SQL = (
    f"SELECT * FROM stored_observations WHERE {_window_sql()} AND rain > 0 AND NOT isnan(rain)"
)


def recent_daily_mean(spark: SparkSession, root: str,
                      now: str | _dt.datetime = DEFAULT_NOW, days: int = 30) -> DataFrame:
    """Daily count and mean temperature over the recent-days window."""
    recent = filters.recent_days_filter(_obs(spark, root), now, "date", days)
    return agg.date_histogram(recent, "date", {"avg_temperature": agg.mean_of("temperature_2m")})


RECENT_DAILY_MEAN_SQL = f"""
WITH c AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS doc_count,
         avg({_fin('temperature_2m')}) AS avg_temperature
  FROM stored_observations WHERE {_window_sql()} GROUP BY 1),
s AS ({_day_spine_sql('c')})
SELECT s.day, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count, c.avg_temperature
FROM s LEFT JOIN c ON s.day = c.day
"""


def top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k rows with the most rain, NaN and null last, ties to the smaller id."""
    return ranking.top_k(_obs(spark, root), "rain", k, "id")


TOP_K_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_fin('rain')} DESC NULLS LAST, id) AS INTEGER) AS rank, *
  FROM stored_observations) WHERE rank <= 5
"""


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n rows in arrival (id) order."""
    return ranking.first_rows(_obs(spark, root), n, "id")


PREVIEW_SQL = "SELECT * FROM stored_observations ORDER BY id LIMIT 10"


def rainy_hours_by_code(spark: SparkSession, root: str, size: int = 10,
                        threshold: float = 0.0) -> DataFrame:
    """Mean temperature of rainy hours for the codes most frequent among them."""
    rainy = filters.threshold_filter(_obs(spark, root), "rain", threshold)
    return agg.terms(rainy, "weather_code", size, {"avg_temperature": agg.mean_of("temperature_2m")})


RAINY_HOURS_BY_CODE_SQL = _terms_sql(
    "weather_code",
    "(SELECT * FROM stored_observations WHERE rain > 0 AND NOT isnan(rain))",
    f"avg({_fin('temperature_2m')}) AS avg_temperature",
)


# -- per station ------------------------------------------------------------

def station_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean temperature per station and UTC day, gaps filled per station."""
    obs = _obs(spark, root).where(F.col("station_id").isNotNull())
    return agg.date_histogram(
        obs, "date", {"avg_temperature": agg.mean_of("temperature_2m")}, by=["station_id"]
    )


STATION_DAILY_MEAN_SQL = f"""
WITH c AS (
  SELECT station_id, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS doc_count,
         avg({_fin('temperature_2m')}) AS avg_temperature
  FROM stored_observations WHERE station_id IS NOT NULL GROUP BY 1, 2),
s AS ({_day_spine_sql('c', 'station_id')})
SELECT s.station_id, s.day, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count,
       c.avg_temperature
FROM s LEFT JOIN c ON s.station_id = c.station_id AND s.day = c.day
"""


def station_local_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest temperature per station and local day in its own zone.

    Stations are a dimension: Spark broadcasts them while their bytes are within
    its threshold and shuffles otherwise, splitting the hot station's partition.
    """
    obs = _obs(spark, root).where(F.col("station_id").isNotNull()).select(
        "station_id", "date", "temperature_2m"
    )
    stations = read_table(spark, root, "stations").select("station_id", "timezone")
    joined = obs.join(stations, "station_id")
    day = local_day(F.col("date"), F.coalesce(F.col("timezone"), F.lit("UTC")))
    return agg.extremes(joined, "temperature_2m", day, by=["station_id"])


STATION_LOCAL_DAILY_EXTREMES_SQL = f"""
SELECT o.station_id, CAST(timezone(coalesce(s.timezone, 'UTC'), o.date) AS DATE) AS day,
       max({_fin('o.temperature_2m')}) AS max_temperature,
       min({_fin('o.temperature_2m')}) AS min_temperature
FROM stored_observations o JOIN stations s ON o.station_id = s.station_id
WHERE o.temperature_2m IS NOT NULL AND NOT isnan(o.temperature_2m)
GROUP BY 1, 2
"""


def station_top_rain_hours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each station's k rows with the most rain."""
    ranked = ranking.top_k_per_group(_obs(spark, root), "station_id", "rain", k, "id")
    return ranked.select("station_id", "rank", "id", "date", "rain")


STATION_TOP_RAIN_HOURS_SQL = f"""
SELECT station_id, rank, id, date, rain FROM (
  SELECT station_id, id, date, rain,
         CAST(row_number() OVER (PARTITION BY station_id
                                 ORDER BY {_fin('rain')} DESC NULLS LAST, id) AS INTEGER) AS rank
  FROM stored_observations WHERE station_id IS NOT NULL) WHERE rank <= 5
"""


def station_terms(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The ``size`` stations with the most rows, and the rows left over."""
    return agg.terms(_obs(spark, root), "station_id", size)


STATION_TERMS_SQL = _terms_sql("station_id", "stored_observations")


# -- row transforms ---------------------------------------------------------

def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct content, keeping the smallest id."""
    return collapse_copies(_obs(spark, root), "id")


_FLOAT_MEASURES = [m for m in MEASURES if m != "weather_code"]
OBSERVATION_DEDUP_SQL = (
    "SELECT id, station_id, date, "
    + ", ".join(f"k_{m} AS {m}" if m in _FLOAT_MEASURES else m for m in MEASURES)
    + " FROM (SELECT min(id) AS id, "
    + ", ".join(f"arg_min({m}, id) AS k_{m}" for m in _FLOAT_MEASURES)
    + ", station_id, date, " + ", ".join(MEASURES)
    + " FROM stored_observations GROUP BY station_id, date, " + ", ".join(MEASURES) + ")"
)


def coerce_index_profile(spark: SparkSession, root: str) -> DataFrame:
    """The rows cast to the search-index field types."""
    return to_index_profile(_obs(spark, root))


def _index_sql_column(name: str) -> str:
    if name in ("wind_direction_10m", "wind_direction_100m"):
        return f"CASE WHEN isnan({name}) THEN NULL ELSE CAST(trunc({name}) AS INTEGER) END AS {name}"
    if name == "weather_code":
        return name
    return f"CAST({name} AS FLOAT) AS {name}"


COERCE_INDEX_PROFILE_SQL = (
    "SELECT id, station_id, date, " + ", ".join(_index_sql_column(m) for m in MEASURES)
    + " FROM stored_observations"
)
