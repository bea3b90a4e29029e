"""Jobs that turn the stored readings into regular series and forecasts, each ``(spark, data_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedspark.functions.numbers import POLLUTANT_COLUMNS, POLLUTANT_NAMES
from feedspark.functions.times import day_bounds_utc
from feedspark.operators import air_series as S
from feedspark.plans.air_quality import AIR_COLUMNS_SQL, EVENT_TIME_SQL, decimal_sql
from feedspark.session import checkpoint_root
from feedspark.sources.tables import read_table

FORECAST_FROM = "2023-12-01"


def air_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values of every station, gaps of up to a day filled and marked, for charts and models."""
    return S.hourly_series(read_table(spark, data_dir, "air_readings"))


def pm10_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 of every station a day ahead, beside the actual value, for a month that the model hasn't seen."""
    checkpoint_root(spark)
    start, _ = day_bounds_utc(FORECAST_FROM, FORECAST_FROM)
    return S.pm10_forecast(read_table(spark, data_dir, "air_readings"), start)


# ---------------------------------------------------------------------------
# DuckDB statements over the stored readings.

_NUMBERS = ", ".join(f"{decimal_sql(c)} AS {n}" for n, c in zip(POLLUTANT_NAMES, POLLUTANT_COLUMNS))
_READINGS = f"""r AS (
    SELECT sidoName, stationName, {EVENT_TIME_SQL} AS event_time, {_NUMBERS} FROM (SELECT DISTINCT {AIR_COLUMNS_SQL} FROM air_readings)
    WHERE sidoName IS NOT NULL AND stationName IS NOT NULL)"""


def _line_sql(name: str) -> str:
    """Columns of the nearest hours before and after with a value."""
    at = f"CASE WHEN {name} IS NOT NULL THEN {{'at': hour_start, 'v': {name}}} END"
    return f"last_value({at} IGNORE NULLS) OVER up AS {name}_a, first_value({at} IGNORE NULLS) OVER down AS {name}_b"


def _filled_sql(name: str) -> str:
    a, b = f"{name}_a", f"{name}_b"
    share = f"(epoch(hour_start) - epoch({a}.at)) / (epoch({b}.at) - epoch({a}.at))"
    return f"CASE WHEN {name} IS NOT NULL THEN {name} WHEN {b}.at - {a}.at <= INTERVAL 24 HOUR THEN {a}.v + ({b}.v - {a}.v) * {share} END"


AIR_HOURLY_SERIES_SQL = f"""WITH {_READINGS},
h AS (
    SELECT sidoName, stationName, date_trunc('hour', event_time) AS hour_start, {', '.join(f'avg({n}) AS {n}' for n in POLLUTANT_NAMES)}
    FROM r WHERE event_time IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(hour_start) OVER (PARTITION BY sidoName, stationName ORDER BY hour_start) AS following FROM h),
g AS (
    SELECT sidoName, stationName, hour_start FROM h UNION
    SELECT sidoName, stationName, unnest(generate_series(hour_start, following, INTERVAL 1 HOUR)) FROM n WHERE following - hour_start <= INTERVAL 24 HOUR),
p AS (
    SELECT *, {', '.join(map(_line_sql, POLLUTANT_NAMES))} FROM g LEFT JOIN h USING (sidoName, stationName, hour_start)
    WINDOW up AS (PARTITION BY sidoName, stationName ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY sidoName, stationName ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sidoName, stationName, hour_start, {', '.join(f'{_filled_sql(n)} AS {n}' for n in POLLUTANT_NAMES)},
       {' + '.join(f'CAST({n} IS NULL AND ({_filled_sql(n)}) IS NOT NULL AS INT)' for n in POLLUTANT_NAMES)} AS filled
FROM p"""

# What a forecast is measured against: the actual value and the newest one at least a day old.
LAST_KNOWN_PM10_SQL = f"""WITH {_READINGS},
h AS (SELECT sidoName, stationName, event_time, avg(pm10) AS actual FROM r WHERE event_time IS NOT NULL AND pm10 IS NOT NULL GROUP BY ALL)
SELECT a.sidoName, a.stationName, a.event_time, a.actual, b.actual AS last_known
FROM (SELECT *, event_time - INTERVAL 24 HOUR AS a_day_before FROM h) a ASOF LEFT JOIN h b
  ON a.sidoName = b.sidoName AND a.stationName = b.stationName AND a.a_day_before >= b.event_time
WHERE a.event_time >= TIMESTAMPTZ '2023-12-01 00:00:00+09'"""
