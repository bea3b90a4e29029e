"""Regular series and forecasts from the stored readings.

Readings are combined per station and hour first, so what a station brings to
a window is bounded by the calendar, not by how often its rows were stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.functions.numbers import POLLUTANT_NAMES
from feedspark.functions.times import FEED_TZ, local_hour_start
from feedspark.operators.air import STATION, air_dedup, keyed_readings, usable_pm10, with_numbers

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Shares of the last value, the last week's mean and the long-run mean that a forecast may blend.
BLENDS = tuple((a / 4, b / 4, (4 - a - b) / 4) for a in range(5) for b in range(5 - a))
LAST_VALUE = (1.0, 0.0, 0.0)


def _on_line(name: str, gap: int) -> Column:
    """The hour's own value, or the point on the line between the nearest values at most ``gap`` apart."""
    before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
    apart = after["t"] - before["t"]
    line = before[name] + (after[name] - before[name]) * (F.col("at") - before["t"]) / apart
    return F.coalesce(_own(name), F.when(apart <= gap, line))


def _own(name: str) -> Column:
    return F.when(F.col("at") == F.col("t"), F.col(name))


def hourly_series(df: DataFrame, gap_hours: int = 24, block_hours: int = 24 * 30, tz: str = FEED_TZ) -> DataFrame:
    """One row per station and hour, gaps of up to ``gap_hours`` closed by straight lines.

    Returns the station, hour_start, a mean or interpolated value per pollutant
    and ``filled``, the number of interpolated ones.  Longer gaps stay open.  A
    station is cut into blocks of time; hours near a border also go to the block
    beyond it, so every line lies within one block.
    """
    gap, block = gap_hours * MICROS_PER_HOUR, block_hours * MICROS_PER_HOUR
    rows = with_numbers(keyed_readings(air_dedup(df), tz)).withColumn("t", F.unix_micros(local_hour_start("event_time", tz)))
    hours = rows.groupBy(*STATION, "t").agg(*[F.avg(n).alias(n) for n in POLLUTANT_NAMES])
    nearby = F.sequence(F.floor((F.col("t") - gap) / block), F.floor((F.col("t") + gap) / block))
    spread = hours.withColumn("block", F.explode(nearby))
    station = Window.partitionBy(*STATION, "block")
    so_far = station.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = station.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, -1)
    points = {n: F.when(F.col(n).isNotNull(), F.struct("t", n)) for n in POLLUTANT_NAMES}
    known = spread.select(
        "*", F.lead("t").over(station.orderBy("t")).alias("following"),
        *[F.last(p, ignorenulls=True).over(so_far).alias(f"{n}_before") for n, p in points.items()],
        *[F.last(p, ignorenulls=True).over(to_come).alias(f"{n}_after") for n, p in points.items()],
    )
    # Each stored hour also stands for the missing ones up to the next, unless the gap is too long.
    until = F.when(F.col("following") - F.col("t") <= gap, F.greatest("t", F.col("following") - MICROS_PER_HOUR)).otherwise(F.col("t"))
    grid = known.withColumn("at", F.explode(F.sequence("t", until, F.lit(MICROS_PER_HOUR)))).where(F.floor(F.col("at") / block) == F.col("block"))
    filled = sum((_own(n).isNull() & _on_line(n, gap).isNotNull()).cast("int") for n in POLLUTANT_NAMES)
    return grid.select(*STATION, F.timestamp_micros("at").alias("hour_start"), *[_on_line(n, gap).alias(n) for n in POLLUTANT_NAMES], filled.alias("filled"))


def _blend(shares: tuple[float, float, float]) -> Column:
    last, week, mean = shares
    blend = F.col("last_known") * last + F.col("week_mean") * week + F.col("long_mean") * mean
    return F.when(blend > 0, blend).when(blend.isNotNull(), 0.0)


def pm10_forecast(df: DataFrame, start: dt.datetime, tz: str = FEED_TZ) -> DataFrame:
    """Day-ahead PM10 forecast of every station reading from ``start`` on, with the actual value.

    ``last_known`` is the station's newest value at least a day old.  The forecast
    blends it with the station's means of the week before and of all time before.
    Of the possible blends, the one with the smallest mean error up to a day
    before ``start`` is taken, so nothing younger than a day is ever used.  A station
    without older values gets the mean of all stations.
    """
    readings = usable_pm10(air_dedup(df), tz).groupBy(*STATION, "event_time").agg(F.avg("pm10").alias("actual"))
    order = Window.partitionBy(*STATION).orderBy(F.unix_micros("event_time"))
    past = order.rangeBetween(Window.unboundedPreceding, -MICROS_PER_DAY)
    older = order.rangeBetween(Window.unboundedPreceding, -8 * MICROS_PER_DAY - 1)
    in_week = F.count("actual").over(past) - F.count("actual").over(older)
    week_sum = F.sum("actual").over(past) - F.coalesce(F.sum("actual").over(older), F.lit(0.0))
    last = F.last("actual").over(past)
    rows = readings.select(
        *STATION, "event_time", "actual", last.alias("last_known"),
        F.coalesce(F.when(in_week > 0, week_sum / in_week), last).alias("week_mean"), F.avg("actual").over(past).alias("long_mean"),
    ).checkpoint()

    known = F.col("event_time") <= F.lit(start - dt.timedelta(days=1))
    errors = [F.round(F.avg(F.when(known, F.abs(F.col("actual") - _blend(b)))), 6).alias(str(i)) for i, b in enumerate(BLENDS)]
    # One row: the error of each blend, and the mean of all stations so far.
    seen = rows.agg(F.struct(*errors).alias("errors"), F.avg(F.when(known, F.col("actual"))).alias("mean")).first()
    measured = [(e, b) for e, b in zip(seen.errors, BLENDS) if e is not None]
    best = min(measured)[1] if measured else LAST_VALUE
    if seen.mean is not None:
        otherwise = F.lit(max(seen.mean, 0.0))
    else:
        first = rows.agg(F.min(F.struct("event_time", "actual"))).scalar()
        otherwise = F.when(F.unix_micros("event_time") - F.unix_micros(first["event_time"]) >= MICROS_PER_DAY, F.greatest(F.lit(0.0), first["actual"]))
    return rows.where(F.col("event_time") >= F.lit(start)).select(*STATION, "event_time", "actual", "last_known", F.coalesce(_blend(best), otherwise).alias("forecast"))
