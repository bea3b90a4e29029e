"""Operators over the stored air-quality readings table.

The readings table has no key: runs appended identical rows more than once,
re-fetches appended a second version of a station-hour, and one station can
hold a large share of all rows.  Every aggregation here is a hash aggregate
with a map-side partial step, so a hot station or province is combined before
the shuffle; the one window job with an unbounded per-station frame (the
rolling mean) splits each station by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.functions.numbers import POLLUTANT_COLUMNS, POLLUTANT_NAMES, decimal_value
from feedspark.functions.times import FEED_TZ, local_date, local_hour, month_text, wall_text_to_instant
from feedspark.operators.responses import AIR_COLUMNS
from feedspark.operators.runs import equal_runs

POLLUTION_COLUMNS = ("sidoName", "so2Value", "coValue", "o3Value", "no2Value", "pm10Value")
STATION = ("sidoName", "stationName")

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def air_project(df: DataFrame) -> DataFrame:
    """The eight columns of the readings table, in the feed's order."""
    return df.select(*AIR_COLUMNS)


def pollutant_project(df: DataFrame) -> DataFrame:
    """The six columns of the pollution table (no time, no station)."""
    return df.select(*POLLUTION_COLUMNS)


def region_filter(df: DataFrame, regions, column: str = "sidoName") -> DataFrame:
    """Rows whose province is one of ``regions``, compared exactly."""
    return df.where(F.col(column).isin(list(regions)))


def with_event_time(df: DataFrame, tz: str = FEED_TZ, out: str = "event_time") -> DataFrame:
    """Add the instant of the feed's wall-clock ``dataTime`` text."""
    return df.withColumn(out, wall_text_to_instant("dataTime", tz))


def with_numbers(df: DataFrame, names=POLLUTANT_NAMES, columns=POLLUTANT_COLUMNS) -> DataFrame:
    """Add one double column per pollutant parsed from its text reading."""
    return df.withColumns({n: decimal_value(c) for n, c in zip(names, columns)})


def numeric_readings(df: DataFrame) -> DataFrame:
    """The three key columns plus the five readings as doubles."""
    return df.select(
        "dataTime", "sidoName", "stationName", *[decimal_value(c).alias(n) for n, c in zip(POLLUTANT_NAMES, POLLUTANT_COLUMNS)]
    )


def air_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight columns (nulls equal)."""
    return air_project(df).distinct()


def page_slice(df: DataFrame, order_by: list[Column], page_no: int = 1, num_rows: int = 100) -> DataFrame:
    """Rows at positions (page_no-1)*num_rows+1 .. page_no*num_rows under ``order_by``.

    The order must be total up to rows that are interchangeable.  Spark runs
    this as a per-partition top-k followed by one merge of at most
    ``page_no * num_rows`` rows, never a full sort.  ``position`` is 1-based.
    """
    if page_no < 1 or num_rows < 1:
        raise ValueError("page_no and num_rows must be positive")
    start = (page_no - 1) * num_rows
    page = df.orderBy(*order_by).offset(start).limit(num_rows)
    # The page holds at most num_rows rows, so numbering it in one partition is bounded.
    numbered = page.withColumn("position", (F.row_number().over(Window.orderBy(*order_by)) + F.lit(start)).cast("int"))
    return numbered


def air_page_order() -> list[Column]:
    """The feed's paging order: newest hour first, then every column ascending, nulls first."""
    return [F.col("dataTime").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in AIR_COLUMNS[1:]]


def keyed_readings(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Readings with an event time and a full station key (sidoName, stationName, event_time)."""
    return with_event_time(df, tz).where(
        F.col("sidoName").isNotNull() & F.col("stationName").isNotNull() & F.col("event_time").isNotNull()
    )


def latest_per_station(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """The newest reading of every station, its five values taken from one row."""
    latest = F.max(F.struct("event_time", *POLLUTANT_COLUMNS)).alias("latest")
    return (
        keyed_readings(df, tz)
        .groupBy(*STATION)
        .agg(latest)
        .select(*STATION, F.col("latest.event_time").alias("latest_time"), *[F.col(f"latest.{c}").alias(c) for c in POLLUTANT_COLUMNS])
    )


def conflicting_readings(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Station-hours stored with two or more distinct sets of the five values."""
    key = [*STATION, "event_time"]
    versions = keyed_readings(df, tz).groupBy(*key, *POLLUTANT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def missing_reading_report(df: DataFrame) -> DataFrame:
    """Per station as stored: row count and, per pollutant, rows without a usable number."""
    missing = [
        F.sum(F.when(decimal_value(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"{n}_missing")
        for n, c in zip(POLLUTANT_NAMES, POLLUTANT_COLUMNS)
    ]
    return df.groupBy(*STATION).agg(F.count(F.lit(1)).alias("rows"), *missing)


def station_hour_gaps(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """First and last hour of every station, and how many hours between them are missing."""
    # One row per station-hour first, so the distinct count is a plain count.
    hours = keyed_readings(df, tz).select(*STATION, "event_time").distinct()
    spans = hours.groupBy(*STATION).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("observed"),
    )
    expected = (
        F.floor((F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(_MICROS_PER_HOUR)) + F.lit(1)
    ).cast("bigint")
    return spans.select(
        *STATION, "first_time", "last_time", expected.alias("expected"), "observed", (expected - F.col("observed")).alias("missing")
    )


def usable_pm10(df: DataFrame, tz: str = FEED_TZ, need_station: bool = True) -> DataFrame:
    """Rows with province, event time and a PM10 number (and station, unless not needed)."""
    out = with_event_time(df, tz).withColumn("pm10", decimal_value("pm10Value"))
    cond = F.col("sidoName").isNotNull() & F.col("event_time").isNotNull() & F.col("pm10").isNotNull()
    if need_station:
        cond = cond & F.col("stationName").isNotNull()
    return out.where(cond)


def pm10_exceedance_hours(df: DataFrame, threshold: float = 80.0, tz: str = FEED_TZ) -> DataFrame:
    """Per station and month: hours observed, and hours with PM10 above ``threshold``."""
    per_hour = (
        usable_pm10(df, tz)
        .withColumn("month", month_text(local_date("event_time", tz)))
        .groupBy(*STATION, "month", "event_time")
        .agg(F.max("pm10").alias("pm10_max"))
    )
    return per_hour.groupBy(*STATION, "month").agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.sum(F.when(F.col("pm10_max") > F.lit(threshold), 1).otherwise(0)).cast("bigint").alias("hours_over"),
    )


def pm10_episodes(df: DataFrame, threshold: float = 80.0, gap_hours: int = 24, tz: str = FEED_TZ) -> DataFrame:
    """Longest runs of a station's hours with PM10 above ``threshold``: start_time, end_time, hours, peak_pm10.

    An hour at or below the threshold ends an episode, and so does a gap in the
    data above ``gap_hours``.
    """
    per_hour = usable_pm10(df, tz).groupBy(*STATION, "event_time").agg(F.max("pm10").alias("peak_pm10"))
    runs = equal_runs(per_hour.withColumn("over", F.col("peak_pm10") > threshold), list(STATION), "event_time", ["over"], gap_hours, "peak_pm10")
    return runs.where("over").select(*STATION, F.col("start").alias("start_time"), F.col("end").alias("end_time"), F.col("rows").alias("hours"), "peak_pm10")


def station_bias(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """How far each station's PM10 lies from the median of its province's other stations: hours, bias, spread.

    A province's hour has one value per station, so its sorted list is as short as
    the network.  Leaving a station out moves the middle by one place at most.
    """
    per_hour = usable_pm10(air_dedup(df), tz).groupBy("sidoName", "event_time", "stationName").agg(F.avg("pm10").alias("pm10"))
    hours = per_hour.groupBy("sidoName", "event_time").agg(F.array_sort(F.collect_list(F.struct("pm10", "stationName"))).alias("sorted")).where(F.size("sorted") > 1)
    others = F.size("sorted") - 1

    def apart(own: Column, at: Column) -> Column:
        middle = [F.floor(place / 2).cast("int") for place in (others - 1, others)]
        low, high = (F.get("sorted", F.when(k < at, k).otherwise(k + 1))["pm10"] for k in middle)
        return F.struct(own["stationName"].alias("stationName"), (own["pm10"] - (low + high) / 2).alias("apart"))

    compared = hours.select("sidoName", F.inline(F.transform("sorted", apart)))
    return compared.groupBy(*STATION).agg(F.count("apart").alias("hours"), F.avg("apart").alias("bias"), F.avg(F.abs("apart")).alias("spread"))


def pm10_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile PM10 per province over distinct rows.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the count) and merges partial summaries, so a large province
    costs no more memory than a small one.
    """
    nums = air_dedup(df).withColumn("pm10", decimal_value("pm10Value")).where(
        F.col("sidoName").isNotNull() & F.col("pm10").isNotNull()
    )
    q = F.percentile_approx("pm10", [0.5, 0.9], accuracy)
    return nums.groupBy("sidoName").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "sidoName", "readings", F.col("q")[0].alias("pm10_p50"), F.col("q")[1].alias("pm10_p90")
    )


def station_daily_means(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Daily mean of each pollutant per station, by the ``tz`` calendar day, over distinct rows."""
    rows = with_numbers(keyed_readings(air_dedup(df), tz)).withColumn("day", local_date("event_time", tz))
    means = [F.avg(n).alias(f"{n}_mean") for n in POLLUTANT_NAMES]
    return rows.groupBy(*STATION, "day").agg(*means, F.count(F.lit(1)).alias("readings"))


def sido_hourly_pm10(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Province-wide mean PM10 per hour and the number of stations reporting."""
    rows = usable_pm10(air_dedup(df), tz, need_station=False)
    return rows.groupBy("sidoName", "event_time").agg(
        F.avg("pm10").alias("pm10_mean"), F.count_distinct("stationName").alias("stations")
    )


def pm10_diurnal_profile(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Mean PM10 by hour of day per province over distinct rows."""
    rows = usable_pm10(air_dedup(df), tz, need_station=False).withColumn("hour", local_hour("event_time", tz))
    return rows.groupBy("sidoName", "hour").agg(F.avg("pm10").alias("pm10_mean"), F.count(F.lit(1)).alias("readings"))


def sido_station_coverage(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Per province and month: stations with a usable PM10 reading, and distinct rows."""
    rows = usable_pm10(air_dedup(df), tz).withColumn("month", month_text(local_date("event_time", tz)))
    return rows.groupBy("sidoName", "month").agg(
        F.count_distinct("stationName").alias("stations"), F.count(F.lit(1)).alias("readings")
    )


def station_pm10_rank(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Dense rank of stations by PM10 (worst first) within each province and hour."""
    per_station = usable_pm10(df, tz).groupBy("sidoName", "event_time", "stationName").agg(F.max("pm10").alias("pm10"))
    w = Window.partitionBy("sidoName", "event_time").orderBy(F.col("pm10").desc())
    return per_station.withColumn("rank", F.dense_rank().over(w).cast("int"))


def pm10_rolling_mean(df: DataFrame, hours: int = 24, tz: str = FEED_TZ) -> DataFrame:
    """Mean PM10 of each station over the trailing window (t - hours, t] at every hour it reported.

    Rows are first combined per station-hour (sum, count).  To keep a station
    with a large share of rows from landing in one task, each station is split
    into day-long blocks: a block holds its own hours plus a copy of the
    previous ``hours`` worth of hours as context, so every window is complete
    within one block.
    """
    span = hours * _MICROS_PER_HOUR
    block = max(span, _MICROS_PER_DAY)
    per_hour = (
        usable_pm10(air_dedup(df), tz)
        .groupBy(*STATION, "event_time")
        .agg(F.sum("pm10").alias("s"), F.count(F.lit(1)).alias("c"))
        .withColumn("t", F.unix_micros("event_time"))
        .withColumn("own_block", F.floor(F.col("t") / F.lit(block)))
    )
    # Each hour serves its own block and, as context, the next one.
    spread = per_hour.withColumn("block", F.explode(F.array(F.col("own_block"), F.col("own_block") + 1)))
    w = Window.partitionBy(*STATION, "block").orderBy("t").rangeBetween(-(span - 1), 0)
    rolled = spread.select(
        *STATION,
        "event_time",
        "block",
        "own_block",
        F.sum("s").over(w).alias("ws"),
        F.sum("c").over(w).alias("wc"),
    ).where(F.col("block") == F.col("own_block"))
    return rolled.select(*STATION, "event_time", (F.col("ws") / F.col("wc")).alias("pm10_24h"), F.col("wc").cast("bigint").alias("samples"))
