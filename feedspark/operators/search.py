"""Search-log operators: de-duplication, keyword groups and trend series.

The search log redelivers some events (identical copies sharing a
``search_id``), keywords arrive in many spellings, and one keyword holds a
large share of all rows.  The jobs here therefore:

* project and filter first, so the Parquet scan reads only the needed columns
  and skips row groups outside the date range;
* de-duplicate on ``search_id`` with a hash aggregate (an even shuffle, since
  ids are unique);
* count by the *raw* keyword before normalising, so the Python normal-form UDF
  sees each distinct raw keyword of a group once and a hot keyword is
  pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions.keywords import normal_form_key, normalize_keyword
from feedspark.functions.times import FEED_TZ, day_bounds_utc, local_date, month_first, week_monday
from feedspark.operators.rows import head_per_group

TIME_UNITS = ("date", "week", "month")
# A trend request holds at most 5 keyword groups of at most 20 keywords each.
MAX_GROUPS = 5
MAX_KEYWORDS = 20


@dataclass(frozen=True)
class TrendRequest:
    """A search-trend query: date range, time unit, keyword groups and audience."""

    start_date: str
    end_date: str
    time_unit: str = "date"
    groups: tuple[tuple[str, tuple[str, ...]], ...] = ()
    device: str | None = None
    ages: tuple[str, ...] | None = None
    gender: str | None = None
    tz: str = field(default=FEED_TZ)


def searches_deduped(log: DataFrame, columns) -> DataFrame:
    """One row per ``search_id`` carrying ``columns``.

    Redelivered copies are identical, so this is a distinct over the projected
    columns: a hash aggregate that drops copies within each task before the
    shuffle, which hashes on every column and so spreads evenly.
    """
    cols = [c for c in columns if c != "search_id"]
    return log.select("search_id", *cols).distinct()


def normalize_device(device: Column | str = "device") -> Column:
    """Device code lower-cased and trimmed; an empty result becomes null."""
    d = F.lower(F.regexp_replace(F.col(device) if isinstance(device, str) else device, r"(?U)^\s+|\s+$", ""))
    return F.when(d != "", d)


def period_of(day: Column, time_unit: Column | str) -> Column:
    """The period a day falls in: itself, its ISO-week Monday or its month's first day."""
    unit = F.lit(time_unit) if isinstance(time_unit, str) else time_unit
    return (
        F.when(unit == "date", day)
        .when(unit == "week", week_monday(day))
        .when(unit == "month", month_first(day))
    )


def keyword_group_table(spark: SparkSession, request: TrendRequest) -> DataFrame:
    """(group_pos, title, keyword) rows of a request, keywords in normal form, repeats removed.

    A keyword in two groups appears once per group.  The request's limits
    (``MAX_GROUPS`` groups of ``MAX_KEYWORDS`` keywords) bound the table, which
    is what lets the jobs broadcast it.
    """
    from feedspark.functions.keywords import normal_form

    if len(request.groups) > MAX_GROUPS or any(len(k) > MAX_KEYWORDS for _t, k in request.groups):
        raise ValueError(f"a trend request holds at most {MAX_GROUPS} groups of {MAX_KEYWORDS} keywords")

    rows = sorted(
        {(pos, title, normal_form(k)) for pos, (title, keywords) in enumerate(request.groups) for k in keywords}
    )
    schema = T.StructType(
        [
            T.StructField("group_pos", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("keyword", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def date_range_filter(df: DataFrame, ts_col: str, start: str, end: str, tz: str = FEED_TZ) -> DataFrame:
    """Rows whose ``tz`` calendar day of instant ``ts_col`` lies in [start, end], both days included.

    A UTC range on the raw column goes first, so Parquet can skip row groups;
    the exact calendar-day test follows it.
    """
    lo, hi = day_bounds_utc(start, end, tz)
    rows = df if lo is None else df.where(F.col(ts_col) >= F.lit(lo))
    rows = rows if hi is None else rows.where(F.col(ts_col) < F.lit(hi))
    day = local_date(ts_col, tz)
    return rows.where((day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date")))


def audience_filter(df: DataFrame, device: str | None = None, ages=None, gender: str | None = None) -> DataFrame:
    """Searches from one device (lower-cased, trimmed), age bands and gender; None or empty means all."""
    if device:
        df = df.where(normalize_device("device") == F.lit(device))
    if ages:
        df = df.where(F.col("age_code").isin(list(ages)))
    if gender:
        df = df.where(F.col("gender") == F.lit(gender))
    return df


def request_filtered_log(log: DataFrame, request: TrendRequest, extra=()) -> DataFrame:
    """Searches inside the request's days and audience, de-duplicated, with their day."""
    cols = ["search_id", "searched_at", "keyword", "device", "age_code", "gender", *extra]
    rows = date_range_filter(log.select(*dict.fromkeys(cols)), "searched_at", request.start_date, request.end_date, request.tz)
    rows = audience_filter(rows, request.device, request.ages, request.gender).withColumn("day", local_date("searched_at", request.tz))
    keep = ["day", "keyword", "device", "age_code", "gender", *extra]
    return searches_deduped(rows.select("search_id", *dict.fromkeys(keep)), keep)


def match_normal_forms(counted: DataFrame, targets: DataFrame) -> DataFrame:
    """Join rows keyed by a raw ``keyword`` to every ``targets`` row whose
    ``keyword`` (a normal form) equals the raw keyword's normal form.

    ``counted`` is already combined by raw keyword, so the normal form is computed
    for few rows and the log is read once.  The result drops the keyword column.
    """
    return counted.withColumn("keyword", normal_form_key("keyword")).join(targets, "keyword").drop("keyword")


def match_groups(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach every group holding the row's keyword (raw ``keyword`` column).

    ``groups`` comes from one request, at most 5 groups of 20 keywords, so it
    is broadcast.
    """
    return match_normal_forms(counted, F.broadcast(groups))


def keyword_group_join(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach ``group_pos`` and ``title`` of every group holding each row's keyword.

    Exact match on normal forms; a keyword in two groups gives two rows, a
    keyword repeated in one group gives one.
    """
    return match_groups(log, groups.dropDuplicates(["group_pos", "title", "keyword"]))


def trend_by_period(matched: DataFrame, day_col: str = "day", time_unit: str = "date", count_col: str | None = None) -> DataFrame:
    """Hits per group and period (day, ISO-week Monday or month start); periods without hits are omitted."""
    hits = F.sum(count_col) if count_col else F.count(F.lit(1))
    periods = matched.withColumn("period", period_of(F.col(day_col), time_unit))
    return periods.groupBy("group_pos", "title", "period").agg(hits.cast("bigint").alias("hits"))


def keyword_trend(log: DataFrame, request: TrendRequest) -> DataFrame:
    """Hits per group title and period for one request (days without hits omitted)."""
    spark = log.sparkSession
    searches = request_filtered_log(log, request)
    per_raw = searches.groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("n"))
    matched = keyword_group_join(per_raw, keyword_group_table(spark, request))
    return trend_by_period(matched, "day", request.time_unit, count_col="n")


def keyword_group_shares(log: DataFrame, request: TrendRequest) -> DataFrame:
    """Hits per group title, period and member keyword (normal form), with the
    member's share of its group's hits in that period.

    Counts are combined by raw keyword and day before matching, like
    ``keyword_trend``.  The share window covers one group and period, so at
    most ``MAX_KEYWORDS`` rows.
    """
    spark = log.sparkSession
    searches = request_filtered_log(log, request)
    per_raw = searches.groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("n"))
    members = keyword_group_table(spark, request).withColumn("member", F.col("keyword"))
    matched = keyword_group_join(per_raw, members)
    counts = matched.groupBy("title", period_of(F.col("day"), request.time_unit).alias("period"), "member").agg(
        F.sum("n").cast("bigint").alias("hits")
    )
    group_period = Window.partitionBy("title", "period")
    return counts.select(
        "title",
        "period",
        F.col("member").alias("keyword"),
        "hits",
        (F.col("hits") / F.sum("hits").over(group_period)).alias("share"),
    )


def with_ratio(series: DataFrame, partition_by=()) -> DataFrame:
    """ratio = 100 * hits / the largest hits of the request (per ``partition_by``).

    The frame of a request's series is bounded by its groups times its periods.
    """
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy(F.lit(0))
    return series.withColumn("ratio", F.lit(100.0) * F.col("hits") / F.max("hits").over(w))


def audience_breakdown(log: DataFrame, request: TrendRequest) -> DataFrame:
    """Searches per group title, device, age band and gender for one request."""
    spark = log.sparkSession
    searches = request_filtered_log(log, request).withColumn("device", normalize_device("device"))
    per_raw = searches.groupBy("keyword", "device", "age_code", "gender").agg(F.count(F.lit(1)).alias("n"))
    matched = match_groups(per_raw, keyword_group_table(spark, request))
    return matched.groupBy("title", "device", "age_code", "gender").agg(F.sum("n").cast("bigint").alias("searches"))


def distinct_searchers_daily(log: DataFrame, request: TrendRequest) -> DataFrame:
    """Per group title and day: distinct users and matching searches."""
    spark = log.sparkSession
    searches = request_filtered_log(log, request, extra=("user_id",))
    per_user = searches.groupBy("keyword", "day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    matched = match_groups(per_user, keyword_group_table(spark, request))
    return matched.groupBy("title", F.col("day").alias("period")).agg(
        F.count_distinct("user_id").alias("searchers"), F.sum("n").cast("bigint").alias("searches")
    )


def keyword_counts(log: DataFrame) -> DataFrame:
    """Searches per keyword normal form over the whole log."""
    per_raw = searches_deduped(log.select("search_id", "keyword"), ["keyword"]).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n")
    )
    normal = per_raw.where(F.col("keyword").isNotNull()).withColumn("keyword", normalize_keyword("keyword"))
    return normal.groupBy("keyword").agg(F.sum("n").cast("bigint").alias("searches"))


def top_keywords_daily(log: DataFrame, k: int = 10, tz: str = FEED_TZ) -> DataFrame:
    """The ``k`` most searched keyword normal forms of every day (ties by keyword)."""
    rows = searches_deduped(log.select("search_id", "searched_at", "keyword"), ["searched_at", "keyword"])
    per_raw = rows.groupBy(local_date("searched_at", tz).alias("day"), "keyword").agg(F.count(F.lit(1)).alias("n"))
    normal = per_raw.where(F.col("keyword").isNotNull()).withColumn("keyword", normalize_keyword("keyword"))
    daily = normal.groupBy("day", "keyword").agg(F.sum("n").cast("bigint").alias("searches"))
    return head_per_group(daily, ["day"], [F.col("searches").desc(), "keyword"], k, "rank").select("day", "rank", "keyword", "searches")


def late_arrivals(log: DataFrame, late_after_seconds: int = 3600, tz: str = FEED_TZ) -> DataFrame:
    """Per day: searches, those logged more than ``late_after_seconds`` late, and the largest delay."""
    rows = searches_deduped(log.select("search_id", "searched_at", "logged_at"), ["searched_at", "logged_at"])
    delay = F.unix_micros("logged_at") - F.unix_micros("searched_at")
    return rows.groupBy(local_date("searched_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum(F.when(delay > F.lit(late_after_seconds * 1_000_000), 1).otherwise(0)).cast("bigint").alias("late"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def distinct_searchers_monthly(log: DataFrame, lg_k: int = 14, tz: str = FEED_TZ) -> DataFrame:
    """Estimated distinct users per keyword normal form and month.

    Each task builds a HyperLogLog sketch per raw keyword and month; sketches
    of one normal form are unioned, so memory per group is fixed however hot
    the keyword.  Small counts are exact (the sketch keeps a list of hashes).
    """
    rows = log.select("searched_at", "keyword", "user_id").where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull())
    month = F.date_format(local_date("searched_at", tz), "yyyy-MM")
    per_raw = rows.groupBy("keyword", month.alias("month")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    normal = per_raw.withColumn("keyword", normalize_keyword("keyword"))
    merged = normal.groupBy("keyword", "month").agg(F.hll_union_agg("sk").alias("sk"))
    return merged.select("keyword", "month", F.hll_sketch_estimate("sk").cast("bigint").alias("searchers"))
