"""Patterns in the search log: follow-ups, rising and seasonal keywords, and links to the air.

All jobs here start from sparse counts or single links, never from a grid of
keywords and days.  A busy user or keyword is combined in each task or split by
time before anything is ordered.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedspark.functions.keywords import normal_form_key, normalize_keyword
from feedspark.functions.numbers import decimal_value
from feedspark.functions.times import FEED_TZ, local_date, week_monday
from feedspark.operators.air import air_dedup, with_event_time
from feedspark.operators.rows import head_per_group, union_batches
from feedspark.operators.search import searches_deduped

FOLLOWUP_MINUTES = 30
RISING_WEEKS = 4


def keyword_days(log: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Searches of each keyword (normal form) on each day that has any: keyword, day, searches."""
    rows = searches_deduped(log.select("search_id", "searched_at", "keyword"), ["searched_at", "keyword"])
    per_raw = rows.groupBy(local_date("searched_at", tz).alias("day"), "keyword").agg(F.count(F.lit(1)).alias("n"))
    normal = per_raw.where(F.col("keyword").isNotNull()).withColumn("keyword", normalize_keyword("keyword"))
    return normal.groupBy("keyword", "day").agg(F.sum("n").alias("searches"))


def keyword_followups(log: DataFrame, minutes: int = FOLLOWUP_MINUTES) -> DataFrame:
    """How often one keyword is searched right after another: keyword, next_keyword, times, users.

    A follow-up is a user's very next search, at most ``minutes`` later, with
    another normal form.  Each user's searches are cut into blocks of that length;
    a block also gets the first search of the next one, so however busy a user
    is, a task orders one block at a time.  Anonymous searches are left out.
    """
    length = minutes * 60_000_000
    rows = searches_deduped(log.where(F.col("user_id").isNotNull()), ["user_id", "searched_at", "keyword"])
    rows = rows.select("user_id", F.unix_micros("searched_at").alias("t"), "search_id", F.coalesce("keyword", F.lit("")).alias("keyword"))
    rows = rows.withColumn("block", F.floor(F.col("t") / F.lit(length)))
    heads = rows.groupBy("user_id", "block").agg(F.min(F.struct("t", "search_id", "keyword")).alias("head"))
    carried = heads.select("user_id", "head.*", (F.col("block") - 1).alias("block"), F.lit(True).alias("carried"))
    within = Window.partitionBy("user_id", "block").orderBy("t", "search_id")
    following = union_batches(rows.withColumn("carried", F.lit(False)), carried).select(
        "user_id", "keyword", "t", "carried", F.lead("keyword").over(within).alias("next_keyword"), F.lead("t").over(within).alias("next_t")
    )
    linked = following.where(~F.col("carried") & (F.col("next_t") - F.col("t") <= length))
    # Spellings are combined for each user first, so the normal form is computed for few rows.
    per_user = linked.groupBy("user_id", "keyword", "next_keyword").agg(F.count(F.lit(1)).alias("n"))
    normal = per_user.select("user_id", normal_form_key("keyword").alias("keyword"), normal_form_key("next_keyword").alias("next_keyword"), "n")
    per_user = normal.where(F.col("keyword") != F.col("next_keyword")).groupBy("keyword", "next_keyword", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("keyword", "next_keyword").agg(F.sum("n").alias("times"), F.count(F.lit(1)).alias("users"))


def rising_keywords(log: DataFrame, k: int = 10, weeks: int = RISING_WEEKS, tz: str = FEED_TZ) -> DataFrame:
    """The ``k`` keywords of each week that rose most above their mean of the ``weeks`` before.

    Returns week_start, rank, keyword, searches and rise.  Weeks without searches
    count as 0 without being built: a keyword's window spans the weeks it has.  The
    log's first ``weeks`` weeks have nothing to compare with and are left out.
    """
    weekly = keyword_days(log, tz).groupBy("keyword", week_monday("day").alias("week_start")).agg(F.sum("searches").alias("searches"))
    before = Window.partitionBy("keyword").orderBy(F.unix_date("week_start")).rangeBetween(-7 * weeks, -1)
    rise = F.col("searches") - F.coalesce(F.sum("searches").over(before), F.lit(0)) / F.lit(float(weeks))
    first = log.select(F.date_add(week_monday(local_date(F.min("searched_at"), tz)), 7 * weeks)).scalar()
    rising = weekly.withColumn("rise", rise).where((F.col("rise") > 0) & (F.col("week_start") >= first))
    return head_per_group(rising, ["week_start"], [F.col("rise").desc(), "keyword"], k, "rank").select("week_start", "rank", "keyword", "searches", "rise")


def daily_air(readings: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Mean PM10 of each day over distinct readings: day, air."""
    rows = with_event_time(air_dedup(readings), tz).select(local_date("event_time", tz).alias("day"), decimal_value("pm10Value").alias("pm10"))
    return rows.where("day is not null and pm10 is not null").groupBy("day").agg(F.avg("pm10").alias("air"))


def keyword_air_correlation(log: DataFrame, days: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Pearson's coefficient of each keyword's daily searches and the day's air: keyword, searches, correlation.

    ``days`` (day, air) lists the days to compare, one row each.  Days without
    searches enter through the totals, so only days with searches are read.
    The coefficient is null where the searches or the air never change.
    """
    days = days.checkpoint()
    # One row over the compared days; the days themselves are as few as the calendar has.
    every = days.agg(F.count("air").alias("n"), F.avg("air").alias("mean"), F.min("air").alias("low"), F.max("air").alias("high")).first()
    near = days.select("day", (F.col("air") - F.lit(every.mean or 0.0)).alias("apart"))
    spread = near.select(F.sum(F.col("apart") * F.col("apart"))).scalar()
    x = F.col("searches").cast("double")
    sums = keyword_days(log, tz).join(F.broadcast(near), "day").groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.sum(x * x).alias("squares"), F.sum(x * F.col("apart")).alias("together"),
        F.count(F.lit(1)).alias("days"), F.min("searches").alias("low"), F.max("searches").alias("high"),
    )
    changes = ((F.col("days") < every.n) | (F.col("low") < F.col("high"))) & F.lit((every.low or 0) < (every.high or 0))
    own = F.col("squares") - F.col("searches").cast("double") * F.col("searches") / F.lit(float(every.n or 1))
    return sums.select("keyword", "searches", F.when(changes, F.col("together") / F.sqrt(own * spread)).alias("correlation"))


def keyword_seasons(log: DataFrame, year: int, tz: str = FEED_TZ) -> DataFrame:
    """The shortest stretch of ``year`` that holds half of each keyword's searches.

    Returns keyword, searches, season_start, season_end and season_searches.  Of
    equally short stretches the one with the most searches wins, then the
    earliest.  A keyword has at most one row a day; its running totals are one array,
    in which each day's stretch ends at the first total that is half higher.
    """
    days = keyword_days(log, tz).where(F.year("day") == year)
    order = Window.partitionBy("keyword").orderBy("day")
    total = Window.partitionBy("keyword")
    days = days.select("keyword", "day", "searches", F.sum("searches").over(order).alias("reached"), F.sum("searches").over(total).alias("all"))
    # The latest start for each end: the last day whose earlier searches leave half to this stretch.
    starts = F.collect_list(F.struct("day", (F.col("reached") - F.col("searches")).alias("earlier"))).over(order)
    fitting = F.filter(starts, lambda s: 2 * (F.col("reached") - s["earlier"]) >= F.col("all"))
    stretch = days.withColumn("start", F.element_at(F.when(F.size(fitting) > 0, fitting), -1)).where("start is not null")
    held = F.col("reached") - F.col("start.earlier")
    best = F.min(F.struct(F.date_diff("day", "start.day").alias("length"), (-held).alias("least"), F.col("start.day").alias("first"), F.col("day").alias("last"), held.alias("held")))
    out = stretch.groupBy("keyword").agg(F.first("all").alias("searches"), best.alias("best"))
    return out.select("keyword", "searches", F.col("best.first").alias("season_start"), F.col("best.last").alias("season_end"), F.col("best.held").alias("season_searches"))


def keyword_lead_lag(log: DataFrame, leaders: list[str], year: int, most_days: int = 28, tz: str = FEED_TZ) -> DataFrame:
    """By how many days each keyword's searches in ``year`` follow those of ``leaders``: keyword, searches, lag_days, correlation.

    ``lag_days`` is the shift, up to ``most_days`` either way, at which the daily
    searches go best together (Pearson); it is negative for keywords that run
    ahead.  Near ties go to the smallest shift, then the positive one.  The leading
    series has one number a day, so its standardised shifts are a small table, and each
    keyword needs one sum per shift over the days on which it was searched.
    """
    days = keyword_days(log, tz).checkpoint()
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    span = dt.timedelta(days=most_days)
    leading = days.where(F.col("keyword").isin(leaders) & F.col("day").between(first - span, last + span))
    level = {r.day: float(r.n) for r in leading.groupBy("day").agg(F.sum("searches").alias("n")).collect()}  # a row a day
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    lags = sorted(range(-most_days, most_days + 1), key=lambda lag: (abs(lag), -lag))
    shifted = []
    for lag in lags:
        series = [level.get(day - dt.timedelta(days=lag), 0.0) for day in dates]
        mean = math.fsum(series) / len(series)
        size = math.sqrt(math.fsum((v - mean) ** 2 for v in series))
        shifted.append([(v - mean) / size if min(series) < max(series) else None for v in series])
    shifts = log.sparkSession.createDataFrame(list(zip(dates, map(list, zip(*shifted)))), "day date, shifts array<double>")

    x = F.col("searches").cast("double")
    sums = days.where(~F.col("keyword").isin(leaders)).join(F.broadcast(shifts), "day").groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.sum(x * x).alias("squares"), F.count(F.lit(1)).alias("days"), F.min("searches").alias("low"),
        F.max("searches").alias("high"), F.array(*[F.sum(x * F.col("shifts")[i]) for i in range(len(lags))]).alias("together"),
    )
    changes = (F.col("days") < len(dates)) | (F.col("low") < F.col("high"))
    own = F.sqrt(F.col("squares") - F.col("searches").cast("double") * F.col("searches") / len(dates))
    found = sums.select("keyword", "searches", F.when(changes, F.transform("together", lambda s: s / own)).alias("fits"))
    found = found.withColumn("correlation", F.array_max("fits"))
    near = F.transform("fits", lambda f: F.coalesce(f >= F.col("correlation") - 1e-9, F.lit(False)))
    place = F.array_position(near, True).cast("int")
    lag_days = F.when(place > 0, F.element_at(F.array(*map(F.lit, lags)), F.when(place > 0, place)))
    return found.select("keyword", "searches", lag_days.alias("lag_days"), "correlation")
