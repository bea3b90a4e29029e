"""Search-trend requests and responses.

Requests are rows of a spec table (dates, time unit, keyword groups, audience).
Responses are landed POST answers: ``results`` holds one titled series per
keyword group.  Everything is expressed with Spark's JSON and higher-order
array functions; series are flattened with ``posexplode`` so group and point
order survive as ``group_pos`` and ``pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions.keywords import hangul_pattern, normal_form_key
from feedspark.functions.times import FEED_TZ, local_date
from feedspark.operators.responses import (
    BAD_STATUS,
    NO_BODY,
    NO_RESULTS,
    NOT_JSON,
    OK,
    is_json,
    parse_responses,
    status_gate,
    status_ok,
)
from feedspark.operators.search import MAX_GROUPS, MAX_KEYWORDS, date_range_filter, match_normal_forms, normalize_device, period_of, searches_deduped

#: What is read of a trend answer, level by level: results, points, then their values.
TREND_BODY = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])
RESULT = "title string, data array<string>"
POINT = "period string, ratio double"

REQUEST_FIELDS = ("startDate", "endDate", "timeUnit", "keywordGroups", "device", "ages", "gender")

# Request rules of the trend service.
EARLIEST_START = "2016-01-01"
DEVICES = ("", "pc", "mo")
AGE_CODES = tuple(str(a) for a in range(1, 12))
GENDERS = ("", "m", "f")

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


# ---------------------------------------------------------------- requests


def build_request_body(specs: DataFrame) -> DataFrame:
    """One JSON request body per spec row: request_id, body.

    Arrays keep their order and repeats; strings are kept exactly.  Null
    members are left out of the object.
    """
    return specs.select("request_id", F.to_json(F.struct(*REQUEST_FIELDS)).alias("body"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == "")


def _all(arr: Column, pred) -> Column:
    """True when ``pred`` holds for every element (null counts as false); true for an empty array."""
    return F.coalesce(F.forall(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def request_rules(start: Column, end: Column, unit: Column, groups: Column, device: Column, ages: Column, gender: Column):
    """(reason, passes) pairs in the order they are checked."""
    start_d = F.when(start.rlike(_DATE_TEXT), F.try_to_date(start, "yyyy-MM-dd"))
    end_d = F.when(end.rlike(_DATE_TEXT), F.try_to_date(end, "yyyy-MM-dd"))
    return [
        ("bad_start_date", start_d.isNotNull()),
        ("bad_end_date", end_d.isNotNull()),
        ("start_before_2016", start_d >= F.lit(EARLIEST_START).cast("date")),
        ("start_after_end", start_d <= end_d),
        ("bad_time_unit", unit.isin(*("date", "week", "month"))),
        ("group_count", F.size(groups).between(1, MAX_GROUPS)),
        ("blank_group_name", _all(groups, lambda g: ~_blank(g["groupName"]))),
        ("keyword_count", _all(groups, lambda g: F.size(g["keywords"]).between(1, MAX_KEYWORDS))),
        ("blank_keyword", _all(groups, lambda g: _all(g["keywords"], lambda k: ~_blank(k)))),
        ("bad_device", device.isNull() | device.isin(*DEVICES)),
        ("bad_ages", ages.isNull() | _all(ages, lambda a: a.isin(*AGE_CODES))),
        ("bad_gender", gender.isNull() | gender.isin(*GENDERS)),
    ]


def validate_requests(specs: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason`` (the first failed rule, null when valid)."""
    rules = request_rules(*(F.col(c) for c in REQUEST_FIELDS))
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return specs.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def tag_title(df: DataFrame, title: Column | str) -> DataFrame:
    """Put a series title on every row: a literal, or a column of the parent record."""
    return df.withColumn("title", title if isinstance(title, Column) else F.lit(title))


# --------------------------------------------------------------- responses


def classify_trend_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (bad_status, no_body, not_json, no_results, ok) and ``results``."""
    b = F.col("body")
    parsed = parse_responses(responses, TREND_BODY, on_error="null", strict=False, out="_doc").withColumn("_texts", F.col("_doc.results"))
    outcome = (
        F.when(~status_ok("status"), F.lit(BAD_STATUS))
        .when(b.isNull() | (F.length(b) == 0), F.lit(NO_BODY))
        .when(F.col("_texts").isNotNull(), F.lit(OK))
        .when(~is_json(b), F.lit(NOT_JSON))
        .otherwise(F.lit(NO_RESULTS))
    )
    series = F.transform(F.transform("_texts", lambda text: F.from_json(text, RESULT)), _with_points)
    return parsed.withColumn("outcome", outcome).withColumn("results", F.when(F.col("outcome") == OK, series)).drop("_doc", "_texts")


def _with_points(result: Column) -> Column:
    """A result with each element of its data read as a point; a ratio that is no number is null."""
    return F.struct(result["title"].alias("title"), F.transform(result["data"], lambda text: F.from_json(text, POINT)).alias("data"))


def point_count(results: Column) -> Column:
    """Total number of points over all results (absent data arrays count 0)."""
    return F.aggregate(
        results, F.lit(0).cast("bigint"), lambda acc, r: acc + F.when(r["data"].isNull(), 0).otherwise(F.size(r["data"]))
    )


def accepted_results(responses: DataFrame, keep=()) -> DataFrame:
    """One row per result of every accepted response: ``keep``, group_pos, result."""
    checked = classify_trend_responses(status_gate(responses))
    return checked.select(*keep, F.posexplode_outer("results").alias("group_pos", "result")).where("group_pos is not null")


def series_points(results: DataFrame, keep=(), first_n: int | None = None) -> DataFrame:
    """Flatten results into points: ``keep``, group_pos, pos, title, period, ratio.

    ``first_n`` keeps only the first points of each series; the array is
    sliced before exploding, so no window or sort is needed.
    """
    data = F.col("result.data")
    if first_n is not None:
        data = F.slice(data, 1, first_n)
    titled = tag_title(results, F.col("result.title"))
    exploded = titled.select(*keep, "group_pos", "title", F.posexplode_outer(data).alias("pos", "p")).where("pos is not null")
    return exploded.select(
        *keep,
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("pos").cast("int").alias("pos"),
        "title",
        F.col("p.period").alias("period"),
        F.col("p.ratio").alias("ratio"),
    )


def peak_periods(results: DataFrame, keep=()) -> DataFrame:
    """Peak of every series: the largest ratio and its period (smallest period on ties).

    Computed inside each row with array functions, so a long series costs no
    shuffle.
    """
    data = F.col("result.data")
    numeric = F.filter(data, lambda p: p["ratio"].isNotNull() & ~F.isnan(p["ratio"]))
    best = F.array_min(F.transform(numeric, lambda p: F.struct((-p["ratio"]).alias("neg"), p["period"].alias("period"))))
    return results.where(F.size(numeric) > 0).select(
        *keep,
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("result.title").alias("title"),
        best["period"].alias("peak_period"),
        (-best["neg"]).alias("peak_ratio"),
        F.size(data).cast("bigint").alias("points"),
    )


def _first_points(data: Column) -> Column:
    """Points with a period and a finite ratio, by period; of those that repeat a period the first."""
    placed = F.transform(data, lambda p, i: F.struct(p["period"].alias("period"), i.alias("pos"), p["ratio"].alias("ratio")))
    return F.array_sort(F.filter(placed, lambda p: p["period"].isNotNull() & (F.abs(p["ratio"]) < float("inf"))))


def relative_to_anchor(responses: DataFrame, anchor: str, keep=()) -> DataFrame:
    """Each series of an answer divided by the series titled ``anchor`` in the same answer.

    Columns: ``keep``, group_pos, title, period, relative.  Periods that the anchor
    lacks, or has without a positive ratio, are left out, as are answers without
    it.  Both series lie in one row, so they are joined by a map there, without a shuffle.
    """
    answers = classify_trend_responses(status_gate(responses)).select(*keep, "results")
    titled = F.transform("results", lambda r: F.coalesce(r["title"].rlike(rf"(?U)^\s*{hangul_pattern(anchor)}\s*\z"), F.lit(False)))
    series = F.transform("results", lambda r: F.struct(r["title"].alias("title"), _first_points(r["data"]).alias("points")))
    firsts = lambda s: F.filter(s["points"], lambda p, i: (i == 0) | (F.get(s["points"], i - 1)["period"] != p["period"]))
    answers = answers.select(*keep, F.array_position(titled, True).cast("int").alias("at"), series.alias("series")).where("at > 0")
    answers = answers.select(*keep, "at", F.transform("series", lambda s: F.struct(s["title"].alias("title"), firsts(s).alias("points"))).alias("series"))
    measure = F.filter(F.element_at("series", F.col("at"))["points"], lambda p: p["ratio"] > 0)
    measures = F.map_from_entries(F.transform(measure, lambda p: F.struct(p["period"], p["ratio"])))
    others = answers.select(*keep, "at", measures.alias("measures"), F.posexplode("series").alias("group_pos", "s")).where("group_pos <> at - 1")
    points = others.select(*keep, F.col("group_pos").cast("int").alias("group_pos"), F.col("s.title").alias("title"), "measures", F.explode("s.points").alias("p"))
    relative = F.col("p.ratio") / F.try_element_at("measures", F.col("p.period"))
    return points.select(*keep, "group_pos", "title", F.col("p.period").alias("period"), relative.alias("relative")).where("relative is not null")


def unanswered_requests(specs: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid specs without any usable answer: request_id, attempts, last_attempt.

    An answer is usable when its status is 200 and its body has an array of
    results, even an empty one.  Answers are combined per request before they meet the specs.
    """
    checked = classify_trend_responses(responses.select("request_id", "fetched_at", "status", "body"))
    tried = checked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"), F.max(F.col("outcome") == OK).alias("served")
    )
    open_ = validate_requests(specs).where("is_valid").select("request_id").join(tried, "request_id", "left").where("served is null or not served")
    return open_.select("request_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt")


# ------------------------------------------------------- batch evaluation


def spec_keywords(valid_specs: DataFrame) -> DataFrame:
    """(request_id, group_pos, title, keyword) of valid specs, keywords in normal form, once per group."""
    groups = valid_specs.select("request_id", F.posexplode("keywordGroups").alias("group_pos", "g"))
    words = groups.select(
        "request_id", F.col("group_pos").cast("int").alias("group_pos"), F.col("g.groupName").alias("title"),
        F.explode("g.keywords").alias("raw"),
    )
    return words.withColumn("keyword", normal_form_key("raw")).drop("raw").distinct()


#: Requests whose answers one task puts together.
REQUESTS_PER_TASK = 500


def evaluate_requests(specs: DataFrame, log: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Answer every valid spec from the raw log: request_id, group_pos, title, period, hits, ratio.

    The log is first reduced to counts per raw keyword, day and audience
    (device, age band, gender), then to one daily series per keyword and audience
    that any spec asks for.  Specs pick their days from these series, so the work
    grows with the answers.  The spec table grows with the data, so the joins are
    left to adaptive execution, which broadcasts only what it measured as small.
    A series stays one map of days until it is with its request: a task then
    spreads the days of a fixed number of requests, however many there are.
    """
    valid = validate_requests(specs).where("is_valid")
    s = valid.select(
        "request_id",
        F.try_to_date("startDate", "yyyy-MM-dd").alias("start_day"),
        F.try_to_date("endDate", "yyyy-MM-dd").alias("end_day"),
        "timeUnit",
        F.when(F.col("device") != "", F.col("device")).alias("f_device"),
        F.when(F.size("ages") > 0, F.col("ages")).alias("f_ages"),
        F.when(F.col("gender") != "", F.col("gender")).alias("f_gender"),
    )
    ages = F.array_join(F.array_sort(F.array_distinct("f_ages")), ",")
    audience = F.concat_ws("/", *(F.coalesce(c, F.lit("all")) for c in (F.col("f_device"), ages, F.col("f_gender"))))
    keywords = spec_keywords(valid)
    rows = log.select("search_id", "searched_at", "keyword", "device", "age_code", "gender")
    # The days any valid spec can ask for: two scalars from the spec table,
    # pushed to the log scan as a range so row groups outside it are skipped.
    span = s.agg(F.min("start_day").alias("lo"), F.max("end_day").alias("hi"), F.count(F.lit(1)).alias("requests")).first()
    if span.lo is None:
        rows = rows.limit(0)
    else:
        rows = date_range_filter(rows, "searched_at", span.lo.isoformat(), span.hi.isoformat(), tz)
    searches = searches_deduped(rows, ["searched_at", "keyword", "device", "age_code", "gender"])
    counted = searches.groupBy(
        local_date("searched_at", tz).alias("day"),
        "keyword",
        normalize_device("device").alias("device"),
        "age_code",
        "gender",
    ).agg(F.count(F.lit(1)).alias("n"))
    asked = keywords.join(s, "request_id").withColumn("audience", audience)
    # One daily series per keyword and audience, however many requests share it.
    distinct = asked.select("keyword", "audience", "f_device", "f_ages", "f_gender").dropDuplicates(["keyword", "audience"])
    daily = match_normal_forms(counted, distinct.withColumn("asked", F.col("keyword"))).where(
        (F.col("f_device").isNull() | (F.col("device") == F.col("f_device")))
        & (F.col("f_ages").isNull() | F.coalesce(F.array_contains("f_ages", F.col("age_code")), F.lit(False)))
        & (F.col("f_gender").isNull() | (F.col("gender") == F.col("f_gender")))
    ).groupBy(F.col("asked").alias("keyword"), "audience", "day").agg(F.sum("n").alias("n"))
    by_day = daily.groupBy("keyword", "audience").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("days"))
    within = F.map_filter("days", lambda day, n: day.between(F.col("start_day"), F.col("end_day")))
    found = asked.join(by_day, ["keyword", "audience"]).select("request_id", "group_pos", "title", "timeUnit", within.alias("days"))
    found = found.repartition(span.requests // REQUESTS_PER_TASK + 1, "request_id")
    hit = found.select("request_id", "group_pos", "title", "timeUnit", F.explode("days").alias("day", "n"))
    hit = hit.withColumn("period", period_of(F.col("day"), F.col("timeUnit")))
    series = hit.groupBy("request_id", "group_pos", "title", "period").agg(F.sum("n").cast("bigint").alias("hits"))
    w = Window.partitionBy("request_id")
    return series.withColumn("ratio", F.lit(100.0) * F.col("hits") / F.max("hits").over(w))
