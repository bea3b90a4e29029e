"""Air-quality jobs over the landed responses and the stored readings table.

Each job takes ``(spark, data_dir)``: it reads ``air_responses`` or
``air_readings`` from ``data_dir`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions.numbers import decimal_value
from feedspark.functions.times import local_date
from feedspark.operators import air as A
from feedspark.operators.responses import (
    AIR_BODY,
    OK,
    accepted_air_items,
    classify_air_responses,
    parse_responses,
    status_gate,
)
from feedspark.sources.tables import read_table

SEOUL = "서울"  # the province the feed's single-province request asks for (Seoul)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_responses")


def seoul_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every Seoul station from the accepted landed responses."""
    items = accepted_air_items(_responses(spark, data_dir).select("status", "body"))
    return A.air_project(A.region_filter(items, [SEOUL]))


def air_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response with its outcome and, when usable, its item count."""
    checked = classify_air_responses(_responses(spark, data_dir).select("response_id", "status", "body"))
    return checked.select(
        "response_id", "outcome", F.when(F.col("outcome") == OK, F.size("items")).cast("int").alias("item_count")
    )


def air_status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with status exactly 200, all columns unchanged."""
    return status_gate(_responses(spark, data_dir), on_error="drop")


def air_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages (of 100 rows) needed per province, from the latest reported total.

    The total of a province comes from its accepted response with the latest
    fetch time (the largest total on a tie); pages 1..ceil(total/100).
    """
    responses = _responses(spark, data_dir).select("params", "fetched_at", "status", "body")
    parsed = parse_responses(status_gate(responses), AIR_BODY, on_error="null", strict=False)
    page = F.col("doc.response.body")
    accepted = parsed.select(F.col("params")["sidoName"].alias("sidoName"), "fetched_at", page.alias("page")).where("page.items is not null")
    accepted = accepted.select("sidoName", "fetched_at", F.expr("try_cast(page.totalCount AS DOUBLE)").alias("total"))
    latest = (
        accepted.where(F.col("sidoName").isNotNull())
        .groupBy("sidoName")
        .agg(F.max(F.struct("fetched_at", "total")).alias("latest"))
        .select("sidoName", F.ceil(F.col("latest.total") / F.lit(100)).cast("int").alias("pages"))
        .where(F.col("pages") >= 1)
    )
    return latest.select(
        "sidoName", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page_no"), F.lit(100).alias("num_rows")
    )


def air_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with the instant of its Korean wall-clock hour."""
    return A.with_event_time(A.air_project(_readings(spark, data_dir)))


def air_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its five text readings as doubles."""
    return A.numeric_readings(_readings(spark, data_dir))


def air_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each identical stored reading."""
    return A.air_dedup(_readings(spark, data_dir))


def air_page_slice(spark: SparkSession, data_dir: str, page_no: int = 1, num_rows: int = 100) -> DataFrame:
    """One page of the stored readings in the feed's order (newest first)."""
    return A.page_slice(A.air_project(_readings(spark, data_dir)), A.air_page_order(), page_no, num_rows)


def air_latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_per_station(_readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.conflicting_readings(_readings(spark, data_dir))


def missing_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_reading_report(_readings(spark, data_dir))


def station_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_hour_gaps(_readings(spark, data_dir))


def pm10_exceedance_hours(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    return A.pm10_exceedance_hours(_readings(spark, data_dir), threshold)


def pm10_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of bad air at each station: when PM10 was above 80, for how long, and how high."""
    return A.pm10_episodes(_readings(spark, data_dir))


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that read high or low against the rest of their province, as faulty or badly placed sensors do."""
    return A.station_bias(_readings(spark, data_dir))


def pm10_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pm10_quantiles(_readings(spark, data_dir))


def station_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_daily_means(_readings(spark, data_dir))


def sido_hourly_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sido_hourly_pm10(_readings(spark, data_dir))


def pm10_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pm10_rolling_mean(_readings(spark, data_dir), hours=24)


def station_pm10_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_pm10_rank(_readings(spark, data_dir))


def sido_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sido_station_coverage(_readings(spark, data_dir))


def pm10_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pm10_diurnal_profile(_readings(spark, data_dir))



FEED_ITEM_FIELDS = ("dataTime", "sidoName", "stationName", "mangName", "pm25Value")


def _feed_items(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    """Records of accepted responses, the given fields as sent, with the response id."""
    responses = _responses(spark, data_dir).select("response_id", "status", "body")
    return accepted_air_items(responses, item_fields=fields, keep=("response_id",))


def pm25_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean PM2.5 per station from the landed responses (the readings table does not keep it).

    Records repeated across re-fetches count once: distinct (sidoName,
    stationName, dataTime, pm25Value) with a full station key and event time.
    """
    items = _feed_items(spark, data_dir, ("dataTime", "sidoName", "stationName", "pm25Value"))
    rows = A.keyed_readings(items.select("dataTime", "sidoName", "stationName", "pm25Value").distinct())
    rows = rows.withColumn("pm25", decimal_value("pm25Value")).withColumn("day", local_date("event_time"))
    return rows.groupBy("sidoName", "stationName", "day").agg(
        F.avg("pm25").alias("pm25_mean"), F.count("pm25").alias("readings"), F.count(F.lit(1)).alias("records")
    )


def khai_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours per province, Korean calendar day and integrated air-quality grade.

    The grade is the feed's khaiGrade text as sent (null is its own bucket).  A
    station-hour fetched again counts once per grade it was sent with.  ``share``
    is the fraction of the province-day's station-hours in the grade.  Both steps
    are hash aggregates with map-side partial counts, so a province holding most
    readings is reduced in every task before the shuffle.
    """
    items = _feed_items(spark, data_dir, ("dataTime", "sidoName", "stationName", "khaiGrade"))
    hours = A.keyed_readings(items).select("sidoName", "stationName", "event_time", "khaiGrade").distinct()
    counts = hours.groupBy("sidoName", local_date("event_time").alias("day"), "khaiGrade").agg(
        F.count(F.lit(1)).alias("station_hours"), F.count_distinct("stationName").alias("stations")
    )
    # One window row per grade of a province-day: a handful of rows per partition.
    day = Window.partitionBy("sidoName", "day")
    return counts.withColumn("share", F.col("station_hours") / F.sum("station_hours").over(day))


LATE_MINUTES = 60  # a station-hour first fetched more than this long after its hour counts as late


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon the feed delivers each station-hour, per province and Korean day.

    For every station-hour in accepted responses, the delay is the time from
    its hour to the first fetch that carried it, in minutes.  Per province and
    day: station-hours, mean and largest delay, hours first seen more than
    ``LATE_MINUTES`` late, and extra copies delivered by later fetches.
    """
    responses = _responses(spark, data_dir).select("fetched_at", "status", "body")
    items = accepted_air_items(responses, item_fields=("dataTime", "sidoName", "stationName"), keep=("fetched_at",))
    first = A.keyed_readings(items).groupBy("sidoName", "stationName", "event_time").agg(
        F.min("fetched_at").alias("first_fetch"), F.count(F.lit(1)).alias("copies")
    )
    # Delays stay exact integer microseconds until the one division per output value.
    delay_us = F.unix_micros("first_fetch") - F.unix_micros("event_time")
    per_day = (
        first.withColumn("delay_us", delay_us)
        .groupBy("sidoName", local_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("station_hours"),
            F.sum("delay_us").alias("_sum"),
            F.count("delay_us").alias("_n"),
            F.max("delay_us").alias("_max"),
            F.sum(F.when(F.col("delay_us") > LATE_MINUTES * 60_000_000, 1).otherwise(0)).alias("late_hours"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
    )
    return per_day.select(
        "sidoName",
        "day",
        "station_hours",
        F.when(F.col("_n") > 0, F.col("_sum") / (F.col("_n") * F.lit(60_000_000.0))).alias("mean_delay_minutes"),
        (F.col("_max") / F.lit(60_000_000.0)).alias("max_delay_minutes"),
        "late_hours",
        "extra_copies",
    )


def pm10_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours whose PM10 the feed flagged (maintenance, bad data, link failure), per station and flag.

    A flag is the feed's pm10Flag text; unflagged hours are left out.  A
    station-hour fetched again with the same flag counts once.
    """
    items = _feed_items(spark, data_dir, ("dataTime", "sidoName", "stationName", "pm10Flag"))
    flagged = A.keyed_readings(items.where(F.col("pm10Flag").isNotNull()))
    hours = flagged.select("sidoName", "stationName", "pm10Flag", "event_time").distinct()
    return hours.groupBy("sidoName", "stationName", "pm10Flag").agg(
        F.count(F.lit(1)).alias("station_hours"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station seen in accepted responses: network types, first and last reading, responses."""
    items = A.keyed_readings(_feed_items(spark, data_dir, FEED_ITEM_FIELDS))
    return items.groupBy("sidoName", "stationName").agg(
        F.min("mangName").alias("network"),
        F.count_distinct("mangName").alias("networks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_distinct("response_id").alias("responses"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the result of each job above, over the landed
# tables registered as views under their own names.  The tests compare every
# job with its statement.

# Instant of the feed's 'yyyy-MM-dd HH:mm' Korean wall-clock text; '24:00' is next-day midnight.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(dataTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
      AND try_strptime(substr(dataTime, 1, 10), '%Y-%m-%d') IS NOT NULL
      AND ((TRY_CAST(substr(dataTime, 12, 2) AS INT) <= 23 AND TRY_CAST(substr(dataTime, 15, 2) AS INT) <= 59)
           OR substr(dataTime, 12, 5) = '24:00')
    THEN timezone('Asia/Seoul', CAST(try_strptime(substr(dataTime, 1, 10), '%Y-%m-%d') AS TIMESTAMP)
         + to_hours(TRY_CAST(substr(dataTime, 12, 2) AS BIGINT))
         + to_minutes(TRY_CAST(substr(dataTime, 15, 2) AS BIGINT))) END"""


def decimal_sql(column: str) -> str:
    """DuckDB expression: trimmed text parsed as a plain decimal, else null."""
    t = rf"regexp_replace({column}, '^\s+|\s+$', '', 'g')"
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST({t} AS DOUBLE) END)"


AIR_COLUMNS_SQL = "dataTime, sidoName, stationName, so2Value, coValue, o3Value, no2Value, pm10Value"

# Records of response.body.items of every response that is one complete JSON document.
ITEMS_SQL = r"""items AS (
    SELECT response_id, status, fetched_at, unnest(json_extract(body, '$.response.body.items[*]')) AS it
    FROM air_responses
    WHERE json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY')"""

ITEM_COLUMNS_SQL = """json_extract_string(it, '$.dataTime') AS dataTime, json_extract_string(it, '$.sidoName') AS sidoName,
    json_extract_string(it, '$.stationName') AS stationName, json_extract_string(it, '$.so2Value') AS so2Value,
    json_extract_string(it, '$.coValue') AS coValue, json_extract_string(it, '$.o3Value') AS o3Value,
    json_extract_string(it, '$.no2Value') AS no2Value, json_extract_string(it, '$.pm10Value') AS pm10Value"""

SEOUL_READINGS_SQL = f"""WITH {ITEMS_SQL},
rows AS (SELECT {ITEM_COLUMNS_SQL} FROM items WHERE status = 200)
SELECT * FROM rows WHERE sidoName = '서울'"""

AIR_RESPONSE_CHECK_SQL = """SELECT response_id,
    CASE WHEN status IS NULL OR status <> 200 THEN 'bad_status'
         WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body, '$.response.body.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
         ELSE 'ok' END AS outcome,
    CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.response.body.items') AS INT) END AS item_count
FROM air_responses"""

STATUS_GATE_SQL = "SELECT * FROM air_responses WHERE status = 200"

AIR_REQUEST_PLAN_SQL = """WITH ok AS (
    SELECT params['sidoName'] AS sidoName, fetched_at,
           TRY_CAST(json_extract_string(body, '$.response.body.totalCount') AS DOUBLE) AS total
    FROM air_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'),
latest AS (
    SELECT sidoName, total, row_number() OVER (PARTITION BY sidoName ORDER BY fetched_at DESC, total DESC NULLS LAST) AS rn
    FROM ok WHERE sidoName IS NOT NULL)
SELECT sidoName, CAST(p AS INT) AS page_no, 100 AS num_rows
FROM latest, unnest(generate_series(1, CAST(ceil(total / 100) AS BIGINT))) AS t(p)
WHERE rn = 1 AND ceil(total / 100) >= 1"""

AIR_EVENT_TIME_SQL = f"SELECT {AIR_COLUMNS_SQL}, {EVENT_TIME_SQL} AS event_time FROM air_readings"

AIR_NUMERIC_VALUES_SQL = f"""SELECT dataTime, sidoName, stationName, {decimal_sql('so2Value')} AS so2,
    {decimal_sql('coValue')} AS co, {decimal_sql('o3Value')} AS o3, {decimal_sql('no2Value')} AS no2,
    {decimal_sql('pm10Value')} AS pm10
FROM air_readings"""

AIR_DEDUP_SQL = f"SELECT DISTINCT {AIR_COLUMNS_SQL} FROM air_readings"

AIR_PAGE_SLICE_SQL = f"""SELECT * FROM (
    SELECT {AIR_COLUMNS_SQL}, CAST(row_number() OVER (ORDER BY dataTime DESC NULLS FIRST, sidoName NULLS FIRST,
        stationName NULLS FIRST, so2Value NULLS FIRST, coValue NULLS FIRST, o3Value NULLS FIRST,
        no2Value NULLS FIRST, pm10Value NULLS FIRST) AS INT) AS position
    FROM air_readings)
WHERE position BETWEEN 1 AND 100"""

_KEYED = f"""keyed AS (
    SELECT * FROM (SELECT {AIR_COLUMNS_SQL}, {EVENT_TIME_SQL} AS event_time FROM air_readings)
    WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL)"""

AIR_LATEST_PER_STATION_SQL = f"""WITH {_KEYED}
SELECT sidoName, stationName, event_time AS latest_time, so2Value, coValue, o3Value, no2Value, pm10Value FROM (
    SELECT *, row_number() OVER (PARTITION BY sidoName, stationName ORDER BY event_time DESC,
        so2Value DESC NULLS LAST, coValue DESC NULLS LAST, o3Value DESC NULLS LAST,
        no2Value DESC NULLS LAST, pm10Value DESC NULLS LAST) AS rn
    FROM keyed)
WHERE rn = 1"""

CONFLICTING_READINGS_SQL = f"""WITH {_KEYED},
versions AS (
    SELECT sidoName, stationName, event_time, so2Value, coValue, o3Value, no2Value, pm10Value, count(*) AS n
    FROM keyed GROUP BY ALL)
SELECT sidoName, stationName, event_time, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM versions GROUP BY sidoName, stationName, event_time HAVING count(*) >= 2"""


def _missing(column: str, name: str) -> str:
    return f"CAST(sum(CASE WHEN {decimal_sql(column)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {name}_missing"


MISSING_READING_REPORT_SQL = f"""SELECT sidoName, stationName, count(*) AS rows, {_missing('so2Value', 'so2')},
    {_missing('coValue', 'co')}, {_missing('o3Value', 'o3')}, {_missing('no2Value', 'no2')}, {_missing('pm10Value', 'pm10')}
FROM air_readings GROUP BY sidoName, stationName"""

STATION_HOUR_GAPS_SQL = f"""WITH {_KEYED},
spans AS (
    SELECT sidoName, stationName, min(event_time) AS first_time, max(event_time) AS last_time,
           count(DISTINCT event_time) AS observed
    FROM keyed GROUP BY sidoName, stationName)
SELECT sidoName, stationName, first_time, last_time,
       CAST((epoch_us(last_time) - epoch_us(first_time)) // 3600000000 + 1 AS BIGINT) AS expected, observed,
       CAST((epoch_us(last_time) - epoch_us(first_time)) // 3600000000 + 1 - observed AS BIGINT) AS missing
FROM spans"""

_USABLE = f"""usable AS (
    SELECT * FROM (SELECT {AIR_COLUMNS_SQL}, {EVENT_TIME_SQL} AS event_time, {decimal_sql('pm10Value')} AS pm10 FROM air_readings)
    WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL AND pm10 IS NOT NULL)"""

_DISTINCT_USABLE = f"""usable AS (
    SELECT * FROM (SELECT {AIR_COLUMNS_SQL}, {EVENT_TIME_SQL} AS event_time, {decimal_sql('pm10Value')} AS pm10
                   FROM (SELECT DISTINCT {AIR_COLUMNS_SQL} FROM air_readings))
    WHERE sidoName IS NOT NULL AND event_time IS NOT NULL AND pm10 IS NOT NULL)"""

PM10_EXCEEDANCE_HOURS_SQL = f"""WITH {_USABLE}
SELECT sidoName, stationName, strftime(timezone('Asia/Seoul', event_time), '%Y-%m') AS month,
       count(DISTINCT event_time) AS hours_observed,
       count(DISTINCT CASE WHEN pm10 > 80 THEN event_time END) AS hours_over
FROM usable GROUP BY ALL"""

PM10_EPISODES_SQL = f"""WITH {_USABLE},
h AS (SELECT sidoName, stationName, event_time, max(pm10) AS pm10 FROM usable GROUP BY ALL),
f AS (
    SELECT *, coalesce(lag(pm10) OVER w <= 80 OR event_time - lag(event_time) OVER w > INTERVAL 24 HOUR, TRUE) AS fresh
    FROM h WINDOW w AS (PARTITION BY sidoName, stationName ORDER BY event_time)),
r AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY sidoName, stationName ORDER BY event_time) AS episode FROM f WHERE pm10 > 80)
SELECT sidoName, stationName, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS hours, max(pm10) AS peak_pm10
FROM r GROUP BY sidoName, stationName, episode"""

STATION_BIAS_SQL = f"""WITH {_USABLE},
h AS (SELECT sidoName, stationName, event_time, avg(pm10) AS pm10 FROM (SELECT DISTINCT * FROM usable) GROUP BY ALL),
d AS (
    SELECT a.sidoName, a.stationName, a.pm10 - median(b.pm10) AS apart
    FROM h a JOIN h b ON a.sidoName = b.sidoName AND a.event_time = b.event_time AND a.stationName <> b.stationName
    GROUP BY a.sidoName, a.stationName, a.event_time, a.pm10)
SELECT sidoName, stationName, count(*) AS hours, avg(apart) AS bias, avg(abs(apart)) AS spread FROM d GROUP BY ALL"""

STATION_DAILY_MEANS_SQL = f"""WITH d AS (
    SELECT * FROM (SELECT {AIR_COLUMNS_SQL}, {EVENT_TIME_SQL} AS event_time FROM (SELECT DISTINCT {AIR_COLUMNS_SQL} FROM air_readings))
    WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL)
SELECT sidoName, stationName, CAST(timezone('Asia/Seoul', event_time) AS DATE) AS day,
       avg({decimal_sql('so2Value')}) AS so2_mean, avg({decimal_sql('coValue')}) AS co_mean,
       avg({decimal_sql('o3Value')}) AS o3_mean, avg({decimal_sql('no2Value')}) AS no2_mean,
       avg({decimal_sql('pm10Value')}) AS pm10_mean, count(*) AS readings
FROM d GROUP BY ALL"""

SIDO_HOURLY_PM10_SQL = f"""WITH {_DISTINCT_USABLE}
SELECT sidoName, event_time, avg(pm10) AS pm10_mean, count(DISTINCT stationName) AS stations
FROM usable GROUP BY sidoName, event_time"""

PM10_ROLLING_24H_SQL = f"""WITH {_DISTINCT_USABLE},
per_hour AS (
    SELECT sidoName, stationName, event_time, sum(pm10) AS s, count(*) AS c
    FROM usable WHERE stationName IS NOT NULL GROUP BY ALL)
SELECT sidoName, stationName, event_time, sum(s) OVER w / sum(c) OVER w AS pm10_24h, CAST(sum(c) OVER w AS BIGINT) AS samples
FROM per_hour
WINDOW w AS (PARTITION BY sidoName, stationName ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

STATION_PM10_RANK_SQL = f"""WITH {_USABLE},
per_station AS (SELECT sidoName, event_time, stationName, max(pm10) AS pm10 FROM usable GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY sidoName, event_time ORDER BY pm10 DESC) AS INT) AS rank FROM per_station"""

SIDO_STATION_COVERAGE_SQL = f"""WITH {_DISTINCT_USABLE}
SELECT sidoName, strftime(timezone('Asia/Seoul', event_time), '%Y-%m') AS month,
       count(DISTINCT stationName) AS stations, count(*) AS readings
FROM usable WHERE stationName IS NOT NULL GROUP BY ALL"""

PM10_DIURNAL_PROFILE_SQL = f"""WITH {_DISTINCT_USABLE}
SELECT sidoName, CAST(hour(timezone('Asia/Seoul', event_time)) AS INT) AS hour, avg(pm10) AS pm10_mean, count(*) AS readings
FROM usable GROUP BY ALL"""

_FEED_ITEMS_SQL = r"""items AS (
    SELECT response_id, unnest(json_extract(body, '$.response.body.items[*]')) AS it
    FROM air_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'),
fields AS (
    SELECT response_id, json_extract_string(it, '$.dataTime') AS dataTime, json_extract_string(it, '$.sidoName') AS sidoName,
           json_extract_string(it, '$.stationName') AS stationName, json_extract_string(it, '$.mangName') AS mangName,
           json_extract_string(it, '$.pm25Value') AS pm25Value, json_extract_string(it, '$.khaiGrade') AS khaiGrade
    FROM items)"""

PM25_DAILY_MEANS_SQL = f"""WITH {_FEED_ITEMS_SQL},
d AS (SELECT DISTINCT dataTime, sidoName, stationName, pm25Value FROM fields),
k AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM d)
SELECT sidoName, stationName, CAST(timezone('Asia/Seoul', event_time) AS DATE) AS day,
       avg({decimal_sql('pm25Value')}) AS pm25_mean, count({decimal_sql('pm25Value')}) AS readings, count(*) AS records
FROM k WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

STATION_REGISTRY_SQL = f"""WITH {_FEED_ITEMS_SQL},
k AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM fields)
SELECT sidoName, stationName, min(mangName) AS network, count(DISTINCT mangName) AS networks,
       min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT response_id) AS responses
FROM k WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

KHAI_GRADE_DISTRIBUTION_SQL = f"""WITH {_FEED_ITEMS_SQL},
k AS (SELECT DISTINCT sidoName, stationName, {EVENT_TIME_SQL} AS event_time, khaiGrade FROM fields),
c AS (SELECT sidoName, CAST(timezone('Asia/Seoul', event_time) AS DATE) AS day, khaiGrade,
             count(*) AS station_hours, count(DISTINCT stationName) AS stations
      FROM k WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, station_hours / sum(station_hours) OVER (PARTITION BY sidoName, day) AS share FROM c"""

FEED_FRESHNESS_SQL = f"""WITH items AS (
    SELECT fetched_at, unnest(json_extract(body, '$.response.body.items[*]')) AS it
    FROM air_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'),
fields AS (
    SELECT fetched_at, json_extract_string(it, '$.dataTime') AS dataTime, json_extract_string(it, '$.sidoName') AS sidoName,
           json_extract_string(it, '$.stationName') AS stationName
    FROM items),
k AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM fields),
f AS (SELECT sidoName, stationName, event_time, min(fetched_at) AS first_fetch, count(*) AS copies
      FROM k WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
d AS (SELECT *, epoch_us(first_fetch) - epoch_us(event_time) AS delay_us FROM f)
SELECT sidoName, CAST(timezone('Asia/Seoul', event_time) AS DATE) AS day, count(*) AS station_hours,
       CASE WHEN count(delay_us) > 0 THEN CAST(sum(delay_us) AS DOUBLE) / (count(delay_us) * 60000000.0) END AS mean_delay_minutes,
       max(delay_us) / 60000000.0 AS max_delay_minutes,
       sum(CASE WHEN delay_us > 3600000000 THEN 1 ELSE 0 END) AS late_hours, sum(copies - 1) AS extra_copies
FROM d GROUP BY 1, 2"""

PM10_FLAG_REPORT_SQL = f"""WITH items AS (
    SELECT unnest(json_extract(body, '$.response.body.items[*]')) AS it
    FROM air_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'),
fields AS (
    SELECT json_extract_string(it, '$.dataTime') AS dataTime, json_extract_string(it, '$.sidoName') AS sidoName,
           json_extract_string(it, '$.stationName') AS stationName, json_extract_string(it, '$.pm10Flag') AS pm10Flag
    FROM items),
k AS (SELECT DISTINCT sidoName, stationName, pm10Flag, {EVENT_TIME_SQL} AS event_time FROM fields WHERE pm10Flag IS NOT NULL)
SELECT sidoName, stationName, pm10Flag, count(*) AS station_hours, min(event_time) AS first_time, max(event_time) AS last_time
FROM k WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3"""
