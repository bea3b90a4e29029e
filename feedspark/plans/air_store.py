"""Air ingestion into stored tables: append, read back, partition and merge.

Stored tables are Parquet folders.  A job that writes first checkpoints its
validated input into the shared checkpoint folder, so every response is
checked before the first row is written, a lost executor recomputes from the
checkpoint rather than from the raw bodies, and each table write is a single
job whose files appear only when it commits: rows of one response are written
all or none.

The public ``*_job`` functions take explicit paths; the ``(spark, data_dir)``
functions run them on the landed tables with fresh folders under
``spark.checkpoint.dir`` and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions.times import FEED_TZ, local_date, utc_day, wall_text_to_instant
from feedspark.operators import air as A
from feedspark.operators.responses import AIR_COLUMNS, OK, accepted_air_items, classify_air_responses, unnest_records
from feedspark.operators.rows import union_batches
from feedspark.operators.runs import equal_runs
from feedspark.plans.air_quality import AIR_COLUMNS_SQL, EVENT_TIME_SQL, ITEM_COLUMNS_SQL, ITEMS_SQL
from feedspark.session import checkpoint_root, run_folder
from feedspark.sources.keyed_table import merge_latest
from feedspark.sources.tables import append_table, read_stored, read_table

AIR_TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in AIR_COLUMNS])
POLLUTION_TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in A.POLLUTION_COLUMNS])


def _validated(responses: DataFrame) -> DataFrame:
    """Classified responses, materialised in the shared checkpoint folder."""
    checkpoint_root(responses.sparkSession)
    checked = classify_air_responses(responses).select("response_id", "outcome", "items")
    return checked.checkpoint(eager=True)


def air_ingest_job(responses: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate landed air responses, quarantine rejects, append accepted rows.

    Rejected responses go to ``quarantine`` with ``response_id`` and
    ``reason``; the records of accepted responses are appended to the readings
    table at ``table`` in one write.  Returns the whole table read back.
    """
    checked = _validated(responses.select("response_id", "status", "body"))
    append_table(
        checked.where(F.col("outcome") != OK).select("response_id", F.col("outcome").alias("reason")), quarantine
    )
    append_table(unnest_records(checked.where(F.col("outcome") == OK), "items").select(*AIR_COLUMNS), table)
    return read_stored(responses.sparkSession, table)


def air_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed air responses -> the eight-column readings table, bad responses quarantined."""
    folder = run_folder(spark, "air-ingest")
    return air_ingest_job(read_table(spark, data_dir, "air_responses"), f"{folder}/air", f"{folder}/quarantine")


def pollution_roundtrip_job(responses: DataFrame, table: str, report: str) -> DataFrame:
    """Append six pollutant columns of every parsed response, then read the whole table.

    Status is not checked: any body that is one complete JSON document with an
    array at response.body.items adds its records.  Responses that added no
    row are written to ``report`` with their outcome.
    """
    checked = classify_air_responses(
        responses.select("response_id", F.lit(200).alias("status"), "body"), item_fields=A.POLLUTION_COLUMNS
    )
    checkpoint_root(responses.sparkSession)
    checked = checked.select("response_id", "outcome", "items").checkpoint(eager=True)
    added_nothing = checked.where((F.col("outcome") != OK) | (F.size("items") == 0)).select(
        "response_id", F.when(F.col("outcome") == OK, F.lit("empty_items")).otherwise(F.col("outcome")).alias("reason")
    )
    append_table(added_nothing, report)
    append_table(unnest_records(checked.where(F.col("outcome") == OK), "items").select(*A.POLLUTION_COLUMNS), table)
    return read_stored(responses.sparkSession, table)


def pollution_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution table seeded from the stored readings (earlier runs), plus every parsed response."""
    folder = run_folder(spark, "pollution")
    table = f"{folder}/air_pollution"
    append_table(A.pollutant_project(read_table(spark, data_dir, "air_readings")), table)
    return pollution_roundtrip_job(read_table(spark, data_dir, "air_responses"), table, f"{folder}/added_nothing")


def air_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings batch twice to an empty table, as two runs do, and read it back."""
    table = f"{run_folder(spark, 'air-append')}/air"
    batch = A.air_project(read_table(spark, data_dir, "air_readings"))
    append_table(batch, table)
    append_table(batch, table)
    return read_stored(spark, table)


def air_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole stored readings table; Parquet splits it into parallel byte ranges."""
    return A.air_project(read_table(spark, data_dir, "air_readings"))


def with_partition_day(df: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Add ``day``: the calendar day in ``tz`` of the reading's event time."""
    return df.withColumn("day", local_date(wall_text_to_instant("dataTime", tz), tz))


def partitioned_store_job(readings: DataFrame, table: str, tz: str = FEED_TZ) -> DataFrame:
    """Write the readings partitioned by province and day; return the table read back.

    Rows are first range-partitioned on (sidoName, day, stationName): each
    task writes a contiguous key range, so a province-day gets few files, and
    the sampled range bounds split a hot province-day across several tasks
    instead of sending it all to one.
    """
    rows = with_partition_day(A.air_project(readings), tz)
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, "sidoName", "day", "stationName")
    ranged.withColumn("sidoName", _folder_text("sidoName")).write.mode("append").partitionBy("sidoName", "day").parquet(table)
    return read_partitioned(readings.sparkSession, table)


def _folder_text(column: str) -> Column:
    """The text as a folder can hold it: folders have no empty names, so "" becomes "~", "~" becomes "~~" and so on."""
    return F.when(F.col(column).rlike(r"^~*$"), F.concat(column, F.lit("~"))).otherwise(F.col(column))


def read_partitioned(spark: SparkSession, table: str) -> DataFrame:
    """Read the partitioned readings table with declared types, so filters on
    ``sidoName`` and ``day`` prune folders and partition values keep their text."""
    schema = T.StructType(list(AIR_TABLE_SCHEMA.fields) + [T.StructField("day", T.DateType())])
    stored = F.when(F.col("sidoName").rlike("^~+$"), F.expr("substring(sidoName, 2)")).otherwise(F.col("sidoName"))
    return spark.read.schema(schema).parquet(table).withColumn("sidoName", stored).select(*AIR_COLUMNS, "day")


def air_readings_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table stored partitioned by province and Korean calendar day."""
    table = f"{run_folder(spark, 'air-partitioned')}/air"
    return partitioned_store_job(read_table(spark, data_dir, "air_readings"), table)


UPSERT_KEY = ("sidoName", "stationName", "event_time")


def reading_candidates(responses: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Records of accepted responses with their event time and the response's fetch time."""
    items = accepted_air_items(responses.select("fetched_at", "status", "body"), keep=("fetched_at",))
    return items.select(
        "sidoName",
        "stationName",
        wall_text_to_instant("dataTime", tz).alias("event_time"),
        *A.POLLUTANT_COLUMNS,
        "fetched_at",
    )


def air_readings_upsert_job(responses: DataFrame, table: str, quarantine: str, tz: str = FEED_TZ) -> DataFrame:
    """Merge parsed readings into the table keyed by (sidoName, stationName, event_time), which lies in parts by month.

    Candidates missing a key part are written to ``quarantine`` instead.
    """
    checkpoint_root(responses.sparkSession)
    candidates = reading_candidates(responses, tz).checkpoint(eager=True)
    null_key = F.col("sidoName").isNull() | F.col("stationName").isNull() | F.col("event_time").isNull()
    append_table(candidates.where(null_key), quarantine)
    month = F.substring(utc_day("event_time"), 1, 7)
    return merge_latest(table, candidates.where(~null_key), list(UPSERT_KEY), "fetched_at", list(A.POLLUTANT_COLUMNS), month)


def air_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed readings table after merging every accepted response into an empty table."""
    folder = run_folder(spark, "air-upsert")
    return air_readings_upsert_job(read_table(spark, data_dir, "air_responses"), f"{folder}/air", f"{folder}/quarantine")


def reading_history_job(responses: DataFrame, table: str, tz: str = FEED_TZ) -> DataFrame:
    """Merge deliveries into the stored history, which lies in parts by day, and return every version of each station-hour.

    The history keeps one delivery per station-hour and fetch time: of the largest
    response_id, the last in its items.  A version is a run of deliveries with equal
    values, so it follows from all deliveries in whatever order they were loaded.
    """
    checkpoint_root(responses.sparkSession)
    texts = accepted_air_items(responses.select("response_id", "fetched_at", "status", "body"), keep=("response_id", "fetched_at"), position="pos")
    deliveries = A.keyed_readings(texts, tz).withColumn("delivery", F.struct("response_id", "pos"))
    key = [*UPSERT_KEY, "fetched_at"]
    stored = merge_latest(table, deliveries, key, "delivery", list(A.POLLUTANT_COLUMNS), utc_day("event_time"))
    versions = equal_runs(stored, list(UPSERT_KEY), "fetched_at", list(A.POLLUTANT_COLUMNS))
    following = F.lead("start").over(Window.partitionBy(*UPSERT_KEY).orderBy("start"))
    return versions.select(*UPSERT_KEY, *A.POLLUTANT_COLUMNS, F.col("start").alias("valid_from"), following.alias("valid_to"), F.col("rows").alias("deliveries"))


def air_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that the feed gave of each station-hour, and how long it held."""
    return reading_history_job(read_table(spark, data_dir, "air_responses"), f"{run_folder(spark, 'air-history')}/deliveries")


def reconcile_job(responses: DataFrame, readings: DataFrame, reload: str, tz: str = FEED_TZ) -> DataFrame:
    """Compare what the feed delivered with the stored ``readings``, per province and day.

    Both are sets of versions (station, time and the five values).  Versions that the
    store lacks are written to ``reload`` in the readings table's columns, ready to
    append.  Returns sidoName, day, landed, stored, changed and missing.
    """
    checkpoint_root(responses.sparkSession)
    landed = A.keyed_readings(accepted_air_items(responses.select("status", "body")), tz).withColumn("is_stored", F.lit(False))
    held = A.keyed_readings(A.air_project(readings), tz).withColumn("is_stored", F.lit(True))
    version = [*UPSERT_KEY, *A.POLLUTANT_COLUMNS]
    sent = F.min(F.when(~F.col("is_stored"), F.col("dataTime"))).alias("dataTime")  # null where only the store has it
    versions = union_batches(landed, held).groupBy(*version).agg(sent, F.max("is_stored").alias("is_stored")).checkpoint()
    append_table(A.air_project(versions.where("dataTime is not null and not is_stored")), reload)
    was_sent = F.col("dataTime").isNotNull()
    hours = versions.groupBy(*UPSERT_KEY).agg(F.count(F.when(was_sent, 1)).alias("landed"), F.count(F.when(was_sent & F.col("is_stored"), 1)).alias("stored"), F.max("is_stored").alias("known"))
    lacking = F.col("landed") - F.col("stored")
    return hours.where("landed > 0").groupBy("sidoName", local_date("event_time", tz).alias("day")).agg(
        F.sum("landed").alias("landed"),
        F.sum("stored").alias("stored"),
        F.sum(F.when(F.col("known"), lacking).otherwise(0)).alias("changed"),
        F.sum(F.when(F.col("known"), 0).otherwise(lacking)).alias("missing"),
    )


def air_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the stored readings hold all that the feed delivered, and what must be loaded again."""
    return reconcile_job(read_table(spark, data_dir, "air_responses"), read_table(spark, data_dir, "air_readings"), f"{run_folder(spark, 'air-reconcile')}/reload")


# ---------------------------------------------------------------------------
# DuckDB statements of the stored tables each job reads back.

AIR_INGEST_SQL = f"""WITH {ITEMS_SQL}
SELECT {ITEM_COLUMNS_SQL} FROM items WHERE status = 200"""

POLLUTION_ROUNDTRIP_SQL = f"""WITH {ITEMS_SQL}
SELECT sidoName, so2Value, coValue, o3Value, no2Value, pm10Value FROM air_readings
UNION ALL
SELECT json_extract_string(it, '$.sidoName'), json_extract_string(it, '$.so2Value'), json_extract_string(it, '$.coValue'),
       json_extract_string(it, '$.o3Value'), json_extract_string(it, '$.no2Value'), json_extract_string(it, '$.pm10Value')
FROM items"""

AIR_TABLE_APPEND_SQL = f"""SELECT {AIR_COLUMNS_SQL} FROM air_readings
UNION ALL
SELECT {AIR_COLUMNS_SQL} FROM air_readings"""

AIR_TABLE_READ_SQL = f"SELECT {AIR_COLUMNS_SQL} FROM air_readings"

AIR_READINGS_PARTITIONED_STORE_SQL = f"""SELECT {AIR_COLUMNS_SQL}, CAST(timezone('Asia/Seoul', {EVENT_TIME_SQL}) AS DATE) AS day
FROM air_readings"""

AIR_READINGS_UPSERT_SQL = f"""WITH {ITEMS_SQL},
candidates AS (
    SELECT * FROM (
        SELECT {ITEM_COLUMNS_SQL}, fetched_at FROM items WHERE status = 200)),
keyed AS (
    SELECT sidoName, stationName, {EVENT_TIME_SQL} AS event_time, so2Value, coValue, o3Value, no2Value, pm10Value, fetched_at
    FROM candidates)
SELECT sidoName, stationName, event_time, so2Value, coValue, o3Value, no2Value, pm10Value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sidoName, stationName, event_time ORDER BY fetched_at DESC,
        so2Value DESC NULLS LAST, coValue DESC NULLS LAST, o3Value DESC NULLS LAST, no2Value DESC NULLS LAST,
        pm10Value DESC NULLS LAST) AS rn
    FROM keyed WHERE sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL)
WHERE rn = 1"""

_KEYED_SQL = "sidoName IS NOT NULL AND stationName IS NOT NULL AND event_time IS NOT NULL"

AIR_READING_HISTORY_SQL = f"""WITH items AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$.response.body.items[*]')) AS it,
           generate_subscripts(json_extract(body, '$.response.body.items[*]'), 1) AS pos
    FROM air_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.response.body.items') = 'ARRAY'),
c AS (SELECT {ITEM_COLUMNS_SQL}, fetched_at, response_id, pos FROM items),
d AS (
    SELECT *, {EVENT_TIME_SQL} AS event_time, [so2Value, coValue, o3Value, no2Value, pm10Value] AS v FROM c WHERE {_KEYED_SQL}
    QUALIFY row_number() OVER (PARTITION BY sidoName, stationName, event_time, fetched_at ORDER BY response_id DESC, pos DESC) = 1),
f AS (SELECT *, v IS DISTINCT FROM lag(v) OVER w AS fresh FROM d WINDOW w AS (PARTITION BY sidoName, stationName, event_time ORDER BY fetched_at)),
n AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY sidoName, stationName, event_time ORDER BY fetched_at) AS version FROM f),
g AS (
    SELECT sidoName, stationName, event_time, version, any_value(v) AS v, min(fetched_at) AS valid_from, count(*) AS deliveries
    FROM n GROUP BY ALL)
SELECT sidoName, stationName, event_time, v[1] AS so2Value, v[2] AS coValue, v[3] AS o3Value, v[4] AS no2Value, v[5] AS pm10Value, valid_from,
       lead(valid_from) OVER (PARTITION BY sidoName, stationName, event_time ORDER BY valid_from) AS valid_to, deliveries
FROM g"""

_VERSION_SQL = f"SELECT DISTINCT sidoName, stationName, {EVENT_TIME_SQL} AS event_time, so2Value, coValue, o3Value, no2Value, pm10Value"

AIR_STORE_RECONCILE_SQL = f"""WITH {ITEMS_SQL},
c AS (SELECT {ITEM_COLUMNS_SQL} FROM items WHERE status = 200),
landed AS (SELECT * FROM ({_VERSION_SQL} FROM c) WHERE {_KEYED_SQL}),
held AS (SELECT * FROM ({_VERSION_SQL} FROM air_readings) WHERE {_KEYED_SQL}),
hours AS (SELECT DISTINCT sidoName, stationName, event_time FROM held),
marked AS (
    SELECT l.sidoName, l.event_time, h.event_time IS NOT NULL AS known, FALSE AS stored
    FROM (SELECT * FROM landed EXCEPT SELECT * FROM held) l
    LEFT JOIN hours h ON l.sidoName = h.sidoName AND l.stationName = h.stationName AND l.event_time = h.event_time
    UNION ALL
    SELECT sidoName, event_time, TRUE, TRUE FROM (SELECT * FROM landed INTERSECT SELECT * FROM held))
SELECT sidoName, CAST(timezone('Asia/Seoul', event_time) AS DATE) AS day, count(*) AS landed, count(*) FILTER (stored) AS stored,
       count(*) FILTER (known AND NOT stored) AS changed, count(*) FILTER (NOT known) AS missing
FROM marked GROUP BY ALL"""
