"""Streaming jobs over the search log: exactly-once de-duplication and live
hourly keyword-group counts.

Redelivered copies of an event are identical, including ``logged_at``, so a
batch is compared only with stored events logged on the same days.  The order in
which the log's files land doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.times import FEED_TZ, local_hour_start, utc_day
from feedspark.operators.search import TrendRequest, keyword_group_table, match_groups
from feedspark.plans.search_trends import STANDING_GROUPS, STANDING_GROUPS_SQL
from feedspark.session import run_folder, ship_package
from feedspark.streaming.air_stream import landed_glob, read_landed_stream
from feedspark.streaming.batch_folders import read_batches, write_batch
from feedspark.streaming.first_copies import keep_first_copies

# The keyword groups counted live: the project's standing request groups.
LIVE_GROUPS = TrendRequest(
    start_date="2016-01-01",
    end_date="2016-01-01",
    groups=STANDING_GROUPS,
)

SEARCH_COLUMNS = ("search_id", "searched_at", "logged_at", "user_id", "keyword", "device", "age_code", "gender")


def _start(stream: DataFrame, keep, checkpoint: str, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_search_dedup(spark: SparkSession, source: str, schema, sink: str, checkpoint: str, available_now: bool = True):
    """Append each search event once to the Parquet folders under ``sink``."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        keep_first_copies(batch, batch_id, sink, ["search_id"], utc_day("logged_at"))

    return _start(read_landed_stream(spark, source, schema).select(*SEARCH_COLUMNS), keep, checkpoint, available_now)


def search_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log into a sink holding every search event once; read the sink back."""
    folder = run_folder(spark, "search-dedup-stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/search_log.parquet").schema
    q = start_search_dedup(spark, landed_glob(data_dir, "search_log"), schema, f"{folder}/sink", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_batches(spark, f"{folder}/sink", schema).select(*SEARCH_COLUMNS)


def hourly_group_counts(searches: DataFrame, groups: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Searches per group title and hour; counted by raw keyword before matching."""
    per_raw = searches.groupBy("keyword", local_hour_start("searched_at", tz).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    return match_groups(per_raw, groups).groupBy("title", "hour_start").agg(F.sum("n").alias("searches"))


def start_keyword_trend_stream(spark: SparkSession, source: str, schema, updates: str, checkpoint: str, available_now: bool = True):
    """Keep hourly group counts up to date.

    Each micro-batch stores its new events under ``updates/events`` and what they
    add to the counts under ``updates/counts``; a retried batch replaces both.
    """
    ship_package(spark)
    groups = keyword_group_table(spark, LIVE_GROUPS).select("title", "keyword")
    columns = ["search_id", "searched_at", "logged_at", "keyword"]

    def count(batch: DataFrame, batch_id: int) -> None:
        new = keep_first_copies(batch, batch_id, f"{updates}/events", ["search_id"], utc_day("logged_at"))
        write_batch(hourly_group_counts(new, groups), f"{updates}/counts", batch_id, combine=_add_up)

    return _start(read_landed_stream(spark, source, schema).select(*columns), count, checkpoint, available_now)


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("title", "hour_start").agg(F.sum("searches").alias("searches"))


def current_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The count of every (title, hour_start) over all written batches."""
    return _add_up(read_batches(spark, f"{updates}/counts", "title string, hour_start timestamp, searches long"))


def keyword_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log into live hourly group counts; return the current counts."""
    folder = run_folder(spark, "keyword-trend-stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/search_log.parquet").schema
    q = start_keyword_trend_stream(spark, landed_glob(data_dir, "search_log"), schema, f"{folder}/updates", f"{folder}/checkpoint")
    q.awaitTermination()
    return current_counts(spark, f"{folder}/updates")


# DuckDB statements of the final sink contents.
SEARCH_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (search_id) * FROM search_log"

KEYWORD_TREND_STREAM_SQL = rf"""WITH {STANDING_GROUPS_SQL},
f AS (
    SELECT search_id, searched_at, lower(trim(regexp_replace(nfc_normalize(keyword), '\s+', ' ', 'g'))) AS kw
    FROM search_log)
SELECT title, timezone('Asia/Seoul', date_trunc('hour', timezone('Asia/Seoul', searched_at))) AS hour_start,
       count(DISTINCT search_id) AS searches
FROM f JOIN g USING (kw) GROUP BY ALL"""
