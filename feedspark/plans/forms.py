"""Web-form jobs: greetings, weather greeting, temperature and text flip.

The forms answered one submission at a time; these jobs answer the whole
``form_inputs`` table with native column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions import text as X
from feedspark.functions.times import FEED_TZ, local_date
from feedspark.sources.tables import read_table

GREET = "greet"
GREET_WEATHER = "greet_weather"
FLIP = "flip"


def _form(spark: SparkSession, data_dir: str, form: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "form_inputs").select("submission_id", "form", *cols).where(F.col("form") == form)


def greeting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both greeting variants for every greeting-form name."""
    rows = _form(spark, data_dir, GREET, "name")
    return rows.select(
        "submission_id",
        "name",
        X.template_text("name", *X.GREETING_EXCLAIM).alias("greeting_excl"),
        X.template_text("name", *X.GREETING_PLAIN).alias("greeting_plain"),
    )


def conditional_message(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _form(spark, data_dir, GREET_WEATHER, "name", "is_morning", "temp")
    return rows.select("submission_id", X.conditional_message("name", "is_morning", "temp").alias("message"))


def fahrenheit_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _form(spark, data_dir, GREET_WEATHER, "temp")
    return rows.select("submission_id", "temp", X.fahrenheit_to_celsius("temp").alias("celsius"))


def weather_greeting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather form's two answers together: message and Celsius value."""
    rows = _form(spark, data_dir, GREET_WEATHER, "name", "is_morning", "temp")
    return rows.select(
        "submission_id",
        X.conditional_message("name", "is_morning", "temp").alias("message"),
        X.fahrenheit_to_celsius("temp").alias("celsius"),
    )


def reverse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _form(spark, data_dir, FLIP, "text")
    return rows.select("submission_id", "text", X.reverse_text("text").alias("flipped"))


def form_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submission_id (double clicks send identical copies)."""
    # Copies sharing a submission_id are identical, so a distinct keeps one of each.
    return read_table(spark, data_dir, "form_inputs").distinct()


def form_daily_usage(spark: SparkSession, data_dir: str, tz: str = FEED_TZ) -> DataFrame:
    """Submissions and distinct names per form and Korean calendar day."""
    once = read_table(spark, data_dir, "form_inputs").select("submission_id", "submitted_at", "form", "name").distinct()
    return once.groupBy(local_date("submitted_at", tz).alias("day"), "form").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("name").alias("names")
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating each job's result.

GREETING_TEXT_SQL = """SELECT submission_id, name, 'Hello! ' || name || '!!' AS greeting_excl, 'Hello ' || name || '!!' AS greeting_plain
FROM form_inputs WHERE form = 'greet'"""

CONDITIONAL_MESSAGE_SQL = """SELECT submission_id,
    CASE WHEN is_morning THEN 'Good Morning' ELSE 'Good Evening' END || ' ' || name || '! It is '
        || CAST(temp AS VARCHAR) || ' degrees today' AS message
FROM form_inputs WHERE form = 'greet_weather'"""

FAHRENHEIT_TO_CELSIUS_SQL = """SELECT submission_id, temp, round((temp - 32) * 5 / 9, 2) AS celsius
FROM form_inputs WHERE form = 'greet_weather'"""

WEATHER_GREETING_FORM_SQL = """SELECT submission_id,
    CASE WHEN is_morning THEN 'Good Morning' ELSE 'Good Evening' END || ' ' || name || '! It is '
        || CAST(temp AS VARCHAR) || ' degrees today' AS message,
    round((temp - 32) * 5 / 9, 2) AS celsius
FROM form_inputs WHERE form = 'greet_weather'"""

REVERSE_TEXT_SQL = """SELECT submission_id, text, array_to_string(list_reverse(string_split(text, '')), '') AS flipped
FROM form_inputs WHERE form = 'flip'"""

FORM_DEDUP_SQL = "SELECT DISTINCT ON (submission_id) * FROM form_inputs"

FORM_DAILY_USAGE_SQL = """WITH s AS (SELECT DISTINCT ON (submission_id) * FROM form_inputs)
SELECT CAST(timezone('Asia/Seoul', submitted_at) AS DATE) AS day, form, count(*) AS submissions, count(DISTINCT name) AS names
FROM s GROUP BY ALL"""
