"""Form jobs against their DuckDB statements, and the text transforms against plain Python."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions import text as X
from feedspark.plans import forms as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.greeting_text, Q.GREETING_TEXT_SQL),
    (Q.conditional_message, Q.CONDITIONAL_MESSAGE_SQL),
    (Q.fahrenheit_to_celsius, Q.FAHRENHEIT_TO_CELSIUS_SQL),
    (Q.weather_greeting_form, Q.WEATHER_GREETING_FORM_SQL),
    (Q.reverse_text, Q.REVERSE_TEXT_SQL),
    (Q.form_dedup, Q.FORM_DEDUP_SQL),
    (Q.form_daily_usage, Q.FORM_DAILY_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_form_examples(spark):
    rows = [("Kim", True, 70), ("Kim", False, 0), (None, True, 32), ("", None, 100), ("Lee", True, None)]
    df = spark.createDataFrame(rows, "name string, is_morning boolean, temp int")
    out = df.select(
        X.template_text("name", *X.GREETING_EXCLAIM).alias("a"),
        X.template_text("name", *X.GREETING_PLAIN).alias("b"),
        X.conditional_message("name", "is_morning", "temp").alias("m"),
        X.fahrenheit_to_celsius("temp").alias("c"),
    ).collect()
    assert (out[0].a, out[0].b) == ("Hello! Kim!!", "Hello Kim!!")
    assert out[0].m == "Good Morning Kim! It is 70 degrees today"
    assert out[1].m == "Good Evening Kim! It is 0 degrees today"
    assert [r.c for r in out] == [21.11, -17.78, 0.0, 37.78, None]
    assert out[2].a is None and out[2].m is None
    assert out[3].m == "Good Evening ! It is 100 degrees today"
    assert out[4].m is None


# Made-up text for the test: emoji, a flag pair, a combining mark and Hangul.
SAMPLES = ["벚꽃", "", "éx", "🇰🇷 flag", "👩‍👩‍👧 family", "  spaced  "]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20))
def test_reverse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts + SAMPLES], T.StructType([T.StructField("t", T.StringType())]))
    got = [r.f for r in df.select(X.reverse_text("t").alias("f")).collect()]
    assert got == [t[::-1] for t in texts + SAMPLES]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-40, max_value=400), min_size=1, max_size=30))
def test_celsius_matches_python(spark, temps):
    df = spark.createDataFrame([(t,) for t in temps], "t int")
    got = [r.c for r in df.select(X.fahrenheit_to_celsius(F.col("t")).alias("c")).collect()]
    assert got == [round((t - 32) * 5 / 9, 2) for t in temps]
