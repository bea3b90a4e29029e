"""Live HTTP transport without a network, missing credentials, and dates at the end of the calendar."""

from __future__ import annotations

import http.client
import io
import urllib.request

import pytest
from pyspark.sql import functions as F

from feedspark.functions.numbers import strip_space
from feedspark.functions.times import day_bounds_utc
from feedspark.operators.search import date_range_filter
from feedspark.sources.rest import HttpTransport


class _Answer(io.BytesIO):
    status = 200


def test_cut_off_answers_are_retried_then_reported(monkeypatch):
    answers = [http.client.IncompleteRead(b"{"), _Answer(b"{}"), *[http.client.IncompleteRead(b"{")] * 3]

    def urlopen(request, timeout):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    call = HttpTransport(retries=2, backoff=0.0)
    assert call({"url": "http://feed.invalid"}) == (200, "{}", None)
    status, body, error = call({"url": "http://feed.invalid"})
    assert status is None and body is None and error


def test_missing_credentials_name_their_variable(monkeypatch):
    monkeypatch.delenv("FEED_KEY_FOR_TEST", raising=False)
    with pytest.raises(RuntimeError, match="FEED_KEY_FOR_TEST"):
        HttpTransport(secret_params={"serviceKey": "FEED_KEY_FOR_TEST"})({"url": "http://feed.invalid"})


def test_last_day_of_the_calendar_has_no_upper_bound(spark):
    assert day_bounds_utc("2023-01-01", "9999-12-31")[1] is None
    log = spark.sql("select timestamp'2023-05-01 00:00:00 UTC' as at union all select timestamp'2022-05-01 00:00:00 UTC'")
    assert date_range_filter(log, "at", "2023-01-01", "9999-12-31").count() == 1


def test_ideographic_space_is_white_space(spark):
    assert spark.range(1).select(strip_space(F.lit("　a　"))).first()[0] == "a"
