"""Hourly series and PM10 forecasts against DuckDB and on rows made for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from feedspark.operators import air_series as S
from feedspark.operators.responses import AIR_COLUMNS
from feedspark.plans import air_series as Q
from tests.compare import assert_same, duck

START = dt.datetime(2023, 12, 1, tzinfo=dt.timezone(dt.timedelta(hours=9)))


def readings(spark, rows):
    """Stored readings with PM10 alone from (hours after ``START``, station, text)."""
    at = lambda h: (START + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M")
    return spark.createDataFrame([(at(h), "서울", s, None, "-", "", None, v) for h, s, v in rows], ", ".join(f"{c} string" for c in AIR_COLUMNS))


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_hourly_series_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(Q.air_hourly_series(spark, data_dir), duck(data_dir), Q.AIR_HOURLY_SERIES_SQL, digits=11) > 0


def test_lines_cross_blocks_and_long_gaps_stay_open(spark):
    rows = [(0, "a", "10"), (0, "a", "10"), (0, "a", "30"), (10, "a", "-"), (20, "a", "60"), (45, "a", "5"), (46, "a", None), (80, "b", "x")]
    for block_hours in (6, 24, 720):
        out = S.hourly_series(readings(spark, rows), block_hours=block_hours)
        first = int(START.timestamp())
        got = {(r.stationName, (r.t - first) // 3600): (r.pm10, r.filled) for r in out.selectExpr("*", "unix_seconds(hour_start) t").collect()}
        expected = {("a", h): (pytest.approx(20 + 2 * h), int(0 < h < 20)) for h in range(21)}
        assert got == expected | {("a", 45): (5.0, 0), ("a", 46): (None, 0), ("b", 80): (None, 0)}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_forecast_is_no_worse_than_the_last_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = Q.pm10_forecast(spark, data_dir)
    assert out.where("forecast is null or forecast < 0 or isnan(forecast)").count() == 0
    errors = out.where("last_known is not null").selectExpr("avg(abs(actual - forecast)) own", "avg(abs(actual - last_known)) last").first()
    assert errors.own <= errors.last
    assert assert_same(out.drop("forecast"), duck(data_dir), Q.LAST_KNOWN_PM10_SQL) > 0


def test_forecast_ignores_the_last_day(spark):
    rows = [(h, s, str(20 + (h * 7 + len(s)) % 30)) for h in range(-200, 60, 3) for s in ("a", "bb")] + [(30, "new", "7")]
    forecasts = lambda r: {(x.stationName, x.t): x.forecast for x in S.pm10_forecast(readings(spark, r), START).selectExpr("*", "unix_seconds(event_time) t").collect()}
    before = forecasts(rows)
    for changed_from in (-23, 10):
        after = forecasts([(h, s, v if h < changed_from else "900") for h, s, v in rows])
        until = START.timestamp() + (changed_from + 24) * 3600
        assert {k: v for k, v in after.items() if k[1] < until} == {k: v for k, v in before.items() if k[1] < until}
    assert before[("new", int(START.timestamp()) + 30 * 3600)] is not None


def test_forecast_without_history(spark):
    out = S.pm10_forecast(readings(spark, [(0, "a", "12"), (23, "b", "5"), (24, "b", "6"), (25, "a", "9")]), START)
    assert {(r.actual, r.last_known, r.forecast) for r in out.collect()} == {(12.0, None, None), (5.0, None, None), (6.0, None, 12.0), (9.0, 12.0, 12.0)}
    assert S.pm10_forecast(readings(spark, [(0, "a", "12")]).limit(0), START).count() == 0
