"""Air-quality jobs against their DuckDB statements, on regular and odd data."""

from __future__ import annotations

import pytest

from feedspark.plans import air_quality as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.seoul_readings, Q.SEOUL_READINGS_SQL),
    (Q.air_response_check, Q.AIR_RESPONSE_CHECK_SQL),
    (Q.air_status_gate, Q.STATUS_GATE_SQL),
    (Q.air_request_plan, Q.AIR_REQUEST_PLAN_SQL),
    (Q.air_event_time, Q.AIR_EVENT_TIME_SQL),
    (Q.air_numeric_values, Q.AIR_NUMERIC_VALUES_SQL),
    (Q.air_dedup, Q.AIR_DEDUP_SQL),
    (Q.air_page_slice, Q.AIR_PAGE_SLICE_SQL),
    (Q.air_latest_per_station, Q.AIR_LATEST_PER_STATION_SQL),
    (Q.conflicting_readings, Q.CONFLICTING_READINGS_SQL),
    (Q.missing_reading_report, Q.MISSING_READING_REPORT_SQL),
    (Q.station_hour_gaps, Q.STATION_HOUR_GAPS_SQL),
    (Q.pm10_exceedance_hours, Q.PM10_EXCEEDANCE_HOURS_SQL),
    (Q.pm10_episodes, Q.PM10_EPISODES_SQL),
    (Q.station_bias, Q.STATION_BIAS_SQL),
    (Q.station_daily_means, Q.STATION_DAILY_MEANS_SQL),
    (Q.sido_hourly_pm10, Q.SIDO_HOURLY_PM10_SQL),
    (Q.pm10_rolling_24h, Q.PM10_ROLLING_24H_SQL),
    (Q.station_pm10_rank, Q.STATION_PM10_RANK_SQL),
    (Q.sido_station_coverage, Q.SIDO_STATION_COVERAGE_SQL),
    (Q.pm10_diurnal_profile, Q.PM10_DIURNAL_PROFILE_SQL),
    (Q.pm25_daily_means, Q.PM25_DAILY_MEANS_SQL),
    (Q.station_registry, Q.STATION_REGISTRY_SQL),
    (Q.khai_grade_distribution, Q.KHAI_GRADE_DISTRIBUTION_SQL),
    (Q.feed_freshness, Q.FEED_FRESHNESS_SQL),
    (Q.pm10_flag_report, Q.PM10_FLAG_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.sidoName: r for r in Q.pm10_quantiles_approx(spark, data_dir).collect()}
    values = duck(data_dir).sql(
        f"""SELECT sidoName, list(pm10 ORDER BY pm10) FROM (
                SELECT sidoName, {Q.decimal_sql('pm10Value')} AS pm10 FROM (SELECT DISTINCT * FROM air_readings))
            WHERE sidoName IS NOT NULL AND pm10 IS NOT NULL GROUP BY sidoName"""
    ).fetchall()
    assert set(got) == {s for s, _ in values}
    for sido, nums in values:
        n = len(nums)
        assert got[sido].readings == n
        for q, v in ((0.5, got[sido].pm10_p50), (0.9, got[sido].pm10_p90)):
            positions = [i + 1 for i, x in enumerate(nums) if x == v]
            assert positions, (sido, q, v)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (sido, q, v)
