"""Search-log jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from feedspark.plans import search_trends as Q
from feedspark.streaming import search_stream
from tests.compare import assert_same, duck, spark_rows

CASES = [
    (Q.search_dedup, Q.SEARCH_DEDUP_SQL),
    (Q.keyword_counts, Q.KEYWORD_COUNTS_SQL),
    (Q.top_keywords_daily, Q.TOP_KEYWORDS_DAILY_SQL),
    (Q.search_late_arrivals, Q.SEARCH_LATE_ARRIVALS_SQL),
    (Q.keyword_trend, Q.KEYWORD_TREND_SQL),
    (Q.keyword_trend_ratio, Q.KEYWORD_TREND_RATIO_SQL),
    (Q.keyword_trend_units, Q.KEYWORD_TREND_UNITS_SQL),
    (Q.keyword_group_shares, Q.KEYWORD_GROUP_SHARES_SQL),
    (Q.audience_breakdown, Q.AUDIENCE_BREAKDOWN_SQL),
    (Q.distinct_searchers_daily, Q.DISTINCT_SEARCHERS_DAILY_SQL),
    (search_stream.search_stream_dedup, search_stream.SEARCH_STREAM_DEDUP_SQL),
    (search_stream.keyword_trend_stream, search_stream.KEYWORD_TREND_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_searchers_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, est = spark_rows(Q.distinct_searchers_approx(spark, data_dir))
    exact = {(k, m): n for k, m, n in duck(data_dir).sql(Q.DISTINCT_SEARCHERS_EXACT_SQL).fetchall()}
    got = {(k, m): n for k, m, n in est}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 10:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key
