"""Patterns in the search log against their DuckDB statements and plain versions on rows made for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from feedspark.functions.keywords import normal_form
from feedspark.operators import search_patterns as P
from feedspark.plans import search_patterns as Q
from tests.compare import assert_same, duck

CASES = [
    (Q.keyword_followups, Q.KEYWORD_FOLLOWUPS_SQL),
    (Q.rising_keywords_weekly, Q.RISING_KEYWORDS_WEEKLY_SQL),
    (Q.keyword_air_correlation, Q.KEYWORD_AIR_CORRELATION_SQL),
    (Q.keyword_season, Q.KEYWORD_SEASON_SQL),
    (Q.keyword_lead_lag, Q.KEYWORD_LEAD_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), duck(data_dir), sql) > 0


def test_followups_of_a_busy_user(spark):
    """One user searches every few minutes for days, over many blocks; some searches tie in time."""
    start = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    words = ["벚꽃", "Cherry  Blossom", "cherry blossom", "rain", " RAIN "]
    rows = [(i, start + dt.timedelta(minutes=i // 2 * 7 + (40 if i % 50 > 40 else 0)), 1, words[i * i % 5]) for i in range(2000)]
    rows += [(5000 + i, start + dt.timedelta(minutes=30 * i), 2 if i % 3 else None, words[i % 4]) for i in range(40)]
    log = spark.createDataFrame(rows + rows[:100], "search_id long, searched_at timestamp, user_id long, keyword string")
    times, users, last = Counter(), defaultdict(set), {}
    for i, at, user, word in sorted(rows, key=lambda r: (r[1], r[0])):
        if user is None:
            continue
        before, seen = last.get(user, (None, at))
        pair = (before, normal_form(word))
        if before not in (None, pair[1]) and at - seen <= dt.timedelta(minutes=30):
            times[pair] += 1
            users[pair].add(user)
        last[user] = (pair[1], at)
    got = {(r.keyword, r.next_keyword): (r.times, r.users) for r in P.keyword_followups(log).collect()}
    assert got == {pair: (n, len(users[pair])) for pair, n in times.items()}


def test_correlation_of_constant_series_is_null(spark):
    day = lambda d: dt.datetime(2023, 5, d, 3, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(1, day(1), "a"), (2, day(2), "a"), (3, day(1), "b"), (4, day(9), "c")], "search_id long, searched_at timestamp, keyword string")
    air = [(dt.date(2023, 5, 1), 10.0), (dt.date(2023, 5, 2), 30.0)]
    got = {r.keyword: (r.searches, r.correlation) for r in P.keyword_air_correlation(log, spark.createDataFrame(air, "day date, air double")).collect()}
    assert got == {"a": (2, None), "b": (1, pytest.approx(-1.0))}
    flat = spark.createDataFrame([(d, 5.0) for d, _ in air], "day date, air double")
    assert {r.correlation for r in P.keyword_air_correlation(log, flat).collect()} == {None}
    assert P.keyword_air_correlation(log, flat.limit(0)).count() == 0


def test_lead_lag_of_shifted_series(spark):
    """Keywords that repeat the leading series some days later or earlier, one in even tie, one searched every day alike."""
    day = lambda d: dt.datetime(2023, 6, 1, 3, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)
    counts = {0: 5, 1: 9, 2: 4}
    rows = [(day(d + lag), word) for word, lag in (("lead", 0), ("late", 7), ("early", -3)) for d, n in counts.items() for _ in range(n)]
    rows += [(day(d), "flat") for d in range(-151, 214)]
    log = spark.createDataFrame([(i, at, word) for i, (at, word) in enumerate(rows)], "search_id long, searched_at timestamp, keyword string")
    got = {r.keyword: (r.searches, r.lag_days, r.correlation) for r in P.keyword_lead_lag(log, ["lead"], 2023).collect()}
    assert got == {"late": (18, 7, pytest.approx(1.0)), "early": (18, -3, pytest.approx(1.0)), "flat": (365, None, None)}
    none = P.keyword_lead_lag(log, ["absent"], 2023).collect()
    assert len(none) == 4 and {(r.lag_days, r.correlation) for r in none} == {(None, None)}
