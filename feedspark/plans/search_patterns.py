"""Jobs that look for patterns in the search log, each ``(spark, data_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedspark.operators import search_patterns as P
from feedspark.plans.air_quality import AIR_COLUMNS_SQL, EVENT_TIME_SQL, decimal_sql
from feedspark.plans.search_trends import DEDUPED_SQL, SEOUL_DAY_SQL, normal_form_sql
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

SEASON_YEAR = 2023
BLOSSOM = ["벚꽃", "cherry blossom"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "search_log")


def keyword_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keyword users search right after which, to show what belongs in one keyword group."""
    return P.keyword_followups(_log(spark, data_dir))


def rising_keywords_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keywords of every week that rose most against their own four weeks before."""
    return P.rising_keywords(_log(spark, data_dir))


def keyword_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keywords people search more, or less, on days with bad air."""
    checkpoint_root(spark)
    return P.keyword_air_correlation(_log(spark, data_dir), P.daily_air(read_table(spark, data_dir, "air_readings")))


def keyword_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """When in 2023 each keyword had its season, as spring is for cherry blossom."""
    return P.keyword_seasons(_log(spark, data_dir), SEASON_YEAR)


def keyword_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keywords' searches run ahead of or behind the cherry-blossom searches of 2023, and by how many days."""
    checkpoint_root(spark)
    return P.keyword_lead_lag(_log(spark, data_dir), BLOSSOM, SEASON_YEAR)


# ---------------------------------------------------------------------------
# DuckDB statements stating each job's result from the stored tables.

KEYWORD_FOLLOWUPS_SQL = f"""WITH {DEDUPED_SQL},
n AS (
    SELECT user_id, {normal_form_sql('keyword')} AS keyword, searched_at, lead({normal_form_sql('keyword')}) OVER w AS next_keyword,
           lead(searched_at) OVER w AS next_at
    FROM s WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY searched_at, search_id))
SELECT keyword, next_keyword, count(*) AS times, count(DISTINCT user_id) AS users FROM n
WHERE next_at <= searched_at + INTERVAL 30 MINUTE AND next_keyword <> keyword GROUP BY ALL"""

_DAILY = f"""{DEDUPED_SQL},
d AS (SELECT {normal_form_sql('keyword')} AS keyword, {SEOUL_DAY_SQL} AS day, count(*) AS searches FROM s GROUP BY ALL)"""

RISING_KEYWORDS_WEEKLY_SQL = f"""WITH {_DAILY},
w AS (SELECT keyword, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(sum(searches) AS BIGINT) AS searches FROM d GROUP BY ALL),
r AS (
    SELECT a.week_start, a.keyword, a.searches, a.searches - coalesce((
        SELECT sum(b.searches) FROM w b WHERE b.keyword = a.keyword AND b.week_start < a.week_start AND b.week_start >= a.week_start - 28), 0) / 4.0 AS rise
    FROM w a WHERE a.week_start >= (SELECT min(week_start) FROM w) + 28)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, keyword) AS INT) AS rank, keyword, searches, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10"""

KEYWORD_AIR_CORRELATION_SQL = f"""WITH {_DAILY},
r AS (SELECT DISTINCT {AIR_COLUMNS_SQL} FROM air_readings),
p AS (SELECT CAST(timezone('Asia/Seoul', {EVENT_TIME_SQL}) AS DATE) AS day, {decimal_sql('pm10Value')} AS pm10 FROM r),
a AS (SELECT day, avg(pm10) AS air FROM p WHERE day IS NOT NULL AND pm10 IS NOT NULL GROUP BY day),
g AS (
    SELECT k.keyword, a.air, coalesce(d.searches, 0) AS searches
    FROM (SELECT DISTINCT keyword FROM d JOIN a USING (day)) k CROSS JOIN a LEFT JOIN d ON d.keyword = k.keyword AND d.day = a.day)
SELECT keyword, CAST(sum(searches) AS BIGINT) AS searches,
       CASE WHEN min(searches) < max(searches) AND min(air) < max(air) THEN corr(searches, air) END AS correlation
FROM g GROUP BY keyword"""

KEYWORD_SEASON_SQL = f"""WITH {_DAILY},
y AS (SELECT * FROM d WHERE year(day) = 2023),
t AS (SELECT keyword, CAST(sum(searches) AS BIGINT) AS searches FROM y GROUP BY keyword),
c AS (SELECT *, sum(searches) OVER (PARTITION BY keyword ORDER BY day) AS reached FROM y),
x AS (
    SELECT a.keyword, a.day AS season_start, b.day AS season_end, CAST(b.reached - a.reached + a.searches AS BIGINT) AS season_searches
    FROM c a JOIN c b ON a.keyword = b.keyword AND b.day >= a.day)
SELECT keyword, searches, season_start, season_end, season_searches FROM x JOIN t USING (keyword)
WHERE 2 * season_searches >= searches
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY season_end - season_start, season_searches DESC, season_start) = 1"""


KEYWORD_LEAD_LAG_SQL = f"""WITH {_DAILY},
b AS (SELECT day, sum(searches) AS n FROM d WHERE keyword IN ('벚꽃', 'cherry blossom') GROUP BY day),
y AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
l AS (
    SELECT y.day, g.lag, coalesce(b.n, 0) AS blossom
    FROM y CROSS JOIN (SELECT CAST(unnest(range(-28, 29)) AS INT) AS lag) g LEFT JOIN b ON b.day = y.day - g.lag),
k AS (SELECT keyword, CAST(sum(searches) AS BIGINT) AS total FROM d WHERE year(day) = 2023 AND keyword NOT IN ('벚꽃', 'cherry blossom') GROUP BY keyword),
x AS (SELECT k.keyword, k.total, y.day, coalesce(d.searches, 0) AS searches FROM k CROSS JOIN y LEFT JOIN d ON d.keyword = k.keyword AND d.day = y.day),
c AS (
    SELECT keyword, total, lag, CASE WHEN min(searches) < max(searches) AND min(blossom) < max(blossom) THEN corr(searches, blossom) END AS r
    FROM x JOIN l USING (day) GROUP BY ALL),
m AS (SELECT *, max(r) OVER (PARTITION BY keyword) AS highest FROM c)
SELECT keyword, total AS searches, CASE WHEN highest IS NOT NULL THEN lag END AS lag_days, highest AS correlation FROM m
WHERE highest IS NULL OR r >= highest - 1e-9
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY abs(lag), lag DESC) = 1"""
