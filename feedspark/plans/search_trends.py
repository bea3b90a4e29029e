"""Search-trend jobs computed from the raw search log.

The trend service answers keyword-group queries; these jobs compute the same
series (and related reports) directly from ``search_log``.  Each job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import search as S
from feedspark.operators.search import TrendRequest
from feedspark.session import ship_package
from feedspark.sources.tables import read_table

# The project's standing trend request: every day of 2023 on mobile, age
# bands 2-4, comparing cherry blossom, the singer of its song, and spring songs.
STANDING_GROUPS = (
    ("벚꽃", ("벚꽃", "cherry blossom")),
    ("장범준", ("장범준", "버스커버스커")),
    ("봄노래", ("봄노래", "spring song")),
)
STANDING_REQUEST = TrendRequest(
    start_date="2023-01-01",
    end_date="2023-12-31",
    time_unit="date",
    groups=STANDING_GROUPS,
    device="mo",
    ages=("2", "3", "4"),
)

# The same groups and days without an audience filter.
STANDING_GROUPS_2023 = TrendRequest(
    start_date="2023-01-01",
    end_date="2023-12-31",
    groups=STANDING_GROUPS,
)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "search_log")


def search_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search_id, all columns as stored."""
    log = _log(spark, data_dir)
    return S.searches_deduped(log, log.columns)


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.keyword_counts(_log(spark, data_dir))


def top_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_keywords_daily(_log(spark, data_dir), k=10)


def search_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.late_arrivals(_log(spark, data_dir))


def distinct_searchers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_searchers_monthly(_log(spark, data_dir))


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits per group of the standing request."""
    series = S.keyword_trend(_log(spark, data_dir), STANDING_REQUEST)
    return series.select("title", "period", "hits")


def keyword_trend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing request's daily series relative to its busiest day (100)."""
    series = S.keyword_trend(_log(spark, data_dir), STANDING_REQUEST)
    return S.with_ratio(series).select("title", "period", "hits", "ratio")


def keyword_trend_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing request at weekly and monthly resolution."""
    daily = S.keyword_trend(_log(spark, data_dir), STANDING_REQUEST)
    units = daily.withColumn("time_unit", F.explode(F.array(F.lit("week"), F.lit("month"))))
    periods = units.withColumn("period", S.period_of(F.col("period"), F.col("time_unit")))
    return periods.groupBy("time_unit", "title", "period").agg(F.sum("hits").alias("hits"))


def keyword_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keywords carry each group of the standing request, day by day."""
    return S.keyword_group_shares(_log(spark, data_dir), STANDING_REQUEST)


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.audience_breakdown(_log(spark, data_dir), STANDING_GROUPS_2023)


def distinct_searchers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_searchers_daily(_log(spark, data_dir), STANDING_REQUEST)


# ---------------------------------------------------------------------------
# DuckDB statements stating each job's result from the raw search log.


def normal_form_sql(column: str) -> str:
    """DuckDB expression of a keyword's normal form."""
    return rf"lower(trim(regexp_replace(nfc_normalize({column}), '\s+', ' ', 'g')))"


DEDUPED_SQL = "s AS (SELECT DISTINCT ON (search_id) * FROM search_log)"

SEOUL_DAY_SQL = "CAST(timezone('Asia/Seoul', searched_at) AS DATE)"

# The standing request's keyword groups as (title, keyword normal form).
STANDING_GROUPS_SQL = """g(title, kw) AS (VALUES ('벚꽃', '벚꽃'), ('벚꽃', 'cherry blossom'), ('장범준', '장범준'),
    ('장범준', '버스커버스커'), ('봄노래', '봄노래'), ('봄노래', 'spring song'))"""

_MATCHED_2023 = f"""{DEDUPED_SQL},
{STANDING_GROUPS_SQL},
f AS (
    SELECT {SEOUL_DAY_SQL} AS day, {normal_form_sql('keyword')} AS kw, lower(trim(device)) AS dev, age_code, gender, user_id
    FROM s),
m AS (SELECT * FROM f JOIN g USING (kw) WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')"""

_REQUEST_FILTER = "dev = 'mo' AND age_code IN ('2', '3', '4')"

SEARCH_DEDUP_SQL = "SELECT DISTINCT ON (search_id) * FROM search_log"

KEYWORD_COUNTS_SQL = f"""WITH {DEDUPED_SQL}
SELECT {normal_form_sql('keyword')} AS keyword, count(*) AS searches FROM s WHERE keyword IS NOT NULL GROUP BY 1"""

TOP_KEYWORDS_DAILY_SQL = f"""WITH {DEDUPED_SQL},
d AS (SELECT {SEOUL_DAY_SQL} AS day, {normal_form_sql('keyword')} AS keyword, count(*) AS searches
      FROM s WHERE keyword IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INT) AS rank, keyword, searches FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY searches DESC, keyword ASC) AS rank FROM d)
WHERE rank <= 10"""

SEARCH_LATE_ARRIVALS_SQL = f"""WITH {DEDUPED_SQL}
SELECT {SEOUL_DAY_SQL} AS day, count(*) AS searches,
       CAST(sum(CASE WHEN epoch_us(logged_at) - epoch_us(searched_at) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(max(floor((epoch_us(logged_at) - epoch_us(searched_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM s GROUP BY 1"""

KEYWORD_TREND_SQL = f"""WITH {_MATCHED_2023}
SELECT title, day AS period, count(*) AS hits FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL"""

KEYWORD_TREND_RATIO_SQL = f"""WITH {_MATCHED_2023},
t AS (SELECT title, day AS period, count(*) AS hits FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL)
SELECT *, 100.0 * hits / max(hits) OVER () AS ratio FROM t"""

KEYWORD_TREND_UNITS_SQL = f"""WITH {_MATCHED_2023}
SELECT 'week' AS time_unit, title, CAST(date_trunc('week', day) AS DATE) AS period, count(*) AS hits
FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL
UNION ALL
SELECT 'month' AS time_unit, title, CAST(date_trunc('month', day) AS DATE) AS period, count(*) AS hits
FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL"""

KEYWORD_GROUP_SHARES_SQL = f"""WITH {_MATCHED_2023},
t AS (SELECT title, day AS period, kw AS keyword, count(*) AS hits FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL)
SELECT *, hits / sum(hits) OVER (PARTITION BY title, period) AS share FROM t"""

AUDIENCE_BREAKDOWN_SQL = f"""WITH {_MATCHED_2023}
SELECT title, CASE WHEN dev = '' THEN NULL ELSE dev END AS device, age_code, gender, count(*) AS searches
FROM m GROUP BY ALL"""

DISTINCT_SEARCHERS_DAILY_SQL = f"""WITH {_MATCHED_2023}
SELECT title, day AS period, count(DISTINCT user_id) AS searchers, count(*) AS searches
FROM m WHERE {_REQUEST_FILTER} GROUP BY ALL"""

# Exact distinct users per normal form and month; the job's estimates are checked against it.
DISTINCT_SEARCHERS_EXACT_SQL = f"""SELECT {normal_form_sql('keyword')} AS keyword,
       strftime(timezone('Asia/Seoul', searched_at), '%Y-%m') AS month, count(DISTINCT user_id) AS searchers
FROM search_log WHERE user_id IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL"""
