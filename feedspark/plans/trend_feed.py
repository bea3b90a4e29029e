"""Search-trend feed jobs: request specs and landed responses.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that store
results write under fresh folders of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import trends as TR
from feedspark.operators.responses import OK, unnest_series
from feedspark.plans.search_trends import normal_form_sql
from feedspark.session import checkpoint_root, run_folder, ship_package
from feedspark.sources.keyed_table import merge_latest
from feedspark.sources.tables import append_table, read_stored, read_table


#: The series that all others are measured by: cherry blossom.
ANCHOR = "벚꽃"


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trend_requests")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trend_responses")


def trend_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON body the trend service expects, one per spec row."""
    return TR.build_request_body(_requests(spark, data_dir))


def trend_request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spec with whether it passes the service's rules, and the first failed rule."""
    return TR.validate_requests(_requests(spark, data_dir)).select("request_id", "is_valid", "reason")


def trend_batch_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid spec answered from the raw search log at once."""
    ship_package(spark)
    answers = TR.evaluate_requests(_requests(spark, data_dir), read_table(spark, data_dir, "search_log"))
    return answers.select("request_id", "group_pos", "title", "period", "hits", "ratio")


def trend_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response with its outcome, and group and point counts when usable."""
    checked = TR.classify_trend_responses(_responses(spark, data_dir).select("response_id", "request_id", "status", "body"))
    ok = F.col("outcome") == OK
    return checked.select(
        "response_id",
        "request_id",
        "outcome",
        F.when(ok, F.size("results")).cast("int").alias("groups"),
        F.when(ok, TR.point_count(F.col("results"))).alias("points"),
    )


def _results(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    cols = dict.fromkeys([*keep, "status", "body"])
    return TR.accepted_results(_responses(spark, data_dir).select(*cols), keep=keep)


def trend_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of every accepted series, with its group and point position."""
    return TR.series_points(_results(spark, data_dir, ("response_id", "request_id")), keep=("response_id", "request_id"))


def trend_series_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five points of every accepted series."""
    return TR.series_points(_results(spark, data_dir, ("response_id",)), keep=("response_id",), first_n=5)


def trend_peak_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak period and ratio of every accepted series."""
    return TR.peak_periods(_results(spark, data_dir, ("response_id",)), keep=("response_id",))


def trend_ingest_job(responses: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Quarantine rejected responses, append all accepted points in one write, read the table back.

    The trend table holds the point fields and the group title; positions are
    not stored.
    """
    checkpoint_root(responses.sparkSession)
    checked = TR.classify_trend_responses(responses.select("response_id", "status", "body"))
    checked = checked.select("response_id", "outcome", "results").checkpoint(eager=True)
    append_table(checked.where(F.col("outcome") != OK).select("response_id", F.col("outcome").alias("reason")), quarantine)
    append_table(unnest_series(checked.where(F.col("outcome") == OK)).select("period", "ratio", "title"), table)
    return read_stored(responses.sparkSession, table)


def trend_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "trend-ingest")
    return trend_ingest_job(_responses(spark, data_dir), f"{folder}/trend", f"{folder}/quarantine")


TREND_KEY = ("request_id", "group_pos", "period")


#: Requests in one part of the keyed trend table.
REQUESTS_PER_PART = 10_000


def trend_points_upsert_job(responses: DataFrame, table: str) -> DataFrame:
    """Merge series points into the table keyed by (request_id, group_pos, period), newest fetch winning.

    The table lies in parts by request_id, since answers come for recent requests.
    """
    checkpoint_root(responses.sparkSession)
    results = TR.accepted_results(responses.select("request_id", "fetched_at", "status", "body"), keep=("request_id", "fetched_at"))
    points = TR.series_points(results, keep=("request_id", "fetched_at")).where(F.col("period").isNotNull())
    part = F.floor(F.coalesce("request_id", F.lit(0)) / REQUESTS_PER_PART)
    return merge_latest(table, points, list(TREND_KEY), "fetched_at", ["title", "ratio"], part)


def trend_points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "trend-upsert")
    return trend_points_upsert_job(_responses(spark, data_dir), f"{folder}/points")


def trend_anchor_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answered series relative to cherry blossom in the same answer, so that separate requests compare."""
    answers = _responses(spark, data_dir).select("response_id", "request_id", "status", "body")
    return TR.relative_to_anchor(answers, ANCHOR, keep=("response_id", "request_id"))


def trend_resend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid requests that no answer serves yet, to be posted again."""
    return TR.unanswered_requests(_requests(spark, data_dir), _responses(spark, data_dir))


def trend_service_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every accepted trend answer with the series computed from the search log.

    One row per accepted response and result: periods in either series,
    periods in both, the largest absolute ratio difference over shared
    periods, and periods only the service reported or only the log gives.
    A request whose spec is invalid has no computed series.
    """
    ship_package(spark)
    responses = _responses(spark, data_dir).select("response_id", "request_id", "status", "body")
    results = TR.accepted_results(responses, keep=("response_id", "request_id"))
    keys = results.select("response_id", "request_id", F.col("group_pos").cast("int").alias("group_pos"), F.col("result.title").alias("title"))
    reported = TR.series_points(results, keep=("response_id", "request_id")).select(
        "response_id", "request_id", "group_pos", "title",
        F.try_to_date("period", "yyyy-MM-dd").alias("period"), F.col("ratio").alias("reported"),
    )
    computed = TR.evaluate_requests(_requests(spark, data_dir), read_table(spark, data_dir, "search_log")).select(
        "request_id", "group_pos", "period", F.col("ratio").alias("computed")
    )
    expected = keys.join(computed, ["request_id", "group_pos"])
    both = reported.join(expected, ["response_id", "request_id", "group_pos", "title", "period"], "full_outer")
    shared = F.col("reported").isNotNull() & F.col("computed").isNotNull()
    return both.groupBy("response_id", "request_id", "group_pos", "title").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(F.when(shared, 1)).alias("matched"),
        F.max(F.when(shared, F.abs(F.col("reported") - F.col("computed")))).alias("max_ratio_diff"),
        F.count(F.when(F.col("computed").isNull(), 1)).alias("only_reported"),
        F.count(F.when(F.col("reported").isNull(), 1)).alias("only_computed"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating each job's result.


_OK_TREND = """ok AS (
    SELECT response_id, request_id, fetched_at, body FROM trend_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY')"""

_RESULTS = """res AS (
    SELECT response_id, request_id, fetched_at,
           unnest(json_extract(body, '$.results[*]')) AS r,
           generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS group_pos
    FROM ok)"""

_POINTS = """pts AS (
    SELECT response_id, request_id, fetched_at, group_pos, json_extract_string(r, '$.title') AS title,
           unnest(json_extract(r, '$.data[*]')) AS p,
           generate_subscripts(json_extract(r, '$.data[*]'), 1) - 1 AS pos
    FROM res),
points AS (
    SELECT response_id, request_id, fetched_at, CAST(group_pos AS INT) AS group_pos, CAST(pos AS INT) AS pos, title,
           json_extract_string(p, '$.period') AS period, CAST(json_extract(p, '$.ratio') AS DOUBLE) AS ratio
    FROM pts)"""

TREND_RESPONSE_CHECK_SQL = f"""WITH {_OK_TREND}, {_RESULTS},
counts AS (
    SELECT response_id, CAST(sum(coalesce(json_array_length(r, '$.data'), 0)) AS BIGINT) AS points FROM res GROUP BY 1)
SELECT t.response_id, t.request_id,
    CASE WHEN t.status IS NULL OR t.status <> 200 THEN 'bad_status'
         WHEN t.body IS NULL OR t.body = '' THEN 'no_body'
         WHEN NOT json_valid(t.body) THEN 'not_json'
         WHEN json_type(t.body, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
         ELSE 'ok' END AS outcome,
    CASE WHEN ok.response_id IS NOT NULL THEN CAST(json_array_length(ok.body, '$.results') AS INT) END AS groups,
    CASE WHEN ok.response_id IS NOT NULL THEN coalesce(counts.points, 0) END AS points
FROM trend_responses t LEFT JOIN ok ON t.response_id = ok.response_id LEFT JOIN counts ON t.response_id = counts.response_id"""

TREND_SERIES_POINTS_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS}
SELECT response_id, request_id, group_pos, pos, title, period, ratio FROM points"""

TREND_SERIES_HEAD_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS}
SELECT response_id, group_pos, pos, title, period, ratio FROM points WHERE pos < 5"""

TREND_PEAK_PERIOD_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS},
sizes AS (SELECT response_id, CAST(group_pos AS INT) AS group_pos, CAST(json_array_length(r, '$.data') AS BIGINT) AS points FROM res),
best AS (
    SELECT response_id, group_pos, title, period AS peak_period, ratio AS peak_ratio,
           row_number() OVER (PARTITION BY response_id, group_pos ORDER BY ratio DESC, period ASC) AS rn
    FROM points WHERE ratio IS NOT NULL AND NOT isnan(ratio))
SELECT response_id, group_pos, title, peak_period, peak_ratio, points FROM best JOIN sizes USING (response_id, group_pos) WHERE rn = 1"""

TREND_INGEST_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS}
SELECT period, ratio, title FROM points"""

TREND_POINTS_UPSERT_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS}
SELECT request_id, group_pos, period, title, ratio, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, group_pos, period
                                 ORDER BY fetched_at DESC, title DESC NULLS LAST, ratio DESC NULLS LAST) AS rn
    FROM points WHERE period IS NOT NULL)
WHERE rn = 1"""

# A spec is valid under the service's request rules.
VALID_SPEC_SQL = r"""(regexp_full_match(startDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(endDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(startDate, '%Y-%m-%d') IS NOT NULL AND try_strptime(endDate, '%Y-%m-%d') IS NOT NULL
    AND try_strptime(startDate, '%Y-%m-%d') >= TIMESTAMP '2016-01-01'
    AND try_strptime(startDate, '%Y-%m-%d') <= try_strptime(endDate, '%Y-%m-%d')
    AND timeUnit IN ('date', 'week', 'month')
    AND len(keywordGroups) BETWEEN 1 AND 5
    AND coalesce(list_bool_and(list_transform(keywordGroups, lambda g: coalesce(
            g.groupName IS NOT NULL AND regexp_replace(g.groupName, '\s', '', 'g') <> ''
            AND len(g.keywords) BETWEEN 1 AND 20
            AND list_bool_and(list_transform(g.keywords, lambda k: coalesce(k IS NOT NULL AND regexp_replace(k, '\s', '', 'g') <> '', false))),
            false))), false)
    AND (device IS NULL OR device IN ('', 'pc', 'mo'))
    AND (ages IS NULL OR coalesce(list_bool_and(list_transform(ages, lambda a: coalesce(a IN ('1','2','3','4','5','6','7','8','9','10','11'), false))), true))
    AND (gender IS NULL OR gender IN ('', 'm', 'f')))"""

TREND_REQUEST_VALID_SQL = f"SELECT request_id, coalesce({VALID_SPEC_SQL}, false) AS is_valid FROM trend_requests"

TREND_BATCH_EVALUATE_SQL = f"""WITH v AS (SELECT * FROM trend_requests WHERE coalesce({VALID_SPEC_SQL}, false)),
grp AS (SELECT request_id, unnest(keywordGroups) AS g, generate_subscripts(keywordGroups, 1) - 1 AS group_pos FROM v),
kw0 AS (SELECT request_id, CAST(group_pos AS INT) AS group_pos, g.groupName AS title, unnest(g.keywords) AS k FROM grp),
kw AS (SELECT DISTINCT request_id, group_pos, title, {normal_form_sql('k')} AS kw FROM kw0),
s AS (SELECT DISTINCT ON (search_id) * FROM search_log),
f AS (SELECT CAST(timezone('Asia/Seoul', searched_at) AS DATE) AS day, {normal_form_sql('keyword')} AS kw,
             lower(trim(device)) AS dev, age_code, gender AS gen FROM s),
m AS (
    SELECT kw.request_id, kw.group_pos, kw.title,
           CASE v.timeUnit WHEN 'date' THEN f.day WHEN 'week' THEN CAST(date_trunc('week', f.day) AS DATE)
                ELSE CAST(date_trunc('month', f.day) AS DATE) END AS period
    FROM f JOIN kw USING (kw) JOIN v USING (request_id)
    WHERE f.day BETWEEN CAST(v.startDate AS DATE) AND CAST(v.endDate AS DATE)
      AND (v.device IS NULL OR v.device = '' OR f.dev = v.device)
      AND (v.ages IS NULL OR len(v.ages) = 0 OR list_contains(v.ages, f.age_code))
      AND (v.gender IS NULL OR v.gender = '' OR f.gen = v.gender)),
t AS (SELECT request_id, group_pos, title, period, count(*) AS hits FROM m GROUP BY ALL)
SELECT *, 100.0 * hits / max(hits) OVER (PARTITION BY request_id) AS ratio FROM t"""

TREND_SERVICE_PARITY_SQL = f"""WITH computed AS ({TREND_BATCH_EVALUATE_SQL}),
{_OK_TREND}, {_RESULTS}, {_POINTS},
keys AS (SELECT response_id, request_id, CAST(group_pos AS INT) AS group_pos, json_extract_string(r, '$.title') AS title FROM res),
reported AS (SELECT response_id, request_id, group_pos, title, CAST(try_strptime(period, '%Y-%m-%d') AS DATE) AS period,
                    ratio AS reported FROM points),
expected AS (SELECT k.response_id, k.request_id, k.group_pos, k.title, c.period, c.ratio AS computed
             FROM keys k JOIN computed c ON k.request_id = c.request_id AND k.group_pos = c.group_pos),
both_sides AS (
    SELECT coalesce(r.response_id, e.response_id) AS response_id, coalesce(r.request_id, e.request_id) AS request_id,
           coalesce(r.group_pos, e.group_pos) AS group_pos, coalesce(r.title, e.title) AS title, r.reported, e.computed
    FROM reported r FULL OUTER JOIN expected e
      ON r.response_id = e.response_id AND r.request_id = e.request_id AND r.group_pos = e.group_pos
     AND r.title = e.title AND r.period = e.period)
SELECT response_id, request_id, group_pos, title, count(*) AS periods,
       count(CASE WHEN reported IS NOT NULL AND computed IS NOT NULL THEN 1 END) AS matched,
       max(CASE WHEN reported IS NOT NULL AND computed IS NOT NULL THEN abs(reported - computed) END) AS max_ratio_diff,
       count(CASE WHEN computed IS NULL THEN 1 END) AS only_reported,
       count(CASE WHEN reported IS NULL THEN 1 END) AS only_computed
FROM both_sides GROUP BY ALL"""

TREND_ANCHOR_SCALE_SQL = f"""WITH {_OK_TREND}, {_RESULTS}, {_POINTS},
anchor AS (
    SELECT response_id, CAST(min(group_pos) AS INT) AS anchor_pos FROM res
    WHERE regexp_replace(nfc_normalize(json_extract_string(r, '$.title')), '^\\s+|\\s+$', '', 'g') = '{ANCHOR}' GROUP BY response_id),
firsts AS (
    SELECT * FROM points WHERE period IS NOT NULL AND ratio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, group_pos, period ORDER BY pos) = 1)
SELECT f.response_id, f.request_id, f.group_pos, f.title, f.period, f.ratio / b.ratio AS relative
FROM firsts f JOIN anchor a ON f.response_id = a.response_id AND f.group_pos <> a.anchor_pos
JOIN firsts b ON b.response_id = a.response_id AND b.group_pos = a.anchor_pos AND b.period = f.period AND b.ratio > 0"""

TREND_RESEND_PLAN_SQL = f"""WITH v AS ({TREND_REQUEST_VALID_SQL}),
{_OK_TREND},
a AS (SELECT request_id, count(*) AS attempts, max(fetched_at) AS last_attempt FROM trend_responses GROUP BY request_id)
SELECT v.request_id, coalesce(a.attempts, 0) AS attempts, a.last_attempt
FROM v LEFT JOIN a ON v.request_id = a.request_id
WHERE v.is_valid AND v.request_id NOT IN (SELECT request_id FROM ok WHERE request_id IS NOT NULL)"""
