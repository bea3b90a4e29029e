"""Trend request and response jobs against their DuckDB statements."""

from __future__ import annotations

import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from feedspark.operators import trends as TR
from feedspark.operators.trends import relative_to_anchor
from feedspark.plans import trend_feed as Q
from feedspark.session import checkpoint_root
from feedspark.sources import keyed_table
from tests.compare import assert_same, duck

CASES = [
    (Q.trend_response_check, Q.TREND_RESPONSE_CHECK_SQL),
    (Q.trend_series_points, Q.TREND_SERIES_POINTS_SQL),
    (Q.trend_series_head, Q.TREND_SERIES_HEAD_SQL),
    (Q.trend_peak_period, Q.TREND_PEAK_PERIOD_SQL),
    (Q.trend_ingest, Q.TREND_INGEST_SQL),
    (Q.trend_points_upsert, Q.TREND_POINTS_UPSERT_SQL),
    (Q.trend_batch_evaluate, Q.TREND_BATCH_EVALUATE_SQL),
    (Q.trend_service_parity, Q.TREND_SERVICE_PARITY_SQL),
    (Q.trend_anchor_scale, Q.TREND_ANCHOR_SCALE_SQL),
    (Q.trend_resend_plan, Q.TREND_RESEND_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_validation_verdicts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = Q.trend_request_validate(spark, data_dir)
    assert out.where("is_valid AND reason IS NOT NULL OR NOT is_valid AND reason IS NULL").count() == 0
    assert_same(out.select("request_id", "is_valid"), duck(data_dir), Q.TREND_REQUEST_VALID_SQL)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_request_body_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    built = {r.request_id: json.loads(r.body) for r in Q.trend_request_build(spark, data_dir).collect()}
    specs = spark.read.parquet(f"{data_dir}/trend_requests.parquet").collect()
    assert len(built) == len({s.request_id for s in specs})
    for spec in specs:
        body = built[spec.request_id]
        for key in ("startDate", "endDate", "timeUnit", "device", "gender", "ages"):
            assert body.get(key) == (list(spec[key]) if key == "ages" and spec[key] is not None else spec[key])
        groups = spec["keywordGroups"]
        if groups is None:
            assert body.get("keywordGroups") is None
            continue
        assert [g.get("groupName") for g in body["keywordGroups"]] == [g["groupName"] for g in groups]
        assert [g.get("keywords") for g in body["keywordGroups"]] == [
            None if g["keywords"] is None else list(g["keywords"]) for g in groups
        ]


def test_trend_upsert_rerun_leaves_table_unchanged(spark, odd_dir, tmp_path):
    responses = spark.read.parquet(f"{odd_dir}/trend_responses.parquet")
    table = tmp_path / "points"
    files = lambda: {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    first = Q.trend_points_upsert_job(responses, str(table))
    rows, written = sorted(map(str, first.collect())), files()
    second = Q.trend_points_upsert_job(responses, str(table))
    assert sorted(map(str, second.collect())) == rows and files() == written
    keys = first.select("request_id", "group_pos", "period")
    assert keys.count() == keys.distinct().count()


def test_rows_of_new_parts_are_grouped_once(spark, tmp_path, monkeypatch):
    """Only merges into parts that the table has compare and group a second time; null keys and values merge like others."""
    checkpoint_root(spark)
    grouped, latest = [], keyed_table.latest_per_key
    monkeypatch.setattr(keyed_table, "latest_per_key", lambda *args: grouped.append(args) or latest(*args))

    def merge(*rows):
        grouped.clear()
        candidates = spark.createDataFrame(rows, "part_no int, key string, at int, value string")
        table = keyed_table.merge_latest(str(tmp_path / "table"), candidates, ["part_no", "key"], "at", ["value"], F.col("part_no"))
        return len(grouped), {(r.part_no, r.key): (r.at, r.value) for r in table.collect()}

    first = {(1, "a"): (2, "y"), (1, None): (1, None)}
    assert merge((1, "a", 1, "x"), (1, "a", 2, "y"), (1, "a", 2, "y"), (1, None, 1, None)) == (1, first)
    assert merge((2, "a", 1, "z")) == (1, first | {(2, "a"): (1, "z")})
    last = {(1, "a"): (2, "y"), (1, None): (3, "n"), (2, "a"): (1, "z"), (3, "c"): (1, "c")}
    assert merge((1, "a", 1, "old"), (1, None, 3, "n"), (3, "c", 1, "c")) == (2, last)


def test_trend_ingest_quarantines_rejects(spark, odd_dir, tmp_path):
    responses = spark.read.parquet(f"{odd_dir}/trend_responses.parquet")
    Q.trend_ingest_job(responses, str(tmp_path / "trend"), str(tmp_path / "quarantine"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    checked = Q.trend_response_check(spark, odd_dir)
    assert quarantine.count() == checked.where("outcome <> 'ok'").count()


def test_series_relative_to_the_anchor(spark):
    """Answers made up for the test: spellings of the anchor, repeated and missing periods, ratios that are no numbers."""
    anchor = unicodedata.normalize("NFC", Q.ANCHOR)
    point = lambda period, ratio: {"period": period, "ratio": ratio}
    series = lambda title, *points: {"title": title, "data": [point(*p) for p in points]}
    answers = [
        [series("a", ("d1", 10), ("d2", 5), ("d1", 99), ("d3", 1)), series(f" {unicodedata.normalize('NFD', anchor)}\t", ("d1", 20), ("d2", 0), ("d4", 8), ("d1", 1)), series(anchor, ("d4", 4), (None, 1))],
        [series("\ubc84\u11bd\uaf43", ("d1", 2.5)), series("b", ("d1", "5"), ("d1", 5))],
        [series(anchor + anchor, ("d1", 1)), series("c", ("d1", 1))],
        [],
    ]
    rows = [(k, 200, json.dumps({"results": results})) for k, results in enumerate(answers)] + [(9, 500, json.dumps({"results": answers[0]})), (10, 200, None)]
    out = relative_to_anchor(spark.createDataFrame(rows, "response_id long, status int, body string"), Q.ANCHOR, keep=("response_id",))
    assert sorted(map(tuple, out.collect())) == [(0, 0, "a", "d1", 0.5), (0, 2, anchor, "d4", 0.5), (1, 1, "b", "d1", 2.0)]


def test_answers_are_spread_by_request(spark, monkeypatch):
    """Each task answers a fixed number of requests; searches and requests are made up for the test."""
    monkeypatch.setattr(TR, "REQUESTS_PER_TASK", 2, raising=False)
    days = ["2023-01-31", "2023-02-01", "2023-02-01", "2023-02-06"]
    log = spark.createDataFrame([(i, f"{day}T03:00:00Z", "A" if i else "b") for i, day in enumerate(days)], "search_id long, at string, keyword string").select(
        "search_id", F.to_timestamp("at").alias("searched_at"), "keyword", F.lit("pc").alias("device"), F.lit("1").alias("age_code"), F.lit("f").alias("gender")
    )
    units = ["date", "week", "month"] * 8
    specs = spark.createDataFrame(
        [(i, "2023-01-31", "2023-02-05", unit, [("g", ["a", "B"])], None, None, None) for i, unit in enumerate(units)],
        "request_id long, startDate string, endDate string, timeUnit string, keywordGroups array<struct<groupName string, keywords array<string>>>, device string, ages array<string>, gender string",
    )
    out = TR.evaluate_requests(specs, log).withColumn("task", F.spark_partition_id()).collect()
    want = {"date": [("2023-01-31", 1, 50.0), ("2023-02-01", 2, 100.0)], "week": [("2023-01-30", 3, 100.0)], "month": [("2023-01-01", 1, 50.0), ("2023-02-01", 2, 100.0)]}
    got = sorted((r.request_id, str(r.period), r.hits, r.ratio) for r in out)
    assert got == [(i, *row) for i, unit in enumerate(units) for row in want[unit]]
    assert len({r.task for r in out}) > 4
