"""Operators on small hand-built rows, odd cases included, against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from feedspark.functions.keywords import normal_form
from feedspark.functions.numbers import decimal_value
from feedspark.functions.times import local_date, local_hour_start, wall_text_to_instant
from feedspark.operators import air as A
from feedspark.operators import search as S
from feedspark.operators import trends as TR
from feedspark.operators.responses import accepted_air_items, classify_air_responses
from feedspark.operators.rows import head_per_group, union_batches

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_wall_time_parsing(spark):
    texts = [
        "2023-03-01 24:00", "2023-03-02 00:00", "2023-12-31 24:00", "2023-03-01 13:30",
        "2023-02-30 10:00", "2023-03-01 24:30", "2023-03-01 25:00", "2023/03/01 10:00",
        "2023-03-01 10:00 ", "", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(F.unix_micros(wall_text_to_instant("t")).alias("e")).collect()]

    def micros(d):
        return int((d - _utc(1970, 1, 1)) / dt.timedelta(microseconds=1))

    assert got[:4] == [
        micros(_utc(2023, 3, 1, 15)), micros(_utc(2023, 3, 1, 15)), micros(_utc(2023, 12, 31, 15)), micros(_utc(2023, 3, 1, 4, 30)),
    ]
    assert got[4:] == [None] * 7


def test_calendar_helpers_ignore_session_zone(spark):
    rows = [(_utc(2023, 12, 31, 14, 59, 59),), (_utc(2023, 12, 31, 15, 0, 0),), (_utc(2023, 6, 1, 0, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = df.select(local_date("ts").alias("d"), F.unix_micros(local_hour_start("ts")).alias("h")).collect()
    assert [r.d for r in out] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2023, 6, 1)]
    assert out[2].h == int((_utc(2023, 6, 1, 0) - _utc(1970, 1, 1)) / dt.timedelta(microseconds=1))


def test_decimal_values(spark):
    texts = [" 12.5 ", "-", "", None, "abc", ".5", "1e3", "+3", "7.", "0.003", "1,000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_value("t").alias("v")).collect()]
    assert got == [12.5, None, None, None, None, 0.5, None, 3.0, 7.0, 0.003, None]


def test_keyword_normal_form():
    composed = "벚꽃"
    decomposed = unicodedata.normalize("NFD", composed)
    assert decomposed != composed
    assert normal_form(f"  {decomposed}  ") == composed
    assert normal_form("Cherry   BLOSSOM ") == "cherry blossom"
    assert normal_form("   ") == ""


def _air_body(items):
    import json

    return json.dumps({"response": {"header": {}, "body": {"totalCount": len(items or []), "items": items}}})


def test_response_outcomes(spark):
    # Made-up responses covering every rejection reason.
    good = _air_body([{"dataTime": "2023-01-01 01:00", "sidoName": "서울", "stationName": "a", "pm10Value": "-"}])
    rows = [
        (1, 200, good), (2, 204, good), (3, 500, good), (4, None, good),
        (5, 200, None), (6, 200, ""), (7, 200, "<OpenAPI_ServiceResponse/>"), (8, 200, good[:-5]),
        (9, 200, good + " trailing"), (10, 200, '{"response": {"body": {"totalCount": 3}}}'),
        (11, 200, _air_body([])), (12, 200, '{"response": {"body": {"items": "none"}}}'), (13, 200, "[1, 2]"),
        (14, 200, "Internal Server Error"),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string")
    got = {r.response_id: r.outcome for r in classify_air_responses(df).collect()}
    assert got == {
        1: "ok", 2: "bad_status", 3: "bad_status", 4: "bad_status", 5: "no_body", 6: "no_body", 7: "not_json",
        8: "not_json", 9: "not_json", 10: "no_items", 11: "ok", 12: "no_items", 13: "no_items", 14: "not_json",
    }
    items = accepted_air_items(df).collect()
    assert len(items) == 1 and items[0].pm10Value == "-" and items[0].so2Value is None


def test_one_odd_value_keeps_its_neighbours(spark):
    # Made-up bodies: odd values inside good documents, and texts that are not one document.
    good = '{"dataTime": "2023-01-01 01:00", "sidoName": "a", "pm10Value": "7"}'
    bodies = ['{"response": {"body": {"items": [%s, 5, %s]}}}' % (good, good), "{} {}", "{}}", "{'a': 1}", '{"a": NaN}', "503 Service Unavailable"]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id bigint, status int, body string")
    got = {r.response_id: (r.outcome, len(r["items"] or [])) for r in classify_air_responses(df).collect()}
    assert got == {0: ("ok", 3)} | {i: ("not_json", 0) for i in range(1, 6)}
    assert [r.pm10Value for r in accepted_air_items(df).collect()] == ["7", None, "7"]
    data = '[{"period": "2023-01-01", "ratio": "n/a"}, {"period": "2023-01-02", "ratio": 3.5}]'
    body = '{"results": [{"title": "a", "keywords": "x", "data": %s}, {"title": "b", "data": "none"}]}' % data
    trend = spark.createDataFrame([(1, 200, body)], "response_id bigint, status int, body string")
    assert [r.outcome for r in TR.classify_trend_responses(trend).collect()] == ["ok"]
    points = TR.series_points(TR.accepted_results(trend)).orderBy("pos").collect()
    assert [(r.title, r.period, r.ratio) for r in points] == [("a", "2023-01-01", None), ("a", "2023-01-02", 3.5)]


def test_page_slice_pages(spark):
    df = spark.createDataFrame([(i, f"k{i:03d}") for i in range(250)], "i int, k string")
    order = [F.col("k").asc()]
    sizes = [A.page_slice(df, order, page, 100).count() for page in (1, 3, 4)]
    assert sizes == [100, 50, 0]
    page3 = A.page_slice(df, order, 3, 100).orderBy("position").collect()
    assert [r.position for r in page3][:2] == [201, 202] and page3[0].k == "k200"


def test_request_filter_day_boundary(spark):
    # 2023-12-31 23:59:59 and 2024-01-01 00:00:00 in Korean time.
    rows = [
        (1, _utc(2023, 12, 31, 14, 59, 59), "벚꽃", "mo", "2", None),
        (2, _utc(2023, 12, 31, 15, 0, 0), "벚꽃", "mo", "2", None),
        (3, _utc(2022, 12, 31, 14, 59, 59), "벚꽃", "mo", "2", None),
        (4, _utc(2022, 12, 31, 15, 0, 0), "벚꽃", " MO ", "3", None),
        (4, _utc(2022, 12, 31, 15, 0, 0), "벚꽃", " MO ", "3", None),
    ]
    log = spark.createDataFrame(rows, "search_id bigint, searched_at timestamp, keyword string, device string, age_code string, gender string")
    req = S.TrendRequest("2023-01-01", "2023-12-31", groups=(("벚꽃", ("벚꽃",)),), device="mo", ages=("2", "3"))
    kept = sorted(r.search_id for r in S.request_filtered_log(log, req).collect())
    assert kept == [1, 4]


def test_keyword_groups_repeat_and_overlap(spark):
    rows = [(i, _utc(2023, 4, 1, 3), kw, "mo", "2", None) for i, kw in enumerate(["벚꽃", "Cherry  Blossom", "spring song", "other"])]
    log = spark.createDataFrame(rows, "search_id bigint, searched_at timestamp, keyword string, device string, age_code string, gender string")
    req = S.TrendRequest(
        "2023-01-01", "2023-12-31",
        groups=(("a", ("벚꽃", "벚꽃", "cherry blossom")), ("b", ("cherry blossom", "spring song"))),
    )
    got = {(r.title, r.hits) for r in S.keyword_trend(log, req).collect()}
    assert got == {("a", 2), ("b", 2)}


def test_keyword_group_table_is_bounded(spark):
    six = tuple((f"g{i}", ("k",)) for i in range(S.MAX_GROUPS + 1))
    with pytest.raises(ValueError):
        S.keyword_group_table(spark, S.TrendRequest("2023-01-01", "2023-01-31", groups=six))
    wide = (("g", tuple(f"k{i}" for i in range(S.MAX_KEYWORDS + 1))),)
    with pytest.raises(ValueError):
        S.keyword_group_table(spark, S.TrendRequest("2023-01-01", "2023-01-31", groups=wide))
    full = tuple((f"g{i}", tuple(f"k{i}-{j}" for j in range(S.MAX_KEYWORDS))) for i in range(S.MAX_GROUPS))
    assert S.keyword_group_table(spark, S.TrendRequest("2023-01-01", "2023-01-31", groups=full)).count() == 100


def test_series_positions_and_head(spark):
    import json

    def body(groups):
        return json.dumps({"results": [{"title": t, "data": [{"period": f"2023-01-{d + 1:02d}", "ratio": float(d)} for d in range(n)]} for t, n in groups]})

    rows = [(1, 10, 200, body([("x", 0), ("y", 3), ("x", 7)])), (2, 11, 200, body([])), (3, 12, 500, body([("z", 2)]))]
    responses = spark.createDataFrame(rows, "response_id bigint, request_id bigint, status int, body string")
    results = TR.accepted_results(responses, keep=("response_id",))
    points = TR.series_points(results, keep=("response_id",)).collect()
    assert sorted((r.group_pos, r.title) for r in points if r.pos == 0) == [(1, "y"), (2, "x")]
    assert len(points) == 10
    head = TR.series_points(results, keep=("response_id",), first_n=5).collect()
    assert sorted((r.group_pos, max(p.pos for p in head if p.group_pos == r.group_pos)) for r in head) [-1] == (2, 4)
    assert len(head) == 3 + 5
    peaks = {r.group_pos: (r.peak_period, r.peak_ratio, r.points) for r in TR.peak_periods(results, keep=("response_id",)).collect()}
    assert peaks == {1: ("2023-01-03", 2.0, 3), 2: ("2023-01-07", 6.0, 7)}


def test_rolling_mean_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2023, 1, 1, 0, 0)
    rows = []
    # One hot station over many days, a small one, gaps, repeats and '24:00' hours.
    for station, hours in (("hot", 24 * 9), ("cold", 30)):
        for h in range(hours):
            if rng.random() < 0.2:
                continue
            t = start + dt.timedelta(hours=h)
            text = t.strftime("%Y-%m-%d %H:%M")
            if t.hour == 0 and rng.random() < 0.5:
                text = (t - dt.timedelta(days=1)).strftime("%Y-%m-%d") + " 24:00"
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((text, "서울", station, str(rng.randint(1, 150))))
    rows.append(("2023-01-02 05:00", "서울", "hot", "-"))
    df = spark.createDataFrame(rows, "dataTime string, sidoName string, stationName string, pm10Value string")
    for c in ("so2Value", "coValue", "o3Value", "no2Value"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {
        (r.stationName, r.t): (r.pm10_24h, r.samples)
        for r in A.pm10_rolling_mean(df).select("stationName", F.unix_micros("event_time").alias("t"), "pm10_24h", "samples").collect()
    }

    def wall(text):
        day, hm = text.split(" ")
        base = dt.datetime.fromisoformat(day)
        return base + dt.timedelta(hours=int(hm[:2]), minutes=int(hm[3:]))

    distinct = {r for r in rows if r[3] != "-"}
    by_station = {}
    for text, _, station, v in distinct:
        by_station.setdefault(station, []).append((wall(text), float(v)))
    assert sum(len(v) for v in by_station.values()) > 0
    expected = {}
    for station, vals in by_station.items():
        for t in {t for t, _ in vals}:
            window = [v for u, v in vals if t - dt.timedelta(hours=24) < u <= t]
            expected[(station, t)] = (sum(window) / len(window), len(window))
    seoul = dt.timezone(dt.timedelta(hours=9))

    def micros(wall_time):
        return int((wall_time.replace(tzinfo=seoul) - _utc(1970, 1, 1)) / dt.timedelta(microseconds=1))

    expected = {(s, micros(t)): v for (s, t), v in expected.items()}
    assert set(got) == set(expected)
    for key, (mean, n) in expected.items():
        assert got[key][1] == n and abs(got[key][0] - mean) < 1e-9, key


@pytest.mark.parametrize("n_rows", [0, 1, 7])
def test_station_gaps_small(spark, n_rows):
    rows = [(f"2023-01-01 {h:02d}:00", "부산", "s1") for h in range(0, n_rows * 2, 2)]
    df = spark.createDataFrame(rows, "dataTime string, sidoName string, stationName string")
    out = A.station_hour_gaps(df).collect()
    if n_rows == 0:
        assert out == []
    else:
        assert (out[0].expected, out[0].observed, out[0].missing) == (2 * n_rows - 1, n_rows, n_rows - 1)


def test_small_table_operators(spark):
    df = spark.createDataFrame([("g", i) for i in range(8)] + [("h", 1)], "k string, v int")
    head = head_per_group(df, ["k"], [F.col("v").desc()], n=3).collect()
    assert sorted((r.k, r.v) for r in head) == [("g", 5), ("g", 6), ("g", 7), ("h", 1)]
    ranked = head_per_group(df, ["k"], [F.col("v").desc()], n=2, rank="rank").collect()
    assert sorted(tuple(r) for r in ranked) == [("g", 6, 2), ("g", 7, 1), ("h", 1, 1)]
    a = spark.createDataFrame([("x", 1)], "period string, ratio int")
    b = spark.createDataFrame([(2, "y", "t")], "ratio int, period string, title string")
    both = union_batches(a, b, a).collect()
    assert sorted((r.period, r.ratio, r.title) for r in both) == [("x", 1, None), ("x", 1, None), ("y", 2, "t")]
    assert [r.title for r in TR.tag_title(a, "벚꽃").collect()] == ["벚꽃"]


def test_date_and_audience_filters(spark):
    rows = [(_utc(2023, 12, 31, 14, 59, 59), " MO", "2", "f"), (_utc(2023, 12, 31, 15, 0, 0), "mo", "2", "f"), (_utc(2023, 6, 1), "pc", "5", None)]
    df = spark.createDataFrame(rows, "searched_at timestamp, device string, age_code string, gender string")
    assert S.date_range_filter(df, "searched_at", "2023-01-01", "2023-12-31").count() == 2
    assert S.audience_filter(df, device="mo", ages=("2",), gender="f").count() == 2
    assert S.audience_filter(df, device="", ages=None, gender=None).count() == 3


def test_parse_responses_modes(spark):
    from pyspark.sql import types as T

    from feedspark.operators.responses import parse_responses

    bodies = [
        (1, '{"a": 1, "b": ["x"]}'),
        (2, '  {"a": 2}  '),
        (3, '{"a": 3} trailing'),
        (4, "not json"),
        (5, ""),
        (6, None),
        (7, '{"a": "text"}'),
    ]
    df = spark.createDataFrame(bodies, "request_id int, body string")
    st = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.ArrayType(T.StringType()))])
    kept = {r.request_id: r.doc for r in parse_responses(df, st, on_error="null").collect()}
    assert kept[1].asDict() == {"a": 1, "b": ["x"]}
    assert kept[2].asDict() == {"a": 2, "b": None}
    assert [k for k, v in sorted(kept.items()) if v is None] == [3, 4, 5, 6, 7]
    assert parse_responses(df, st, on_error="null").schema["doc"].dataType == st
    assert sorted(r.request_id for r in parse_responses(df, st, on_error="drop").collect()) == [1, 2]
    with pytest.raises(Exception, match="not one JSON document"):
        parse_responses(df, st, on_error="fail").collect()
    assert parse_responses(df.where("request_id <= 2"), st, on_error="fail").count() == 2
    with pytest.raises(ValueError):
        parse_responses(df, st, on_error="skip")


def test_unnest_series_matches_python(spark):
    from feedspark.operators.responses import unnest_series

    rows = [
        (1, [("g1", [("2023-01-01", 10.0), ("2023-01-02", None)]), ("g2", [("2023-01-01", 100.0)])]),
        (2, [("empty", []), ("none", None), ("g3", [("2023-02-01", 1.5)])]),
        (3, []),
        (4, None),
        (5, [("g1", [("2023-01-01", 10.0)]), ("g1", [("2023-01-01", 10.0)])]),
    ]
    schema = "request_id int, results array<struct<title:string, data:array<struct<period:string, ratio:double>>>>"
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in unnest_series(df, keep=("request_id",)).collect())
    want = sorted(
        (rid, g, p, period, ratio, title)
        for rid, results in rows
        for g, (title, data) in enumerate(results or [])
        for p, (period, ratio) in enumerate(data or [])
    )
    assert got == want
    assert unnest_series(df, keep=("request_id",)).columns == ["request_id", "group_pos", "pos", "period", "ratio", "title"]


def test_a_body_with_two_documents_is_refused(spark):
    """Bodies that hold more than one document are made up for the test."""
    from pyspark.sql import types as T

    from feedspark.operators.responses import classify_air_responses, parse_responses

    one = '{"response":{"body":{"items":[{"sidoName":"a"}],"totalCount":1}}}'
    bodies = [one, f" \n{one}\t\n", f"{one}][{one}", f"{one}],[{one}", f"{one}{one}", f"{one},{one}", f"{one}]", f"{one}}}", f"{one},", f"{one} x", "[]", "5", "{}"]
    frame = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    got = {r.response_id: r.outcome for r in classify_air_responses(frame).collect()}
    assert got == {0: "ok", 1: "ok"} | dict.fromkeys(range(2, 10), "not_json") | dict.fromkeys((10, 11, 12), "no_items")
    schema = T.StructType([T.StructField("response", T.StringType())])
    kept = parse_responses(frame, schema, on_error="drop").collect()
    assert {0, 1} <= {r.response_id for r in kept} <= {0, 1, 12}
