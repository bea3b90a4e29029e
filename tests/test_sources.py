"""Sources: REST scan with a recording transport, JDBC option building, file scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedspark.sources import jdbc, rest
from feedspark.sources.images import binary_file_scan


def test_rest_scan_runs_every_request_on_executors(spark):
    class EchoTransport:
        """Answers every request with its own parameters, as a fake service would."""

        def __call__(self, request):
            params = dict(request.get("params") or {})
            if params.get("pageNo") == "3":
                return None, None, "read timeout after 30s"
            return 200, '{"echo": "%s"}' % params.get("sidoName", ""), None

    # Made-up requests for the test.
    rows = [(i, "https://feed.example.invalid/x", {"sidoName": s, "pageNo": str(p)}) for i, (s, p) in
            enumerate([(s, p) for s in ("서울", "부산") for p in range(1, 5)])]
    requests = spark.createDataFrame(rows, "request_id bigint, url string, params map<string,string>")
    out = rest.rest_get_scan(requests, EchoTransport(), partitions=3).collect()
    assert sorted(r.request_id for r in out) == list(range(8))
    failed = [r for r in out if r.status is None]
    assert len(failed) == 2 and all(r.error and r.body is None for r in failed)
    assert {r.body for r in out if r.status == 200} == {'{"echo": "서울"}', '{"echo": "부산"}'}


def test_scrub_removes_query_strings():
    # A made-up key in a made-up URL.
    assert "KEY123" not in rest.scrub("failed https://x.invalid/a?serviceKey=KEY123&pageNo=1 after 3 tries")


def test_page_requests_from_plan(spark):
    plan = spark.createDataFrame([("서울", 1, 100), ("서울", 2, 100)], "sidoName string, page_no int, num_rows int")
    reqs = rest.air_page_requests(plan, "https://feed.example.invalid/x").collect()
    assert [r.params["pageNo"] for r in reqs] == ["1", "2"]
    assert all(r.params["sidoName"] == "서울" and r.params["numOfRows"] == "100" for r in reqs)


def test_jdbc_options_keep_password_out_of_code(monkeypatch):
    # A made-up password for the test.
    monkeypatch.setenv("FEED_DB_PASSWORD", "not-a-real-password")
    conn = jdbc.Connection("jdbc:mysql://db.example.invalid:3306/air", user="reader", password_env="FEED_DB_PASSWORD")
    assert conn.options()["password"] == "not-a-real-password"
    assert "password" not in repr(jdbc.Connection("jdbc:x", password_env="FEED_DB_PASSWORD").url)


def test_jdbc_scan_argument_checks(spark):
    conn = jdbc.Connection("jdbc:none:")
    with pytest.raises(ValueError):
        jdbc.jdbc_scan(spark, conn)
    with pytest.raises(ValueError):
        jdbc.jdbc_scan(spark, conn, query="SELECT 1", split=jdbc.Split("id", 0, 10, 2))


def test_binary_file_scan_layout(spark, tmp_path):
    (tmp_path / "a.png").write_bytes(b"\x89PNG")
    (tmp_path / "b.txt").write_bytes(b"x")
    df = binary_file_scan(spark, str(tmp_path), glob="*.png")
    assert df.columns == ["path", "modificationTime", "length", "content"]
    assert [os.path.basename(r.path) for r in df.select("path").collect()] == ["a.png"]
    assert df.select(F.length("content")).first()[0] == 4
