"""Stored-table and streaming air jobs against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedspark.operators import air as A
from feedspark.operators.responses import AIR_COLUMNS
from feedspark.plans import air_store as S
from tests.compare import assert_same, duck


def test_partitioned_store_round_trip(spark, sf_small):
    out = S.air_readings_partitioned_store(spark, sf_small)
    assert_same(out, duck(sf_small), S.AIR_READINGS_PARTITIONED_STORE_SQL)
    one = out.where((F.col("sidoName") == "서울") & (F.col("day") == F.lit("2023-03-01").cast("date")))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sidoName" in plan
    expected = duck(sf_small).sql(
        f"SELECT count(*) FROM ({S.AIR_READINGS_PARTITIONED_STORE_SQL}) WHERE sidoName = '서울' AND day = DATE '2023-03-01'"
    ).fetchall()[0][0]
    assert one.count() == expected


def test_upsert_rerun_leaves_table_unchanged(spark, sf_small, tmp_path):
    responses = spark.read.parquet(f"{sf_small}/air_responses.parquet")
    table = tmp_path / "air"
    files = lambda: {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    first = S.air_readings_upsert_job(responses, str(table), str(tmp_path / "q1"))
    rows, written = sorted(first.collect()), files()
    second = S.air_readings_upsert_job(responses, str(table), str(tmp_path / "q2"))
    assert sorted(second.collect()) == rows and files() == written
    quarantined = spark.read.parquet(str(tmp_path / "q1"))
    assert quarantined.where(F.col("event_time").isNotNull() & F.col("sidoName").isNotNull() & F.col("stationName").isNotNull()).count() == 0


def _answer(response_id: int, hour: int, *items: tuple[str, str, str | None]):
    """A landed response with (station, time, PM10) records, made up for the test."""
    records = [{"sidoName": "s", "stationName": a, "dataTime": t, "pm10Value": v} for a, t, v in items]
    fetched = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return response_id, fetched, 200, json.dumps({"response": {"body": {"items": records}}})


RESPONSE = "response_id long, fetched_at timestamp, status int, body string"


def test_a_merge_writes_only_the_months_it_changes(spark, tmp_path):
    table, quarantine = tmp_path / "air", str(tmp_path / "q")
    merge = lambda *answers: S.air_readings_upsert_job(spark.createDataFrame(answers, RESPONSE), str(table), quarantine)
    merge(_answer(1, 1, ("a", "2023-01-05 10:00", "1"), ("a", "2023-02-05 10:00", "2"), ("b", "2023-03-05 10:00", None)))
    before = {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    # An older version of January, the same February and a newer March.
    late = merge(_answer(2, 0, ("a", "2023-01-05 10:00", "9")), _answer(3, 1, ("a", "2023-02-05 10:00", "2")), _answer(4, 2, ("b", "2023-03-05 10:00", "3"), ("c", "2023-03-06 10:00", "4")))
    assert sorted((r.stationName, r.pm10Value) for r in late.collect()) == [("a", "1"), ("a", "2"), ("b", "3"), ("c", "4")]
    after = {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    assert before.items() <= after.items()
    assert {f.parent.name for f in after.keys() - before.keys()} == {"part=2023-03", "merge=1"}


def test_history_is_the_same_in_any_loading_order(spark, tmp_path):
    times = ["2023-01-05 10:00", "2023-01-06 24:00"]
    values = ["1", "1", None, None, "1", "2", "2", "2", "1"]
    answers = [_answer(k, 24 * 20 * k, ("a", times[0], v), ("a", times[1], "5"), ("a", times[0], v), ("a", "soon", v)) for k, v in enumerate(values)]
    answers.append(_answer(99, 0, ("a", times[0], "1")))  # shares its fetch time with the first
    found = []
    for name, parts in (("whole", [answers]), ("mixed", [answers[5:], answers[1:6], answers[:2]])):
        for part in parts:
            out = S.reading_history_job(spark.createDataFrame(part, RESPONSE), str(tmp_path / name))
        found.append(sorted((r.event_time, r.valid_from, r.valid_to or dt.datetime.max, r.pm10Value, r.deliveries) for r in out.collect()))
    assert found[0] == found[1] and [r[3:] for r in found[0]] == [("1", 2), (None, 2), ("1", 1), ("2", 3), ("1", 1), ("5", 9)]
    assert [r[2] for r in found[0][:4]] == [r[1] for r in found[0][1:5]]


def test_reconciling_lists_what_to_load_again(spark, odd_dir, tmp_path):
    """After the listed readings are appended, nothing is missing."""
    responses, readings = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("air_responses", "air_readings"))
    first = S.reconcile_job(responses, readings, str(tmp_path / "reload"))
    lacking = first.agg(F.sum(F.col("changed") + F.col("missing"))).first()[0]
    reload = spark.read.parquet(str(tmp_path / "reload"))
    assert reload.count() == lacking > 0
    second = S.reconcile_job(responses, A.air_project(readings).union(reload), str(tmp_path / "again"))
    assert second.where("stored <> landed or changed + missing > 0").count() == 0 and second.count() == first.count()


def test_ingest_quarantines_every_rejected_response(spark, odd_dir, tmp_path):
    responses = spark.read.parquet(f"{odd_dir}/air_responses.parquet")
    S.air_ingest_job(responses, str(tmp_path / "air"), str(tmp_path / "quarantine"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    expected = duck(odd_dir).sql(
        "SELECT count(*) FROM air_responses WHERE NOT coalesce(CASE WHEN status = 200 AND json_valid(body) "
        "THEN json_type(body, '$.response.body.items') = 'ARRAY' END, false)"
    ).fetchall()[0][0]
    assert quarantine.count() == expected
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"bad_status", "no_body", "not_json", "no_items"}


def test_status_gate_modes(spark, odd_dir, tmp_path):
    from pyspark.errors import PySparkException

    from feedspark.operators.responses import status_gate

    responses = spark.read.parquet(f"{odd_dir}/air_responses.parquet")
    assert status_gate(responses, on_error="keep").count() == responses.count()
    assert status_gate(responses, on_error="drop").where("status <> 200 OR status IS NULL").count() == 0
    with pytest.raises(PySparkException):
        status_gate(responses, on_error="fail").write.parquet(str(tmp_path / "gated"))
    assert not (tmp_path / "gated" / "_SUCCESS").exists()
    clean = responses.where("status = 200")
    assert status_gate(clean, on_error="fail").count() == clean.count()


def test_partitions_keep_odd_provinces(spark, tmp_path):
    """Empty, missing and unusual province names come back as they were, and a filter still picks folders."""
    names = ["", None, "~", "~~", "서울", "a/b=c ", "~x"]
    rows = spark.createDataFrame([("2023-05-01 24:00", n, "s", None, "-", "", "1", "2") for n in names], ", ".join(f"{c} string" for c in AIR_COLUMNS))
    table = S.partitioned_store_job(rows, str(tmp_path / "air"))
    assert sorted(map(repr, table.select(*AIR_COLUMNS).collect())) == sorted(map(repr, rows.collect()))
    one = table.where("sidoName = '서울'")
    assert one.count() == 1 and len(one.inputFiles()) >= 1
    scans = [line for line in one._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    assert scans and all("PartitionFilters: []" not in line for line in scans)
