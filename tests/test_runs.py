"""Runs of equal values against a plain version, for keys whose rows span many blocks of time."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedspark.operators.runs import equal_runs

START = dt.datetime(2022, 12, 30, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("gap", [None, 5])
def test_runs_across_blocks(spark, gap):
    rng = random.Random(1)
    rows = [("busy", h, rng.choice("aaaaaaab") if h % 300 > 60 else "a", h * 7 % 11) for h in range(1500) if rng.random() > 0.3]
    rows += [("calm", 40 * h, None if h % 5 else "b", h) for h in range(30)]
    expected, last = [], None
    for key, hour, value, height in rows:
        if last and last[:2] == [key, value] and (gap is None or hour - last[3] <= gap):
            last[3:] = [hour, last[4] + 1, max(last[5], height)]
        else:
            last = [key, value, hour, hour, 1, height]
            expected.append(last)
    frame = spark.createDataFrame([(k, START + dt.timedelta(hours=h), v, x) for k, h, v, x in rows], "key string, at timestamp, value string, height int")
    out = equal_runs(frame.withColumnRenamed("value", "level"), ["key"], "at", ["level"], gap, "height", block_hours=24)
    hours = lambda t: round((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600) if t.tzinfo is None else round((t - START).total_seconds() / 3600)
    got = [[r.key, r.level, hours(r.start), hours(r.end), r.rows, r.height] for r in out.collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
