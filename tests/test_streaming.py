"""Streaming jobs survive a stop and restart: the sink neither loses nor repeats rows."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq

from feedspark.plans.search_trends import SEARCH_DEDUP_SQL
from feedspark.streaming import  search_stream
from tests.compare import assert_same, duck


def _land_in_two(src_table: str, folder, key: str | None = None):
    """Split a landed table into two files; the second lands after the first run.

    With ``key``, rows go by the key's parity; without it, by position, which
    keeps the table's arrival order across the two files.
    """
    table = pq.read_table(src_table)
    if key is None:
        half = table.num_rows // 2
        first, second = table.slice(0, half), table.slice(half)
    else:
        odd = pc.equal(pc.bit_wise_and(pc.fill_null(table[key], 0), 1), 1)
        first, second = table.filter(pc.invert(odd)), table.filter(odd)
    folder.mkdir()
    pq.write_table(first, folder / "part-1.parquet")
    return second


def test_keyword_trend_stream_restart(spark, sf_mid, tmp_path):
    src = tmp_path / "landed"
    later = _land_in_two(f"{sf_mid}/search_log.parquet", src)
    schema = spark.read.parquet(f"{sf_mid}/search_log.parquet").schema
    updates, ck = str(tmp_path / "updates"), str(tmp_path / "ck")
    search_stream.start_keyword_trend_stream(spark, str(src), schema, updates, ck).awaitTermination()
    pq.write_table(later, src / "part-2.parquet")
    search_stream.start_keyword_trend_stream(spark, str(src), schema, updates, ck).awaitTermination()
    assert_same(search_stream.current_counts(spark, updates), duck(sf_mid), search_stream.KEYWORD_TREND_STREAM_SQL)


def _land(table, folder, part: int, parts: int):
    """Land every ``parts``-th row as one file, so that the files overlap in time."""
    folder.mkdir(exist_ok=True)
    pq.write_table(table.take(list(range(part, table.num_rows, parts))), folder / f"part-{part}.parquet")
