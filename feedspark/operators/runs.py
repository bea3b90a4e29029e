"""Longest runs of successive rows with equal values, however long one key's history is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _numbered(rows: DataFrame, order: WindowSpec, gap_hours: float | None, may_join: Column) -> DataFrame:
    """Add ``run``: it rises where a row doesn't go on with the one before."""
    joins = may_join & F.lag("value").over(order).eqNullSafe(F.col("value"))
    if gap_hours is not None:
        joins = joins & (F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) <= int(gap_hours * MICROS_PER_HOUR))
    return rows.withColumn("fresh", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("fresh").over(order))


def equal_runs(rows: DataFrame, keys: list[str], time: str, values: list[str], gap_hours: float | None = None, highest: str | None = None, block_hours: int = 24 * 30) -> DataFrame:
    """Runs of successive ``time`` values of a key with equal ``values`` (nulls equal).

    ``rows`` has one row per key and time.  A gap above ``gap_hours`` ends a run.
    Returns the keys and values, start, end, rows and, if asked for, the largest
    ``highest`` of each run.  Runs are found within blocks of time; then only the
    first and last run of each block are ordered per key to join those that
    touch, so no task orders all rows of a key.
    """
    own = (F.col(highest) if highest else F.lit(None).cast("double")).alias("highest")
    block = F.floor(F.unix_micros(time) / F.lit(block_hours * MICROS_PER_HOUR)).alias("block")
    rows = rows.select(*keys, F.col(time).alias("start"), F.col(time).alias("end"), F.struct(*values).alias("value"), F.lit(1).cast("long").alias("rows"), own, block)
    in_block = Window.partitionBy(*keys, "block").orderBy("start")
    merged = [F.min("start").alias("start"), F.max("end").alias("end"), F.any_value("value").alias("value"), F.sum("rows").alias("rows"), F.max("highest").alias("highest")]
    rows = _numbered(rows, in_block, gap_hours, F.lit(True)).withColumn("is_last", F.lead("start").over(in_block).isNull())
    parts = rows.groupBy(*keys, "block", "run").agg(*merged, F.max("is_last").alias("closes")).withColumn("opens", F.col("run") == 1)
    # Between the last run of a block and the first one of the next block with rows there is nothing.
    at_border = _numbered(parts.where("opens or closes"), Window.partitionBy(*keys).orderBy("start"), gap_hours, F.col("opens"))
    found = [*keys, "start", "end", "value", "rows", "highest"]
    whole = at_border.groupBy(*keys, "run").agg(*merged).select(*found).union(parts.where("not opens and not closes").select(*found))
    return whole.select(*keys, "value.*", "start", "end", "rows", *([F.col("highest").alias(highest)] if highest else []))
