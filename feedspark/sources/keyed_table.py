"""A keyed Parquet table whose merges rewrite only the parts that they change.

``table/rows/<merge>/part=P`` holds part P as one merge left it, and
``table/parts/merge=N`` lists the folder of every part after the N-th merge.  The
list is written last, so a merge that stops halfway leaves the table as it was, and
two merges at once can't both succeed.  Folders that later merges replaced stay
for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedspark.operators.rows import union_batches


def latest_per_key(rows: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order_col`` (ties broken by values).

    A hash aggregate with a partial step per task, so a hot key is reduced
    before the shuffle and never gathered into one group.
    """
    best = F.max(F.struct(order_col, *value_cols)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *(F.col(f"_best.{c}").alias(c) for c in (*value_cols, order_col)))


def _parts(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """Number of the last merge (-1 before the first), and the folder of each part."""
    try:
        listed = spark.read.schema("part string, folder string, merge int").parquet(f"{table}/parts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, {}
    last = listed.agg(F.max("merge")).first()[0]
    return last, {r.part: r.folder for r in listed.where(F.col("merge") == last).collect()}


def _read(spark: SparkSession, table: str, schema: StructType, parts: dict[str, str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{table}/rows/{folder}/part={part}" for part, folder in sorted(parts.items())]
    bases = sorted({f"{table}/rows/{folder}" for folder in parts.values()})
    return union_batches(*(spark.read.schema(schema).option("basePath", base).parquet(*(f for f in folders if f.startswith(f"{base}/"))) for base in bases))


def read_keyed(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows of the table: ``schema``'s columns, and ``part``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _read(spark, table, StructType([*schema.fields, *StructType.fromDDL("part string").fields]), _parts(spark, table)[1])


def merge_latest(table: str, candidates: DataFrame, keys: list[str], order_col: str, value_cols: list[str], part: Column) -> DataFrame:
    """Merge ``candidates`` into the table, the row with the largest ``order_col`` winning per key; return the table.

    ``part`` is a text of letters, digits and hyphens that follows from the keys, such as a
    month.  Only parts where a candidate wins are written, each in few files, so
    merging the same candidates again writes nothing.
    """
    spark = candidates.sparkSession
    columns = [*keys, *value_cols, order_col]
    newest = latest_per_key(candidates.select(*columns), keys, order_col, value_cols).withColumn("part", part.cast("string")).checkpoint()
    last, parts = _parts(spark, table)

    def parts_of(rows: DataFrame) -> set[str]:  # as many as the table has parts at most
        return {r.part for r in rows.select("part").distinct().collect()}

    def stored(touched: set[str]) -> DataFrame:
        return _read(spark, table, newest.schema, {p: folder for p, folder in parts.items() if p in touched})

    weight = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in (order_col, *value_cols)))
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys]
    beaten = [*same, weight("old") >= weight("new")]
    touched = parts_of(newest)
    # Parts that the table lacks have nothing to compare with: their rows all win, and are one per key already.
    compared = not touched.isdisjoint(parts)
    winning = newest
    if compared:
        winning = newest.alias("new").join(stored(touched).alias("old"), beaten, "left_anti").checkpoint()
        touched = parts_of(winning)
    if touched or last < 0:
        folder = uuid.uuid4().hex
        merged = latest_per_key(stored(touched).union(winning), [*keys, "part"], order_col, value_cols) if compared else winning
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/rows/{folder}")
        parts = {**parts, **dict.fromkeys(touched, folder)}
        listed = spark.createDataFrame(sorted(parts.items()), "part string, folder string")
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{table}/parts/merge={last + 1}")
    return _read(spark, table, newest.schema, parts).select(*columns)
