"""Parquet tables: the landed inputs and the stored outputs of the jobs.

Landed inputs are one Parquet file or folder per table under a data folder.
Stored tables (readings, pollution, trend points) are Parquet folders that
jobs append to, merge into or read back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir``.

    Parquet keeps column pruning and predicate pushdown: callers select and
    filter, and the scan reads only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))


def append_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Append ``df`` to the Parquet table at ``path``, creating it if absent.

    One write job: its files become visible only when the job commits, so a
    failed job leaves the table as it was.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored table back, split into parallel file ranges."""
    return spark.read.parquet(path)
