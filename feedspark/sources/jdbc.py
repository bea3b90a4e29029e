"""JDBC tables: the relational store the ingestion jobs append to and read back.

Connection settings come from the caller; the password is read from an
environment variable so it never appears in code or plans.  Reads can be
split into parallel ranges of a numeric column; writes are batched inserts
from each partition, with the number of partitions capping connections.

Only what Spark's own JDBC source offers is used, so any database with a JDBC
driver on the classpath works (MySQL needs its connector jar).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedspark.sources.rest import secret


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password_env: str | None = None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password_env:
            opts["password"] = secret(self.password_env)
        if self.driver:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class Split:
    """Parallel read of ``column`` in ``partitions`` ranges between ``lower`` and ``upper``."""

    column: str
    lower: int
    upper: int
    partitions: int


def jdbc_scan(spark: SparkSession, conn: Connection, table: str | None = None, query: str | None = None,
              split: Split | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table (``table``) or a query result (``query``) over JDBC.

    With ``split``, Spark issues one range query per partition; rows outside
    the bounds still land in the first or last range, so the union is the
    whole table.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").options(**conn.options()).option("fetchsize", fetch_size)
    if query is not None:
        if split is not None:
            raise ValueError("a split read needs a table, not a query")
        return reader.option("query", query.rstrip().rstrip(";")).load()
    reader = reader.option("dbtable", table)
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", split.lower)
            .option("upperBound", split.upper)
            .option("numPartitions", split.partitions)
        )
    return reader.load()


def jdbc_append(df: DataFrame, conn: Connection, table: str, batch_size: int = 5_000, partitions: int | None = None) -> None:
    """Append ``df`` to ``table``, creating it on first use.

    Each partition inserts in batches on its own connection; ``partitions``
    caps the number of concurrent connections.  A failed job can leave rows of
    finished partitions behind, so callers validate before writing.
    """
    writer = df.write.format("jdbc").options(**conn.options()).option("dbtable", table).option("batchsize", batch_size)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.mode("append").save()
