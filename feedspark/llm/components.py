"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node each node of ``edges`` (a, b: long) can reach: node, component_id.

    Every round hangs a node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until each component is a star
    around its smallest node.  Rounds grow with the logarithm of the longest
    path.  Each is stored in the shared checkpoint folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.where("u <> m").select("u", "m")
        ).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        edges = edges.join(least, F.col("a") == F.col("u")).select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = edges.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())
        state = now
