"""Exact similarity join of texts on word shingles, and its connected groups.

Two texts link when their sets of five-word shingles overlap by 75 percent of
their union.  Under one order of all shingles, linked texts share a shingle
among the first quarter of each set (its prefix).  The prefix here adapts to
what its shingles cost:

* Shingles that many documents hold come last in the order, so they enter a
  prefix only where a text has little else.
* A text whose prefix holds shared shingles gets a longer one, by ``extra``
  shingles, and must then share ``extra`` more of them with a partner before the
  pair is verified.  Texts that have just a passage in common fail this test.

Equal sets are one node.  ``near_sets`` verifies the candidates on whole sets; where
very many nodes hold a shingle it compares them with one leader instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.bit_filter import build_filter, may_hold
from feedspark.llm.near_sets import MANY, linked_groups, list_array, near_in_size, set_print, shingle_sets, stars, whole_sets
from feedspark.llm.words import find_words, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles in more than MANY documents are costly.  Those below this hash are counted over the corpus; nearly all prefixes end there.
_COUNTED = np.uint64(int(0.55 * 2**64))
#: A prefix grows by one for every so many shingles of the text.
_EXTRA_EVERY = 16


def _count_shared(docs: DataFrame) -> DataFrame:
    """Shingles below _COUNTED that occur in two documents or more: token, n."""

    def low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, texts in text_slices(batches):
            for own in shingle_sets(find_words(texts), SHINGLE_WORDS):
                waiting.append(own[: np.searchsorted(own, _COUNTED)])
                size += len(waiting[-1])
            if size > 1 << 20:
                yield add_up(waiting)
                waiting, size = [], 0
        if waiting:
            yield add_up(waiting)

    def add_up(parts: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    counted = docs.select("text").mapInArrow(low, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return counted.where("n > 1").checkpoint()


def prefixes_of(sets: list[np.ndarray], shared: np.ndarray, costly: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Adaptive prefix of each sorted set, without shingles known to be its own, and the matches it needs.

    The filters are asked once for all sets, and only for counted shingles: they hold no others.
    """
    tokens = np.concatenate(sets)
    counted = np.flatnonzero(tokens < _COUNTED)
    late, useful = np.zeros(len(tokens), bool), np.ones(len(tokens), bool)
    late[counted] = may_hold(costly, tokens[counted])
    useful[counted] = may_hold(shared, tokens[counted])
    end = 0
    for own in sets:
        start, end = end, end + len(own)
        least = -(-PERCENT * len(own) // 100)
        base = len(own) - least + 1
        # Costly shingles go last: only as many as may be needed are looked at.
        order = np.argsort(late[start:end], kind="stable")
        wanted = useful[start:end][order]
        extra = min(len(own) // _EXTRA_EVERY, least - 1) if wanted[:base].any() else 0
        yield own[order[: base + extra][wanted[: base + extra]]], 1 + extra


def _prefixes(docs: DataFrame, shared: np.ndarray, costly: np.ndarray) -> DataFrame:
    """Stored table of doc_id, n_shingles, print (of the set), matches, prefix."""
    filters = docs.sparkSession.sparkContext.broadcast((shared, costly))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, costly = filters.value
        for batch, texts in text_slices(batches):
            sizes, prints, matches, prefixes = [], [], [], []
            sets = list(shingle_sets(find_words(texts), SHINGLE_WORDS))
            for own, (prefix, needed) in zip(sets, prefixes_of(sets, shared, costly), strict=True):
                sizes.append(len(own))
                prints.append(set_print(own))
                matches.append(needed)
                prefixes.append(prefix)
            columns = [pa.array(sizes, pa.int64()), pa.array(np.array(prints, np.uint64).view(np.int64)), pa.array(matches, pa.int32()), list_array(prefixes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "print", "matches", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, n_shingles long, print long, matches int, prefix array<long>").checkpoint()


def _pairs(postings: DataFrame) -> DataFrame:
    """Pairs (a < b) that share enough of the prefix shingles that few nodes hold."""
    large = postings.where(F.col("nodes") > MANY)
    in_large = large.groupBy("node").agg(F.count("*").alias("large"))
    small = postings.where(F.col("nodes") <= MANY).select("token", "node", "n", "matches")
    other = small.select("token", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "matches")))
    met = small.join(other, "token").where((F.col("node") < F.col("node_b")) & near_in_size("n", "n_b", PERCENT))
    met = met.groupBy(F.col("node").alias("a"), F.col("node_b").alias("b")).agg(F.count("*").alias("met"), F.min(F.least("matches", "matches_b")).alias("needed"))
    # Shingles that many nodes hold may be among the shared ones; they were not counted.
    for end in "ab":
        met = met.join(in_large.select(F.col("node").alias(end), F.col("large").alias(f"large_{end}")), end, "left")
    unseen = F.least(F.coalesce("large_a", F.lit(0)), F.coalesce("large_b", F.lit(0)))
    return met.where(F.col("met") + unseen >= F.col("needed")).select("a", "b").checkpoint()


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (doc_id: integer, text) by similarity links.

    Returns per row doc_id, n_shingles (distinct shingles) and component_id, the
    smallest doc_id reachable by links.  A null text, or one without words, has
    no shingle and is its own group.  Repeated rows stay; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    counted = _count_shared(docs)
    rows = _prefixes(docs, build_filter(counted.select("token")), build_filter(counted.where(F.col("n") > MANY).select("token")))
    nodes = rows.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").cast("long").alias("node"), F.any_value("matches").alias("matches"), F.any_value("prefix").alias("prefix"))
    nodes = nodes.where("node is not null").checkpoint()
    postings = nodes.select(F.explode("prefix").alias("token"), "node", F.col("n_shingles").alias("n"), "matches")
    postings = postings.join(postings.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1"), "token").checkpoint()
    pairs, large = _pairs(postings), postings.where(F.col("nodes") > MANY).select("token", "node")
    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).union(large.select("node")), SHINGLE_WORDS)
    linked = linked_groups(pairs, stars(large), sets, PERCENT)
    groups = nodes.select("print", "n_shingles", "node").join(linked, "node", "left")
    groups = groups.select("print", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
    joined = rows.select("doc_id", "n_shingles", "print").join(groups, ["print", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", F.col("doc_id").cast("long")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
