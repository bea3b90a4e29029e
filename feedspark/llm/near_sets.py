"""Groups of near-equal word-shingle sets, from candidates that a join or a sketch found.

Two sets link when ``100 * intersection >= percent * union``, that is when
``(100 + percent) * |difference| <= (100 - percent) * (size + size)``.

Candidates come as pairs and, where very many sets share a key, as stars: every
set is compared with one leader.  A set that doesn't link with the leader links
with another of its star only where both differ from the leader in the same
shingles, so these differences find the remaining links.  No link is lost, and
no star forms all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.bit_filter import build_filter, may_hold
from feedspark.llm.components import connected_components
from feedspark.llm.words import Words, find_words, mix, shingles, text_slices

#: So many sets or fewer with one key form pairs at once; more become a star.
MANY = 32
#: Earlier differences that travel with each one, to tell that a pair has met before.
_BEFORE = 8


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Distinct hashes of each text's ``size``-word shingles, in rising order.

    A text with fewer words has one: its whole sequence.
    """
    runs = shingles(words.hashes, size)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= size:
            own = np.sort(runs[first : end - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > first:
            yield mix(shingles(words.hashes[first:end], end - first) + np.uint64(end - first))
        else:
            yield runs[:0]


def set_print(own: np.ndarray) -> np.uint64:
    """Fingerprint of a whole set."""
    return mix(own ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of 64-bit values, one for each array."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def whole_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Stored table of the whole sets of ``nodes`` (node) and a few others: node, tokens."""
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(nodes))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part, texts in text_slices(iter([batch.filter(pa.array(may_hold(wanted.value, ids)))])):
                lists = list_array(list(shingle_sets(find_words(texts), size)))
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), lists], ["node", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(collect, "node long, tokens array<long>").checkpoint()


def near_in_size(a: str, b: str, percent: int) -> Column:
    """Sets further apart in size than ``percent`` can't link."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def stars(members: DataFrame) -> DataFrame:
    """Stored pairs of each set with the leader of every key it has: leader, node.

    ``members`` (token, node) lists the keys that very many sets have.  A leader
    has the most such keys, so the least text of its own: among copies with
    different changes, it is the nearest to all others.
    """
    held = members.groupBy("node").agg(F.count("*").alias("held"))
    leaders = members.join(held, "node").groupBy("token").agg(F.min(F.struct(-F.col("held"), "node")).alias("most"))
    return members.join(leaders.select("token", F.col("most.node").alias("leader")), "token").where("leader <> node").select("leader", "node").distinct().checkpoint()


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets overlap enough."""
    one, two = (sets.select(F.col("node").alias(end), F.col("tokens").alias(name)) for end, name in (("a", "one"), ("b", "two")))
    common = F.size(F.array_intersect("one", "two"))
    enough = 100 * common >= percent * (F.size("one") + F.size("two") - common)
    return pairs.join(one, "a").join(two, "b").where(enough).select("a", "b").checkpoint()


def _differences(led_by: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Stored comparison of each node with its leader: leader, node, n, d, linked, least, most.

    ``least`` and ``most`` hold shingles that only one of the two has, those of the
    node first.  Let D be all of them, |D| = d, for nodes x and y of sizes n and m
    and a leader of size l, and p the percentage.  If x and y link but x and the
    leader don't, then D(x) and D(y) share at least
    ((100 + p) d(y) + (100 - p) (l - m) + 1) / (2 (100 + p)) shingles, and at least
    d(x) - n (100 - p) / p.  So ``least`` of y and ``most`` of x, each D without all
    but one of these, have the first that they share in common.
    """
    far, near = 100 + percent, 100 - percent
    led, own = (sets.select(F.col("node").alias(key), F.col("tokens").alias(name)) for key, name in (("leader", "led"), ("node", "own")))
    apart = led_by.join(led, "leader").join(own, "node").select("leader", "node", F.size("own").alias("n"), F.size("led").alias("l"), F.concat(F.array_except("own", "led"), F.array_except("led", "own")).alias("apart"))
    d = F.size("apart")
    shared_least = F.greatest(F.lit(1), F.ceil((far * d + near * (F.col("l") - F.col("n")) + 1) / (2 * far)).cast("int"))
    shared_most = F.greatest(F.lit(1), d - F.floor(F.col("n") * near / percent).cast("int"))
    linked = far * d <= near * (F.col("n") + F.col("l"))
    most = F.when(~linked, F.slice("apart", F.lit(1), d - shared_most + 1))
    return apart.select("leader", "node", "n", d.alias("d"), linked.alias("linked"), F.slice("apart", F.lit(1), F.greatest(F.lit(0), d - shared_least + 1)).alias("least"), most.alias("most")).checkpoint()


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are not in one group yet."""
    for end in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component_id").alias(f"group_{end}")), end, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _rest_of_stars(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs left among the nodes of one leader: those that don't link with it against all that differ from it alike.

    A pair is wanted once, at the first difference it shares.  There, no earlier
    difference is common, and enough of both lists is left for all that a link
    needs; most later meetings fail one of the two tests.
    """
    compared = compared.join(groups, "node", "left").withColumn("own", F.coalesce("component_id", "node"))

    def listed(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select("leader", "node", "n", "d", "own", name, F.posexplode(name).alias("at", "token"))
        before = F.slice(name, F.greatest(F.lit(0), F.col("at") - _BEFORE) + 1, F.least("at", F.lit(_BEFORE)))
        return rows.select("leader", "token", "node", "n", "d", "own", (F.col("d") - F.col("at")).alias("rest"), before.alias("before"))

    outside = listed(compared.where(~F.col("linked")), "most")
    outside = outside.select("leader", "token", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "d", "own", "rest", "before")))
    needed = (100 + percent) * (F.col("d") + F.col("d_b")) - (100 - percent) * (F.col("n") + F.col("n_b"))
    first = (2 * (100 + percent) * F.least("rest", "rest_b") >= needed) & ~F.arrays_overlap("before", "before_b")
    met = listed(compared, "least").join(outside, ["leader", "token"])
    met = met.where((F.col("own") != F.col("own_b")) & near_in_size("n", "n_b", percent) & first)
    return met.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def linked_groups(pairs: DataFrame, led_by: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Smallest node that each linked node can reach: node, component_id.

    ``pairs`` (a, b) are candidates, ``led_by`` is what ``stars`` returned, and ``sets``
    (node, tokens) holds the whole sets of all of them.  Each node is first
    verified against one partner; most groups come together so, and only pairs
    between the groups are verified next.
    """
    compared = _differences(led_by, sets, percent)
    links = _verify(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), sets, percent).union(compared.where("linked").select("leader", "node"))
    groups = connected_components(links)
    return connected_components(links.union(_verify(_between(pairs, groups).union(_rest_of_stars(compared, groups, percent)).distinct(), sets, percent)))
