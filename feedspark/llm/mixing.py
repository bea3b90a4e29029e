"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should hold it.  The rates meet a
token target per source and otherwise stay as near to one copy each as they
can (least relative entropy).  The convex dual of that problem has one unknown
per source, its tilt: a document of size n has the rate
``exp(tilt * log2(2 + n))``, held between the least and the most copies
allowed.  The entropy of a document is weighted by ``n / log2(2 + n)``; so the
tilt grows with the logarithm of the length, and a long document isn't wiped
out for being long.  Newton iterations over all sources at once solve the dual
on a table of (source, size) counts.  Rates are then rounded into whole copies.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.session import checkpoint_root
from feedspark.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Tokens of the mix per token of the corpus, and the most copies of a document.
SHARE = 1.5
MOST_COPIES = 2.0

_ITERATIONS = 25
_TOLERANCE = 1e-6
#: Sets of rounding thresholds tried per source.
_OFFSETS = 32
#: A table of so many sources may be broadcast; beyond, Spark joins as it sees fit.
_BROADCAST_SOURCES = 50_000

_SPACES = ("  ", " \n", "\n ", "\n\n", "\t", "\x0b", "\x0c", "\r")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09 to 0x0D (null: 0).

    Texts whose words are parted by single spaces or line feeds, as most are,
    need only the number of separators; the pattern counts the rest.
    """
    plain = ~F.contains(text, F.lit(_SPACES[0]))
    for pair in _SPACES[1:]:
        plain = plain & ~F.contains(text, F.lit(pair))
    bare = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    at_edges = sum((f(text, F.lit(s)).cast("int") for f in (F.startswith, F.endswith) for s in (" ", "\n")), F.lit(0))
    quick = F.octet_length(text) - F.octet_length(bare) + 1 - at_edges
    counted = F.when(text.isNull() | (text == ""), 0).when(plain, quick).otherwise(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")))
    return counted.cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, least: float = 0.0) -> DataFrame:
    """Token target of each source: source, source_size, target.

    The sources share ``share`` times all tokens by weight.  None gets more than
    ``most`` times its size; what it can't take goes to the others by weight,
    which ends at one common level per unit of weight.  None gets less than
    ``least`` times its size.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    room = (most - least) * F.col("source_size")
    ranked = sources.withColumn("weight", weight).withColumn("room", room)
    rising = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((share - least) * F.sum("source_size").over(everything) - full_before) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("room") / F.col("weight") * (1 + 1e-12), F.col("level"))).over(everything)
    return levels.withColumn("common", common).select("source", "source_size", (least * F.col("source_size") + F.least("room", F.col("common") * F.col("weight"))).alias("target"))


def _stretch(size: Column) -> Column:
    return F.log2(size + 2.0)


def _rate(size: Column, tilt: Column, most: float, least: float) -> Column:
    return F.greatest(F.lit(least), F.least(F.lit(most), F.exp(tilt * _stretch(size))))


def _threshold(offset: Column | int) -> Column:
    """A number in [0, 1) from doc_id; another for every offset."""
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20) + offset * ((math.sqrt(5) - 1) / 2)
    return spread - F.floor(spread)


def _copies(tilt: Column, offset: Column | int, most: float, least: float) -> Column:
    rate = F.round(_rate(F.col("size"), tilt, most, least), 6)
    return F.least(F.ceil(rate), F.floor(rate + _threshold(offset))).cast("int")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, least: float = 0.0) -> DataFrame:
    """Solve the mix for ``sizes`` (doc_id, source, size), which is read several times.

    Returns a stored table of source, source_size, target, tilt, offset, with a
    row per source: what ``mix_copies`` needs.  Without rows it is empty.
    """
    checkpoint_root(sizes.sparkSession)
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).where("size > 0").checkpoint()
    targets = source_targets(sizes, weights, share, most, least)
    lowest, highest = (-60.0, math.log(most) / math.log2(3)) if least <= 0 else (math.log(least) / math.log2(3), math.log(most) / math.log2(3))
    start = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.greatest(F.col("source_size"), F.lit(1))) / 10.0
    state = targets.withColumns({"low": F.lit(lowest), "high": F.lit(highest), "error": F.lit(1.0)})
    full = F.col("target") >= most * F.col("source_size") * (1 - 1e-9)
    state = state.withColumn("tilt", F.when(full, F.col("high")).otherwise(F.greatest("low", F.least("high", start)))).coalesce(1).checkpoint()
    few = state.count() <= _BROADCAST_SOURCES
    rate = _rate(F.col("size"), F.col("tilt"), most, least)
    moves = (rate > least) & (rate < most)
    for _ in range(_ITERATIONS):
        tilts = state.select(F.col("source").alias("_source"), "tilt")
        sums = (
            counts.join(F.broadcast(tilts) if few else tilts, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source")
            .agg(F.sum(F.col("n") * F.col("size") * rate).alias("now"), F.sum(F.when(moves, F.col("n") * F.col("size") * _stretch(F.col("size")) * rate).otherwise(0.0)).alias("slope"))
        )
        gap = F.coalesce(F.col("target") - F.col("now"), F.lit(0.0))
        step = F.col("tilt") + F.when(F.col("slope") > 0, gap / F.col("slope")).otherwise(0.0)
        # A step out of the interval known to hold the tilt halves that interval instead.
        inside = (step >= F.col("low")) & (step <= F.col("high")) & (F.col("slope") > 0)
        state = (
            state.join(F.broadcast(sums) if few else sums, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumns({"low": F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(gap < 0, F.col("tilt")).otherwise(F.col("high")), "error": F.abs(gap) / F.greatest(F.col("target"), F.lit(1.0)), "gap": gap})
            .withColumn("tilt", F.when(F.col("error") < _TOLERANCE, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "source_size", "target", "low", "high", "error", F.round("tilt", 12).alias("tilt"))
            .coalesce(1)
            .checkpoint()
        )
        if (state.agg(F.max("error")).first()[0] or 0) < _TOLERANCE:
            break
    return _choose_offsets(sizes, state.select("source", "source_size", "target", "tilt"), few, most, least)


def _choose_offsets(sizes: DataFrame, solved: DataFrame, few: bool, most: float, least: float) -> DataFrame:
    """Per source, the set of rounding thresholds whose whole copies come nearest to the target."""
    tilts = solved.select(F.col("source").alias("_source"), "tilt")
    taken = [F.sum(F.col("size") * _copies(F.col("tilt"), k, most, least)).alias(f"t{k}") for k in range(_OFFSETS)]
    tried = sizes.join(F.broadcast(tilts) if few else tilts, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(*taken)
    misses = F.array(*(F.struct(F.abs(F.col(f"t{k}") - F.col("target")).alias("miss"), F.lit(k).alias("offset")) for k in range(_OFFSETS)))
    joined = solved.join(F.broadcast(tried) if few else tried, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("source", "source_size", "target", "tilt", F.array_min(misses)["offset"].alias("offset")).coalesce(1).checkpoint()


def mix_copies(docs: DataFrame, plan: DataFrame, most: float = MOST_COPIES, least: float = 0.0) -> DataFrame:
    """Add source_size, target and copies to ``docs`` (doc_id, source, size and more).

    Columns of these names are replaced; any others stay.  Reruns give the same
    copies.  A document without words adds nothing to the mix and has one.
    """
    docs = docs.drop("source_size", "target", "copies").alias("docs")
    table = (F.broadcast(plan) if plan.count() <= _BROADCAST_SOURCES else plan).alias("plan")
    joined = docs.join(table, F.col("docs.source").eqNullSafe(F.col("plan.source")))
    copies = F.when(F.col("size") > 0, _copies(F.col("plan.tilt"), F.col("plan.offset"), most, least)).otherwise(1)
    return joined.select("docs.*", "plan.source_size", "plan.target", copies.alias("copies"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: doc_id, size (words), source_size, target (its source's), taken (words in the mix), copies."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mix_copies(sizes, plan_mix(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
