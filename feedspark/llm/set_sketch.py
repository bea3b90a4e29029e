"""Near duplicates by SetSketch: mergeable, locality-sensitive registers of word-shingle sets.

Every shingle hashes to an exponential value for each register; a register keeps
the least value of the set, truncated to the exponent of ``BASE``.  So registers
of equal shingles agree, the registers of two parts give those of their union by
``maximum``, and two sets agree in a register about as often as their overlap.

Texts that agree in a whole band of registers are candidates: at 85 percent
overlap all bands miss with a chance of 6e-11.  The registers that are greater,
less and equal give the likelihood of each overlap; a pair that is far likelier
to overlap less than asked is left.  All others are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.near_sets import linked_groups, list_array, near_in_size, set_print, shingle_sets, stars, whole_sets
from feedspark.llm.words import find_words, mix, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

SHINGLE_WORDS = 3
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 85
REGISTERS = 128
#: Four 16-bit registers fill one long, which is a band.
BAND = 4
BASE = 1.001
#: Rate of the exponential values; sets from one shingle up stay within the 16 bits.
RATE = 20.0
#: A pair is left when its likeliest overlap is e**18 times as likely as PERCENT (chance for a link: 2e-9).
SLACK = 18.0
#: So many texts or fewer that agree in a band form pairs at once; more are compared with a leader.
FEW = 8
#: Texts sketched together.
_SLICE_BYTES = 1 << 20


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set of 64-bit hashes: a row of 16-bit values.

    A shingle's values are drawn in rising order, each for a register of its own,
    until they pass the greatest register of the set, which later ones can't change.
    """
    least = np.full((len(sets), REGISTERS), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keys = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    value, places = np.zeros(len(keys)), mix(keys ^ np.uint64(0x5E75CE7C4))
    for k in range(REGISTERS):
        uniform = ((mix(keys + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(float) + 1) * 2.0**-53
        value = value - np.log(uniform) / (RATE * (REGISTERS - k))
        live = value < least.max(1)[owner]
        if not live.any():
            break
        keys, owner, value, places = keys[live], owner[live], value[live], places[live]
        # An odd step visits each register once.
        at = ((places >> np.uint64(8)) + np.uint64(k) * (places | np.uint64(1))) % np.uint64(REGISTERS)
        np.minimum.at(least.reshape(-1), owner * REGISTERS + at.astype(np.int64), value)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def _share_above(part: np.ndarray) -> np.ndarray:
    """Chance that one register exceeds the other, from the share of the union that only its set has."""
    return -np.log1p(-part * (BASE - 1) / BASE) / np.log(BASE)


def may_link(one: np.ndarray, two: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether each pair of register rows, of sets of sizes ``n`` and ``m``, may overlap by ``percent``."""
    above, below = (one > two).sum(1), (one < two).sum(1)
    u, v = n / (n + m), m / (n + m)

    def likelihood(overlap: np.ndarray) -> np.ndarray:
        more, less = _share_above(u - v * overlap), _share_above(v - u * overlap)
        terms = ((above, more), (below, less), (one.shape[1] - above - below, 1 - more - less))
        return sum(count * np.log(np.maximum(chance, 1e-12)) for count, chance in terms)

    low, high = np.zeros(len(n)), np.minimum(u / v, v / u)
    asked = np.minimum(percent / 100, high)
    for _ in range(40):  # the likelihood has one peak
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(a) < likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    return (low >= asked) | (likelihood(low) - likelihood(asked) <= SLACK)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Stored table of doc_id, n_shingles, print (of the set) and registers (a band in each long)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=_SLICE_BYTES):
            sets = list(shingle_sets(find_words(texts), SHINGLE_WORDS))
            bands = registers(sets).view(np.uint64)
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(np.array([set_print(s) for s in sets], np.uint64).view(np.int64)), list_array(list(bands))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "print", "registers"])

    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, print long, registers array<long>").checkpoint()


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored pairs (a, b) whose registers allow a link."""
    for end in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"registers_{end}")), end)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (batch.column(f"registers_{end}").flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for end in "ab")
                n, m = (batch.column(f"n_{end}").to_numpy().astype(float) for end in "ab")
                yield batch.select(["a", "b"]).filter(pa.array(may_link(one, two, n, m)))

    return pairs.select("a", "b", "n_a", "n_b", "registers_a", "registers_b").mapInArrow(judge, "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (doc_id: integer, text) whose three-word shingles overlap by 85 percent.

    Returns per row doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id reachable by links) and kept (the text that stands for its
    group).  A null text, or one without words, has no shingle and is its own
    group.  Repeated rows stay, and each is kept or not like the first; a null
    doc_id stays null and is kept.  Other columns are left out.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    rows = sketch_texts(docs)
    nodes = rows.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").cast("long").alias("node"), F.any_value("registers").alias("registers"))
    nodes = nodes.where("node is not null").withColumnRenamed("n_shingles", "n").checkpoint()
    banded = nodes.select("node", "n", F.posexplode("registers").alias("band", "value")).select("node", "n", F.xxhash64("band", "value").alias("token"))
    shared = banded.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    banded = banded.join(shared, "token").checkpoint()
    few, many = banded.where(F.col("nodes") <= FEW), banded.where(F.col("nodes") > FEW).select("token", "node")
    other = few.select("token", F.col("node").alias("b"), F.col("n").alias("n_b"))
    pairs = few.join(other, "token").where((F.col("node") < F.col("b")) & near_in_size("n", "n_b", PERCENT)).select(F.col("node").alias("a"), "b").distinct()
    pairs = _likely(pairs, nodes)
    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).union(many.select("node")), SHINGLE_WORDS)
    linked = linked_groups(pairs, stars(many), sets, PERCENT)
    groups = nodes.select("print", F.col("n").alias("n_shingles"), "node").join(linked, "node", "left")
    groups = groups.select("print", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
    joined = rows.select("doc_id", "n_shingles", "print").join(groups, ["print", "n_shingles"], "left")
    out = joined.select("doc_id", "n_shingles", F.coalesce("component_id", F.col("doc_id").cast("long")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, one of each group kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
