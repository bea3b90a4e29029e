"""Score texts by prediction by partial matching (PPM) over bytes.

The corpus is counted once: which byte follows which context of up to four
bytes.  A context predicts the next byte from what followed it; a byte never
seen there costs an escape and is then predicted by the context one byte
shorter, with the bytes already ruled out excluded.  The most frequent contexts
form a trie that travels with the tasks, with every node's whole distribution
worked out once.  All contexts are stored as a table; bytes that the trie can't
predict by a full context are counted per text and get their values by a join.

A unigram word model of the same training texts gives a base line.  Counts of
frequent words travel with the tasks; the unbounded rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.words import find_words, lower_ascii, text_bytes, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

#: Bytes of context at most, and contexts (trie nodes) that travel with the tasks at most (32 MB).
DEPTH = 4
MAX_NODES = 1 << 14
#: Words whose counts travel with the tasks at most (12 MB).
MAX_HEAD_WORDS = 1_000_000
#: Added to every word's count.
SMOOTHING = 0.1

#: Bytes before a text's first, and the byte that stands for its end.
_START, _END = 0x0A, 0x00
#: Word hash of the end of a text.
_END_WORD = np.uint64(1)
#: Keys that a task gathers before it adds them up.
_GATHER = 1 << 21


def framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with DEPTH start bytes before and an end byte after each text.

    Returns them with the positions to predict and the number of these per text.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * (DEPTH + 1)
    out = np.full(len(data) + len(lengths) * (DEPTH + 1), _START, np.uint8)
    predicted = np.ones(len(out), bool)
    for k in range(DEPTH):
        predicted[starts + k] = False
    ends = starts + DEPTH + lengths
    out[ends] = _END
    inside = predicted.copy()
    inside[ends] = False
    out[inside] = lower_ascii(data)
    return out, np.flatnonzero(predicted), lengths + 1


def run_codes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes at ``at`` with the DEPTH bytes before them as numbers, the predicted byte lowest."""
    code = np.zeros(len(at), np.int64)
    for k in range(DEPTH, -1, -1):
        code = code << 8 | data[at - k]
    return code


class _Counter:
    """Adds up the occurrences of 64-bit keys."""

    def __init__(self):
        self.keys, self.counts, self.new, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self.new.append(keys)
        self.waiting += len(keys)
        if self.waiting >= _GATHER:
            self.settle()

    def settle(self) -> None:
        keys, counts = np.unique(np.concatenate([self.keys[:0], *self.new]), return_counts=True)
        merged, at = np.unique(np.concatenate((self.keys, keys)), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate((self.counts, counts)), len(merged)).astype(np.int64)
        self.keys, self.new, self.waiting = merged, [], 0

    def drain(self, kind: int) -> pa.RecordBatch:
        self.settle()
        batch = pa.RecordBatch.from_arrays([pa.array(np.full(len(self.keys), kind, np.int32)), pa.array(self.keys), pa.array(self.counts)], ["kind", "key", "n"])
        self.__init__()
        return batch


def count_corpus(docs: DataFrame) -> DataFrame:
    """Count all words (kind 0, by hash) and all (context, byte) runs of DEPTH + 1 bytes (kind 1) of ``docs``.

    Returns a stored table of kind, key, n.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = _Counter(), _Counter()
        for _, texts in text_slices(batches):
            words.add(find_words(texts).hashes.view(np.int64))
            words.add(np.full(len(texts), _END_WORD.view(np.int64)))
            data, at, _ = framed(*text_bytes(texts))
            runs.add(run_codes(data, at))
            for kind, counter in enumerate((words, runs)):
                if len(counter.keys) > 2 * _GATHER:
                    yield counter.drain(kind)
        yield words.drain(0)
        yield runs.drain(1)

    counted = docs.select("text").mapInArrow(count, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()


def _threshold(counts: DataFrame, rows: int) -> int:
    """An n that at most ``rows`` rows of ``counts`` reach, close to the least one.

    Counts are grouped by their leading 11 bits, so few groups reach the driver however large they are.
    """
    low = F.expr("shiftleft(shiftright(n, greatest(length(bin(n)) - 11, 0)), greatest(length(bin(n)) - 11, 0))")
    sizes = counts.groupBy(low.alias("low")).count().toArrow().to_pandas().sort_values("low", ascending=False)
    fits = sizes.low[sizes["count"].cumsum() <= rows]
    return int(fits.iloc[-1]) if len(fits) else 2 * int(sizes.low.max()) + 1 if len(sizes) else 1


class PpmModel:
    """Trie as arrays: ``child[node, byte]`` (0: none) steps one byte back, ``log10[node, byte]`` predicts."""

    def __init__(self, child: np.ndarray, log10: np.ndarray):
        self.child, self.log10 = child, log10

    def predict(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each byte at ``at`` of framed texts, and whether a context of DEPTH bytes gave it."""
        child, log10 = self.child.ravel(), self.log10.ravel()
        node = np.zeros(len(at), np.int32)
        on = np.ones(len(at), bool)
        for k in range(1, DEPTH + 1):
            deeper = child[(node << 8) + data[at - k]]
            on &= deeper > 0
            node = np.where(on, deeper, node)
        return log10[(node << 8) + data[at]], on


def build_trie(followers: pd.DataFrame) -> PpmModel:
    """Work out every node's distribution from depth, context, byte, n.

    ``context`` holds the bytes before, the nearest lowest.  A node whose
    shorter context is missing is left out.
    """
    child, tables, nodes = np.zeros((1, 256), np.int32), [np.full((1, 256), 1 / 256)], {(0, 0): 0}
    for depth in range(DEPTH + 1):
        own = followers[followers.depth == depth]
        contexts, at = np.unique(own.context.to_numpy(np.int64), return_inverse=True)
        counts = np.zeros((len(contexts), 256))
        np.add.at(counts, (at, own.byte.to_numpy(np.int64)), own.n.to_numpy(float))
        shorter = contexts & ((1 << 8 * max(0, depth - 1)) - 1)
        parents = np.array([nodes.get((depth - 1, c), -1) for c in shorter.tolist()], np.int64) if depth else np.zeros(len(contexts), np.int64)
        counts, contexts, parents = counts[parents >= 0], contexts[parents >= 0], parents[parents >= 0]
        if not len(contexts):
            break
        known = np.concatenate(tables)
        seen, total = counts > 0, counts.sum(1, keepdims=True)
        distinct = seen.sum(1, keepdims=True)
        below = np.where(seen, 0.0, known[parents])
        below /= np.maximum(below.sum(1, keepdims=True), 1e-300)
        table = np.where(seen, counts, distinct * below) / (total + distinct)
        if depth == 0:
            tables = [table]
            continue
        first = len(known)
        child = np.concatenate((child, np.zeros((len(contexts), 256), np.int32)))
        child[parents, contexts >> 8 * (depth - 1)] = first + np.arange(len(contexts))
        nodes |= {(depth, c): first + i for i, c in enumerate(contexts.tolist())}
        tables.append(table)
    return PpmModel(child, np.log10(np.maximum(np.concatenate(tables), 1e-30)).astype(np.float32))


def count_followers(counts: DataFrame) -> DataFrame:
    """What followed every context of 0 to DEPTH bytes in ``count_corpus``: a stored table of depth, context, byte, n."""
    runs = counts.where("kind = 1")
    parts = [
        runs.groupBy(F.lit(k).alias("depth"), F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n"))
        for k in range(DEPTH + 1)
    ]
    return reduce(DataFrame.union, parts).checkpoint()


def frequent_trie(followers: DataFrame, max_nodes: int = MAX_NODES) -> PpmModel:
    """Build the trie of the most frequent contexts, at most ``max_nodes``, of ``count_followers``.

    At most ``max_nodes`` x 256 rows reach the driver.  Without training text
    every byte is equally likely.
    """
    contexts = followers.groupBy("depth", "context").agg(F.sum("n").alias("n"))
    kept = contexts.where(F.col("n") >= _threshold(contexts, max_nodes)).select("depth", "context")
    return build_trie(followers.join(F.broadcast(kept), ["depth", "context"]).toArrow().to_pandas())


def train_ppm(counts: DataFrame, max_nodes: int = MAX_NODES) -> PpmModel:
    """The trie of the most frequent contexts of ``count_corpus``."""
    return frequent_trie(count_followers(counts), max_nodes)


def _step(depth: Column | int, code: Column, escape: bool = False) -> Column:
    """Key of a context of ``depth`` bytes with its next byte, or of its escape (``code`` without a next byte)."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return (depth + (DEPTH + 1 if escape else 0)).cast("long") * (1 << 8 * (DEPTH + 1)) + code


def ppm_steps(followers: DataFrame) -> DataFrame:
    """log10 values of all contexts of ``count_followers``: a stored table of step, value.

    A byte seen after a context has its probability there.  Any other byte's is
    the context's escape times its probability after the shorter context.
    """
    contexts = followers.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count("*").alias("distinct"))
    seen = followers.join(contexts, ["depth", "context"]).withColumn("p", F.col("n") / (F.col("total") + F.col("distinct")))
    seen = seen.withColumn("step", _step(F.col("depth"), F.col("context") * 256 + F.col("byte"))).checkpoint()
    # All bytes seen after a context were seen after the shorter one too.
    shorter = F.expr("context & (shiftleft(1L, 8 * greatest(depth - 1, 0)) - 1)") * 256 + F.col("byte")
    below = seen.where("depth > 0").withColumn("step", _step(F.col("depth") - 1, shorter)).join(seen.select("step", F.col("p").alias("below")), "step")
    columns = ["depth", "context", "total", "distinct", "below"]
    below = below.select(columns).union(seen.where("depth = 0").withColumn("below", F.lit(1 / 256)).select(columns))
    left = F.greatest(1 - F.sum("below"), F.lit(1e-30))
    escapes = below.groupBy("depth", "context").agg((F.first("distinct") / (F.first("total") + F.first("distinct")) / left).alias("p"))
    escapes = escapes.withColumn("step", _step(F.col("depth"), F.col("context"), escape=True))
    return seen.select("step", F.log10("p").alias("value")).union(escapes.select("step", F.log10("p").alias("value"))).checkpoint()


def run_values(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each distinct run (``run_codes``) of ``runs``: run, value."""
    last = runs.select("run").distinct().withColumn("step", _step(DEPTH, F.col("run"))).join(steps, "step", "left").select("run", "value").checkpoint()
    # Runs never seen in training go through their shorter contexts.
    parts = []
    for k in range(DEPTH + 1):
        code = F.col("run").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))
        parts += [F.struct(F.lit(k).alias("depth"), F.lit(escape).alias("escape"), _step(k, F.shiftright(code, 8) if escape else code, escape).alias("step")) for escape in (False, True)]
    found = last.where("value is null").select("run", F.inline(F.array(*parts))).join(steps, "step", "left")
    found = found.groupBy("run").agg(
        F.max(F.when(~F.col("escape") & F.col("value").isNotNull(), F.struct("depth", "value"))).alias("seen"),
        F.collect_list(F.when(F.col("escape") & F.col("value").isNotNull(), F.struct("depth", "value"))).alias("escapes"),
    )
    value = F.expr(f"coalesce(seen.value, {float(np.log10(1 / 256))!r}D) + aggregate(escapes, 0D, (sum, e) -> sum + if(e.depth > coalesce(seen.depth, -1), e.value, 0D))")
    return last.where("value is not null").union(found.select("run", value))


def score_texts(docs: DataFrame, counts: DataFrame, max_nodes: int = MAX_NODES) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with models of ``counts``.

    Returns doc_id, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (unigram words) and score (PPM), both log10
    probabilities of the lower-cased text.  A null text counts as empty: its end
    alone is scored.  Repeated rows are scored each.  ``max_nodes`` contexts
    travel with the tasks; their number doesn't change the scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    followers = count_followers(counts)
    model = spark.sparkContext.broadcast(frequent_trie(followers, max_nodes))
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    least = _threshold(words, MAX_HEAD_WORDS)
    head = words.where(F.col("n") >= least).toArrow().to_pandas().sort_values("word")
    table = spark.sparkContext.broadcast((head.word.to_numpy(np.int64), head.n.to_numpy(np.int64)))
    scale = np.log10(total + SMOOTHING * (distinct + 1))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = table.value
        values = np.log10(n + SMOOTHING) - scale
        for batch, texts in text_slices(batches):
            found = find_words(texts)
            hashes = np.insert(found.hashes.view(np.int64), found.first[1:], _END_WORD.view(np.int64))
            first = found.first + np.arange(len(found.first))
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            each = np.where(hit, values[at], 0.0) if len(known) else np.zeros(len(hashes))
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~hit)))[first].astype(np.int32)), pa.array(hashes[~hit]))
            base, n_known = np.add.reduceat(each, first[:-1]), np.add.reduceat(hit.astype(np.int64), first[:-1])
            data, places, lengths = framed(found.data, found.offsets)
            chances, full = model.value.predict(data, places)
            ppm = np.add.reduceat(np.where(full, chances, 0.0), np.cumsum(lengths) - lengths, dtype=np.float64)
            # The number of the text stands above the run's bytes.
            owner = np.repeat(np.arange(len(texts)), lengths)[~full]
            runs, times = np.unique(owner << 8 * (DEPTH + 1) | run_codes(data, places[~full]), return_counts=True)
            borders = np.searchsorted(runs, np.arange(len(texts) + 1) << 8 * (DEPTH + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(runs & ((1 << 8 * (DEPTH + 1)) - 1)), pa.array(times.astype(np.int64))], ["run", "times"])
            columns = [np.diff(first).astype(np.int64), n_known, base, ppm]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), rest, pa.ListArray.from_arrays(pa.array(borders), runs)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest", "runs"],
            )

    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rest array<long>, runs array<struct<run:long,times:long>>"
    scored = docs.select("doc_id", "text").mapInArrow(score, schema).checkpoint().withColumn("_row", F.monotonically_increasing_id())
    # Words outside the table are rare or new: their counts come by a join.
    rare = scored.select("_row", F.explode("rest").alias("word")).join(words.where(F.col("n") < least), "word", "left")
    value = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - float(scale)
    more = rare.groupBy("_row").agg(F.count("n").alias("more_known"), F.sum(value).alias("more_score"))
    runs = scored.select("_row", F.inline("runs"))
    deep = runs.join(run_values(runs, ppm_steps(followers)), "run").groupBy("_row").agg(F.sum(F.col("times") * F.col("value")).alias("deep_score"))
    joined = scored.drop("rest", "runs").join(more, "_row", "left").join(deep, "_row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("deep_score", F.lit(0.0))).alias("score"),
    )


def held_out() -> Column:
    """Documents that the models never learn from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(10)) == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, count_corpus(docs.where(~held_out())))
    return scored.withColumn("held_out", held_out())
