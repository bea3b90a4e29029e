"""Toxic passages by maximum-scoring segments of token log-odds.

A labelled sample gives every token the log-odds of toxic against other text,
with a Dirichlet prior taken from both together, so that rare tokens stay near
0.  A linear scan over a text's tokens finds all maximal segments with a
positive sum: its candidate passages.  How high a segment of clean text gets by
chance follows an extreme-value distribution whose location grows with the
logarithm of the text's length.  A passage counts when it is beyond that, and a
text when its highest passages together are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedspark.llm.words import PUNCTUATION, Words, find_words, mix, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

#: Labelled texts that train the model at most; the lowest hashes of doc_id are taken.
SAMPLE_ROWS = 50_000
#: Prior mass as a share of all tokens, and the least z-score of a token's log-odds that counts.
PRIOR_SHARE = 0.1
MIN_Z = 3.0
#: Least log-odds of a token that counts: about 20 times likelier in toxic text.
MIN_ODDS = 3.0
#: Every other token speaks against a passage, so that a segment doesn't run on through clean text.
OTHER_ODDS = -1.0
#: A text is toxic from this score on.
TOXIC_SCORE = 0.7
#: Chance, per text, that clean text reaches the score 0.5.
CLEAN_RATE = 0.001


@dataclass(frozen=True)
class ToxicModel:
    """Log-odds of known tokens (hashes in rising order), of any other token, and the calibration.

    A clean text with n tokens has ``rate * n * exp(-decay * x)`` segments above
    x on average, in a Poisson distribution.
    """

    tokens: np.ndarray
    odds: np.ndarray
    other: float
    rate: float
    decay: float

    def _score(self, log_chance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(log_chance - math.log(CLEAN_RATE), -50, 50)))

    def _log_means(self, heights: np.ndarray, length: int) -> np.ndarray:
        return math.log(self.rate * max(length, 1)) - self.decay * heights

    def passage_scores(self, heights: np.ndarray, length: int) -> np.ndarray:
        """Score of each segment alone: 0.5 where clean text has one with the chance CLEAN_RATE."""
        return self._score(np.minimum(0.0, self._log_means(heights, length)))

    def text_score(self, heights: np.ndarray, length: int) -> float:
        """Score of a text from all its segments: the r highest together, for the r that is least likely by chance."""
        means = self._log_means(-np.sort(-heights), length)
        ranks = np.arange(1, len(means) + 1)
        return float(self._score(np.minimum(0.0, (ranks * means - np.cumsum(np.log(ranks))).min())))


def token_odds(words: Words, tokens: np.ndarray, odds: np.ndarray, other: float) -> np.ndarray:
    if not len(tokens):
        return np.full(len(words.hashes), other)
    at = np.minimum(np.searchsorted(tokens, words.hashes), len(tokens) - 1)
    return np.where(tokens[at] == words.hashes, odds[at], other)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of one text, from left to right.

    One pass that keeps candidate segments with the sums before and after them;
    a new candidate absorbs earlier ones while that raises its sum.  Each
    candidate knows the nearest one before it that starts from a lower sum, so the
    search skips what lies between and the time stays linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = np.concatenate(([0.0], np.cumsum(scores)))
    places = np.flatnonzero(scores > 0)
    for k, before, after in zip(places.tolist(), total[places].tolist(), total[places + 1].tolist(), strict=True):
        start, lower = k, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            start, _, before, _, further = found[lower]
            del found[lower:]
            lower = further
        found.append((start, k + 1, before, after, lower))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def _sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids: doc_id, toxic."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def _segment_heights(words: Words, odds: np.ndarray) -> np.ndarray:
    """Highest segment sum of each text."""
    heights = np.zeros(len(words.first) - 1)
    hot = np.unique(words.owner()[odds > 0])
    for i in hot.tolist():
        heights[i] = max(s for _, _, s in maximal_segments(odds[words.first[i] : words.first[i + 1]]))
    return heights


def _significant(counted: DataFrame, n_toxic: float, n_clean: float, min_odds: float = MIN_ODDS) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of ``counted`` (token, toxic, clean) that speak for toxic text, with their log-odds.

    The prior is each token's share of all text.  The tokens are part of the
    sample's vocabulary, so their number is bounded as the sample is.
    """
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    mass = PRIOR_SHARE * (n_toxic + n_clean)
    against_rest = lambda n, total: F.log(n + prior) - F.log(total + mass - n - prior)
    odds = against_rest(F.col("toxic"), n_toxic) - against_rest(F.col("clean"), n_clean)
    z = odds / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    known = counted.select("token", odds.alias("odds"), z.alias("z")).where((F.col("z") >= MIN_Z) & (F.col("odds") >= min_odds)).toArrow().to_pandas()
    order = np.argsort(known.token.to_numpy(np.int64).view(np.uint64))
    return known.token.to_numpy(np.int64).view(np.uint64)[order], known.odds.to_numpy(float)[order]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicModel:
    """Fit the model to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``sample_rows`` labelled ids are used; their small table is broadcast,
    so no text is shuffled.  Copies of a text must not count as evidence: tokens
    that stand out are counted again by the different neighbours they occur
    between.  Without toxic or without other text in the sample the model knows
    no token, and every score is 0.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    sample = docs.select("doc_id", "text").join(F.broadcast(_sample(labels, sample_rows)), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            toxic = np.repeat(batch.column(1).to_numpy() == 1, words.counts())
            tokens, at = np.unique(words.hashes, return_inverse=True)
            counts = [np.bincount(at, flags, len(tokens)).astype(np.int64) for flags in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), *map(pa.array, counts)], ["token", "toxic", "clean"])

    sums = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = sample.mapInArrow(count, "token long, toxic long, clean long").groupBy("token").agg(*sums).checkpoint()
    n_toxic, n_clean = (float(x or 0) for x in counted.agg(*sums).first())
    nothing = np.zeros(0, np.uint64), np.zeros(0)
    if not n_toxic or not n_clean:
        return ToxicModel(*nothing, OTHER_ODDS, 1.0, 1.0)
    tokens, _ = _significant(counted, n_toxic, n_clean)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            hashes = np.concatenate((words.hashes[-1:], words.hashes, words.hashes[:1]))
            between = mix(hashes[:-2] * np.uint64(3) + hashes[2:])
            at = np.flatnonzero(token_odds(words, tokens, np.ones(len(tokens)), 0.0))
            toxic = np.repeat(batch.column(1).to_numpy() == 1, words.counts())[at]
            columns = [words.hashes[at].view(np.int64), between[at].view(np.int64), toxic.astype(np.int64), (~toxic).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["token", "between", "toxic", "clean"])

    varied = sample.mapInArrow(neighbours, "token long, between long, toxic long, clean long").distinct().groupBy("token").agg(*sums)
    tokens, odds = _significant(varied, n_toxic, n_clean)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            heights = _segment_heights(words, token_odds(words, tokens, odds, OTHER_ODDS))
            yield pa.RecordBatch.from_arrays([pa.array(heights), pa.array(words.counts().astype(np.int64))], ["height", "length"])

    clean = sample.where("toxic = 0").mapInArrow(highest, "height double, length long")
    length, hits, height = clean.agg(F.sum("length"), F.count(F.when(F.col("height") > 0, 1)), F.sum("height")).first()
    # Segments of clean text: how many there are per token, and how fast their sums fall off.
    decay = (hits + 1) / ((height or 0.0) + 1)
    return ToxicModel(tokens, odds, OTHER_ODDS, (hits + 0.5) / max(1, length or 0), min(max(decay, 0.5), 2.0))


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Add score (0 to 1) and passages to the rows of ``docs`` (text and any columns).

    ``passages`` lists the significant toxic passages as (start, end, score), in
    UTF-8 bytes.  Columns of these two names are replaced.  Null and empty texts
    score 0.  Repeated rows are scored each.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "passages")
    names = docs.columns
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            odds = token_odds(words, model.tokens, model.odds, model.other)
            lengths, scores, spans = words.counts(), np.zeros(len(texts)), [[]] * len(texts)
            for i in np.unique(words.owner()[odds > 0]).tolist():
                first, offset = words.first[i], words.offsets[i]
                segments = maximal_segments(odds[first : words.first[i + 1]])
                heights = np.array([s for _, _, s in segments])
                scores[i] = model.text_score(heights, int(lengths[i]))
                each = model.passage_scores(heights, int(lengths[i]))
                spans[i] = [{"start": words.starts[first + a] - offset, "end": words.ends[first + b - 1] - offset, "score": x} for (a, b, _), x in zip(segments, each.tolist(), strict=True) if x >= TOXIC_SCORE]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spans, pa.list_(span))], [*names, "score", "passages"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL("score double, passages array<struct<start:long,end:long,score:double>>").fields])
    return docs.mapInArrow(score, schema)


def held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, toxic_passages."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.size("passages").alias("toxic_passages"))
