"""Pick training documents by importance resampling on hashed n-grams.

Two generative models over hashed words, punctuation marks and word pairs, one
of texts labelled good and one of the whole raw corpus, give each document the
log-ratio of its probabilities: its importance weight.  Adding Gumbel noise and
keeping the k highest draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.words import PUNCTUATION, SPACES, find_words, mix, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 16
#: Labelled good texts that the target model learns from at most; the lowest hashes of doc_id are taken.
SAMPLE_ROWS = 50_000
#: Weights are those of a text with so many n-grams, so that length doesn't decide.
REFERENCE_GRAMS = 200
#: N-grams of an average text added to every text, so that short ones aren't judged by a few words.
SHRINK_GRAMS = 20

_REPEAT = BUCKETS - 1
_BINS = 2048
_REST = 10_000


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and the text each belongs to.

    N-grams are words, runs of punctuation and pairs of neighbouring words; a
    word that repeats the one before it has a bucket of its own.
    """
    words, marks = find_words(texts, PUNCTUATION), find_words(texts, SPACES | ~PUNCTUATION)
    owner = words.owner()
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    buckets = (pairs % np.uint64(BUCKETS - 1)).astype(np.int64)
    buckets[words.hashes[:-1] == words.hashes[1:]] = _REPEAT
    together = owner[:-1] == owner[1:]
    single = [(x.hashes % np.uint64(BUCKETS - 1)).astype(np.int64) for x in (words, marks)]
    return np.concatenate((*single, buckets[together])), np.concatenate((owner, marks.owner(), owner[1:][together]))


def count_features(docs: DataFrame) -> np.ndarray:
    """N-grams of all texts of ``docs`` by bucket; tasks add up, so only BUCKETS rows reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, texts in text_slices(batches):
            counts += np.bincount(text_features(texts)[0], minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(BUCKETS)
    counts[rows.bucket.to_numpy(np.int64)] = rows.n.to_numpy(float)
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-ratio of target to raw probability per bucket; buckets with little evidence stay near 0."""
    if not target.any() or not raw.any():
        return np.zeros(BUCKETS)
    shares = (target + raw) / (target.sum() + raw.sum())
    smooth = lambda counts: (counts + 1e-4 * counts.sum() * shares + 1e-9) / (counts.sum() * (1 + 1e-4))
    return np.log(smooth(target)) - np.log(smooth(raw))


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Importance weight of every text of ``docs`` (doc_id, text): doc_id, n_grams, log_weight.

    A null or empty text has no n-grams and the lowest weight of all (-infinity).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            buckets, owner = text_features(texts)
            n = np.bincount(owner, minlength=len(texts)).astype(np.int64)
            sums = np.bincount(owner, ratios[buckets], len(texts))
            weights = np.where(n > 0, REFERENCE_GRAMS * sums / (n + SHRINK_GRAMS), -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(weights)], ["doc_id", "n_grams", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_grams long, log_weight double")


def keep_highest(rows: DataFrame, k: int) -> DataFrame:
    """Add kept: whether a row is among the ``k`` highest by key, then lowest by doc_id.

    Histograms of the key close in on the k-th row, so nothing is sorted as a
    whole.  Rows equal in key and doc_id share one fate.
    """
    finite = rows.where(F.col("key") > float("-inf"))
    low, high = finite.agg(F.min("key"), F.max("key")).first()
    if k <= 0 or low is None:
        return rows.withColumn("kept", F.lit(False))
    if finite.count() <= k:
        return rows.withColumn("kept", F.col("key") > float("-inf"))
    left = k
    while True:
        inside = finite.where((F.col("key") >= low) & (F.col("key") <= high))
        width = (high - low) / _BINS
        if width <= 1e-12 * max(1.0, abs(high)):
            break
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(_BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).toArrow().to_pandas().sort_values("bin", ascending=False)
        at = int((bins.n.cumsum() >= left).to_numpy().argmax())
        left -= int(bins.n.iloc[:at].sum())
        low, high = float(bins.low.iloc[at]), float(bins.high.iloc[at])
        if bins.n.iloc[at] <= _REST or low == high:
            break
    last = finite.where((F.col("key") >= low) & (F.col("key") <= high)).orderBy(F.desc("key"), "doc_id").offset(left - 1).first()
    return rows.withColumn("kept", (F.col("key") > last["key"]) | ((F.col("key") == last["key"]) & (F.coalesce(F.col("doc_id") <= F.lit(last["doc_id"]), F.col("doc_id").isNull()))))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Draw a share of ``docs`` (doc_id, text) that looks like the texts ``labels`` (doc_id, quality) call good.

    ``share`` defaults to the share of good texts among the labelled ones.
    Without good labels all weights are equal and the draw is uniform.  Returns
    every document: doc_id, n_grams, log_weight, key, kept.  Reruns agree.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    if share is None:
        share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    ratios = log_ratios(count_features(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id")), count_features(docs))
    even = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    keyed = weigh(docs, ratios).withColumn("key", F.col("log_weight") - F.log(-F.log(even))).checkpoint()
    return keep_highest(keyed, math.ceil(share * keyed.count()))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents towards those labelled good."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
