"""Find benchmark passages in training texts, changed words included.

Spaced seeds are fixed masks over consecutive words: the hash of a window leaves
out the masked positions, so a passage with a replaced word still has windows
that match.  Hits are joined with the benchmark's seeds, and the words around
each hit are compared with the item, position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.bit_filter import build_filter, may_hold
from feedspark.llm.words import PUNCTUATION, Words, find_words, mix, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

#: Word positions that count (1) in a window.
MASKS = ("1101101011", "1011100111", "11100101101")
#: For items shorter than those: five words without one, so that any single changed word leaves a hit.
SHORT_MASKS = ("01111", "10111", "11011", "11101", "11110")
#: Matching words that prove a passage, or this share of a shorter item.
MIN_MATCHES = 12
MIN_SHARE = 0.8
#: Score of a differing word in an overlap; a matching one adds 1.
MISMATCH = -2.0
#: Words kept on both sides of hits, and hits nearer than this form one region.
_AROUND = 64
#: Hits of a region at most; a longer run of hits goes on in the next one.
_REGION_WORDS = 4096

_LONGEST = max(map(len, MASKS))
_SHORT = len(SHORT_MASKS[0])


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of every window of ``mask``, from the positions that count."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return mix(total ^ np.uint64(int(mask, 2)))


def _seeds(words: Words, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Seed hashes of all texts and the word each window starts at, by mask; none reaches over a text's border."""
    ends = np.repeat(words.first[1:], words.counts())
    for mask in masks:
        found = seed_hashes(words.hashes, mask)
        starts = np.arange(len(found))
        inside = starts + len(mask) <= ends[: len(found)]
        yield found[inside], starts[inside]


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """Stored table of item_id, words (hashes), seeds (array of seed, place) of ``items`` (item_id, text)."""
    kind = items.schema["item_id"].dataType.simpleString()
    seed = pa.struct([("seed", pa.int64()), ("place", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            own, seeds = [], []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                hashes = words.hashes[a:b]
                masks = MASKS if b - a >= _LONGEST else SHORT_MASKS
                own.append(hashes.view(np.int64).tolist())
                seeds.append([{"seed": s, "place": p} for m in masks for p, s in enumerate(seed_hashes(hashes, m).view(np.int64).tolist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64())), pa.array(seeds, pa.list_(seed))], ["item_id", "words", "seeds"])

    return items.select("item_id", "text").mapInArrow(hashed, f"item_id {kind}, words array<long>, seeds array<struct<seed:long,place:long>>").checkpoint()


def _regions(docs: DataFrame, seeds: np.ndarray, masks: tuple[str, ...]) -> DataFrame:
    """Stored stretches of texts around possible hits of ``masks``: doc_id, words, hits (seed, place in words)."""
    wanted = docs.sparkSession.sparkContext.broadcast(seeds)
    kind = docs.schema["doc_id"].dataType.simpleString()
    hit = pa.struct([("seed", pa.int64()), ("place", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, PUNCTUATION)
            hits = [(s[found], p[found]) for s, p in _seeds(words, masks) for found in [may_hold(wanted.value, s)]]
            found, places = (np.concatenate(x) for x in zip(*hits, strict=True))
            if not len(found):
                continue
            order = np.argsort(places, kind="stable")
            found, places = found[order].view(np.int64), places[order]
            owner = np.searchsorted(words.first, places, side="right") - 1
            fresh = (np.diff(places) > _AROUND) | (np.diff(owner) > 0) | (np.diff(places // _REGION_WORDS) > 0)
            limits = [0, *(np.flatnonzero(fresh) + 1).tolist(), len(places)]
            ids, stretches, inside = [], [], []
            for a, b in zip(limits[:-1], limits[1:], strict=True):
                text = int(owner[a])
                first = max(int(words.first[text]), int(places[a]) - _AROUND)
                end = min(int(words.first[text + 1]), int(places[b - 1]) + _LONGEST + _AROUND)
                ids.append(text)
                stretches.append(words.hashes[first:end].view(np.int64))
                inside.append([{"seed": s, "place": p} for s, p in zip(found[a:b].tolist(), (places[a:b] - first).tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids)), pa.array(stretches, pa.list_(pa.int64())), pa.array(inside, pa.list_(hit))], ["doc_id", "words", "hits"])

    schema = f"doc_id {kind}, words array<long>, hits array<struct<seed:long,place:long>>"
    return docs.select("doc_id", "text").mapInArrow(search, schema).checkpoint().withColumn("region", F.monotonically_increasing_id())


def best_overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """Words and matching words of the best overlap of ``item`` with ``text`` when it starts at word ``shift``.

    An item that matches by MIN_SHARE counts whole, changed words near its ends included.
    """
    first, end = max(0, -shift), min(len(item), len(text) - shift)
    if end <= first:
        return 0, 0
    same = item[first:end] == text[first + shift : end + shift]
    if same.sum() >= MIN_SHARE * len(item):
        return end - first, int(same.sum())
    sums = np.concatenate(([0.0], np.cumsum(np.where(same, 1.0, MISMATCH))))
    gains = sums - np.minimum.accumulate(sums)
    b = int(gains.argmax())
    a = int(sums[: b + 1].argmin())
    return b - a, int(same[a:b].sum())


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``docs`` (doc_id, text) and benchmark ``items`` (item_id, text) that share a passage.

    A passage has four fifths of an item's words in their places, or 12 matching
    words in an overlap where no stretch differs more than it agrees.  Case and punctuation don't count.
    Null texts match nothing, nor do items of under five words: they are
    phrases of everyday text, no proof of a passage.  Returns doc_id,
    item_id, overlap_words, matched_words, item_words; repeated rows of a
    document give one row.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    known = benchmark_seeds(items)
    seeds = known.select("item_id", F.inline("seeds"))
    short = known.where(F.size("words").between(_SHORT, _LONGEST - 1)).limit(1).count() > 0
    regions = _regions(docs, build_filter(seeds.select("seed")), (*MASKS, *SHORT_MASKS) if short else MASKS)
    hits = regions.select("region", F.inline("hits")).join(seeds.withColumnRenamed("place", "item_place"), "seed")
    hits = hits.select("region", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, item = (batch.column(k) for k in (3, 4))
            overlaps = [best_overlap(a.values.to_numpy(), b.values.to_numpy(), shift) for a, b, shift in zip(text, item, batch.column(2).to_pylist(), strict=True)]
            columns = [pa.array([x[k] for x in overlaps], pa.int64()) for k in (0, 1)]
            sizes = pa.array([len(b.values) for b in item], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, sizes], ["doc_id", "item_id", "overlap_words", "matched_words", "item_words"])

    sides = hits.join(regions.select("region", "doc_id", F.col("words").alias("text_words")), "region").join(known.select("item_id", F.col("words").alias("own_words")), "item_id")
    kinds = [f"{t.schema[c].dataType.simpleString()}" for t, c in ((docs, "doc_id"), (items, "item_id"))]
    compared = sides.select("doc_id", "item_id", "shift", "text_words", "own_words").mapInArrow(compare, f"doc_id {kinds[0]}, item_id {kinds[1]}, overlap_words long, matched_words long, item_words long")
    proven = compared.where((F.col("matched_words") >= MIN_MATCHES) | (F.col("matched_words") >= MIN_SHARE * F.col("item_words")))
    best = F.max(F.struct("matched_words", "overlap_words", "item_words")).alias("best")
    return proven.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.overlap_words", "best.matched_words", "best.item_words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
