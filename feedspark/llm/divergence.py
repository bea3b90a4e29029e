"""How far the word use of sources of one language lies apart, counted exactly.

A term's weight ``p`` in a source depends only on how often the source has it, so the
terms of one count form a level.  Levels are bitmaps over blocks of 64 terms: the
AND of two sources' levels and its popcount give how many terms have this pair of
counts, which is multiplied by their divergence.  Most terms are rare and share
few levels.  Terms that a source lacks need no bitmap: they are the complement of
its levels, counted once for the whole vocabulary.

All weights and sums are integers, so reruns and any partitioning agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.words import Words, find_words, lower_ascii, text_slices
from feedspark.session import checkpoint_root, ship_package
from feedspark.sources.tables import read_table

#: Terms in fewer documents of their language are left out.
MIN_DOCUMENTS = 3
#: Weights are shares of this total.
SCALE = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 200

_LETTERS = list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: All ASCII characters but letters separate terms.
_SEPARATORS = (np.arange(256) < 0x80) & ~np.isin(np.arange(256), _LETTERS)
_SLICE_BYTES = 1 << 22
_BLOCK = 64


def _spell(words: Words, picked: np.ndarray) -> pa.Array:
    """The picked words in lower case, as text."""
    lengths = words.ends[picked] - words.starts[picked]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - words.starts[picked], lengths)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.StringArray.from_buffers(len(picked), pa.py_buffer(offsets), pa.py_buffer(lower_ascii(words.data[at])))


def count_terms(docs: DataFrame) -> DataFrame:
    """Counts of each term: lang, source, term, n (occurrences), documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=_SLICE_BYTES):
            words = find_words(texts, _SEPARATORS)
            if not len(words.hashes):
                continue
            keys = pa.table({"lang": batch.column("lang"), "source": batch.column("source")}).to_pandas()
            group = keys.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            owner = words.owner()
            # Sorted by group, term and text, equal terms of a group lie together.
            order = np.lexsort((owner, words.hashes, group[owner]))
            hashes, owner = words.hashes[order], owner[order]
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (group[owner[1:]] != group[owner[:-1]])))
            in_new_text = new | np.concatenate(([True], owner[1:] != owner[:-1]))
            starts = np.flatnonzero(new)
            n, documents = np.diff(np.append(starts, len(order))), np.add.reduceat(in_new_text.astype(np.int64), starts)
            rows = pa.array(owner[starts])
            columns = [batch.column("lang").take(rows), batch.column("source").take(rows), _spell(words, order[starts]), pa.array(n), pa.array(documents)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _weight(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term that occurs ``n`` times, as an integer of SCALE; exact for any count."""
    wide = "decimal(38, 0)"
    return F.expr(f"1 + (cast({SCALE} as {wide}) * ({n} + 1)) div cast({total} + {terms} as {wide})")


def _apart(p: str, q: str) -> Column:
    """Divergence of weight ``p`` from ``q``."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _joint_cells(terms: DataFrame) -> DataFrame:
    """Sum over the terms that two sources both have: lang, source, item, value.

    ``terms`` (lang, n, uses: source, p and p0 of each source with the term) are
    dealt by how frequent they are, so a block's terms have few levels.  The levels
    alone already count such a term as if the other source lacked it; ``value``
    corrects that.
    """

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str, str], int] = {}
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            uses = batch.column("uses")
            ends = np.concatenate(([0], np.cumsum(uses.value_lengths().to_numpy())))
            flat = uses.flatten()
            source, p, p0 = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("source", "p", "p0"))
            borders = np.concatenate(([0], np.flatnonzero(langs[1:] != langs[:-1]) + 1, [len(langs)])) if len(langs) else [0]
            for begin, end in zip(borders[:-1], borders[1:], strict=True):
                for first in range(begin, end, _BLOCK):
                    last = min(first + _BLOCK, end)
                    part = slice(ends[first], ends[last])
                    names, own = np.unique(source[part].astype(str), return_inverse=True)
                    bit = np.uint64(1) << np.repeat(np.arange(last - first), np.diff(ends[first : last + 1])).astype(np.uint64)
                    # One bitmap for each source and count; equal counts of a source have equal weights.
                    order = np.lexsort((p[part], own))
                    who, weight = own[order], p[part][order]
                    starts = np.flatnonzero(np.concatenate(([True], (who[1:] != who[:-1]) | (weight[1:] != weight[:-1]))))
                    levels = np.bitwise_or.reduceat(bit[order], starts)
                    who, weight, none = who[starts], weight[starts], p0[part][order][starts]
                    total = np.zeros((len(names), len(names)), np.int64)
                    for k in range(len(names)):
                        mine = np.flatnonzero(who == k)
                        cells = np.bitwise_count(levels[mine][:, None] & levels[None, :])
                        a, b = np.nonzero(cells)
                        a_p, a_none, b_p, b_none = weight[mine[a]], none[mine[a]], weight[b], none[b]
                        value = apart(a_p, b_p) - apart(a_p, b_none) - apart(a_none, b_p) + apart(a_none, b_none)
                        np.add.at(total[k], who[b], cells[a, b].astype(np.int64) * value)
                    for k, m in zip(*np.nonzero(total), strict=True):
                        if k != m:
                            key = (langs[first], names[k], names[m])
                            sums[key] = sums.get(key, 0) + int(total[k, m])
            keys = list(zip(*sums, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys), pa.array(list(sums.values()), pa.int64())], ["lang", "source", "item", "value"])

    dealt = terms.repartitionByRange("lang", "n", "term").sortWithinPartitions("lang", "n", "term")
    return dealt.select("lang", "uses").mapInArrow(cross, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame) -> DataFrame:
    """Compare the term weights of the sources of ``docs`` (text, lang, source) in each language.

    Returns lang, source, part, item, value and rank (from 1, by value, then item).
    Part "pair" has a row for each other source of the language, with the divergence
    of the source from it over all terms; part "term" has the TOP_TERMS terms that
    the source uses most beyond the language as a whole.  Null text, lang and source
    count as ''; sources without terms are compared too, and a language without
    terms has pairs of value 0.  Every row counts, repeated ones too; other columns
    are left out.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    use = F.struct("source", "n")
    terms = count_terms(docs).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(use).alias("uses"))
    terms = terms.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents").checkpoint()
    in_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(in_lang, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    p0 = F.when(F.col("terms") > 0, _weight("0", "total", "greatest(terms, 1)")).otherwise(1)
    sources = sources.withColumn("p0", p0).checkpoint()

    uses = uses.join(sources, ["lang", "source"]).withColumn("p", _weight("n", "total", "terms")).checkpoint()
    with_weights = uses.groupBy("lang", "term").agg(F.first("lang_n").alias("n"), F.collect_list(F.struct("source", "p", "p0")).alias("uses"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = sources.join(other, "lang").where("source <> item")
    # What the levels of one source add where the other lacks all terms, in both directions.
    levels = uses.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("held")).join(other, "lang").where("source <> item")
    ahead = levels.select("lang", "source", "item", (F.col("held") * (_apart("p", "q0") - _apart("p0", "q0"))).alias("value"))
    behind = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("held") * (_apart("q0", "p") - _apart("q0", "p0"))).alias("value"))
    nowhere = pairs.select("lang", "source", "item", (F.col("terms") * _apart("p0", "q0")).alias("value"))
    pair = nowhere.union(ahead).union(behind).union(_joint_cells(with_weights)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = _weight("lang_n", "lang_total", "terms")
    term = uses.withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pair, "pair").union(ranked(term, "term").where(F.col("rank") <= TOP_TERMS))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return compare_sources(read_table(spark, data_dir, "documents"))
