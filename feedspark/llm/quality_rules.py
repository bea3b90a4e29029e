"""Quality rules for whole texts: word counts, repeats and compression bands.

A text is rejected when it is too short, when most of its words lie in
repeated three-word windows, or when zstandard compresses it far better
(repetitive text) or worse (noise) than ordinary text of its length.  The
compressed share is measured over the whole text and over fixed chunks, so a
long text can't hide a repetitive or noisy half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from feedspark.llm.words import SPACES, Words, find_words, shingles, text_slices
from feedspark.session import ship_package
from feedspark.sources.tables import read_table

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Bands:
    """Accepted compressed shares (compressed bytes / bytes) by length.

    ``whole`` lists (bytes, lowest share, highest share) in rising order; between
    two lengths the limits follow the logarithm of the length, since longer texts
    compress better.  The defaults lie a little outside the shares of texts
    labelled good.  Every chunk of ``chunk_bytes`` of a longer text has a share
    too, its last ``chunk_bytes`` included; more than ``max_bad_chunks`` of them
    outside ``chunk`` reject it.
    """

    whole: tuple[tuple[int, float, float], ...] = ((256, 0.50, 0.90), (512, 0.49, 0.85), (1024, 0.48, 0.75), (2048, 0.45, 0.68), (4096, 0.43, 0.63), (8192, 0.415, 0.60), (16384, 0.405, 0.58), (65536, 0.40, 0.56))
    chunk_bytes: int = 4096
    chunk: tuple[float, float] = (0.42, 0.65)
    max_bad_chunks: float = 0.2

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps, low, high = map(np.array, zip(*self.whole, strict=True))
        at = np.log2(np.maximum(sizes, 1))
        return np.interp(at, np.log2(steps), low), np.interp(at, np.log2(steps), high)


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags[first[i]:first[i + 1]]`` for each text."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def _characters(words: Words) -> np.ndarray:
    """Code points inside words: bytes that are neither white space nor UTF-8 continuations."""
    return _per_text(~SPACES[words.data] & ((words.data & 0xC0) != 0x80), words.offsets)


def repeated_words(hashes: np.ndarray) -> int:
    """Words of one text inside three-word windows that occur twice or more in it."""
    if len(hashes) < 4:
        return 0
    windows = shingles(hashes, 3)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + 2, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return int(np.count_nonzero(twice | np.roll(twice, 1) | np.roll(twice, 2)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def compressed_shares(compressor: zstandard.ZstdCompressor, text: bytes, chunk: int) -> tuple[float, np.ndarray]:
    """Compressed share of a whole text and, if it is longer than one chunk, of each of its chunks.

    The last chunk ends with the text and so overlaps the one before.
    """
    whole = len(compressor.compress(text)) / max(1, len(text))
    if len(text) <= chunk:
        return whole, np.zeros(0)
    starts = [*range(0, len(text) - chunk, chunk), len(text) - chunk]
    return whole, np.array([len(compressor.compress(text[i : i + chunk])) / chunk for i in starts])


def measure_quality(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Measure and judge every text of ``docs`` (doc_id, text).

    A null text counts as empty and fails.  Repeated rows are judged each;
    other columns are left out.  Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    compressed_share and bad_chunks (share of chunks outside the band).
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch, texts in text_slices(batches):
            words = find_words(texts, keep_case=True)
            first, offsets = words.first, words.offsets
            repeats, lines, shares, bad = (np.zeros(len(texts), t) for t in (np.int64, np.int64, float, float))
            raw = words.data.tobytes()
            for i in range(len(texts)):
                text = raw[offsets[i] : offsets[i + 1]]
                if not text:
                    continue
                repeats[i] = repeated_words(words.hashes[first[i] : first[i + 1]])
                lines[i] = duplicate_lines(text)
                shares[i], chunks = compressed_shares(compressor, text, bands.chunk_bytes)
                bad[i] = np.mean((chunks < bands.chunk[0]) | (chunks > bands.chunk[1])) if len(chunks) else 0
            count = words.counts().astype(np.int64)
            failed = (count < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * count)
            low, high = bands.limits(np.diff(offsets))
            kept = ~failed & (shares >= low) & (shares <= high) & (bad <= bands.max_bad_chunks)
            columns = [count, _characters(words), _per_text(_SYMBOLS[words.data], offsets), lines, repeats, failed, kept, shares, bad]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *longs, "base_failed", "kept", "compressed_share", "bad_chunks"])

    schema = f"doc_id {kind}, {', '.join(f'{x} long' for x in longs)}, base_failed boolean, kept boolean, compressed_share double, bad_chunks double"
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return measure_quality(read_table(spark, data_dir, "documents"))
