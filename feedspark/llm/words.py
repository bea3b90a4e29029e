"""Whole-batch word hashing for operators that read every word of a corpus.

Executors receive texts as Arrow batches.  The helpers here cut a batch into
slices of some hundred kilobytes, find the words of all its texts at once with NumPy
and give each word a 64-bit hash, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts hashed together; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Space and the control characters 0x09 to 0x0D separate words.
SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = ~((_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")))

_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_EXACT_CODES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64)
_CODES = _EXACT_CODES[_FOLDED]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _FOLDED.astype(np.uint8)[data]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, keep_case: bool = False) -> Words:
    """Words (longest runs of non-separator bytes) of each text, hashed with A-Z in lower case unless ``keep_case``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border | ~before))
    ends = np.flatnonzero(before & (border | ~inside))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT_CODES if keep_case else _CODES)[data] * _power_table(_BASE, len(data) + 1)[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs over text borders are included."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text; null texts become empty.

    Slices are balanced by bytes, not rows: a text above the limit comes alone.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
