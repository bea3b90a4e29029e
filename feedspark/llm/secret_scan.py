"""Secrets in whole texts: fixed patterns plus a character model of random strings.

Patterns find assigned passwords, access key ids and long hex digests.  Keys
without a telling prefix are found by two first-order Markov models over
characters: one of random strings over the usual key alphabets, one of the
corpus' own words, numbers and identifiers.  The part of a long run of key
characters that the random model explains far better (log-likelihood ratio) is
reported, so a key is also found at the end of a path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.toxicity import maximal_segments
from feedspark.llm.words import text_bytes, text_slices
from feedspark.session import ship_package
from feedspark.sources.tables import read_table

#: Kind, pattern, group that holds the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE), 2, 6),
    ("access", re.compile(b"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(b"[0-9a-f]{24,}"), 0, 24),
)
#: An ``assign`` match starts with one of these.
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Keys are long runs of these characters; matches of ``access`` and ``hex`` lie inside such a run.
_RUN_LENGTH = 16
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
_CHARACTERS = _UPPER + _LOWER + _DIGITS + "+/_=-"
_OUTSIDE = ~np.isin(np.arange(256), list(_CHARACTERS.encode()))
#: Log-likelihood ratio (nats) above which a part of a run counts as random.
MIN_RATIO = 20.0

_STATES = len(_CHARACTERS) + 1  # the last one stands for all other characters and the start
_STATE = np.full(256, _STATES - 1, np.int64)
_STATE[list(_CHARACTERS.encode())] = np.arange(len(_CHARACTERS))

_DIGIT, _LETTER = re.compile(b"[0-9]"), re.compile(b"[A-Za-z]")

#: Alphabets that keys are drawn from: base62, base64 and its form for URLs, upper case with digits, hex.
KEY_ALPHABETS = (
    _UPPER + _LOWER + _DIGITS,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
)
#: Random strings of each alphabet that the model learns from, and their length.
_KEYS, _KEY_LENGTH = 2000, 40

Span = tuple[int, int, int]


def _long_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of key characters that are long enough for a key."""
    limit = np.ones(len(data) + 1, bool)
    limit[:-1] = _OUTSIDE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    limits = np.flatnonzero(limit | border)
    # A limit that is a text's first byte may belong to the run it starts.
    starts = limits[:-1] + limit[limits[:-1]]
    long = limits[1:] - starts >= _RUN_LENGTH
    return starts[long], limits[1:][long]


def find_spans(texts: pa.Array) -> Iterator[tuple[int, bytes, list[Span], list[Span]]]:
    """Texts with a pattern match or a long run: index, bytes, matches, and what matches leave of the runs.

    Spans are (start, end, index in PATTERNS) in bytes; matches are the leftmost
    non-overlapping ones of each kind, by start.
    """
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    lowered = raw.lower()
    places: dict[int, tuple[list[int], list[tuple[int, int]]]] = {}
    for name in _NAMES:
        at = lowered.find(name)
        while at >= 0:
            places.setdefault(int(np.searchsorted(offsets, at, side="right")) - 1, ([], []))[0].append(at)
            at = lowered.find(name, at + 1)
    for start, end in zip(*(x.tolist() for x in _long_runs(data, offsets)), strict=True):
        places.setdefault(int(np.searchsorted(offsets, start, side="right")) - 1, ([], []))[1].append((start, end))
    for i, (names, runs) in sorted(places.items()):
        origin = int(offsets[i])
        text = raw[origin : offsets[i + 1]]
        spans, done = [], 0
        for at in sorted(names):
            if at - origin >= done and (match := PATTERNS[0][1].match(text, at - origin)):
                done = match.end()
                spans.append((match, 0))
        runs = [(start - origin, end - origin) for start, end in runs]
        spans += [(match, kind) for kind in (1, 2) for start, end in runs for match in PATTERNS[kind][1].finditer(text, start, end)]
        kept = sorted((m.start(), m.end(), k) for m, k in spans if len(m.group(PATTERNS[k][2])) >= PATTERNS[k][3])
        kept.sort(key=lambda s: (s[0], s[2]))
        yield i, text, kept, [(a, b, len(PATTERNS)) for a, b in outside(runs, kept) if b - a >= _RUN_LENGTH]


def outside(runs: list[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of ``runs`` that no span covers; both are in rising order of their starts."""
    k, covered = 0, 0
    for start, end in runs:
        while k < len(spans) and spans[k][0] < end:
            if spans[k][0] > max(start, covered):
                yield max(start, covered), spans[k][0]
            covered = max(covered, spans[k][1])
            k += 1
        if end > max(start, covered):
            yield max(start, covered), end


def _transitions(value: bytes) -> np.ndarray:
    """Index of each character pair of ``value`` in a flattened transition table."""
    states = np.concatenate(([_STATES - 1], _STATE[np.frombuffer(value, np.uint8)]))
    return states[:-1] * _STATES + states[1:]


def random_keys() -> list[str]:
    """Random strings over every key alphabet, the same in each call."""
    rng = np.random.default_rng(20240229)
    return ["".join(key) for letters in KEY_ALPHABETS for key in rng.choice(list(letters), (_KEYS, _KEY_LENGTH))]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Samples of both classes: random keys, and the texts of ``docs`` without what may be a key.

    Pattern matches and long runs that mix letters with digits are left out, else
    a corpus whose only capitals or digits are in keys would teach that keys are ordinary.
    Returns value, is_random.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            data, offsets = text_bytes(texts)
            data = data.copy()
            for i, text, spans, runs in find_spans(texts):
                for start, end, _ in spans + [run for run in runs if _DIGIT.search(text, *run[:2]) and _LETTER.search(text, *run[:2])]:
                    data[offsets[i] + start : offsets[i] + end] = 0x20
            values = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([values.cast(pa.string()), pa.array(np.zeros(len(texts), bool))], ["value", "is_random"])

    keys = spark.createDataFrame([(key, True) for key in random_keys()], "value string, is_random boolean")
    return docs.select("text").mapInArrow(ordinary, keys.schema).union(keys)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, random against ordinary.

    ``samples`` has value (any text; only pairs that end in a key character
    count) and is_random.  Tasks count pairs; at most two tables of 68 x 68
    counts reach the driver.  Without samples of both classes every ratio is 0,
    so that nothing is ever reported.
    """
    ship_package(samples.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _STATES * _STATES, np.int64)
        for batch, texts in text_slices(batches, "value"):
            data, offsets = text_bytes(texts)
            states = _STATE[data]
            before = np.concatenate(([_STATES - 1], states))[:-1]
            before[offsets[:-1][np.diff(offsets) > 0]] = _STATES - 1
            random = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(offsets))
            pairs = (random * _STATES + before) * _STATES + states
            counts += np.bincount(pairs[states < _STATES - 1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    rows = samples.where("is_random is not null").select("value", "is_random").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(2 * _STATES * _STATES)
    for pair, n in rows:
        counts[pair] = n
    counts = counts.reshape(2, _STATES, _STATES)
    if not counts[0].any() or not counts[1].any():
        return np.zeros(_STATES * _STATES)
    # A pair never seen falls back on how common its second character is in the class.
    general = (counts.sum(1, keepdims=True) + 0.5) / (counts.sum((1, 2), keepdims=True) + 0.5 * _STATES)
    chance = np.log((counts + 5 * general) / (counts.sum(2, keepdims=True) + 5))
    return (chance[1] - chance[0]).ravel()


def random_parts(run: bytes, ratios: np.ndarray, min_ratio: float) -> list[tuple[int, int]]:
    """Starts and ends of the parts of a run that are long and random enough for a key.

    A part starts and ends with a letter or digit and reaches to the next other
    sign, so neither a path before a key nor a piece of the key is split off wrongly.
    """
    scores = ratios[_transitions(run)]
    if scores[scores > 0].sum() < min_ratio:
        return []
    parts = []
    for start, end, score in maximal_segments(scores):
        if score >= min_ratio:
            inner = run[start:end].strip(b"+/_=-")
            start = run.index(inner, start)
            end, done = start + len(inner), parts[-1][1] if parts else 0
            if end <= done:
                continue
            while start > done and run[start - 1 : start].isalnum():
                start -= 1
            while end < len(run) and run[end : end + 1].isalnum():
                end += 1
            if parts and start <= done:
                start = parts.pop()[0]
            parts.append((start, end))
    return [(start, end) for start, end in parts if end - start >= _RUN_LENGTH]


def scan_secrets(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Find the secrets of every text of ``docs`` (doc_id, text).

    A null text has none.  Repeated rows are scanned each; other columns are
    left out.  Returns doc_id, spans: an array of (start, end, kind) in code
    points, by start, where kind is assign, access, hex or random.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [*(name for name, *_ in PATTERNS), "random"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = [[]] * len(texts)
            for i, text, spans, runs in find_spans(texts):
                random = [(a + start, a + end, k) for a, b, k in runs for start, end in random_parts(text[a:b], ratios, min_ratio)]
                if spans or random:
                    spans = np.array(sorted(spans + random, key=lambda s: (s[0], s[2])))
                    # Code points before each byte: all bytes but UTF-8 continuations start one.
                    before = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
                    found[i] = [{"start": a, "end": b, "kind": names[k]} for a, b, k in zip(before[spans[:, 0]].tolist(), before[spans[:, 1]].tolist(), spans[:, 2].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<start:long,end:long,kind:string>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: pattern counts, a digest of the pattern spans and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, train(labelled_samples(docs)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{name}')) as long) as n_{name}") for name, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined("spans").alias("spans"))
