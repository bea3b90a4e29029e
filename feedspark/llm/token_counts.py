"""Token counts of whole texts, without keeping the token ids.

Texts are encoded in Arrow batches that return lengths only.  Each text is cut
at safe boundaries: a single space between two characters that are neither a
space nor the piece vocabulary's space mark.  No piece of a vocabulary that
splits on white space reaches over such a space, and the encoder puts the same
mark before a text as it makes from the space, so the lengths of the parts add
up to the length of the whole.  Parts recur, so a worker keeps the lengths of
the parts it has met and encodes only new ones, in batches of equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm.words import text_slices
from feedspark.session import ship_package
from feedspark.sources.tables import read_table

#: A text longer than this many tokens does not fit the model's context.
TOKEN_LIMIT = 4096

_SAFE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
#: Lengths a worker remembers, and the longest part (characters) worth remembering.
_REMEMBERED = 800_000
_LONGEST = 48
#: Characters encoded in one call.
_CALL_CHARS = 1 << 18


@lru_cache(maxsize=1)
def _encoder(model: bytes):
    """The encoder of a model and the lengths known so far; a worker keeps both between tasks."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model), {}


def safe_parts(text: str) -> list[str]:
    """Cut ``text`` at the spaces that no piece can reach over."""
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE.split(text)
    return text.split(" ")


def _encode_lengths(encoder, parts: list[str]) -> list[int]:
    out, batch, size = [], [], 0
    for part in parts:
        batch.append(part)
        size += len(part)
        if size >= _CALL_CHARS:
            out += map(len, encoder.encode(batch, num_threads=1))
            batch, size = [], 0
    if batch:
        out += map(len, encoder.encode(batch, num_threads=1))
    return out


def text_lengths(encoder, texts: list[str], known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` holds lengths of parts and is filled on the way."""
    parts = [safe_parts(text) if text else [] for text in texts]
    new = list({part for own in parts for part in own if part not in known})
    found = dict(zip(new, _encode_lengths(encoder, new), strict=True))
    known.update(found)
    counts = [sum(map(known.__getitem__, own)) for own in parts]
    if len(known) > _REMEMBERED:  # the parts met first stay, frequent ones among them
        for part in found:
            del known[part]
    else:
        for part in found:
            if len(part) > _LONGEST:
                del known[part]
    return counts


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add up the tokens of every text of ``docs`` (doc_id, text).

    ``model_file`` is a sentencepiece model on the driver; its bytes (under a
    megabyte) travel with the tasks.  No begin, end or other special token is
    added, and nothing is cut off.  A null or empty text has 0 bytes and 0
    tokens.  Repeated rows are counted each; other columns are left out.

    Returns doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(model)
        for batch, texts in text_slices(batches):
            counts = np.array(text_lengths(encoder, texts.to_pylist(), known), np.int64)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(lengths, f"doc_id {doc_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in ``tokenizer_dir`` (else TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
