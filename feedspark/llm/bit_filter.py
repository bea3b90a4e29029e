"""A filter of fixed size that tells which keys a Spark table can't hold.

Tasks that read every text ask it before they send rows on.  It never says no
to a key of the table; how often it says yes to another grows with the table,
which costs time, not correctness.  Its size never grows, so it may be
broadcast whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.words import mix
from feedspark.session import ship_package

#: 2**25 bits: 4 MB.
LOG_BITS = 25


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for each 64-bit key."""
    mixed = mix(keys.view(np.uint64))
    return (mixed & np.uint64((1 << LOG_BITS) - 1)).astype(np.int64), (mixed >> np.uint64(64 - LOG_BITS)).astype(np.int64)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Filter of the first column of ``keys`` (long; nulls are left out), as 64-bit words."""
    ship_package(keys.sparkSession)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << LOG_BITS, bool)
        for batch in batches:
            for place in _places(batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64)):
                bits[place] = True
        words = np.packbits(bits, bitorder="little").view(np.int64)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["place", "bits"])

    rows = keys.mapInArrow(fill, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow().to_pandas()
    words = np.zeros(1 << (LOG_BITS - 6), np.int64)
    words[rows.place.to_numpy(np.int64)] = rows.bits.to_numpy(np.int64)
    return words


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table."""
    found = np.ones(len(keys), bool)
    data = words.view(np.uint8)
    for place in _places(keys):
        found &= (data[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
    return found
