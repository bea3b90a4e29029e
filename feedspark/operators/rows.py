"""Steps that suit any table: append batches, take the first rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, as successive appends to one table do; duplicates stay.

    A column that a batch lacks is null in its rows.
    """
    out, *more = batches
    for batch in more:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def head_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 5, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group under ``order_by``, numbered from 1 in ``rank`` if that is named.

    Spark runs this as a partial top-n in each task before the shuffle
    (window group limit), so a large group never reaches one task whole.
    """
    place = rank or "_place"
    head = df.withColumn(place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))).where(F.col(place) <= n)
    return head if rank else head.drop(place)
