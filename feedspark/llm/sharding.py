"""Resharding that moves the fewest bytes.

A corpus lies in shards that have grown uneven, or their number changes.  Given
the old shards' sizes and the new capacities, a minimum-cost flow says how many
bytes go from each old shard to each new one; bytes that stay cost nothing.
The flow is then carried out in blocks: every shard is cut into a fixed number
of blocks by a hash of doc_id, and whole blocks move.  Only shards that give or
take blocks are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedspark.session import run_folder
from feedspark.sources.tables import read_table

#: Blocks of each old shard.  The block table has at most old shards x BLOCKS rows.
BLOCKS = 4096
#: Old shards that one plan may have, which bounds the block table.
MAX_SHARDS = 256


def text_size() -> Column:
    """UTF-8 bytes of the text (none if null) plus 1 for the row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def block_of() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def min_cost_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bytes from each old shard to each new one at the least total cost.

    Successive shortest augmenting paths over the (old, new) arcs; an arc that
    carries bytes can give them back at its cost.  ``sum(capacity)`` must reach
    ``sum(supply)``.
    """
    supply, capacity = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    if supply.sum() > capacity.sum():
        raise ValueError("the new shards can't hold the old ones")
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        old = np.where(supply > 0, 0.0, np.inf)
        new = np.full(len(capacity), np.inf)
        via_old, via_new = np.full(len(capacity), -1), np.full(len(supply), -1)
        for _ in range(len(supply) + len(capacity)):
            reach = old[:, None] + cost
            better = reach.min(0) < new - 1e-12
            via_old[better], new[better] = reach.argmin(0)[better], reach.min(0)[better]
            back = np.where(flow > 0, new[None, :] - cost, np.inf)
            closer = back.min(1) < old - 1e-12
            via_new[closer], old[closer] = back.argmin(1)[closer], back.min(1)[closer]
            if not better.any() and not closer.any():
                break
        j = int(np.where(capacity > 0, new, np.inf).argmin())
        path, amount = [], capacity[j]
        while True:
            i = via_old[j]
            path.append((i, j, 1))
            if via_new[i] < 0:
                break
            j = via_new[i]
            path.append((i, j, -1))
            amount = min(amount, flow[i, j])
        amount = min(amount, supply[i])
        supply[i] -= amount
        capacity[path[0][1]] -= amount
        for a, b, sign in path:
            flow[a, b] += sign * amount
    return flow


def equal_capacities(total: int, shards: int) -> np.ndarray:
    """``total`` bytes over ``shards`` as evenly as whole bytes allow."""
    return np.full(shards, total // shards) + (np.arange(shards) < total % shards)


@dataclass
class Plan:
    """Where each block goes: old_shard, block, n_bytes, shard."""

    blocks: pd.DataFrame
    flow: np.ndarray

    def moved_bytes(self) -> int:
        return int(self.blocks.n_bytes[self.blocks.old_shard != self.blocks["shard"]].sum())

    def touched(self) -> set[int]:
        """Shards that lose or gain a block and so are rewritten."""
        moved = self.blocks[self.blocks.old_shard != self.blocks["shard"]]
        return {*moved.old_shard.tolist(), *moved["shard"].tolist()}


def plan_resharding(docs: DataFrame, old_shard: Column, capacities: np.ndarray | int) -> Plan:
    """Plan the block transfers for ``docs`` (doc_id, text) lying in ``old_shard`` (0 up).

    ``capacities`` are the new shards' bytes, or their number for equal ones.
    Old shard i and new shard i are the same place.  Only block sizes, at most
    MAX_SHARDS x BLOCKS rows, reach the driver.  An empty table gives no blocks.
    """
    sizes = docs.select(old_shard.cast("int").alias("old_shard"), block_of().alias("block"), text_size().alias("size"))
    sizes = sizes.groupBy("old_shard", "block").agg(F.sum("size").alias("n_bytes"))
    blocks = sizes.limit(MAX_SHARDS * BLOCKS + 1).toArrow().to_pandas().astype(np.int64)
    if len(blocks) > MAX_SHARDS * BLOCKS:
        raise ValueError(f"over {MAX_SHARDS} old shards")
    old = int(blocks.old_shard.max()) + 1 if len(blocks) else 1
    supply = np.bincount(blocks.old_shard, blocks.n_bytes, old).astype(np.int64)
    if isinstance(capacities, int):
        capacities = equal_capacities(int(supply.sum()), capacities)
    stays = np.arange(old)[:, None] == np.arange(len(capacities))[None, :]
    flow = min_cost_flow(supply, capacities, np.where(stays, 0.0, 1.0))
    # Whole blocks follow the flow, large ones first, each to where most bytes are still due.
    blocks = blocks.sort_values(["n_bytes", "old_shard", "block"], ascending=[False, True, True], ignore_index=True)
    due, room, chosen = flow.copy(), capacities.astype(np.int64).copy(), np.zeros(len(blocks), np.int64)
    for k, (i, size) in enumerate(zip(blocks.old_shard.to_numpy(), blocks.n_bytes.to_numpy(), strict=True)):
        open_ = np.minimum(due[i], room)
        j = int(open_.argmax() if open_.max() > 0 else room.argmax())
        chosen[k] = j
        due[i, j] -= size
        room[j] -= size
    blocks["shard"] = chosen
    return Plan(blocks, flow)


def assign_shards(docs: DataFrame, old_shard: Column, plan: Plan) -> DataFrame:
    """Add shard (int) to the rows of ``docs``, replacing a column of that name; no row is shuffled.

    The plan's table is broadcast: its size is bounded by MAX_SHARDS x BLOCKS.
    """
    own = "_" * max(map(len, docs.columns))  # longer names than these can't clash
    old, block, new = f"{own}_old", f"{own}_block", f"{own}_new"
    targets = docs.sparkSession.createDataFrame(plan.blocks[["old_shard", "block", "shard"]], f"{old} int, {block} int, {new} int")
    moved = docs.withColumns({old: old_shard.cast("int"), block: block_of()}).join(F.broadcast(targets), [old, block])
    return moved.withColumn("shard", F.col(new)).drop(old, block, new)


def rewrite_shards(spark: SparkSession, store: str, capacities: np.ndarray | int, target: str, schema: StructType | None = None) -> DataFrame:
    """Reshard a Parquet table kept in folders ``store/shard=K``.

    Shards that keep all their blocks are left as they are; the others are
    written to ``target/shard=K``.  Nothing in ``store`` is changed.  Returns
    the new layout: shard, path (an emptied shard has no folder).  ``schema`` is
    the table's, with shard; a store without rows can't be read without it.
    """
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(store)
    plan = plan_resharding(stored, F.col("shard"), capacities)
    touched = plan.touched()
    if touched:
        changed = stored.where(F.col("shard").isin(*touched))
        assign_shards(changed, F.col("shard"), plan).write.partitionBy("shard").parquet(target)
    paths = [(int(k), f"{target if k in touched else store}/shard={k}") for k in sorted(set(plan.blocks["shard"].tolist()))]
    return spark.createDataFrame(paths, "shard int, path string")


def stored_shard(shards: int) -> Column:
    """The shard a document was first filed under: its source's."""
    return F.pmod(F.crc32(F.coalesce(F.col("source"), F.lit(""))), F.lit(shards)).cast("int")


def read_layout(spark: SparkSession, layout: DataFrame, schema: StructType) -> DataFrame:
    """The rows in the folders of ``layout`` (shard, path); ``schema`` includes shard, which the folders name."""
    folders: dict[str, list[str]] = {}
    for row in layout.collect():
        folders.setdefault(row.path.rpartition("/")[0], []).append(row.path)
    parts = [spark.read.schema(schema).option("basePath", base).parquet(*paths) for base, paths in folders.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def reshard_by_source(docs: DataFrame, shards: int) -> DataFrame:
    """Store ``docs`` in the shards of their sources, even these out and read the new files.

    Returns the columns of ``docs`` with shard (int), replacing a column of that name.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shards")
    filed = docs.drop("shard").withColumn("shard", stored_shard(shards))
    filed.write.partitionBy("shard").parquet(f"{folder}/stored")
    layout = rewrite_shards(spark, f"{folder}/stored", shards, f"{folder}/rewritten", filed.schema)
    return read_layout(spark, layout, filed.schema)


def reshard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Even out the shards of the documents, which were filed by source, and describe the new files' rows.

    Returns doc_id, size (text bytes plus 1), text_crc32, law, shard, slot (0 up
    without gaps in each shard), grown_shard (null: sizes, not keys, decide) and
    old_shard.
    """
    docs = reshard_by_source(read_table(spark, data_dir, "documents"), shards)
    place = ["shard", "old_shard", "block"]
    rows = docs.select("doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", stored_shard(shards).alias("old_shard"), block_of().alias("block"))
    # At most shards x BLOCKS rows, as a block lies in one shard.
    blocks = rows.groupBy(*place).count().toArrow().to_pandas().astype(np.int64).sort_values(place, ignore_index=True)
    blocks["first_slot"] = blocks.groupby("shard")["count"].cumsum() - blocks["count"]
    slots = spark.createDataFrame(blocks[[*place, "first_slot"]], "shard int, old_shard int, block int, first_slot long")
    in_block = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return rows.join(F.broadcast(slots), place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.row_number().over(in_block) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
