"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), with
docs as the step before left them, and returns the documents it keeps;
``run`` stores every step's result before the next one reads it.  Only the
columns in ``COLUMNS`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import decontamination, mixing, ngram_join, sharding, toxicity
from feedspark.session import run_folder
from feedspark.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Ids to drop are broadcast up to this number (8 MB); beyond it Spark joins both sides by id.
BROADCAST_IDS = 1_000_000
#: The mix holds every document at least once and has this many words per word of the corpus.
MIX_SHARE = 1.25
SHARDS = 8


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids`` (doc_id)."""
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a significant toxic passage."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < toxicity.TOXIC_SCORE).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and repeated rows once."""
    groups = ngram_join.similar_groups(docs)
    kept = _without(docs, groups.where("doc_id <> component_id")).select(*COLUMNS)
    # Only rows whose id occurs again are compared in full, so other texts aren't shuffled.
    again = kept.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    return _without(kept, again).union(kept.join(again, "doc_id", "left_semi").select(*COLUMNS).distinct())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources come near their target weights; none is lost."""
    limits = {"most": mixing.MOST_COPIES, "least": 1.0}
    sized = docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(sized.select("doc_id", "source", "size").checkpoint(), share=MIX_SHARE, **limits)
    return mixing.mix_copies(sized, plan, **limits).select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rewrite the shards to even sizes, moving as few bytes as possible; adds shard."""
    return sharding.reshard_by_source(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
