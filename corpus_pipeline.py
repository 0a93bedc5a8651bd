"""Prepare a text corpus for training: quality, near copies, contamination, source mix, shards.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs,
data_dir)`` that returns the documents to go on with; ``run`` writes what a
stage returns as Parquet in the shared folder and hands the table read back to
the next. Stages learn and look up only what ``data_dir`` holds beside the
documents: labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.llm import mixing, ngram_join, positional_index, quality, queries, sharding
from draftlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.quality_score(F.col("text"), queries.quality_model(spark, data_dir))
    return docs.withColumn("_score", score).where(F.col("_score") >= queries.QUALITY_CUT).drop("_score")


def _document() -> Column:
    """What tells documents apart: their id and a hash of their text, as ids may be missing or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")


def _same(docs: DataFrame, named: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(named["doc_id"]) & (F.xxhash64(docs["text"]) == named["text_hash"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id, a missing id being the smallest.

    Repeated rows are copies too, and different texts under one id are separate documents. Texts without words stay.
    """
    classes = ngram_join.near_copies(docs.select(_document(), "text"))
    rows = workspace.materialize(classes.where("n_shingles > 0"), "near-copies").groupBy("doc_id", "component_id").count()
    dropped = rows.where("doc_id != component_id").select("doc_id.*")
    repeated = rows.where("doc_id = component_id and count > 1").select("doc_id.*")
    others = dropped.unionByName(repeated)
    single = docs.join(others, _same(docs, others), "left_anti")
    return single.unionByName(docs.join(repeated, _same(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = positional_index.contamination(docs.select(_document(), "text"), read_table(spark, data_dir, "benchmark"))
    dropped = found.where(queries.contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id.*")
    return docs.join(dropped, _same(docs, dropped), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources holds it."""
    return mixing.repeated(docs, mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of each document of the mix."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
