"""The operators applied, with production parameters, to the whole tables of a data folder.

Each query is a function of ``(spark, data_dir)``. The tables are
``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality``)
and ``benchmark`` (``item_id, text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import (
    disclosure,
    fingerprints,
    kneser_ney,
    language,
    mixing,
    ngram_join,
    positional_index,
    quality,
    sharding,
    token_counts,
    token_links,
)
from draftlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
QUALITY_CUT = 0.3
SHARDS = 16
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id; NULL for a NULL id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning; one without an id always is."""
    return F.coalesce(_fold(folds) == fold, F.lit(True))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(3, 1)
    langs, prototypes = language.learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), langs, prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def contaminated(hit: Column, words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a text."""
    return (hit > 0) & (20 * hit >= words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whose passages they are."""
    found = positional_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document is in."""
    return ngram_join.near_copies(read_table(spark, data_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document by kind, with all spans to be taken out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = disclosure.with_spans(docs, disclosure.find_spans(docs)).drop("text")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{disclosure.KINDS[kind]}")

    by_pattern = F.filter("spans", lambda s: s["kind"] < disclosure.KINDS.index("term"))
    return found.select(
        "doc_id", *map(count, range(4)),
        F.sha2(disclosure.listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        disclosure.listed(F.col("spans")).alias("spans"),
    )


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.Trees:
    """Trees fitted to the labels of four of five folds."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(5, 0))
    return quality.fit_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, and whether it is good enough to keep."""
    score = quality.quality_score(F.col("text"), quality_model(spark, data_dir))
    return read_table(spark, data_dir, "documents").select("doc_id", _held_out(5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= QUALITY_CUT, 1).otherwise(0)
    )


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    found = fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of weighted sources takes of every document."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repetitions")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of six of seven folds, beside a plain word-frequency model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(7, 2)
    model = kneser_ney.train(docs.where(~held_out))
    scored = kneser_ney.score(docs.withColumn("held_out", held_out), model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def token_links_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECE_TOKENIZER))
    found = token_links.link_counts(read_table(spark, data_dir, "documents").select("doc_id", "text"), a, b)
    return found.withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
