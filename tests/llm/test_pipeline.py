"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
STAGES = dict(corpus_pipeline.STAGES)


def line(seed, n):
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "extra") for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with NULLs, empty texts, repeated rows and a repeated id; labels; and a benchmark of one passage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, line(i, 60), "abc"[i % 3]) for i in range(60)]
    rows += [(70, line(1, 60), "a"), (71, line(2, 60) + " more", None), (3, rows[3][1], "a"), (4, line(99, 60), "b")]
    rows += [(80, None, "a"), (81, "", "b"), (None, line(98, 60), None), (82, line(97, 10) + " " + line(500, 20), "c")]
    rows += [(None, line(96, 10) + " " + line(500, 20), "c"), (5, line(95, 10) + " " + line(500, 20), "c")]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", line(500, 20)), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_class_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES["n-gram Jaccard join"](spark, docs, folder)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([*range(60), 4, 5, 80, 81, None, None, 82])


def test_only_contaminated_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES["benchmark decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    gone = Counter(r.doc_id for r in docs.collect()) - Counter(r.doc_id for r in kept.collect())
    assert gone == Counter([82, None, 5])


def test_all_stages_run_on_odd_rows_and_on_none(spark, folder, tmp_path):
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in placed} <= {*range(60), 80, 81, None} and len(placed) > 40
    assert {r.shard for r in placed} <= set(range(16))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
