"""Learned models with Spark ML: draft outcome and item suggestions.

Both train on distributed data with Spark ML estimators; only bounded
metadata (the token vocabulary, the id indexes) is gathered on the driver.
The training rows are written once to the shared folder first: the
estimators pass over their input many times, and each pass then reads the
stored rows instead of recomputing them from the corpus.
Train and test rows are split by a hash of the match or pair key, so the
split is stable across runs and partitionings, and every row is kept in the
output with the split it belongs to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace

TEST_SHARE = 20  # percent of matches held out for evaluation


def _split(key) -> F.Column:
    return F.when(F.pmod(F.xxhash64(key), F.lit(100)) < TEST_SHARE, F.lit("test")).otherwise(F.lit("train"))


def draft_rows(distinct: DataFrame) -> DataFrame:
    """One row per team of each distinct match: its picks and bans as tokens, labelled by its win flag."""
    teams = distinct.select(
        "game_id", F.explode("m.teams").alias("t"), F.coalesce(F.col("m.participants"), F.array()).alias("ps")
    )
    rows = teams.select(
        "game_id",
        F.col("t.teamId").alias("team_id"),
        F.col("t.win").alias("win"),
        F.concat(
            F.transform(
                F.filter("ps", lambda p: (p["teamId"] == F.col("t.teamId")) & p["championId"].isNotNull()),
                lambda p: F.concat(F.lit("pick:"), p["championId"].cast("string")),
            ),
            F.transform(
                F.filter(F.coalesce(F.col("t.bans"), F.array()), lambda b: b["championId"] > 0),
                lambda b: F.concat(F.lit("ban:"), b["championId"].cast("string")),
            ),
        ).alias("tokens"),
    )
    return rows.where(F.col("win").isNotNull() & F.col("team_id").isNotNull()).withColumn(
        "label", F.col("win").cast("double")
    ).withColumn("split", _split(F.col("game_id")))


def draft_win_model(distinct: DataFrame, reg: float = 0.01) -> DataFrame:
    """Win probability of every team from its picks and bans.

    Returns ``game_id, team_id, win, split, probability, prediction``; the
    model is fitted on the ``train`` rows only, so accuracy on ``test`` rows
    is an honest estimate.
    """
    rows = workspace.materialize(draft_rows(distinct), "draft_rows")
    tokens = rows.select(F.explode("tokens")).distinct().count()
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="features", binary=True, vocabSize=max(tokens, 1)),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg),
        ]
    )
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "game_id",
        "team_id",
        "win",
        "split",
        F.get(vector_to_array("probability"), 1).alias("probability"),
        (F.col("prediction") == 1.0).alias("prediction"),
    )


def item_recommender_model(slots: DataFrame, names: DataFrame, top: int = 5, rank: int = 10) -> DataFrame:
    """Top ``top`` catalogued items per champion from implicit-feedback ALS on slot counts.

    ``slots`` is ``championId, itemId, pick``. Empty slots, uncatalogued items
    and NULL ids are left out. Returns ``championId, rank, itemId, name, score``.
    """
    catalogued = names.select(F.col("id").alias("itemId"), "name")
    data = workspace.materialize(
        slots.where(F.col("championId").isNotNull() & F.col("itemId").isNotNull() & (F.col("itemId") != 0))
        .join(catalogued.select("itemId"), "itemId", "left_semi")
        .select(F.col("championId").cast("string").alias("champion"), F.col("itemId").cast("string").alias("item"), "pick"),
        "recommender_input",
    )
    champs = StringIndexer(inputCol="champion", outputCol="c").fit(data)
    items = StringIndexer(inputCol="item", outputCol="i").fit(data)
    indexed = items.transform(champs.transform(data))
    als = ALS(
        userCol="c",
        itemCol="i",
        ratingCol="pick",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=1.0,
        coldStartStrategy="drop",
        seed=42,
    )
    model = als.fit(indexed)
    recs = model.recommendForAllUsers(top).select("c", F.posexplode("recommendations").alias("pos", "r"))
    recs = recs.select("c", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.i").alias("i"), F.col("r.rating").alias("score"))
    back_c = IndexToString(inputCol="c", outputCol="champion", labels=champs.labels)
    back_i = IndexToString(inputCol="i", outputCol="item", labels=items.labels)
    out = back_i.transform(back_c.transform(recs))
    return out.select(
        F.col("champion").cast("bigint").alias("championId"),
        "rank",
        F.col("item").cast("bigint").alias("itemId"),
        "score",
    ).join(catalogued, "itemId").select("championId", "rank", "itemId", "name", "score")
