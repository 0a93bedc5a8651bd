"""Mix sources to target weights by capped water-filling, with seeded repetition of documents.

A mix of ``budget`` words is shared among sources by weight. No source may be
repeated more than ``max_epochs`` times: sources that would be are clamped
there, and what they leave is shared again among the others by weight, until
none is above its cap. The final share of an unclamped source is ``level *
weight`` with one common level, which is found from a few sums per pass.

A source's target is then taken as whole repetitions of all its documents plus
one more repetition of a seeded random part of them, chosen so that the taken
words miss the target by half a document at most.

Defined results: a NULL source is a source of its own. NULL and empty texts
have size 0 and take no words. Sources of NULL, zero or negative weight get
nothing. If all sources together cannot fill the budget, each stays at its cap.
An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, repeating, over the distinct sources in code-point order, NULL last.

    ``sources`` has one row per source, so the ordering window sees no documents.
    """
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(turns, (place % len(weights) + 1).cast("int")))


def fill_level(sources: DataFrame, budget: float, max_epochs: int) -> float:
    """The common level at which ``min(max_epochs * source_size, level * weight)`` over all sources adds up to the budget."""
    cap, weight = F.col("source_size") * max_epochs, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level = 0.0
    while True:
        clamped = weight * level >= cap
        free, held = sources.where(weight > 0).agg(
            F.sum(F.when(~clamped, weight)), F.sum(F.when(clamped, cap))
        ).first()
        if not free:
            return level
        raised = max(budget - (held or 0), 0) / free
        if raised <= level:
            return level
        level = raised


def target_sizes(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Adds ``target`` to rows of ``source_size, weight``; the budget is a share of all sizes."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, total * budget_share, max_epochs)
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    return sources.withColumn("target", F.least((F.col("source_size") * max_epochs).cast("double"), weight * level))


def mix_sources(
    docs: DataFrame, weights: list[float], budget_share: float = 1.5, max_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """``doc_id, source, size, source_size, target, repetitions, taken`` for each row of ``docs``.

    ``repetitions`` says how often the mix holds the document, 0 to ``max_epochs``.
    """
    sized = workspace.materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
        ).withColumns({
            "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "size"),
        }),
        "mix-sizes",
    )
    sources = workspace.materialize(
        cyclic_weights(
            sized.groupBy("source_key").agg(F.first("source").alias("name"), F.sum("size").alias("source_size")),
            "name",
            weights,
        ),
        "mix-sources",
    )
    targets = target_sizes(sources, budget_share, max_epochs).select("source_key", "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(epochs)
    once_more = F.col("earlier") + F.col("size") / 2 < (epochs - whole) * F.col("source_size")
    return (
        running_total(sized, "source_key", "draw", F.col("size"), "earlier")
        .join(targets, "source_key")
        .withColumn("repetitions", (whole + F.when(once_more, 1).otherwise(0)).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "repetitions",
            (F.col("size") * F.col("repetitions")).alias("taken"),
        )
    )


def repeated(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix holds it. Rows that share a doc_id share one decision."""
    times = mix.groupBy("doc_id").agg(F.max("repetitions").alias("_times"))
    return (
        docs.join(times, docs["doc_id"].eqNullSafe(times["doc_id"])).drop(times["doc_id"])
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
        .drop("_times", "_copy")
    )
