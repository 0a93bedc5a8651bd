"""Group the spelling variants of a corpus's words: words one letter apart, led by the most frequent one.

Words are the maximal runs of Latin letters, with A-Z lower-cased. Two words are
near when one inserted, deleted or replaced letter turns one into the other. A
rare word's *form* is its most frequent near word, if that is ``RATIO`` times as
frequent, and its *root* is where following forms ends.

Near words are found by walking all words through a trie that is a table of
edges. A state is a word, the letters it still has to match and the node it has
reached. An edit leaves the first or the second half of a word as it is, so words
enter one trie of words and one of reversed words at half their length, where
nodes have few words below them. Up to the edit a word follows its own letters,
so those nodes need no join. The edit and all steps after it join the states with
the edges on node and letters, one level at a time, until no state is left. A
state whose letters end where a word ends has found a near word. An edge spans up
to ``STRIDE`` letters, so a word of n letters takes about n/8 levels.

A word of more than ``LONG`` letters would have too many states. Such words are
compared with the long words that share a half with them.

All joins are merge joins. Tables of words and edges take many times their stored
size in memory, so one that looks small enough to send to every machine may not fit.

Defined results: a NULL or empty text has no words. Every row counts, repeated
ones too, and other columns do not matter. Without words the result is empty.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace

LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5
STRIDE = 4
LONG = 100


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in column ``text`` of ``docs``."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _places(words: DataFrame) -> DataFrame:
    """``word, back, marked, at, node``: the trie nodes in the second half of each word, read forwards and backwards.

    ``marked`` is the word as read, with an end mark.
    """
    return words.selectExpr("word", "explode(array(false, true)) AS back").selectExpr(
        "word", "back", "if(back, reverse(word), word) || '$' AS marked",
        "explode(sequence(length(word) div 2, length(word))) AS at",
    ).selectExpr("*", "xxhash64(back, left(marked, at)) AS node")


def _edges(places: DataFrame) -> DataFrame:
    """``node, span, child, near``: what follows each node, up to ``STRIDE`` letters, and the word that ends there."""
    return places.selectExpr(
        "node", f"substring(marked, at + 1, {STRIDE}) AS span", f"xxhash64(back, left(marked, at + {STRIDE})) AS child", "word"
    ).selectExpr("node", "span", "child", "if(endswith(span, '$'), word, NULL) AS near").distinct()


def _next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States ``word, rest, node`` one level on; ``near`` is the word that ends there."""
    return states.withColumn("span", F.expr(f"left(rest, {STRIDE})")).join(edges.hint("merge"), ["node", "span"]).selectExpr(
        "word", f"substring(rest, {STRIDE + 1}) AS rest", "child AS node", "near"
    )


def _replaced(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one level on after their next letter, ``letter``, gave way to a greater one."""
    return states.withColumn("behind", F.expr(f"left(rest, {STRIDE - 1})")).join(
        edges.withColumn("behind", F.expr("substring(span, 2)")).hint("merge"), ["node", "behind"]
    ).where("left(span, 1) > letter AND span != '$'").selectExpr(
        "word", f"substring(rest, {STRIDE}) AS rest", "child AS node", "near"
    )


def _near_long_words(words: DataFrame) -> DataFrame:
    """Near pairs of words of at least ``LONG`` letters, from the halves that an edit of the longer one leaves."""
    halves = words.where(f"length(word) >= {LONG}").selectExpr(
        "word", "explode(array(length(word), length(word) + 1)) AS longer"
    ).selectExpr(
        "word", "longer", "explode(array(struct(false AS back, xxhash64(left(word, (longer - 1) div 2)) AS half),"
        " struct(true AS back, xxhash64(right(word, (longer - 1) div 2)) AS half))) AS part"
    )
    other = halves.withColumnRenamed("word", "near")
    return halves.join(other.hint("merge"), ["longer", "part"]).where("word < near AND levenshtein(word, near, 1) = 1").select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of the distinct ``word`` values that are one edit apart, in both orders."""
    places = _places(words.where(f"length(word) <= {LONG}"))
    edges = workspace.materialize(_edges(places), "trie-edges")
    edited = places.where("at < length(word)").selectExpr(
        "word", "node", "substring(marked, at + 1, 1) AS letter", "substring(marked, at + 2) AS rest"
    )
    level = workspace.materialize(_next_level(edited, edges).unionByName(_replaced(edited, edges)), "trie-level")
    found = _near_long_words(words)
    while not level.isEmpty():
        found = found.unionByName(level.where("near IS NOT NULL").select("word", "near"))
        level = workspace.materialize(_next_level(level.where("near IS NULL").drop("near"), edges), "trie-level")
    return found.unionByName(found.selectExpr("near AS word", "word AS near")).distinct()


def variants(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all words long and frequent enough (``word, n``, each word once)."""
    words = workspace.materialize(counts.where(f"length(word) >= {LEAST_LETTERS} AND n >= {LEAST_COUNT}").select("word", "n"), "words")
    best = near_words(words).join(words.selectExpr("word AS near", "n AS near_n").hint("merge"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = f"-best.order >= {RATIO} * n"
    formed = workspace.materialize(words.join(best.hint("merge"), "word", "left").selectExpr(
        "word", f"if({is_form}, best.near, NULL) AS form", "n", "coalesce(n_near, 0L) AS n_near", f"if({is_form}, -best.order, NULL) AS form_n"
    ), "forms")
    # Counts rise RATIO-fold with each form, which bounds a chain; each join doubles how far it has been followed.
    roots = formed.selectExpr("word", "coalesce(form, word) AS root")
    for _ in range(math.ceil(math.log2(math.log(2**63, RATIO)))):
        further = roots.where("word != root").selectExpr("word AS root", "root AS further")
        roots = roots.join(further.hint("merge"), "root", "left").selectExpr("word", "coalesce(further, root) AS root")
    return formed.join(roots.hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
