"""Score text quality with gradient-boosted trees over document statistics.

A text is reduced to a few statistics: shares of kinds of characters, word
lengths, repetition of words, word pairs and lines. Trees are grown on binned
statistics, whose gradients are summed in histograms, from a bounded sample of
labelled texts. A trained model is three flat arrays over complete binary trees,
so a worker scores a whole batch in all trees at once, one level at a time.

Defined results: NULL and empty texts have all statistics 0 and are scored like
any other. Without labels of both kinds the model gives everything the share of
good labels, or 0.5 without labels.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_TEXTS = 20_000
"""The most labelled texts that a model is fitted on; they are drawn by a hash of the id."""

_CHARACTER_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-", b"!",
    b"|", b"#$%&*+/<=>@\\^_`{}~[]",
]


def _kind_table() -> np.ndarray:
    table = np.full(256, len(_CHARACTER_KINDS))
    for kind, members in enumerate(_CHARACTER_KINDS):
        table[list(members)] = kind
    return np.eye(len(_CHARACTER_KINDS) + 1)[table]


_KINDS = _kind_table()
STATISTICS = _KINDS.shape[1] + 11


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text."""
    out = np.zeros(STATISTICS)
    if not text:
        return out
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    out[:_KINDS.shape[1]] = np.bincount(data, minlength=256) @ _KINDS / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    out[_KINDS.shape[1]:] = (
        np.log1p(len(words)),
        lengths.mean(),
        lengths.std(),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        sum(1 for w in words if w[-1] in ".!?") / n,
        sum(1 for w in words if not w[-1].isalnum()) / n,
    )
    return out


class Trees(NamedTuple):
    """Complete binary trees, flattened: node k has children 2k + 1 and 2k + 2, and goes right above its threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        count, inner = self.feature.shape
        if not count:
            return np.full(len(x), 1 / (1 + np.exp(-self.start)))
        trees, rows = np.arange(count), np.arange(len(x))[:, None]
        node = np.zeros((len(x), count), np.int64)
        while node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node - inner].sum(axis=1))))


def grow_trees(
    x: np.ndarray, y: np.ndarray, count: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, l2: float = 5.0
) -> Trees:
    """Fit trees to labels 0 and 1, by the gradients of the log loss."""
    n, features = x.shape if len(x) else (0, STATISTICS)
    inner, leaves = 2**depth - 1, 2**depth
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if n else 0.5
    start = float(np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(features)], axis=1)
    cells = binned + np.arange(features) * bins
    out = Trees(np.zeros((count, inner), np.int64), np.full((count, inner), np.inf), np.zeros((count, leaves)), start)
    margin = np.full(n, start)
    for tree in range(count):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (features * bins) + cells).ravel()
            g, h = (
                np.bincount(where, np.repeat(v, features), width * features * bins).reshape(width, features, bins).cumsum(axis=2)
                for v in (gradient, curvature)
            )
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            split = gain[np.arange(width), feature, cut] > 1e-9
            out.feature[tree, first:first + width] = feature
            out.threshold[tree, first:first + width] = np.where(split, edges[cut, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), out.feature[tree, node]] > out.threshold[tree, node])
        leaf = node - inner
        out.leaf[tree] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, curvature, leaves) + l2)
        margin += out.leaf[tree, leaf]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> Trees:
    """Trees fitted to ``labels`` (``doc_id, quality``) of ``docs``, on at most ``most`` of them."""
    drawn = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", (F.col("quality") == 1).cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    )

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t).tolist() for t in texts])

    rows = docs.join(F.broadcast(drawn), "doc_id").select("good", statistics("text").alias("x")).toPandas()
    rows = rows.iloc[np.lexsort([*np.array(rows["x"].tolist()).reshape(len(rows), -1).T, rows["good"]])] if len(rows) else rows
    return grow_trees(np.array(rows["x"].tolist()), rows["good"].to_numpy())


def quality_score(text: Column, trees: Trees) -> Column:
    """Probability that a text's quality label is 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(t) for t in texts]).reshape(-1, STATISTICS)
        return pd.Series(trees.score(x))

    return score(text)
