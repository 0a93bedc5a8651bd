"""Score texts with an interpolated modified Kneser-Ney model of word triples.

Training counts the corpus's words, then its word triples, in Spark. Every batch
of texts sends its distinct words or triples, with their counts, to the part that
owns them, so even the most frequent triple is one number per batch. A part merges
what it gets and writes sorted arrays into the shared folder. Workers map these
files into memory and search them, so a worker holds no model of its own.

A triple u v w belongs to the part of its middle word. There all triples that
begin with u v, and all that end with v w, are together, so one shuffle gives the
counts of triples, of their contexts u v and of the pairs v w. The triples of a
middle word so frequent that it would fill its part go to two parts instead: one
by u v and one by v w.

With c for counts, D for the discount of a count (1, 2, or 3 and more), and n(v w)
for the number of different words seen before v w:

    P(w | u v) = (max(c(u v w) - D, 0) + gamma(u v) P(w | v)) / c(u v)
    P(w | v)   = (max(n(v w) - D, 0) + gamma(v) P(w)) / n(v *)

P(w) is estimated in the same way from the number of different words that w
follows, and ends in an equal share for every known word and one unknown word.
A context never seen leaves the estimate to the next shorter one. A text is its
lower-cased words and one end mark; two end marks stand before its first word.

The shared folder (``spark.checkpoint.dir``) must be mounted on all executors.

Defined results: a NULL text is empty and has one token, its end. Without
training texts every token has probability 1 and scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm import count_tables, mapped_arrays, words

END = np.uint64(0x0E9D0E9D0E9D0E9D)
_TABLE = words.byte_table(words.SPACES)
_WHOLE, _BY_CONTEXT, _BY_PAIR = range(3)
"""What a part does with triples it is sent: count both their contexts and pairs, or one of them."""
_PACKED = 1 << 21
"""Below this many distinct words, the places of three fit one number."""


class Model(NamedTuple):
    """Where a model's arrays are, and its totals. Discounts are those of triples, pairs and single words."""

    folder: str
    parts: int
    tokens: int
    vocabulary: int
    discounts: tuple[tuple[float, ...], ...]
    followed: int
    spare: float


class Tokens(NamedTuple):
    """A batch's tokens, each with the two before it, as places among the batch's distinct words."""

    begins: np.ndarray
    before: np.ndarray
    context: np.ndarray
    word: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, and where each text begins."""
    hashes, firsts = words.hash_words(texts, _TABLE)
    return np.insert(hashes, firsts[1:], END), firsts + np.arange(len(firsts))


def _look_up_words(folder: str, parts: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids (-1 if unknown) and counts of words given by sorted hashes. Frequent words have small ids."""
    ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
    bounds = np.searchsorted(mapped_arrays.hash_part(hashes, parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[part], bounds[part + 1])
        known = mapped_arrays.load(folder, "words", int(part))
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
        hit = known[at] == hashes[own]
        ids[own] = np.where(hit, mapped_arrays.load(folder, "ranks", int(part))[at].astype(np.int64) * parts + part, -1)
        counts[own] = np.where(hit, mapped_arrays.load(folder, "counts", int(part))[at], 0)
    return ids, counts


def _triples(texts: pa.Array, folder: str, parts: int) -> Tokens:
    hashes, begins = _tokens(texts)
    distinct, word = np.unique(hashes, return_inverse=True)
    ids, counts = _look_up_words(folder, parts, distinct)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    end = place[np.searchsorted(distinct, END)]
    word = place[word]
    context = np.append(end, word[:-1])
    before = np.append(end, context[:-1])
    before[begins[:-1]] = end
    return Tokens(begins, before, context, word, ids[order], counts[order])


def _part(middle: np.ndarray, other: np.ndarray, spread: np.ndarray, parts: int) -> np.ndarray:
    """The part of a middle word, or of it and a neighbour where it is spread."""
    key = count_tables.key_of(middle, np.where(spread, other + 1, 0), middle)
    return (key % np.uint64(parts)).astype(np.int64)


def _is_spread(counts: np.ndarray, tokens: int, parts: int) -> np.ndarray:
    return counts > tokens / (8 * parts)


def _discounts(seen: np.ndarray) -> tuple[float, ...]:
    """Discounts of counts 1, 2 and 3 or more, from how many things were seen once to four times."""
    once, twice, thrice, four = (float(x) for x in seen)
    if not once:  # nothing to estimate from; unseen things still need a share
        return 0.0, 0.1, 0.1, 0.1
    share = once / (once + 2 * twice)
    raw = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / max(twice, 1), 3 - 4 * share * four / max(thrice, 1)]
    return 0.0, *(min(max(x, 0.1), k + 0.9) for k, x in enumerate(raw))


def _seen(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4 and more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _with_kinds(counts: np.ndarray) -> np.ndarray:
    """Each count, and whether it is 1, 2 or more; sums of these rows describe a context."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)


def _distinct_triples(texts: pa.Array, folder: str, parts: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ids of middle, first and last words of the distinct triples, in order, with how often each and its middle word occur."""
    t = _triples(texts, folder, parts)
    n = len(t.ids)
    if n < _PACKED:
        keys, seen = np.unique((t.context * n + t.before) * n + t.word, return_counts=True)
        places = [keys // (n * n), keys // n % n, keys % n]
    else:  # one enormous text
        rows, seen = np.unique(np.stack([t.context, t.before, t.word], axis=1), axis=0, return_counts=True)
        places = list(rows.T)
    return [t.ids[p] for p in places], seen, t.counts[places[0]]


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and store the model in the shared folder."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mapped_arrays.new_folder(spark, "kneser-ney")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    every_part = spark.range(parts).select(
        F.col("id").cast("int").alias("part"), F.lit(0).alias("role"), F.lit(0).alias("size"), F.lit(8).alias("width"), F.lit(b"").alias("data")
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                keys, counts = np.unique(_tokens(some.column("text"))[0], return_counts=True)
                yield count_tables.send(mapped_arrays.hash_part(keys, parts), [keys, counts], parts)

    def store_words(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = count_tables.received(group, 2)
        hashes, _, counts = count_tables.summed(hashes, counts.astype(np.int64))
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        mapped_arrays.save(folder, "words", key[0], hashes)
        mapped_arrays.save(folder, "ranks", key[0], ranks.astype(np.min_scalar_type(len(ranks))))
        mapped_arrays.save(folder, "counts", key[0], counts.astype(np.min_scalar_type(int(counts.max(initial=0)))))
        return pd.DataFrame({"words": [len(hashes)], "tokens": [counts.sum()]})

    counted = texts.mapInArrow(count_words, count_tables.SENT).unionByName(every_part)
    sizes = counted.groupBy("part").applyInPandas(store_words, "words long, tokens long")
    vocabulary, tokens = sizes.agg(F.sum("words"), F.sum("tokens")).first()

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                (v, u, w), seen, v_count = _distinct_triples(some.column("text"), folder, parts)
                spread = _is_spread(v_count, tokens, parts)
                for role, own, other in ((_WHOLE, ~spread, u), (_BY_CONTEXT, spread, u), (_BY_PAIR, spread, w)):
                    part = _part(v[own], other[own], spread[own], parts)
                    yield count_tables.send(part, [v[own], u[own], w[own], seen[own]], parts, role)

    def store_triples(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        def merged(roles: list[int]) -> tuple[np.ndarray, ...]:
            v, u, w, seen = count_tables.received(group[group["role"].isin(roles)], 4)
            keys, at, counts = count_tables.summed(count_tables.key_of(v, u, w), seen.astype(np.int64))
            return keys, v[at], u[at], w[at], counts

        whole, by_context, by_pair = merged([_WHOLE]), merged([_BY_CONTEXT]), merged([_BY_PAIR])
        keys, v, u, _, counts = (np.concatenate(x) for x in zip(whole, by_context, strict=True))
        count_tables.save_table(folder, "triples", key[0], keys, counts[:, None])
        contexts, _, facts = count_tables.summed(count_tables.key_of(v, u), _with_kinds(counts))
        count_tables.save_table(folder, "contexts", key[0], contexts, facts)
        triple_seen = _seen(counts)

        _, v, _, w, _ = (np.concatenate(x) for x in zip(whole, by_pair, strict=True))
        pairs, at, preceded = count_tables.summed(count_tables.key_of(v, w), np.ones(len(v), np.int64))
        count_tables.save_table(folder, "pairs", key[0], pairs, preceded[:, None])
        v, w = v[at].astype(np.int64), w[at].astype(np.int64)
        context, _, after = count_tables.summed(v, _with_kinds(preceded))
        word, _, followed = count_tables.summed(w, np.ones(len(w), np.int64))
        ids = np.concatenate([context, word])
        facts = np.zeros((len(ids), 5), np.int64)
        facts[:len(context), :4], facts[len(context):, 4] = after, followed
        ids, _, facts = count_tables.summed(ids, facts)
        sent = count_tables.send(ids % parts, [ids, *facts.T], parts).to_pandas()
        totals = count_tables.send(np.zeros(5, np.int64), [np.arange(5), triple_seen, _seen(preceded)], 1).to_pandas()
        return pd.concat([sent, totals.assign(part=-1)])

    def store_facts(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            place, *seen = count_tables.received(group, 3).astype(np.int64)
            return pd.DataFrame({"level": [0, 1], "seen": [np.bincount(place, s, 5).astype(np.int64).tolist() for s in seen], "followed": [0, 0]})
        ids, *facts = count_tables.received(group, 6).astype(np.int64)
        ids, _, facts = count_tables.summed(ids, np.stack(facts, axis=1))
        count_tables.save_values(folder, "facts", key[0], facts)  # every word of the part has facts, so a row is its rank
        return pd.DataFrame({"level": [2], "seen": [_seen(facts[:, 4]).tolist()], "followed": [facts[:, 4].sum()]})

    stored = (
        texts.mapInArrow(count_triples, count_tables.SENT).unionByName(every_part).groupBy("part").applyInPandas(store_triples, count_tables.SENT)
        .unionByName(every_part).groupBy("part").applyInPandas(store_facts, "level int, seen array<long>, followed long")
    )
    levels = stored.groupBy("level").agg(F.sum("followed").alias("followed"), *[F.sum(F.col("seen")[k]).alias(f"n{k}") for k in range(5)])
    levels = {r["level"]: r for r in levels.collect()}
    seen = [[levels[level][f"n{k}"] for k in range(5)] for level in range(3)]
    discounts = tuple(_discounts(s[:4]) for s in seen)
    d, n = discounts[2], seen[2]
    spare = d[1] * n[0] + d[2] * n[1] + d[3] * sum(n[2:])
    return Model(folder, parts, int(tokens), int(vocabulary), discounts, int(levels[2]["followed"]), float(spare))


def _facts(model: Model, ids: np.ndarray) -> np.ndarray:
    """For each word: its pairs' total n(v *), how many of these are 1, 2 and more, and the number of words it follows."""
    out = np.zeros((len(ids), 5), np.int64)
    known = np.flatnonzero(ids >= 0)
    part = ids[known] % model.parts
    for p in np.unique(part):
        own = known[part == p]
        out[own] = count_tables.values_at(model.folder, "facts", int(p), ids[own] // model.parts)
    return out


def _interpolated(counts: np.ndarray, discounts: tuple[float, ...], context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted share of what was counted after a context, the rest shared out as the shorter context has it."""
    kept = counts - np.array(discounts)[np.minimum(counts, 3)]
    spare = context[:, 1:4] @ np.array(discounts[1:])
    return np.where(context[:, 0] > 0, (kept + spare * shorter) / np.maximum(context[:, 0], 1), shorter)


def _probabilities(model: Model, t: Tokens) -> np.ndarray:
    facts = _facts(model, t.ids)
    of_triples, of_pairs, of_words = model.discounts
    alone = (facts[:, 4] - np.array(of_words)[np.minimum(facts[:, 4], 3)] + model.spare / (model.vocabulary + 1)) / model.followed
    u, v, w = t.ids[t.before], t.ids[t.context], t.ids[t.word]
    spread = _is_spread(t.counts, model.tokens, model.parts)[t.context]
    by_context, by_pair = _part(v, u, spread, model.parts), _part(v, w, spread, model.parts)
    pairs = count_tables.look_up(model.folder, "pairs", by_pair, count_tables.key_of(v, w), 1)[:, 0]
    contexts = count_tables.look_up(model.folder, "contexts", by_context, count_tables.key_of(v, u), 4)
    triples = count_tables.look_up(model.folder, "triples", by_context, count_tables.key_of(v, u, w), 1)[:, 0]
    after_one = _interpolated(pairs, of_pairs, facts[t.context], alone[t.word])
    return _interpolated(triples, of_triples, contexts, after_one)


def score_texts(model: Model, texts: pa.Array) -> dict[str, np.ndarray]:
    """``n_tokens, n_known, base_score, score`` of each text; scores are log10 probabilities of the whole text."""
    t = _triples(texts, model.folder, model.parts)
    base = np.log10((t.counts + 1) / (model.tokens + model.vocabulary + 1))
    probability = _probabilities(model, t) if model.tokens else np.ones(len(t.word))
    return {
        "n_tokens": np.diff(t.begins),
        "n_known": np.add.reduceat((t.counts > 0)[t.word].astype(np.int64), t.begins[:-1]),
        "base_score": np.add.reduceat(base[t.word], t.begins[:-1]),
        "score": np.add.reduceat(np.log10(probability), t.begins[:-1]),
    }


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` except ``text``, with the results of ``score_texts``."""
    names = ["n_tokens", "n_known", "base_score", "score"]
    kept = docs.drop("text", *names)
    others = kept.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "n_tokens long, n_known long, base_score double, score double"])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                found = score_texts(model, some.column("text"))
                columns = [some.column(c) for c in others] + [pa.array(found[n]) for n in names]
                yield pa.record_batch(columns, [*others, *names])

    return docs.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(scores, schema)
