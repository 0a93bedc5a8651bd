"""Link near copies: an exact Jaccard join of word n-gram sets with prefix trees.

Texts are sets of n-grams (shingles), and two are linked when the sets' common
part is at least ``threshold`` of their union.

1. Equal sets are one set from here on.
2. All sets are put in one global order, in which n-grams of many texts come
   last. Two linked sets then share an n-gram among the first few of each, the
   prefix, whose length follows from the threshold. What passages many texts
   quote is thus no reason to compare them.
3. Sets that share a prefix n-gram, directly or through others, are a cluster;
   no link leaves it. Most sets share none and are done.
4. A cluster's sets are stored in a prefix tree. Each set walks the tree one
   level of branches at a time: sets below a branch share its part of the
   overlap, which is counted once, and a branch is left when even the n-grams
   that remain could not reach the threshold. Clusters above ``BLOCK_SETS`` are
   walked in pairs of blocks, so that a task never holds more than two blocks.
5. Linked sets are joined into classes, each named by its smallest id.

Defined results: a text of fewer words than n is one n-gram. Texts without words
and NULL texts have the empty set and are linked with nothing. Repeated rows are
copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.llm import mapped_arrays, words

WORDS = 5
THRESHOLD = 80
"""Least common part of the union, in percent."""
BLOCK_SETS = 4000

_TABLE = words.byte_table(words.SPACES)
_BITMAP_BITS = 24
_SET = "set_id long, grams array<long>"


class Frequencies(NamedTuple):
    """Where the document frequencies of n-grams found in several texts are."""

    folder: str
    parts: int

    def classes(self, grams: np.ndarray) -> np.ndarray:
        """0 for n-grams of one text, 1 for those of two or three, then one more for each doubling."""
        out = np.zeros(len(grams), np.uint64)
        part = mapped_arrays.hash_part(grams, self.parts).astype(np.uint16 if self.parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(ends)):
            own = order[ends[p]:ends[p + 1]]
            known = mapped_arrays.load(self.folder, "grams", int(p))
            if len(known):
                low = grams[own].astype(np.uint32)
                at = np.minimum(np.searchsorted(known, low), len(known) - 1)
                out[own] = np.where(known[at] == low, mapped_arrays.load(self.folder, "classes", int(p))[at], 0)
        return out


def count_grams(docs: DataFrame, width: int) -> Frequencies:
    """Count the texts of each n-gram, and store those of several texts.

    A part owns a range of hashes and sees their last 32 bits. Few of a part's n-grams meet there, and those only count
    as more frequent than they are.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mapped_arrays.new_folder(spark, "gram-frequencies")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                grams = np.concatenate([np.zeros(0, np.uint64), *_sets(some.column("text"), width)])
                yield mapped_arrays.to_parts(
                    mapped_arrays.hash_part(grams, parts), grams.astype(np.uint32), np.zeros(len(grams), "S0"), parts
                )

    def store(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        grams = np.sort(np.concatenate([np.frombuffer(b, np.uint32) for b in group["keys"]]))
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
        texts = np.diff(np.append(first, len(grams)))
        mapped_arrays.save(folder, "grams", key[0], grams[first[texts > 1]])
        mapped_arrays.save(folder, "classes", key[0], np.minimum(np.log2(texts[texts > 1]), 31).astype(np.uint8))
        return pd.DataFrame({"part": [key[0]]})

    sent = docs.select("text").mapInArrow(send, mapped_arrays.BLOBS).unionByName(mapped_arrays.every_part(spark, parts))
    sent.groupBy("part").applyInPandas(store, "part int").count()
    return Frequencies(folder, parts)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams."""
    grams, begins = words.shingles(*words.hash_words(texts, _TABLE), width)
    for i in range(len(begins) - 1):
        yield np.unique(grams[begins[i]:begins[i + 1]])


def _set_id(grams: np.ndarray) -> int | None:
    """A hash of the whole set; None for the empty one."""
    if not len(grams):
        return None
    return int(words.mix(words.mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def prefixes(docs: DataFrame, frequencies: Frequencies, width: int, threshold: int) -> DataFrame:
    """``doc_id, set_id, n_shingles, prefix`` of each text; rare n-grams come first, those of equal class by hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                sets = list(_sets(some.column("text"), width))
                size = np.array([len(s) for s in sets])
                length = np.where(size > 0, size - -(-threshold * size // 100) + 1, 0)
                grams = np.concatenate(sets)
                ranked = frequencies.classes(grams) << np.uint64(59) | grams >> np.uint64(5)
                kept = np.concatenate([
                    np.sort(r)[:n] for r, n in zip(np.split(ranked, np.cumsum(size)[:-1]), length, strict=True)
                ]).view(np.int64)
                ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                yield pa.record_batch([
                    some.column("doc_id"), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array(size),
                    pa.ListArray.from_arrays(ends, pa.array(kept)),
                ], ["doc_id", "set_id", "n_shingles", "prefix"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, set_id long, n_shingles long, prefix array<long>"
    )


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``: the smallest node that it is connected with.

    Each round links every node's larger neighbours to its smallest one, and then its smaller neighbours too, until
    only stars are left. The number of rounds grows with the logarithm of the number of nodes.
    """
    def stored(pairs: DataFrame) -> DataFrame:
        return workspace.materialize(pairs.where("a > b").distinct(), "edges")

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("a"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while before != (before := summary(edges)):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        to_low = F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges = stored(large.join(least, "a").select(to_low))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


class PrefixTree:
    """Sets of ascending ranks as a tree. A branch holds the ranks that all sets below it have next."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        rows = [sets[i] for i in self.order]
        sizes = np.array([len(r) for r in rows])
        parts, self.levels, nodes = [], [], [(0, len(rows), 0, 0)] if rows else []
        while nodes:
            parent, end, low, high, held, length, below = [], [], [], [], [], [], []
            for first, last, depth, above in nodes:
                a, b = rows[first], rows[last - 1]
                n = min(len(a), len(b))
                differ = np.flatnonzero(a[depth:n] != b[depth:n])
                stop = depth + int(differ[0]) if len(differ) else n
                parts.append(a[depth:stop])
                parent.append(above), end.append(stop), length.append(stop - depth)
                low.append(sizes[first:last].min()), high.append(sizes[first:last].max())
                ends_here = len(a) == stop
                held.append(first if ends_here else -1)
                first += ends_here
                if first < last:
                    following = np.array([r[stop] for r in rows[first:last]])
                    cuts = [first, *(np.flatnonzero(following[1:] != following[:-1]) + first + 1).tolist(), last]
                    below += [(x, y, stop, len(parent) - 1) for x, y in zip(cuts, cuts[1:], strict=False)]
            self.levels.append([np.array(x) for x in (parent, end, low, high, held, length)])
            self.levels[-1].append(np.concatenate(parts).astype(np.int32))
            parts, nodes = [], below

    def linked(self, ranks: np.ndarray, has: np.ndarray, threshold: int) -> list[int]:
        """The stored sets that share enough with the given one; ``has`` marks its ranks."""
        found: list[int] = []
        overlap = np.zeros(1, np.int64)
        alive = np.ones(1, bool)
        for parent, end, low, high, held, length, branch_ranks in self.levels:
            reached = alive[parent]
            if not reached.any():
                break
            full = np.flatnonzero(length)
            start = np.cumsum(length) - length
            if 4 * reached.sum() < len(reached):  # few branches are left: read only theirs
                full = full[reached[full]]
                branch_ranks = branch_ranks[np.repeat(reached, length)]
                start = np.cumsum(length * reached) - length * reached
            total = overlap[parent]
            rest = np.full(len(parent), len(ranks))
            if len(full):
                total[full] += np.add.reduceat(has[branch_ranks], start[full], dtype=np.int64)
                rest[full] = len(ranks) - np.searchsorted(ranks, branch_ranks[start[full] + length[full] - 1], "right")
            # What can still be shared: ranks of the given set after this branch, and ranks of the sets below it.
            most = total + np.minimum(rest, high - end)
            alive = reached & (most * (100 + threshold) >= threshold * (len(ranks) + low))
            done = np.flatnonzero(reached & (held >= 0))
            done = done[total[done] * (100 + threshold) >= threshold * (len(ranks) + end[done])]
            found += [self.order[i] for i in held[done]]
            overlap = total
        return found


def link_sets(stored: list[np.ndarray], given: list[np.ndarray] | None, threshold: int) -> np.ndarray:
    """Labels of the stored and then the given sets; linked ones share a label. Without ``given``, the stored are joined."""
    every = stored + (given or [])
    label = np.arange(len(every))
    grams, rank, count = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    # Rare n-grams first here too: texts part early and the tree stays shallow, which suits its walk level by level.
    place = np.empty(len(grams), np.int64)
    place[np.argsort(count, kind="stable")] = np.arange(len(grams))
    cuts = np.cumsum([len(s) for s in every])[:-1]
    ranked = [np.sort(r) for r in np.split(place[rank], cuts)]
    tree, has = PrefixTree(ranked[:len(stored)]), np.zeros(len(grams), bool)
    for i in range(len(stored) if given else 0, len(every)):
        has[ranked[i]] = True
        labels = np.unique(label[[i, *tree.linked(ranked[i], has, threshold)]])
        has[ranked[i]] = False
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    return label


def clustered_sets(docs: DataFrame, clusters: DataFrame, width: int) -> DataFrame:
    """``root, set_id, grams`` of the sets named by ``clusters``, read from the texts again."""
    marks = np.zeros(1 << _BITMAP_BITS, bool)
    top = F.shiftrightunsigned("node", 64 - _BITMAP_BITS)
    chunk = 1 << 12
    for row in (
        clusters.select(top.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / chunk).alias("chunk"))
        .agg(F.collect_list(F.pmod("bit", F.lit(chunk))).alias("bits")).toLocalIterator()
    ):
        marks[row["chunk"] * chunk + np.array(row["bits"])] = True
    packed = np.packbits(marks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, sent = np.unpackbits(packed).astype(bool), set()
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                ids, sets = [], []
                for grams in _sets(some.column("text"), width):
                    set_id = _set_id(grams)
                    if set_id is not None and set_id not in sent and wanted[(set_id & (1 << 64) - 1) >> (64 - _BITMAP_BITS)]:
                        sent.add(set_id)
                        ids.append(set_id), sets.append(grams.view(np.int64))
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "grams"])

    sets = docs.select("text").mapInArrow(read, _SET)
    return sets.join(clusters, sets["set_id"] == clusters["node"]).select("root", "set_id", "grams").dropDuplicates(["set_id"])


def linked_sets(sets: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: links that join all linked sets of a cluster into one class, by trees over blocks of its sets."""
    sets = workspace.materialize(sets, "cluster-sets")
    sizes = sets.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = sets.join(sizes, "root").withColumn("block", block).withColumn("other", other).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_id", "grams"
    )

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id")
        first = (group["block"] == key[1]).to_numpy()
        grams = [np.asarray(g, np.int64) for g in group["grams"]]
        stored = [g for g, f in zip(grams, first, strict=True) if f]
        given = [g for g, f in zip(grams, first, strict=True) if not f]
        ids = np.concatenate([group["set_id"].to_numpy()[first], group["set_id"].to_numpy()[~first]])
        if not stored or (key[1] != key[2] and not given):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        label = link_sets(stored, given or None, threshold)
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    # The work is in the trees, not in the bytes read, so small partitions are not to be merged.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "root", "i", "j").groupBy("root", "i", "j").applyInPandas(join, "a long, b long")


def near_copies(docs: DataFrame, width: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``; the class id is its smallest doc_id."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = workspace.materialize(prefixes(docs, count_grams(docs, width), width, threshold), "prefixes")
    grams = (
        texts.where("set_id is not null").select("set_id", "prefix").dropDuplicates(["set_id"])
        .select("set_id", F.explode("prefix").alias("gram"))
    )
    shared = grams.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    together = grams.join(shared.select("gram", "low"), "gram").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    clusters = workspace.materialize(components(together), "clusters")
    links = linked_sets(clustered_sets(docs, clusters, width), threshold)
    classes_of = components(links)
    named = texts.select("doc_id", "n_shingles", "set_id").join(
        classes_of.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    names = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("name"))
    return named.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id")
    )
