"""Operators that compare or arrange the texts of a corpus, against plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from draftlens.llm import mixing, ngram_join, positional_index, sharding


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_texts(seed=1, roots=12, copies=9):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t", "one two", "One two", "one two three", "a\0b c d e"]
    for _ in range(roots):
        line = draw.choices(vocabulary, k=draw.randint(4, 80))
        rows.append(" ".join(line))
        for _ in range(copies):
            line = list(line)
            for _ in range(draw.randint(0, 3)):
                line[draw.randrange(len(line))] = draw.choice(vocabulary)
            rows.append(" ".join(line))
    return rows


@pytest.mark.parametrize("block", [4000, 7])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = near_texts()
    sets = []
    for text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(rows))}


def test_no_texts_have_no_near_copies(spark):
    docs = spark.createDataFrame([(1, None), (2, "a")], "doc_id long, text string")
    assert ngram_join.near_copies(docs.limit(0)).count() == 0
    assert sorted(map(tuple, ngram_join.near_copies(docs).collect())) == [(1, 0, 1), (2, 1, 2)]


def test_contamination_equals_a_window_search(spark):
    draw = random.Random(2)
    passages = [(f"p{i}", " ".join(draw.choices([f"t{k}" for k in range(30)], k=n))) for i, n in enumerate([1, 2, 13, 14, 40, 0, 20])] + [("null", None)]
    rows = [None, "", "T1"]
    for _ in range(60):
        parts = [" ".join(draw.choices([f"t{k}" for k in range(30)], k=draw.randint(0, 30))) for _ in range(2)]
        words = (draw.choice(passages[:-1])[1]).split()
        cut = draw.randint(0, 3)
        rows.append(f"{parts[0]}, {'; '.join(words[cut:])} {parts[1]}".upper())
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    expected = {}
    for i, text in enumerate(rows):
        words, hit, items = split(lowered(text)), set(), set()
        for name, passage in passages:
            p = split(lowered(passage))
            n = min(13, len(p))
            windows = {tuple(p[k:k + n]) for k in range(len(p) - n + 1)} if p else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items.add(name)
        expected[i] = (len(words), len(hit), sorted(items))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    found = positional_index.contamination(docs, spark.createDataFrame(passages, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_proximity_finds_a_changed_phrase(spark):
    docs = spark.createDataFrame([(1, "x alpha beta new gamma delta y"), (2, "alpha delta"), (3, "gamma delta")], "doc_id long, text string")
    phrase = spark.createDataFrame([("p", "alpha beta gamma delta")], "item_id string, text string")
    index, texts = positional_index.build_index(docs.coalesce(1), phrase)
    def found(slop):
        return {r.doc_id for r in positional_index.search(index, phrase, slop=slop).join(texts, "text_row").collect()}
    assert found(0) == set() and found(1) == {1}


def test_capped_shares(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)], "name string, source_size long, weight double")
    got = {r["name"]: r.target for r in mixing.target_sizes(sources, 1.0, 2).collect()}
    assert got == pytest.approx({"a": 200, "b": 1900 * 2 / 3, "c": 1900 / 3, "d": 0})


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "c", "c", "c", "é", None])) for i in range(3000)] + [(9000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mix = mixing.mix_sources(docs, [5.0, 2.0, 1.0])
    taken, target = Counter(), {}
    for r in mix.collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.size * r.repetitions <= 2 * r.size
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect())
    assert mixing.repeated(docs, mix).count() == mix.agg(F.sum("repetitions")).first()[0]
    assert mixing.mix_sources(docs.limit(0), [1.0]).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(6)
    rows = [(i, "x" * draw.randint(0, 90) + str(i)) for i in range(2000)]
    rows += [(3000 + i, f"copy {i % 40} " + "y" * 50) for i in range(160)] + [(5000 + i, "hot " * 12) for i in range(900)] + [(1, None), (1, None)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted(r.doc_id for r in placed) == sorted(i for i, _ in rows)
    sizes, slots, homes = Counter(), {}, {}
    for r in placed:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) <= 200 and len(sizes) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 4
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("copies", "fewest"), [(2000, 6), (1000, 4)])
def test_a_group_larger_than_a_shard_lies_in_as_few_as_it_can(spark, copies, fewest):
    rows = [(i, f"{i:049}") for i in range(3000)] + [(5000 + i, f"{i % 500:049}b"[1:]) for i in range(1000)]
    rows += [(9000 + i, "h" * 49) for i in range(copies)]
    homes, sizes = {}, Counter()
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        homes.setdefault(r.text_crc32, set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(homes.pop(zlib.crc32(b"h" * 49))) == fewest
    assert sum(len(h) > 1 for h in homes.values()) == 0
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 100
