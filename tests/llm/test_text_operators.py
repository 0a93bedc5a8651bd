"""Operators that judge each text, against plain Python, exact libraries or held-out texts.

All texts are made up for the tests; some hold invented personal data or are deliberately odd.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftlens.llm import count_tables, disclosure, fingerprints, kneser_ney, language, quality, token_counts

ODD = [None, "", " \n\t", "a", "É é\0x", "x" * 50_000, "<|endoftext|>a<|endoftext|>", "one  two  three 's don't\n\n\n x", "你好 😀😀", "a" * 3 + "\r\n\r\n b"]


def texts(spark, rows, extra=""):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")


def words(seed, n, letters):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def test_token_counts_equal_the_tokenizer(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    draw = random.Random(5)
    rows = ODD + ["".join(chr(draw.choice([32, 10, 39, 115, 65, 98, 49, 0x1C, 0x85, 0xA0, 0x300, 0x3B1, 0x661, 0x200B, 0x1F600])) for _ in range(200)) for _ in range(50)]
    got = {r.doc_id: r.n for r in texts(spark, rows).select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(rows)}


def test_ascii_texts_are_split_alike_by_both_patterns():
    draw = random.Random(6)
    odd = ["".join(map(chr, draw.choices(range(128), k=60))) for _ in range(500)]
    spaced = ["".join(draw.choices("a1'st.vel \t\n\r\x0b\x0c\x1c\x1f_", k=60)) for _ in range(2000)]
    for text in odd + spaced:
        assert re.findall(token_counts.ASCII_SPLIT_PATTERN, text) == regex.findall(token_counts.SPLIT_PATTERN, text)


def test_unknown_words_only_go_through_the_merges(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    monkeypatch.setattr(token_counts, "_REMEMBERED", 5)
    counter, library = token_counts._Counter(tokenizer_json, token_counts.single_tokens(tokenizer_json)), Tokenizer.from_str(tokenizer_json)
    encoded, encode = [], counter.known.encode
    counter.known.encode = lambda text, **how: encoded.append(text) or encode(text, **how)
    for text in ["Qzxvk qzxvk  qzxvk\nqzxvk the", "qzxvké 98765432109 Qzxvk", " \x7f\x7f\x7f zzqqj's", *filter(None, ODD), "Qzxvk again"]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert encoded[:2] == ["qzxvké", " 98765432109"]


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "aeioulmn", "bb": "aeioustr", "cc": "éàuçpqd"}
    rows = [(k, words(i * 7 + j, 40, a), k_) for i, (k_, a) in enumerate(alphabets.items()) for j, k in enumerate(range(i * 100, i * 100 + 30))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "aeio", None)], "doc_id long, text string, lang string")
    langs, prototypes = language.learn_prototypes(docs.where("doc_id % 3 > 0"))
    assert langs == sorted(alphabets)
    found = docs.select("doc_id", "lang", language.identify(F.col("text"), langs, prototypes).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 < r.f.score <= 1 for r in found if r.doc_id < 900 and r.doc_id % 3 == 0)
    odd = texts(spark, [None, "", "12 34!"]).select(language.identify(F.col("text"), langs, prototypes).alias("f")).collect()
    assert {(r.f.lang, r.f.score) for r in odd} == {("und", 0.0)}
    assert language.learn_prototypes(docs.limit(0))[0] == []


def test_quality_of_held_out_texts(spark):
    good = [(i, words(i, 60, "aeioulmn") + ".") for i in range(120)]
    bad = [(i, "BUY!! " * (i % 9 + 20)) for i in range(200, 260)]
    docs = spark.createDataFrame([*good, *bad, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad if i % 4], "doc_id long, quality int")
    trees = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), trees).alias("s")).collect()}
    assert min(scores[i] for i, _ in good if i % 4 == 0) > 0.7 > 0.3 > max(scores[i] for i, _ in bad if i % 4 == 0)
    assert 0 <= scores[300] == scores[301] <= 1
    none = quality.fit_quality(docs, labels.limit(0))
    assert none.score(np.zeros((2, quality.STATISTICS))).tolist() == [0.5, 0.5]


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return max(map(int, text.split("."))) <= 255
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_personal_data_spans_equal_the_patterns(spark):
    draw = random.Random(3)
    pieces = ["a@b.co", "x@y", "_q.r@s-t.uv", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "é", " ", "0001.2.3.255", "@", ".", "😀", "a@b.co_c@d.ef"]
    rows = [None, "", "7" * 30_000, *("".join(draw.choices(pieces, k=12)) for _ in range(300))]
    docs = texts(spark, rows)
    got = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans if s.kind < 4} for r in disclosure.with_spans(docs, disclosure.find_spans(docs)).collect()}
    for i, text in enumerate(rows):
        assert got[i] == {(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if valid(k, m[0])}, text


def test_a_term_that_always_stands_by_an_address_is_removed(spark):
    rows = [f"{words(i, 6, 'aeiou')} write Zebediah at zeb@example.org {words(i + 50, 6, 'lmnr')}" for i in range(6)]
    rows += [f"please write at once {words(i + 99, 9, 'aeioulmn')}" for i in range(60)]
    docs = texts(spark, rows)
    found = disclosure.with_spans(docs, disclosure.find_spans(docs)).select("doc_id", disclosure.sanitised(F.col("text"), F.col("spans")).alias("t"))
    out = {r.doc_id: r.t for r in found.collect()}
    assert all("Zebediah" not in out[i] and "[email]" in out[i] and "write" in out[i] for i in range(6))
    assert all(out[i] == rows[i] for i in range(6, len(rows)))


def test_a_disclosing_term_is_removed_wherever_it_stands(spark):
    # Names and addresses are made up for the test.
    rows = [f"Zebediah {words(i, 40, 'aeiou')} zeb@example.org {words(i + 50, 9, 'lmnr')} Zebediah" for i in range(6)]
    rows += [f"{words(70, 9, 'aeiou')} zebediah again, zebediah@example.com"]
    rows += [f"an example of {words(i + 99, 9, 'aeioulmn')}" for i in range(200)]
    docs = texts(spark, rows)
    found = disclosure.with_spans(docs, disclosure.find_spans(docs)).collect()
    for r in found:
        ends = [m.span() for m in re.finditer("(?i)zebediah(?!@)", rows[r.doc_id])]
        assert [(s.start, s.end) for s in r.spans if s.kind == 4] == ends, rows[r.doc_id]


def test_fingerprints_add_up_and_ignore_order(spark):
    a, b = "One two. Three four.\n", "Five six! Seven.\n"
    rows = [a, b, a + b, b + a, "", None, a + a]
    prints = {r.doc_id: r for r in fingerprints.piece_sums(texts(spark, rows), "text", ["doc_id"]).collect()}
    assert prints[2].print == prints[3].print != prints[6].print
    assert set(prints[4].print) == {0} == set(prints[5].print)
    pair = spark.createDataFrame([(prints[0].print, prints[1].print, prints[2].print)], "a array<long>, b array<long>, ab array<long>")
    whole, part = pair.select(fingerprints.combine(F.col("a"), F.col("b")), fingerprints.combine(F.col("ab"), F.col("b"), -1)).first()
    assert (whole, part) == (prints[2].print, prints[0].print)


def test_long_repetitive_texts_are_alike(spark):
    rows = ["again and again.\n" * n for n in (30_000, 40_000, 70_000)]
    got = {r.doc_id: r.near_next for r in fingerprints.edited_fingerprints(texts(spark, rows)).collect()}
    assert min(got.values()) > 0.999


def test_edited_texts_take_the_next_text(spark):
    rows = [*ODD[:5], *(words(i, i % 30 + 1, "aeé") for i in range(700))]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(texts(spark, rows)).collect()}
    import hashlib
    for i, text in enumerate(rows):
        text, following = text or "", rows[i - 1] or ""
        half = len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert got[i].n_chars == len(text)
    assert fingerprints.edited_fingerprints(texts(spark, rows).limit(0)).count() == 0


def test_language_model_is_a_distribution_and_equals_its_formula(spark, monkeypatch):
    train = [" ".join(random.Random(i).choices("a b c d e f g".split(), [9, 7, 5, 3, 2, 1, 1], k=12)) for i in range(40)]
    train += ["h i a h", "i a j"]  # too few to be spread over parts
    model = kneser_ney.train(texts(spark, [*train, None]))

    def triples_of(text):
        line = [None, None, *(text or "").lower().split(), None]
        return list(zip(line, line[1:], line[2:], strict=False))

    triples = Counter(t for text in [*train, None] for t in triples_of(text))
    pairs = Counter((v, w) for _, v, w in triples)
    follows = Counter(w for _, w in pairs)

    def cut(counts):
        return kneser_ney._discounts(np.array([sum(c == k for c in counts.values()) for k in range(1, 5)]))

    def alone(w):
        d = cut(follows)
        spare = sum(d[min(c, 3)] for c in follows.values())
        return (follows[w] - d[min(follows[w], 3)] + spare / (len(follows) + 1)) / len(pairs)

    def after(counts, context, w, shorter):
        d, n = cut(counts), counts[*context, w]
        seen = [c for key, c in counts.items() if key[:-1] == context]
        return (n - d[min(n, 3)] + sum(d[min(c, 3)] for c in seen) * shorter) / sum(seen) if seen else shorter

    def probability(u, v, w):
        return after(triples, (u, v), w, after(pairs, (v,), w, alone(w)))

    for context in [("a", "b"), ("g", "g"), (None, "a"), ("unknown", "a")]:
        assert sum(probability(*context, w) for w in [*follows, "unknown"]) == pytest.approx(1)
    asked = ["a b c", "g zz a", "h i a j", "i a h i", "", None, "A  b", train[0], "zz zz b a b a c"]
    got = {r.doc_id: r for r in kneser_ney.score(texts(spark, asked).withColumn("extra", F.lit(1)), model).collect()}
    for i, text in enumerate(asked):
        assert got[i].n_tokens == len(triples_of(text)) and got[i].extra == 1
        assert got[i].score == pytest.approx(sum(math.log10(probability(*t)) for t in triples_of(text)))
    packed = kneser_ney._distinct_triples(pa.array(train), model.folder, model.parts)
    monkeypatch.setattr(kneser_ney, "_PACKED", 0)  # as for a text of millions of different words
    unpacked = kneser_ney._distinct_triples(pa.array(train), model.folder, model.parts)
    assert all(np.array_equal(a, b) for a, b in zip([*packed[0], *packed[1:]], [*unpacked[0], *unpacked[1:]], strict=True))
    empty = kneser_ney.train(texts(spark, ["a"]).limit(0))
    assert [r.score for r in kneser_ney.score(texts(spark, ["a b", None]), empty).collect()] == [0.0, 0.0]


def test_count_tables_return_what_was_stored(tmp_path):
    draw = np.random.default_rng(3)
    keys = np.unique(draw.integers(0, 2**64, 50_000, dtype=np.uint64))
    values = np.stack([np.minimum(draw.zipf(1.3, len(keys)), 10**9), draw.integers(0, 3, len(keys))], axis=1)
    count_tables.save_table(str(tmp_path), "some", 0, keys, values)
    asked = np.concatenate([keys[::-1], draw.integers(0, 2**64, 1000, dtype=np.uint64)])
    found = count_tables.look_up(str(tmp_path), "some", np.zeros(len(asked), np.int64), asked, 2)
    assert (found[:len(keys)] == values[::-1]).all() and not found[len(keys):].any()
    sent = count_tables.send(np.arange(len(keys)) % 3, [keys, values[:, 0]], 3).to_pandas()
    back = count_tables.received(sent, 2)
    assert (back[:, np.argsort(back[0])] == np.stack([keys, values[:, 0].astype(np.uint64)])).all()
