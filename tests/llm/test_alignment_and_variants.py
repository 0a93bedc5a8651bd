"""Packed chats, aligned tokenizers and spelling variants, against plain Python.

All chats and texts are made up for the tests; some hold format marks or are deliberately odd.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from draftlens.llm import chat_trees, spelling, token_links
from tests.builders import physical_plan, recorded_steps

A = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
B = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
MARKS = ["</s>", "<s>", "[INST] a [/INST]", "<\\/s>", "[\\\\INST]", "<", "\\", "[", "\n", "a\\nb"]


def chats(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")


def test_marks_in_texts_are_escaped_reversibly():
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choices([*MARKS, "/", "s", ">"], k=6))
        shown = chat_trees.escape(text)
        assert not any(m in shown for m in ("<s>", "</s>", "[INST]", "[/INST]"))
        assert chat_trees.unescape(shown) == text


def test_chats_come_back_from_their_packs(spark):
    draw = random.Random(2)
    turns = [("user", "hi there"), ("assistant", "hello, what is it?"), ("user", None), (None, "x"), ("odd\nrole\\n", "</s>"), ("assistant", "")]
    rows = []
    for chat in range(300):
        rows += [(chat, k, *draw.choice(turns[:2] if k < 2 else turns)) for k in range(draw.randint(1, 6))]
    rows += [(900, k, "assistant", "long " * 400) for k in range(3)]
    packs = chat_trees.pack(chats(spark, rows), A, most_tokens=500)
    got = {r.chat: r for r in chat_trees.read_back(packs, A).collect()}
    said = defaultdict(list)
    for chat, _, role, text in rows:
        said[chat].append((role or "", text or ""))
    assert got.keys() == said.keys()
    for chat, turns in said.items():
        assert [tuple(t) for t in got[chat].turns] == turns
        assert got[chat].trained == "".join(text for role, text in turns if role == "assistant")

    tokenizer = Tokenizer.from_file(A)
    for p in packs.collect():
        assert len(p.tokens) <= 500 or len(p.chats) == 1
        shown = []
        for s in p.segments:
            before = sum(v.end - v.begin for v in s.sees)
            assert s.position == before and all(v.end <= s.begin for v in s.sees)
            shown.append(tokenizer.decode([t for v in [*s.sees, s] for t in p.tokens[v.begin:v.end]]))
        assert len(set(shown)) == len(shown)  # no turn is written twice after the same turns


def test_chats_of_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (None, 1, "user", "b"), (1, None, "user", "z"), (1, 0, "user", "y"), (1, 0, "user", "y")]
    got = [(r.chat, [t.text for t in r.turns]) for r in chat_trees.read_back(chat_trees.pack(chats(spark, rows), A), A).collect()]
    assert sorted(got, key=str) == sorted([(None, ["a"]), (None, ["b"]), (1, ["z", "y", "y"])], key=str)
    assert chat_trees.pack(chats(spark, rows).limit(0), A).count() == 0


def test_token_links_equal_whole_texts(spark):
    draw = random.Random(3)
    pieces = [" ", "\n", "\r", "\t", ";", ")", "the", "Unusual", "é", "　", "\xa0", "\x85", "\x1c", "1", "你", "😀", "{", "<|endoftext|>"]
    texts = [None, "", " ", "▁", "a ▁b", "x" * 5000, *("".join(draw.choices(pieces, k=30)) for _ in range(200)), "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n_a int, extra int")
    got = {r.doc_id: r for r in token_links.link_counts(docs, A, B).collect()}
    aligner = token_links.Aligner(open(A, encoding="utf-8").read(), open(B, "rb").read())
    links, counts = {}, Counter()
    for i, text in enumerate(texts):
        spans, raw = [], f" {text}".encode()
        ids = (aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)) if text else ([], [])
        for tokens, table in zip(ids, (aligner.a_bytes, aligner.b_bytes), strict=True):
            ends = [0]
            for t in tokens:
                ends.append(ends[-1] + len(table[t]))
            spans.append(list(zip(ends, ends[1:], tokens, strict=False)))
            if b"".join(table[t] for t in tokens) != raw:
                ids = ([], [])
        links[i] = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e] if ids[0] else []
        counts.update(links[i])
        assert (got[i].n_a, got[i].n_b, got[i].extra) == (len(ids[0]), len(ids[1]), 2), text
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, found in links.items():
        want = (len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found))
        assert (got[i].n_links, got[i].n_best, got[i].count_sum) == want
    assert token_links.link_counts(docs.limit(0), A, B).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(400)}
    for size in (98, 99, 100, 101, 140):
        base = "".join(draw.choices("ab", k=size))
        words |= {base, base[:40] + base[41:], base[:70] + "c" + base[70:], base[:-1], "c" + base[1:]}
    got = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_variants_follow_their_forms(spark):
    said = Counter({"library": 200, "librery": 30, "librerys": 6, "libary": 45, "oddword": 9, "shorts": 4, "abcde": 99})
    text = " ".join(w.upper() if k % 2 else w for w, n in said.items() for k in range(n))
    docs = spark.createDataFrame([(text, 1), (None, 1), ("", 1), ("12 _", 1)], "text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.variants(spelling.word_counts(docs)).collect()}
    assert got == {
        "library": (None, "library", 200, 2, None), "librery": ("library", "library", 30, 2, 200),
        "librerys": ("librery", "library", 6, 1, 30), "libary": (None, "libary", 45, 1, None), "oddword": (None, "oddword", 9, 0, None),
    }
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_no_table_of_words_is_sent_whole_to_every_machine(spark, monkeypatch):
    steps = recorded_steps(monkeypatch)
    counts = spark.createDataFrame([("library", 200), ("librery", 30), ("libary", 45)], "word string, n long")
    found = spelling.variants(counts)
    plans = [physical_plan(df) for df in [found, *(df for _, df in steps)]]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
