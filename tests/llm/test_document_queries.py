"""The queries over a data folder, column by column, against plain Python.

All texts are made up for the tests; some hold invented personal data or are deliberately odd.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from draftlens.llm import queries
from tests.builders import write_folder

PASSAGE = " ".join(f"w{i}" for i in range(20))
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def documents():
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("aeioulmnst", k=draw.randint(2, 8))) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[1] + " x", texts[2].upper(), None, "", " \n", f"say {PASSAGE} then", "W0 w1", "too short w3 w4",
              "mail a.b@c-d.org or +1 (555) 010-9999, host 10.0.0.1", "word " * 700]
    return [(i, t, ["en", "fr", None][i % 3], ["web", "books", None][i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark, {
        "documents": (documents(), "doc_id long, text string, lang string, source string"),
        "benchmark": ([("q1", f"{PASSAGE} end"), ("q2", "w0 W1"), ("q3", None)], "item_id string, text string"),
        "labels": ([(i, i % 2, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int"),
    })


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    got = rows(queries.token_counts_of_documents(spark, folder))
    for i, text, *_ in documents():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 512)


def test_benchmark_contamination(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in (("q1", f"{PASSAGE} end"), ("q2", "w0 W1")):
        w = words(text)
        for k in range(max(1, len(w) - 12)):
            windows[tuple(w[k:k + 13])].add(item)
    got = rows(queries.benchmark_contamination(spark, folder))
    for i, text, *_ in documents():
        w, hit, items = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= owners
        want = (i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w))
        assert tuple(got[i][c] for c in ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == want


def test_near_copies(spark, folder):
    sets = {}
    for i, text, *_ in documents():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = rows(queries.near_copies_of_documents(spark, folder))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_personal_data(spark, folder):
    got = rows(queries.personal_data_in_documents(spark, folder))
    text = documents()[69][1]
    spans = [("email", "a.b@c-d.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.1")]
    listed = ",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in spans)
    assert (got[69].n_email, got[69].n_ip, got[69].n_card, got[69].n_phone, got[69].base_sha256) == (1, 1, 0, 1, sha(listed))
    assert all((r.n_email, r.base_sha256) == (0, sha("")) for i, r in got.items() if i != 69)


def test_shards_and_mix(spark, folder):
    texts = {i: t or "" for i, t, *_ in documents()}
    placed = rows(queries.shards_of_documents(spark, folder))
    assert all((r.size, r.text_crc32) == (len(texts[i].encode()) + 1, zlib.crc32(texts[i].encode())) for i, r in placed.items())
    slots = defaultdict(list)
    for r in placed.values():
        slots[r.shard].append(r.slot)
    assert all(0 <= s < 16 and sorted(v) == list(range(len(v))) for s, v in slots.items())

    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    of_source = Counter()
    for i, _, _, source in documents():
        of_source[source] += sizes[i]
    mixed = rows(queries.mix_of_documents(spark, folder))
    for i, _, _, source in documents():
        r = mixed[i]
        assert (r.size, r.source_size) == (sizes[i], of_source[source]) and 0 <= r.taken <= 2 * r.size
        assert r.target <= 2 * r.source_size + 1e-6
    assert mixed.keys() == placed.keys() == texts.keys()


def test_folds_of_learned_queries(spark, folder):
    language, quality = rows(queries.language_of_documents(spark, folder)), rows(queries.quality_of_documents(spark, folder))
    model = rows(queries.language_model_scores(spark, folder))
    train = sum(len((t or "").split()) + 1 for i, t, *_ in documents() if fold(i, 7) != 2)
    for i, text, *_ in documents():
        assert language[i].held_out == (fold(i, 3) == 1) and 0 <= language[i].score <= 1
        assert (language[i].lang_pred == "und") == (not re.search("[A-Za-z]", text or ""))
        assert quality[i].held_out == (fold(i, 5) == 0) and quality[i].predicted == (quality[i].score >= 0.3)
        assert model[i].held_out == (fold(i, 7) == 2) and model[i].train_tokens == train
        assert model[i].n_tokens == len((text or "").split()) + 1 >= model[i].n_known > 0 > model[i].score
