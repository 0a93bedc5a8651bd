"""Align the tokens of two tokenizers on the same texts, and count which ids go together.

Tokenizer A is a byte-level BPE (tokenizers library), B a piece BPE with byte
fallback (sentencepiece). Both see a space before the text. Their tokens tile the
same bytes: where tokens of both end, a *group* ends, and two tokens whose bytes
overlap are *linked*.

Most groups are one A token on the B token of the same bytes. Which A ids have
such a B id is settled before any text is read. Those links are counted in a
vector over A's vocabulary, and only the other links are grouped by pair of ids.
Texts are cut before white space, where neither tokenizer has a token that goes
on, and each worker aligns a distinct piece of text once while it is remembered.

Defined results: a NULL or empty text, and one whose tokens do not give its bytes
back under either tokenizer, has no tokens. Special strings inside texts are plain
text. Rows stay apart whatever their other columns hold, and these are kept,
except for columns that are named like the added ones.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftlens import workspace
from draftlens.llm.words import text_slices

_REMEMBERED = 300_000
ADDED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>"
)


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 is itself, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner:
    """Links of pieces of text, remembered by piece."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        to_byte, vocabulary = _byte_level(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        special = {t["content"] for t in json.loads(a_json).get("added_tokens", [])}
        for token, i in vocabulary.items():
            self.a_bytes[i] = token.encode() if token in special else bytes(map(to_byte.__getitem__, token))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        plain = {raw: i for i, raw in enumerate(self.b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same_bytes = np.array([plain.get(raw, -1) for raw in self.a_bytes])
        self.cut = regex.compile(self._cuts([p.replace("▁", " ") for p in pieces])).findall
        self.forget()

    @staticmethod
    def _cuts(pieces: list[str]) -> str:
        """The pattern of the parts that both tokenizers encode on their own: white space, then other characters.

        A never goes on from other characters to white space. Where a token of B does (such as ``;`` with a carriage
        return), the text is not cut.
        """
        if any("\n" in p for p in pieces):
            raise ValueError("the piece tokenizer must keep line feeds apart")
        inner = regex.compile(r"\P{White_Space}(\p{White_Space})")
        joined = {regex.escape(c, special_only=False) for p in pieces for c in inner.findall(p)}
        more = rf"(?:(?:{'|'.join(sorted(joined))})\p{{White_Space}}*\P{{White_Space}}*)*" if joined else ""
        return rf"\p{{White_Space}}*\P{{White_Space}}+{more}|\p{{White_Space}}+"

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, and whether bytes differ
        self.first = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)

    def _b_ids(self, pieces: list[str]) -> list[list[int]]:
        """B's tokens of pieces within a text: a line feed before the piece keeps B from adding a space to it."""
        encoded = self.b.encode(["\n" + p for p in pieces], num_threads=1)
        return [ids[2:] for ids in encoded]  # without the added space and the line feed

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces. A link is ``a << 32 | b``, or ``a`` alone (negative, less 1) if B's token has the same bytes."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b_ids = self._b_ids(pieces)
        counts, links = [], []
        for piece, a, b in zip(pieces, a_ids, b_ids, strict=True):
            raw = piece.encode()
            a_raw, b_raw = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(a_raw) != raw or b"".join(b_raw) != raw:
                counts.append((0, 0, 0, 0, 1))
                links.append(())
                self.groups.append(b"")
                continue
            found, groups, i, j, a_end, b_end, a_from, b_from = [], [], 0, 0, len(a_raw[0]), len(b_raw[0]), 0, 0
            while True:
                found.append(a[i] << 32 | b[j])
                if a_end == b_end:
                    if i == a_from and j == b_from and self.same_bytes[a[i]] == b[j]:
                        found[-1] = -a[i] - 1
                    groups.append(",".join(map(str, a[a_from:i + 1])) + "|" + ",".join(map(str, b[b_from:j + 1])))
                    i, j = i + 1, j + 1
                    if i == len(a):
                        break
                    a_from, b_from, a_end, b_end = i, j, a_end + len(a_raw[i]), b_end + len(b_raw[j])
                elif a_end < b_end:
                    i += 1
                    a_end += len(a_raw[i])
                else:
                    j += 1
                    b_end += len(b_raw[j])
            counts.append((len(a), len(b), len(groups), len(found), 0))
            links.append(found)
            self.groups.append(";".join(groups).encode())
        self.known.update(zip(pieces, range(len(self.known), len(self.groups)), strict=True))
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64).reshape(-1, 5)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in links], dtype=np.int64)])
        self.links = np.concatenate([self.links, np.fromiter(chain.from_iterable(links), np.int64)])

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """The columns ``ADDED`` of some texts."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        cut = [self.cut(" " + t) if t else [] for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            self.learn(list(new))
        sizes = np.array([len(c) for c in cut], np.int64)
        piece = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        row = np.repeat(np.arange(len(texts)), sizes)
        counts = np.zeros((len(texts), 5), np.int64)
        for k in range(5):
            counts[:, k] = np.bincount(row, self.counts[piece, k], len(texts))
        good = counts[:, 4] == 0
        counts[~good] = 0
        ends, groups = np.cumsum(sizes), []
        for r, end in enumerate(ends):
            listed = b";".join([self.groups[p] for p in piece[end - sizes[r]:end].tolist()]) if good[r] and sizes[r] else b""
            groups.append(hashlib.sha256(listed).hexdigest() if listed else "")
        same, same_n, pairs, pairs_n = self._distinct_links(piece[good[row]], row[good[row]], len(texts))
        return pa.record_batch([*map(pa.array, counts[:, :4].T), pa.array(groups), same, same_n, pairs, pairs_n],
                               ["n_a", "n_b", "n_groups", "n_links", "groups", "same", "same_n", "pairs", "pairs_n"])

    def _distinct_links(self, piece: np.ndarray, row: np.ndarray, rows: int) -> list[pa.Array]:
        """Each row's distinct links and how often it has them: first those of same bytes, then the others."""
        sizes = self.first[piece + 1] - self.first[piece]
        at = np.arange(sizes.sum()) + np.repeat(self.first[piece] - (np.cumsum(sizes) - sizes), sizes)
        link, row = self.links[at], np.repeat(row, sizes)
        out = []
        for some, kind in ((link < 0, pa.int32()), (link >= 0, pa.int64())):
            ids, code = np.unique(link[some], return_inverse=True)
            keys, n = np.unique(row[some] * max(len(ids), 1) + code, return_counts=True)
            of_row, code = np.divmod(keys, max(len(ids), 1))
            values = -ids[code] - 1 if kind == pa.int32() else ids[code]
            offsets = pa.array(np.searchsorted(of_row, np.arange(rows + 1)), pa.int32())
            out += [pa.ListArray.from_arrays(offsets, pa.array(values, kind)), pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))]
        return out


@lru_cache(maxsize=1)
def _aligner(a_json: str, b_model: bytes) -> Aligner:
    return Aligner(a_json, b_model)


def aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``docs`` without ``text`` and with the columns ``ADDED``: what each text's alignment holds.

    ``groups`` is the SHA-256 of the groups, ``a1,a2|b1;a3|b2``; ``same`` are the A ids linked to the B token of the
    same bytes and ``pairs`` the other links, ``a << 32 | b``, each with how often the text has it.
    """
    with open(a_file, encoding="utf-8") as file:
        a_json = file.read()
    with open(b_file, "rb") as file:
        b_model = file.read()
    names = [f.split()[0] for f in ADDED.split(", ")]
    kept = [c for c in docs.columns if c != "text" and c not in names]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_json, b_model)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 21):
                found = aligner.align(part.column("text").to_pylist())
                yield pa.record_batch([*map(part.column, kept), *found.columns], [*kept, *names])

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [ADDED])
    return docs.select(*kept, "text").mapInArrow(align, schema)


def same_bytes(a_file: str, b_file: str) -> np.ndarray:
    """A id to the B id of the same bytes, or -1."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return Aligner(a.read(), b.read()).same_bytes


def pair_counts(found: DataFrame, same: np.ndarray) -> DataFrame:
    """``pair, n, same``: how often each pair of ids is linked in all texts of :func:`aligned`.

    ``same`` marks pairs counted in the vector, of which there is at most one for each id of A.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            ids, n = (batch.column(c).flatten().to_numpy() for c in ("same", "same_n"))
            total += np.bincount(ids, n, len(same)).astype(np.int64)
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids << 32 | same[ids]), pa.array(total[ids])], ["pair", "n"])

    in_vector = found.select("same", "same_n").mapInArrow(add, "pair long, n long").withColumn("same", F.lit(True))
    others = found.select(F.inline(F.arrays_zip("pairs", "pairs_n"))).toDF("pair", "n").withColumn("same", F.lit(False))
    return in_vector.unionByName(others).groupBy("pair").agg(F.sum("n").alias("n"), F.max("same").alias("same"))


def _with_vector_sums(found: DataFrame, n: np.ndarray, best: np.ndarray) -> DataFrame:
    """``found`` without its links, and with ``same_sum, same_best``: each row's links of same bytes, weighted with ``n`` and ``best`` of their A id."""
    kept = [c for c in found.columns if c not in ("same", "same_n", "pairs", "pairs_n")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_n"))
            ends = np.cumsum([0, *batch.column("same").value_lengths().to_numpy()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(w[ids] * times)])[ends]) for w in (n, best)]
            yield pa.record_batch([*map(batch.column, kept), *map(pa.array, sums)], [*kept, "same_sum", "same_best"])

    schema = ", ".join([f"`{c}` {found.schema[c].dataType.simpleString()}" for c in kept] + ["same_sum long, same_best long"])
    return found.select(*kept, "same", "same_n").mapInArrow(add, schema)


def link_counts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``docs`` without ``text``, with ``n_a, n_b, n_groups, n_links, groups`` and two sums over each text's links.

    ``count_sum`` adds up how often each link's ids are linked in all texts. ``n_best`` counts the links whose B id is
    linked with no other A id more often.
    """
    found = workspace.materialize(aligned(docs, a_file, b_file).withColumn("_row", F.monotonically_increasing_id()), "alignments")
    same = same_bytes(a_file, b_file)
    counts = workspace.materialize(pair_counts(found, same).withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    valued = workspace.materialize(counts.join(most, "b").selectExpr("pair", "n", "n = most AS best", "same"), "pair-values")

    n, best = np.zeros((2, len(same)), np.int64)
    for r in valued.where("same").toLocalIterator():  # at most one row for each id of A
        n[r.pair >> 32], best[r.pair >> 32] = r.n, r.best
    # The pairs grow with the corpus, so both sides are dealt out by pair, whatever their size.
    others = found.select("_row", F.inline(F.arrays_zip("pairs", "pairs_n"))).toDF("_row", "pair", "times")
    sums = others.join(valued.hint("merge"), "pair").groupBy("_row").agg(
        F.sum(F.expr("times * n")).alias("pair_sum"), F.sum(F.expr("if(best, times, 0)")).alias("pair_best")
    )
    total = _with_vector_sums(found, n, best).join(sums, "_row", "left")
    return total.withColumns({
        "n_best": F.expr("same_best + coalesce(pair_best, 0)"), "count_sum": F.expr("same_sum + coalesce(pair_sum, 0)"),
    }).drop("_row", "same_sum", "same_best", "pair_sum", "pair_best")
