"""Search a corpus for the passages of a test set through a distributed positional inverted index.

The index is stored in shards of a few megabytes of text. A shard lists, for
each term, the positions at which it stands; positions run through all texts of
the shard, with a gap between texts. To find a phrase, a shard starts from the
phrase's rarest term there, shifts its positions back to where the phrase would
begin, and keeps those at which every other term's list, shifted in the same
way, has an entry too. With ``slop``, a term may stand that many places away
from its own, which finds phrases with small changes (proximity search).

Each shard answers alone, so neither a passage in very many texts nor a very
frequent word gathers rows in one task, and nothing is shuffled but the found
spans. The test set is read in blocks of a bounded number of words, each sent
to all shards in turn. Terms are 64-bit hashes; only terms of the test set are
indexed, which a bitmap of fixed size decides.

Defined results: NULL texts have no words and no matches. A passage shorter than
the window, but not empty, is one phrase. Repeated rows are separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.llm import words

WINDOW = 13
BLOCK_WORDS = 200_000
"""About how many words of the test set are sent to the shards at once."""

_BITMAP_BITS = 22
_GAP = 64
_CANDIDATES = 1 << 21
_TABLE = words.byte_table(words.NOT_ALPHANUMERIC)
_SHARD = "text_row array<long>, begins array<long>, terms array<long>, lists array<long>, positions array<int>"


class Phrases(NamedTuple):
    """Windows over a block of passages: terms on end, and each window's first term, length, passage and place in it."""

    terms: np.ndarray
    first: np.ndarray
    length: np.ndarray
    passage: np.ndarray


def phrases_of(texts: pa.Array, window: int) -> Phrases:
    terms, firsts = words.hash_words(texts, _TABLE)
    count = np.diff(firsts)
    windows = np.where(count >= window, count - window + 1, np.minimum(count, 1))
    passage = np.repeat(np.arange(len(count)), windows)
    place = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
    return Phrases(terms, firsts[passage] + place, np.minimum(count, window)[passage], passage)


def build_index(docs: DataFrame, passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored shards, and ``text_row, doc_id, n_words`` of every text."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = words.hash_words(batch.column(0), _TABLE)[0]
            yield pa.record_batch([pa.array(np.unique(terms >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64))], ["bit"])

    wanted = np.zeros(1 << _BITMAP_BITS, bool)
    text = F.col("text").cast("string").alias("text")
    wanted[[r["bit"] for r in passages.select(text).mapInArrow(bits, "bit long").distinct().collect()]] = True
    packed = np.packbits(wanted)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.unpackbits(packed).astype(bool)
        row = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        for batch in batches:
            for some in words.text_slices(batch, "text"):
                hashes, firsts = words.hash_words(some.column("text"), _TABLE)
                count = np.diff(firsts)
                begins = firsts[:-1] + _GAP * np.arange(1, len(count) + 1)
                held = np.flatnonzero(kept[hashes >> np.uint64(64 - _BITMAP_BITS)])
                position = held + _GAP * np.searchsorted(firsts, held, "right")
                order = np.argsort(hashes[held], kind="stable")
                terms, lists = np.unique(hashes[held][order], return_index=True)
                rows = row + np.arange(len(count))
                row += len(count)
                columns = [rows, begins, terms.view(np.int64), np.append(lists, len(held)), position[order].astype(np.int32), count]
                yield pa.record_batch(
                    [pa.array([c]) for c in columns] + [pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column("doc_id"))],
                    ["text_row", "begins", "terms", "lists", "positions", "n_words", "doc_id"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    stored = workspace.materialize(
        docs.select("doc_id", text).mapInArrow(shards, f"{_SHARD}, n_words array<long>, doc_id array<{id_type}>"), "positional-index"
    )
    texts = stored.select(F.inline(F.arrays_zip("text_row", "doc_id", "n_words")))
    return stored.select("text_row", "begins", "terms", "lists", "positions"), texts


def find_phrases(shard: dict[str, np.ndarray], phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which phrase begins at which position of the shard, by intersecting the terms' lists from the rarest on."""
    terms, lists, positions = shard["terms"].view(np.uint64), shard["lists"], shard["positions"].astype(np.int64)
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.first):
        return nothing
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    known = terms[at] == phrases.terms
    entries = np.append(np.where(known, np.diff(lists)[at], 0), 0)
    longest = int(phrases.length.max())
    slots = np.arange(longest)
    inside = slots < phrases.length[:, None]
    where = np.where(inside, phrases.first[:, None] + slots, 0)
    sizes = np.where(inside, entries[where], np.iinfo(np.int64).max)
    alive = np.flatnonzero(sizes.min(axis=1) > 0)
    by_size = np.argsort(sizes[alive], axis=1, kind="stable")
    rarest = by_size[:, 0]
    loads = sizes[alive, rarest]
    # Keys order all entries by term and position, so one search answers for any term.
    keys = np.repeat(np.arange(len(terms)), np.diff(lists)) << 32 | positions
    text_of = shard["begins"]
    found = []
    cuts = np.searchsorted(np.cumsum(loads), np.arange(_CANDIDATES, loads.sum() + _CANDIDATES, _CANDIDATES), "left") + 1
    for part in np.split(np.arange(len(alive)), np.unique(cuts[cuts < len(alive)])):
        phrase = np.repeat(part, loads[part])
        entry = np.arange(len(phrase)) - np.repeat(np.cumsum(loads[part]) - loads[part], loads[part])
        term = at[where[alive[phrase], rarest[phrase]]]
        start = positions[lists[term] + entry] - rarest[phrase]
        for step in range(1, longest):
            slot = by_size[phrase, step]
            checked = slot < phrases.length[alive[phrase]]
            term = at[where[alive[phrase], slot]]
            lowest = np.maximum(start + slot - slop, 0)
            next_entry = np.minimum(np.searchsorted(keys, term << 32 | lowest), len(keys) - 1)
            hit = (keys[next_entry] >= (term << 32 | lowest)) & (keys[next_entry] <= (term << 32 | np.maximum(start + slot + slop, 0)))
            phrase, start = phrase[hit | ~checked], start[hit | ~checked]
        found.append((alive[phrase], start))
    phrase, start = (np.concatenate(x) for x in zip(*found, strict=True)) if found else nothing
    if slop:  # a phrase near the edge of a text may begin before it
        start = np.maximum(start, text_of[np.maximum(np.searchsorted(text_of, start + slop, "right") - 1, 0)])
    return phrase, start


def search(index: DataFrame, passages: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """``text_row, item_id, first, last``: where texts hold a window of a passage, as word places, ``last`` exclusive.

    Windows that follow each other both in the text and in the passage are one span.
    """
    if slop >= _GAP:
        raise ValueError(f"slop must be below {_GAP}")
    texts = passages.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (4 * BLOCK_WORDS)))
    found = None
    for block in range(blocks):
        items = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        phrases = phrases_of(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string()), window)
        names = items.column("item_id").to_pylist()

        def spans(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases, names: list[str] = names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = {c: batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in batch.schema.names}
                    phrase, start = find_phrases(shard, phrases, slop)
                    order = np.lexsort((start, start - phrases.first[phrase], phrases.passage[phrase]))
                    phrase, start = phrase[order], start[order]
                    passage, shift = phrases.passage[phrase], start - phrases.first[phrase]
                    fresh = np.ones(len(phrase), bool)
                    fresh[1:] = (passage[1:] != passage[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] != start[:-1] + 1)
                    begin = np.flatnonzero(fresh)
                    end = np.append(begin[1:], len(phrase)) - 1 if len(phrase) else begin
                    text = np.searchsorted(shard["begins"], start[begin], "right") - 1
                    base = shard["begins"][text]
                    yield pa.record_batch([
                        pa.array(shard["text_row"][text]), pa.array([names[k] for k in passage[begin]], pa.string()),
                        pa.array(start[begin] - base), pa.array(start[end] + phrases.length[phrase[end]] - base),
                    ], ["text_row", "item_id", "first", "last"])

        hits = workspace.materialize(index.mapInArrow(spans, "text_row long, item_id string, first long, last long"), "phrase-hits")
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, passages: DataFrame, window: int = WINDOW) -> DataFrame:
    """``text_row, doc_id, n_words, n_hit, items`` for each text: words inside found windows, and the sorted item ids."""
    index, texts = build_index(docs, passages)
    spans = search(index, passages, window)
    state = F.struct(F.lit(0).cast("bigint").alias("to"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(F.sort_array(F.collect_set(F.struct("first", "last"))), state, lambda s, x: F.struct(
        F.greatest(s["to"], x["last"]).alias("to"),
        (s["n"] + F.greatest(x["last"] - F.greatest(s["to"], x["first"]), F.lit(0))).alias("n"),
    ))
    per_text = spans.groupBy("text_row").agg(covered["n"].alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return texts.join(per_text, "text_row", "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>")),
    })
