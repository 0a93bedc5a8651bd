"""Pack chats for training, with turns that several chats begin with written only once.

A chat is formatted turn by turn: ``<s>``, the role, a line feed, the text and
``</s>``. Strings in a text that a model could read as control marks get a
backslash, which reading back removes. Chats that share their first turns form a
tree. Sorted by their turns, they come in depth-first order, and each one adds
only the turns that differ from the chat before.

A pack is one training sequence: the ids of its tokens, and a segment for every
turn in it. A segment states the position of its first token in its own chat, the
part that the loss counts (the text of an assistant's turn), and the earlier
stretches of the pack that its tokens attend to, which are the turns before it in
its chat. Since a sequence must hold all that its tokens attend to, a shared turn
is written once in each pack. A pack ends before it exceeds ``most_tokens`` tokens
or ``MOST_CHATS`` chats; a chat is never cut, so a longer one has a pack of its own.

However many chats share a first turn, or are equal, they are dealt out in sorted
order to many tasks, which hold one pack at a time.

Defined results: a NULL text or role is empty. Turns are ordered by turn number,
role and text, and repeated rows are turns of their own. Rows without a chat id
are one-turn chats, equal ones together. Other columns are ignored. Without rows
there are no packs.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

OPEN, CLOSE = "<s>", "</s>"
TRAINED_ROLE = "assistant"
MOST_CHATS = 1000
_BATCH_CHARS = 1 << 22

_MARK = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]))")
"""The begin of ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``, which chat models use as marks, with any backslashes in it."""
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]))")

SPAN = "struct<begin: int, end: int>"
PACKS = (
    f"tokens array<int>, segments array<struct<begin: int, end: int, position: int, loss: {SPAN}, sees: array<{SPAN}>>>, "
    "chats array<struct<chat: {chat}, segment: int>>"
)


def escape(text: str) -> str:
    """The text with a backslash more inside each mark."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


@dataclass
class _Pack:
    tokens: list[int] = field(default_factory=list)
    segments: list[dict] = field(default_factory=list)
    chats: list[dict] = field(default_factory=list)

    def add(self, parts: list[list[int]], trained: bool, before: int | None) -> int:
        """Write a turn after segment ``before``; returns its own segment."""
        begin, position, sees = len(self.tokens), 0, []
        if before is not None:
            last = self.segments[before]
            position = last["position"] + last["end"] - last["begin"]
            sees = [dict(s) for s in last["sees"]]
            if sees and sees[-1]["end"] == last["begin"]:
                sees[-1]["end"] = last["end"]
            else:
                sees.append({"begin": last["begin"], "end": last["end"]})
        for part in parts:
            self.tokens += part
        text = begin + len(parts[0])
        loss = {"begin": text, "end": text + len(parts[1]) if trained else text}
        self.segments.append({"begin": begin, "end": len(self.tokens), "position": position, "loss": loss, "sees": sees})
        return len(self.segments) - 1


def _turns_in_order(conversations: DataFrame, chat: str) -> DataFrame:
    """``chat, turns``: each chat's turns, sorted so that chats with the same first turns follow each other."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    alone = F.when(F.col(chat).isNull(), F.xxhash64("turn", "role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    chats = conversations.groupBy(F.col(chat).alias("chat"), alone.alias("alone")).agg(turns.alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    return chats.select("chat", "turns", path.alias("path")).orderBy("path", "chat").select("chat", "turns")


def pack(conversations: DataFrame, tokenizer_file: str, most_tokens: int = 8192, chat: str = "conv_id") -> DataFrame:
    """Packs (``PACKS``) of chats with rows ``turn, role, text`` and the chat's id in column ``chat``.

    ``chats`` names each chat in a pack and the segment of its last turn.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    schema = PACKS.format(chat=conversations.schema[chat].dataType.simpleString())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, now, path = _tokenizer(tokenizer_json), _Pack(), []  # path: the last chat's turns, their tokens and segments
        for batch in batches:
            chat_type = batch.schema.field("chat").type
            for i in range(batch.num_rows):
                turns = [(t["role"], t["text"]) for t in batch.column("turns")[i].as_py()]
                shared = sum(1 for _ in takewhile(lambda pair: pair[0][0] == pair[1], zip(path, turns, strict=False)))
                parts = [p for role, text in turns[shared:] for p in (f"{OPEN}{_role(role)}\n", escape(text), CLOSE)]
                ids = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
                new = [(turn, ids[3 * k:3 * k + 3]) for k, turn in enumerate(turns[shared:])]
                if now.chats and (len(now.chats) == MOST_CHATS or len(now.tokens) + sum(map(len, ids)) > most_tokens):
                    yield _row(now, chat_type)
                    now, new, path = _Pack(), [p[:2] for p in path[:shared]] + new, []
                path = path[:shared]
                for turn, tokens in new:
                    path.append((turn, tokens, now.add(tokens, turn[0] == TRAINED_ROLE, path[-1][2] if path else None)))
                now.chats.append({"chat": batch.column("chat")[i].as_py(), "segment": path[-1][2]})
        if now.chats:
            yield _row(now, chat_type)

    return _turns_in_order(conversations, chat).mapInArrow(write, schema)


def _row(pack: _Pack, chat: pa.DataType) -> pa.RecordBatch:
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    segment = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", span), ("sees", pa.list_(span))])
    return pa.record_batch([
        pa.array([pack.tokens], pa.list_(pa.int32())), pa.array([pack.segments], pa.list_(segment)),
        pa.array([pack.chats], pa.list_(pa.struct([("chat", chat), ("segment", pa.int32())]))),
    ], ["tokens", "segments", "chats"])


def _tokenizer(tokenizer_json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def read_back(packs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``chat, turns, trained, formatted_chars``: every chat as a model sees it in its pack.

    Its text is put together from the stretches that its last segment attends to. ``turns`` (``role, text``) and
    ``trained``, the text under the loss, are read from it without the added backslashes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    chat = packs.schema["chats"].dataType.elementType["chat"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            types = [batch.schema.field("chats").type.value_type.field("chat").type,
                     pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.int64()]
            for i in range(batch.num_rows):
                rows, size = [], 0
                for row in _chats_in(tokenizer, *(batch.column(c)[i].as_py() for c in ("tokens", "segments", "chats"))):
                    rows.append(row)
                    size += row[3]
                    if size > _BATCH_CHARS:
                        yield _batch(rows, types)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, types)

    return packs.select("tokens", "segments", "chats").mapInArrow(
        read, f"chat {chat}, turns array<struct<role: string, text: string>>, trained string, formatted_chars long"
    )


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.record_batch(columns, ["chat", "turns", "trained", "formatted_chars"])


def _chats_in(tokenizer: Tokenizer, tokens: list[int], segments: list[dict], chats: list[dict]) -> Iterator[tuple]:
    """``chat, turns, trained, formatted_chars`` of each chat in a pack."""
    def decoded(spans: list[dict]) -> list[str]:
        return tokenizer.decode_batch([tokens[s["begin"]:s["end"]] for s in spans], skip_special_tokens=False)

    texts, losses = decoded(segments), decoded([s["loss"] for s in segments])
    begins = [s["begin"] for s in segments]
    for chat in chats:
        last = segments[chat["segment"]]
        seen = [k for s in [*last["sees"], last] for k in range(bisect_left(begins, s["begin"]), bisect_left(begins, s["end"]))]
        whole = "".join(texts[k] for k in seen)
        turns = [t.removeprefix(OPEN).split("\n", 1) for t in whole.split(CLOSE)[:-1]]
        trained = "".join(unescape(losses[k]) for k in seen)
        yield chat["chat"], [{"role": _read_role(r), "text": unescape(t)} for r, t in turns], trained, len(whole)
