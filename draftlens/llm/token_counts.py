"""Count a text's tokens under a byte-level BPE tokenizer, with a short cut for whole words.

Most words of a text are tokens themselves. Which vocabulary strings are is
settled once, before any text is read: a string that the tokenizer encodes
alone as its own single id is one token wherever the text is cut around it.
Texts are then cut into pre-tokens by the tokenizer's own split pattern; known
single tokens count 1, and only the others go through the merges, each distinct
one once per worker while it is remembered.

Defined results: a NULL text is empty and has no tokens. Special strings inside
a text are one token each, as the tokenizers library encodes them by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
"""The split pattern of byte-level BPE vocabularies."""

ASCII_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+"
    r"| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
"""The same pattern for ASCII texts, in terms that the faster standard library knows."""

_REMEMBERED = 300_000
_SPACE = "\u0120"
"""The character that stands for a space in byte-level vocabularies."""


def single_tokens(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes alone as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids])
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, i, e in zip(strings, ids, encoded, strict=True) if e.ids == [i])


class _Known(dict):
    """Token counts of pre-tokens: 1 for the proven ones; others go through the merges when first asked for."""

    def __init__(self, tokenizer: Tokenizer, singles: Iterable[str]) -> None:
        super().__init__(dict.fromkeys(singles, 1))
        self.encode, self.merged = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, pre_token: str) -> int:
        if pre_token.isascii() and pre_token.lstrip(" ").isalpha():  # a word that no tokenizer cuts before it merges
            self[pre_token] = n = len(self.merged(pre_token.replace(" ", _SPACE)))
        else:
            self[pre_token] = n = len(self.encode(pre_token, add_special_tokens=False))
        return n


class _Counter:
    """Token counts of texts, with the counts of their pre-tokens remembered."""

    def __init__(self, tokenizer_json: str, singles: Iterable[str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.singles = frozenset(singles)
        self.known = _Known(self.tokenizer, self.singles)
        self.find, self.find_ascii = regex.compile(SPLIT_PATTERN).findall, re.compile(ASCII_SPLIT_PATTERN).findall
        special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            find = self.find_ascii if part.isascii() else self.find
            total += sum(map(self.known.__getitem__, find(part)))
        if len(self.known) > len(self.singles) + _REMEMBERED:
            self.known = _Known(self.tokenizer, self.singles)
        return total


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, singles: frozenset[str]) -> _Counter:
    return _Counter(tokenizer_json, singles)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text; ``tokenizer_file`` is read here, once, and its contents go to the workers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    singles = single_tokens(tokenizer_json)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer_json, singles)
        return texts.map(lambda t: counter.count(t) if t else 0).astype("int64")

    return count(text)
