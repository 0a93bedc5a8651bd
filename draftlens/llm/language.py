"""Identify a text's language with hyperdimensional profiles of its letter triples.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying its letters' vectors, each rotated by its place
in the run, and a text is the sum of its triples' vectors. A language's
prototype is the sum over texts known to be in that language. A text gets the
language whose prototype has the largest cosine with it.

Prototypes are learned from a bounded number of texts per language, drawn by a
hash of the id, so learning costs the same for any corpus. Prediction reads
every text whole.

Defined results: a text that is NULL or has no letter is ``und`` with score 0,
and so are all texts when there is nothing to learn from. Languages that tie go
by name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 2000

_LETTER_BITS = np.uint64(21)
_REMEMBERED = 20_000
_TOGETHER = 64


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=10_000)
def _letter_vector(code: int) -> np.ndarray:
    """The letter's random vector, the same on every machine."""
    return np.random.Generator(np.random.Philox(code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters, as packed code points, with their counts; words are set apart by one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.where(letters, codes, 32)
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    line = np.concatenate([[32], codes[kept], [32]]).astype(np.uint64)
    packed = (line[:-2] << _LETTER_BITS | line[1:-1]) << _LETTER_BITS | line[2:]
    return np.unique(packed, return_counts=True)


class _Triples:
    """Vectors of letter triples, remembered while there are not too many."""

    def __init__(self) -> None:
        self.codes, self.vectors = np.zeros(0, np.uint64), np.zeros((0, DIMENSIONS), np.float32)

    def bound(self, codes: np.ndarray) -> np.ndarray:
        """Three rotated letter vectors, multiplied."""
        mask = (np.uint64(1) << _LETTER_BITS) - np.uint64(1)
        out = np.ones((len(codes), DIMENSIONS), np.int8)
        for place in range(3):
            letters, which = np.unique(codes >> np.uint64(21 * place) & mask, return_inverse=True)
            out *= np.stack([np.roll(_letter_vector(int(c)), place) for c in letters])[which]
        return out.astype(np.float32)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The vectors of up to ``_REMEMBERED`` sorted triples."""
        new = np.setdiff1d(codes, self.codes, assume_unique=True)
        if len(new) + len(self.codes) > _REMEMBERED:
            self.__init__()
            new = codes
        if len(new):
            joined = np.concatenate([self.codes, new])
            order = np.argsort(joined)
            self.codes, self.vectors = joined[order], np.concatenate([self.vectors, self.bound(new)])[order]
        return self.vectors[np.searchsorted(self.codes, codes)]

    def bundles(self, texts: Sequence[str | None]) -> Iterator[np.ndarray | None]:
        """Each text's vector, None without letters. Texts are summed some at a time, as one matrix product."""
        for start in range(0, len(texts), _TOGETHER):
            found = [letter_triples(text or "") for text in texts[start:start + _TOGETHER]]
            every = np.unique(np.concatenate([codes for codes, _ in found]))
            sums = np.zeros((len(found), DIMENSIONS), np.float32)
            for first in range(0, len(every), _REMEMBERED):
                some = every[first:first + _REMEMBERED]
                times = np.zeros((len(found), len(some)), np.float32)
                for row, (codes, counts) in zip(times, found, strict=True):
                    own = slice(*np.searchsorted(codes, [some[0], some[-1] + np.uint64(1)]))
                    row[np.searchsorted(some, codes[own])] = counts[own]
                sums += times @ self.of(some)
            yield from (vector if len(codes) else None for vector, (codes, _) in zip(sums, found, strict=True))


@lru_cache(maxsize=1)
def _triples() -> _Triples:
    return _Triples()


def learn_prototypes(
    docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, tasks: int = 24
) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and their prototypes, from about ``per_language`` texts of each non-NULL ``lang``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)]), F.col("lang"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53)) < share

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, vector in zip(batch["lang"], _triples().bundles(batch["text"].tolist()), strict=True):
                if vector is not None:
                    total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = known.where(drawn).select("lang", "text").repartition(tasks).mapInPandas(sums, "lang string, vector array<double>")
    prototypes: dict[str, np.ndarray] = {}
    for row in parts.collect():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["vector"])
    langs = sorted(prototypes)
    if not langs:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    vectors = np.stack([prototypes[x] for x in langs])
    return langs, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def identify(text: Column, langs: list[str], prototypes: np.ndarray) -> Column:
    """``struct<lang, score>``: the language of the nearest prototype and its cosine, 0 to 1."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for vector in _triples().bundles(texts.tolist()):
            if vector is None or not langs:
                found.append((UNDETERMINED, 0.0))
                continue
            cosines = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(np.argmax(cosines))
            found.append((langs[best], float(np.clip(cosines[best], 0.0, 1.0))))
        return pd.DataFrame(found, columns=["lang", "score"])

    return nearest(text)
