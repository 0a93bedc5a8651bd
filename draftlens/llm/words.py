"""Words and shingles of Arrow text columns as 64-bit hashes, a whole batch at a time.

All word rules used here split at ASCII characters only, so a batch is read as
UTF-8 bytes: a table maps each byte to its lower-case form or to 0 for a
separator, and every maximal run of other bytes inside one text is a word. A
word's hash is a polynomial in random byte values modulo 2**64, so equal words
have equal hashes on every machine, and two different words of a corpus meet
with a chance of about 2**-60.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
"""The separators of whitespace words."""

NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
"""The separators of words made of digits, lower-case letters and non-ASCII characters."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_RUN_BYTES = 1 << 17
_RUN_POWERS: list[np.ndarray] = []
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)


def byte_table(separators: bytes) -> np.ndarray:
    """Byte to lower-case byte, and to 0 where a word ends. A-Z are lowered before separators apply."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    table[0] = 0xFF  # NUL can be part of a word, and UTF-8 has no byte 0xFF
    table[is_separator[np.where(table == 0xFF, 0, table)]] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offset at which each begins (one more at the end). NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end).

    Running sums of byte values times rising powers give every word's polynomial
    as a difference, which the inverse power brings back to the word's start.
    Texts are taken in runs that fit the processor's cache.
    """
    data, offsets = text_bytes(texts)
    values = np.where(table == 0, np.uint64(0), _BYTE_VALUES[table])
    hashes, counts, first = [], np.zeros(len(offsets), np.int64), 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _RUN_BYTES, "right")) - 1)
        run, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        powers, inverse = _powers(len(run))
        sums = np.zeros(len(run) + 1, np.uint64)
        np.cumsum(values[run] * powers, out=sums[1:])
        inside = np.zeros(len(run) + 2, bool)
        inside[1:-1] = table[run] != 0
        change = inside[1:] != inside[:-1]
        starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
        joined = own[1:-1][inside[own[1:-1]] & inside[own[1:-1] + 1]] if len(run) else own[:0]
        if len(joined):  # a word that runs on into the next text is two words
            joined = np.unique(joined)
            starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
        hashes.append((sums[ends] - sums[starts]) * inverse[starts])
        counts[first + 1:last + 1] = np.diff(np.searchsorted(starts, own))
        first = last
    return mix(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length`` of them for the usual run."""
    if length > _RUN_BYTES:
        return tuple(np.cumprod(np.full(length, x, np.uint64)) for x in (_BASE, _INVERSE))
    if not _RUN_POWERS:
        _RUN_POWERS.extend(np.cumprod(np.full(_RUN_BYTES, x, np.uint64)) for x in (_BASE, _INVERSE))
    return _RUN_POWERS[0][:length], _RUN_POWERS[1][:length]


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin. A text of fewer words, but not none, has one run."""
    words = np.diff(firsts)
    runs = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    factors = mix(np.arange(1, width + 1)) | np.uint64(1)
    whole = sum(padded[k:k + len(hashes)] * factors[k] for k in range(width))
    out = whole[at]
    short = np.flatnonzero((words > 0) & (words < width))
    for k in range(width):
        beyond = short[words[short] <= k]
        out[begins[beyond]] -= padded[firsts[beyond] + k] * factors[k]
    out[begins[short]] += words[short].astype(np.uint64)
    return mix(out), begins


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22):
    """Consecutive parts of a batch whose texts have up to ``most_bytes`` together, one text at least."""
    lengths = batch.column(column).cast(pa.large_string())
    offsets = text_bytes(lengths)[1]
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
