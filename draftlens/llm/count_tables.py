"""Tables of counts that many tasks fill and all workers look up, in few bytes an entry.

Tasks send sorted columns of numbers to the part that owns them; their bytes are
laid out by place value and compressed, since most high bytes are zero. A part
is stored in the shared folder as sorted arrays, which workers map into memory.
A key of 64 bits is kept as 32: its high half only chooses a bucket of about 32
keys, so a key that is not in the table is taken for one that is in about one
of 10**8 look-ups, at every table size. Counts repeat a lot, so an entry holds
the rank of its counts among all different ones, in one byte for the 255 most
frequent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from draftlens.llm import mapped_arrays, words

SENT = "part int, role int, size int, width int, data binary"
"""Columns of ``size`` numbers of ``width`` bytes, compressed, for one part."""

_BUCKET = 32
_RARE = 255


def key_of(*columns: np.ndarray) -> np.ndarray:
    """A hash of several numbers a row, in their order."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1))
    return key


def _load(folder: str, name: str, part: int) -> np.ndarray:
    return np.asarray(mapped_arrays.load(folder, name, part))


def _by_part(part: np.ndarray) -> np.ndarray:
    """The order that groups rows by part; small numbers sort fastest."""
    return np.argsort(part.astype(np.min_scalar_type(int(part.max(initial=0)))), kind="stable")


def send(part: np.ndarray, columns: list[np.ndarray], parts: int, role: int = 0) -> pa.RecordBatch:
    """One row of ``SENT`` per part with its share of the columns; the first column ascends."""
    order = _by_part(part)
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    number = np.uint32 if all(int(c.max(initial=0)) < 1 << 32 for c in columns) else np.uint64
    width = number().itemsize
    table = np.stack([c.astype(number)[order] for c in columns])
    data = []
    for p in full:
        own = table[:, ends[p]:ends[p + 1]].copy()
        own[0, 1:] -= own[0, :-1].copy()
        by_place = own.view(np.uint8).reshape(*own.shape, width).transpose(0, 2, 1)
        data.append(pa.compress(by_place.tobytes(), "zstd", asbytes=True))
    return pa.record_batch(
        [*(pa.array(np.broadcast_to(x, len(full)), pa.int32()) for x in (full, role, np.diff(ends)[full], width)), pa.array(data, pa.binary())],
        ["part", "role", "size", "width", "data"],
    )


def received(rows: pd.DataFrame, columns: int) -> np.ndarray:
    """The columns of all ``rows`` of ``SENT``, on end."""
    tables = [np.zeros((columns, 0), np.uint64)]
    for size, width, data in zip(rows["size"], rows["width"], rows["data"], strict=True):
        if size:
            by_place = pa.decompress(data, size * columns * width, "zstd", asbytes=True)
            table = np.frombuffer(by_place, np.uint8).reshape(columns, width, size).transpose(0, 2, 1).copy()
            table = table.view(f"u{width}")[:, :, 0].astype(np.uint64)
            table[0] = np.cumsum(table[0], dtype=np.uint64)
            tables.append(table)
    return np.concatenate(tables, axis=1)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a row where each stands, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], order[first], np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0]


def save_values(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Store rows of counts by position."""
    _, at, kind, held = np.unique(key_of(*values.T), return_index=True, return_inverse=True, return_counts=True)
    by_use = np.argsort(-held, kind="stable")
    rank = np.empty(len(at), np.int64)
    rank[by_use] = np.arange(len(at))
    rank_of_row = rank[kind]
    rare = np.flatnonzero(rank_of_row >= _RARE)
    mapped_arrays.save(folder, f"{name}-ranks", part, np.minimum(rank_of_row, _RARE).astype(np.uint8))
    mapped_arrays.save(folder, f"{name}-rare", part, rare.astype(np.min_scalar_type(len(values))))
    mapped_arrays.save(folder, f"{name}-rare-ranks", part, rank_of_row[rare].astype(np.min_scalar_type(len(at))))
    mapped_arrays.save(folder, f"{name}-kinds", part, values[at[by_use]])


def values_at(folder: str, name: str, part: int, rows: np.ndarray) -> np.ndarray:
    """The counts stored at positions ``rows``."""
    rank = _load(folder, f"{name}-ranks", part)[rows].astype(np.int64)
    rare = np.flatnonzero(rank == _RARE)
    if len(rare):
        place = np.searchsorted(_load(folder, f"{name}-rare", part), rows[rare])
        rank[rare] = _load(folder, f"{name}-rare-ranks", part)[place]
    return _load(folder, f"{name}-kinds", part)[rank]


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket.astype(np.int64), keys.astype(np.uint32)


def save_table(folder: str, name: str, part: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Store a row of counts for each of the distinct ``keys``."""
    buckets = len(keys) // _BUCKET + 1
    bucket, low = _places(keys, buckets)
    order = np.argsort(bucket.astype(np.uint64) << np.uint64(32) | low)
    begins = np.searchsorted(bucket[order], np.arange(buckets + 1))
    mapped_arrays.save(folder, f"{name}-keys", part, low[order])
    mapped_arrays.save(folder, f"{name}-begins", part, begins.astype(np.min_scalar_type(len(keys))))
    save_values(folder, name, part, values[order])


def _found(folder: str, name: str, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the part holds, and the positions of these: a binary search in all buckets at once."""
    known = _load(folder, f"{name}-keys", part)
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = _load(folder, f"{name}-begins", part)
    bucket, low = _places(keys, len(begins) - 1)
    at, end = begins[bucket].astype(np.int64), begins[bucket + 1].astype(np.int64)
    for power in reversed(range(int((end - at).max(initial=0)).bit_length())):
        step = at + (1 << power)  # skip this many keys if all are smaller
        at += ((step <= end) & (known.take(step - 1, mode="clip") < low)).astype(np.int64) << power
    hit = np.flatnonzero((at < end) & (known.take(at, mode="clip") == low))
    return hit, at[hit]


def look_up(folder: str, name: str, parts: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` counts of each key, which the part beside it would hold; zeros for unknown keys."""
    out = np.zeros((len(keys), width), np.int64)
    order = _by_part(parts)
    owners, begins = np.unique(parts[order], return_index=True)
    for part, own in zip(owners, np.split(order, begins[1:]), strict=True) if len(keys) else ():
        hit, at = _found(folder, name, int(part), keys[own])
        if len(hit):
            out[own[hit]] = values_at(folder, name, int(part), at)
    return out
