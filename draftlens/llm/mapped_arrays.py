"""Arrays that tasks write into the shared folder once and all workers then map into memory.

The folder (``spark.checkpoint.dir``) must be mounted on all executors. An array
is cut into parts, one file each; workers share the mapped pages of a machine.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens import workspace

BLOBS = "part int, keys binary, counts binary"
"""Rows of keys and their counts, as bytes, for one part each."""


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared one, as a local path."""
    url = urlparse(workspace.run_dir(spark, purpose))
    if url.scheme not in ("", "file"):
        raise ValueError(f"{workspace.SETTING} must be mounted on all executors, not {url.scheme}://")
    os.makedirs(url.path)
    return url.path


def save(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write one part; a repeated task replaces the file by an equal one."""
    path = f"{folder}/{name}-{part}.npy"
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, values)
    os.replace(draft, path)


@lru_cache(maxsize=4096)
def load(folder: str, name: str, part: int) -> np.ndarray:
    """One part, mapped."""
    return np.load(f"{folder}/{name}-{part}.npy", mmap_mode="r")


def to_parts(part: np.ndarray, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row of ``BLOBS`` per part with its keys and counts, in the order given."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    keys, counts = keys[order], counts[order]
    cut = [slice(ends[p], ends[p + 1]) for p in full]
    return pa.record_batch(
        [pa.array(full, pa.int32()), pa.array([keys[s].tobytes() for s in cut], pa.binary()),
         pa.array([counts[s].tobytes() for s in cut], pa.binary())], ["part", "keys", "counts"],
    )


def every_part(spark: SparkSession, parts: int) -> DataFrame:
    """An empty row of ``BLOBS`` for each part, so that each is written."""
    return spark.range(parts).select(F.col("id").cast("int").alias("part"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"))


def hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts own equal ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
