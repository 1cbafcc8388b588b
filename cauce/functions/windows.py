"""Finding names inside texts through rolling hashes.

A Bloom filter of the names' hashes travels to the tasks: about two bytes a name. Each text
is hashed at every position for every length that a name has, and only the windows that the
filter lets through go on to an equi-join with the names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.session import ship_package

_BASE = 0x9E3779B97F4A7C15
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_CHUNK = 1 << 18  # characters hashed at a time; a longer text goes alone


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


class RollingHashes:
    """Hashes of all windows of a text. That of a window is the difference of two running
    sums, moved to a common power, so it does not depend on where the window lies."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.up = _powers(_BASE, len(codes))
        self.sums = np.r_[np.uint64(0), np.cumsum((codes + np.uint64(1)) * _powers(pow(_BASE, -1, 1 << 64), len(codes))[:-1])]

    def of(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.up[:n]


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Where a hash is marked in a filter of 2 ** bits places."""
    shift = np.uint64(64 - bits)
    return [(hashes >> shift).astype(np.int64), (hashes * _SECOND >> shift).astype(np.int64)]


@dataclass
class NameFilter:
    sizes: list[int]
    bits: int
    marked: np.ndarray

    def windows(self, texts: list[str]) -> list[list[str]]:
        """For each text, the different windows that may be names."""
        found: list[dict[str, None]] = [{} for _ in texts]
        start = 0
        while start < len(texts):
            stop, held = start, 0
            while stop < len(texts) and (stop == start or held + len(texts[stop]) <= _CHUNK):
                held += len(texts[stop]) + 1
                stop += 1
            joined = "\0".join(texts[start:stop])
            ends = np.cumsum([len(t) + 1 for t in texts[start:stop]])
            hashes = RollingHashes(joined)
            for size in self.sizes:
                if size > len(joined):
                    break
                each = hashes.of(size)
                at = np.flatnonzero(self.marked[_places(each, self.bits)[0]])
                at = at[self.marked[_places(each[at], self.bits)[1]]]
                for k, owner in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist(), strict=True):
                    if k + size < ends[owner]:
                        found[start + owner][joined[k:k + size]] = None
            start = stop
        return [list(f) for f in found]


def name_windows(names: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives, as an array, the windows of each text that
    may equal a value of the column ``name``. It misses none; joining with the names drops
    the few that only share a hash."""
    spark = names.sparkSession
    ship_package(spark)
    each = names.groupBy(F.length("name").alias("size")).count().collect()
    sizes = sorted(r["size"] for r in each if r["size"])
    bits = max(10, (16 * sum(r["count"] for r in each)).bit_length())

    @F.arrow_udf("array<long>")
    def places(batch: pa.Array) -> pa.Array:
        ends = [RollingHashes(n).of(len(n)) for n in batch.to_pylist()]
        return pa.array([[int(p[0]) for p in _places(h, bits)] for h in ends], pa.list_(pa.int64()))

    words = (names.where("name <> ''").select(F.explode(places("name")).alias("p")).groupBy(F.expr("p div 32").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 32 as int))")).alias("marks")).toPandas())
    marked = np.zeros((1 << bits) // 32, np.uint32)
    marked[words["word"].to_numpy(np.int64)] = words["marks"].to_numpy(np.int64)
    marked = np.unpackbits(marked.view(np.uint8), bitorder="little").astype(bool)
    shared = spark.sparkContext.broadcast(NameFilter(sizes, bits, marked))

    @F.arrow_udf("array<string>")
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.windows([t or "" for t in batch.to_pylist()]), pa.list_(pa.string()))

    return windows
