"""Document fingerprints by winnowing rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cauce.llm.arrow import slices, with_fields
from cauce.session import ship_package

#: Characters that one hash covers. Shorter common passages are never reported.
GRAM = 24
#: Neighbouring hashes of which at least one is kept. Two texts that share a passage of
#: GRAM + WINDOW - 1 = 100 characters always share a mark.
WINDOW = 77
_MARKS = ArrayType(StructType([StructField("hash", LongType()), StructField("at", LongType())]))
_STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(20)  # holds any position within _STEP + WINDOW


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


_UP = _powers(_BASE, _STEP + GRAM + WINDOW)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _STEP + GRAM + WINDOW)


def rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hashes of each run of ``gram`` numbers. The polynomial of a run is the
    difference of two running sums, moved to a common power."""
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _DOWN[:n], out=sums[1:])
    found = (sums[gram:] - sums[:-gram]) * _UP[:n + 1 - gram]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def _chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the rightmost of equal ones."""
    n = len(hashes)
    window = min(window, n)
    # Positions count down in the low bits, so that of equal hashes the last is smallest.
    keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, 0, -1).astype(np.uint64)
    blocks = np.full(-(-n // window) * window, np.iinfo(np.uint64).max)
    blocks[:n] = keys
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - window + 1], ahead[window - 1:n])
    new = np.r_[True, least[1:] != least[:-1]]
    return n - (least[new] & np.uint64((1 << 20) - 1)).astype(np.int64)


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions (in code points) of the marks of a text, in text order. A text
    shorter than ``gram`` has one mark for the whole of it, an empty one none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = len(codes) - min(gram, len(codes)) + 1 if len(codes) else 0
    hashes, places = [], []
    for a in range(0, max(grams - window, 0) + 1 if grams else 0, _STEP):
        b = min(a + _STEP + window - 1, grams)
        found = rolling_hashes(codes[a:b + gram - 1].astype(np.uint64), min(gram, len(codes)))
        at = _chosen(found, window)
        hashes.append(found[at])
        places.append(at + a)
    if not hashes:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at, first = np.unique(np.concatenate(places), return_index=True)  # steps overlap by a window
    return np.concatenate(hashes)[first].view(np.int64), at


def _marks(column: pa.Array) -> pa.Array:
    """The marks of each text; equal texts of a batch are read once."""
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    for text in column.to_pylist():
        text = text or ""
        if (marks := known.get(text)) is None:
            marks = known[text] = fingerprint(text)
        found.append(marks)
    ends = np.cumsum([0, *(len(h) for h, _ in found)])
    join = lambda k: pa.array(np.concatenate([np.empty(0, np.int64), *(x[k] for x in found)]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([join(0), join(1)], ["hash", "at"]))


def fingerprint_texts(docs: DataFrame, columns: tuple[str, ...] = ("text",), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint whole texts.

    Returns the ``keep`` columns and, for each text column, ``<column>_marks``: hash and
    position (code points from 0) of the smallest rolling hash in every window, the
    rightmost of equal ones. Joining exploded marks on the hash finds shared passages and
    where they lie; any common passage of 100 characters leaves a common mark. Equal texts
    have equal marks; a null or empty text has none, and a text under 24 characters has one.
    """
    ship_package(docs.sparkSession)
    fields = [docs.schema[name] for name in keep]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"_{len(fields)}"):
                yield pa.record_batch([*(part.column(k) for k in range(len(fields))),
                                       *(_marks(part.column(len(fields) + k)) for k in range(len(columns)))],
                                      names=[*(f.name for f in fields), *(f"{c}_marks" for c in columns)])

    schema = with_fields(docs.select(*keep).schema, **{f"{c}_marks": _MARKS for c in columns})
    return docs.select(*(F.col(c).alias(f"_{k}") for k, c in enumerate([*keep, *columns]))).mapInArrow(mark, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two texts share, from 0 to 1: twice the number of different hashes in both
    marks, over the sum of those in each. Two texts without marks are alike."""
    a, b = (F.array_distinct((F.col(x) if isinstance(x, str) else x)["hash"]) for x in (a, b))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
