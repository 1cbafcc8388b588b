"""Stretches of a text that repeat with a period, found with suffix trees."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cauce.llm.arrow import slices, texts_as_bytes, with_fields
from cauce.session import ship_package

#: A run holds its period at least this often, and at least so many words.
LEAST_EXPONENT = 4
LEAST_WORDS = 6
_RUN = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's tree of a sequence of numbers below ``width`` whose last one is unique.

    Returns ``child[node * width + symbol]``, the bounds of the label on the edge into each
    node, and the suffix that each leaf stands for (-1 for inner nodes).
    """
    size = len(symbols)
    child: dict[int, int] = {}
    first, last, suffix, link = [0], [0], [-1], [0]
    node = edge = length = waiting = 0  # the active point, and the suffixes still to be added
    for at, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(first)
                first.append(at)
                last.append(size)
                suffix.append(at - waiting + 1)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = first[below]
                span = last[below] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if symbols[begin + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                middle = len(first)
                child[key] = middle
                first += (begin, at)
                last += (begin + length, size)
                suffix += (-1, at - waiting + 1)
                link += (0, 0)
                first[below] = begin + length
                child[middle * width + symbol] = middle + 1
                child[middle * width + symbols[begin + length]] = below
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return child, first, last, suffix


class CommonExtensions:
    """Answers how far the suffixes at two positions agree, in constant time.

    A tour around the suffix tree meets the leaves in order. Between two neighbours it
    turns at their lowest common ancestor, so the ancestor of any two leaves is the
    shallowest turn between them; minima over spans of 2^k turns give it with two look-ups.
    """

    def __init__(self, symbols: list[int], width: int):
        child, first, last, suffix = suffix_tree(symbols, width)
        below: list[list[int]] = [[] for _ in first]
        for key in sorted(child, reverse=True):
            below[key // width].append(child[key])
        order, turns = [], []
        depth = [0] * len(first)
        parent = [0] * len(first)
        path, turn = below[0], -1
        while path:
            node = path.pop()
            above = depth[parent[node]]
            if turn < 0:
                turn = above
            if suffix[node] >= 0:
                order.append(suffix[node])
                turns.append(turn)
                turn = -1
            else:
                depth[node] = above + last[node] - first[node]
                for x in below[node]:
                    parent[x] = node
                path += below[node]
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [np.array(turns, np.int32)]
        step = 1
        while 2 * step <= len(turns):
            now = self.least[-1]
            self.least.append(np.minimum(now[:-step], now[step:]))
            step *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.least[k][low[here]], self.least[k][high[here] - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each position the next one with a smaller value; the end if there is none."""
    out, open_ = [len(rank)] * len(rank), []
    for at, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            out[open_.pop()] = at
        open_.append(at)
    return out


def find_runs(symbols: list[int], width: int) -> np.ndarray:
    """All runs (start, length, period) with at least two periods, sorted, in a sequence of
    numbers below ``width`` whose first and last number occur once.

    The longest Lyndon word at a position, under the order of the numbers or its opposite,
    ends before the next smaller or next greater suffix. Every run has such a word as its
    root, so extending each of them in both directions finds every run.
    """
    size = len(symbols)
    ahead = CommonExtensions(symbols, width)
    back = CommonExtensions(symbols[::-1], width)
    rank = ahead.rank.tolist()
    ends = np.concatenate([_next_smaller(rank), _next_smaller([-x for x in rank])])
    start = np.tile(np.arange(size), 2)
    inside = (ends < size) & (start > 0)
    start, ends = start[inside], ends[inside]
    period = ends - start
    first = start - back(size - start, size - ends)
    length = ends + ahead(start, ends) - first
    whole = length >= 2 * period
    return np.unique(np.stack([first, length, period], 1)[whole], axis=0)


def _repeating_stretches(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches of words that can hold a run.

    In a run of four periods and six words, each group of three neighbouring words occurs
    three times. Stretches of such groups are judged again by themselves until none shrinks.
    """
    at = np.arange(max(len(word) - 2, 0))
    at = at[text[at] == text[at + 2]]
    piece = text[at]
    a, b, c = (word[at + k].astype(np.uint64) for k in range(3))
    gram = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c
    while len(at):
        mixed = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + piece.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
        often = times[which] >= LEAST_EXPONENT - 1
        kept, before = at[often], piece[often]
        new = np.r_[True, (np.diff(kept) > 1) | (np.diff(before) != 0)][:len(kept)]
        number = np.cumsum(new) - 1
        long = np.bincount(number)[number] >= LEAST_WORDS - 2 if len(kept) else often[:0]
        done = often.all() and long.all()
        at, gram, piece = kept[long], gram[often][long], number[long]
        if done:
            break
    new = np.r_[True, np.diff(piece) != 0][:len(at)]
    return at[new], at[np.r_[new[1:], True][:len(at)]] + 3


def text_runs(word: np.ndarray, bounds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The runs of one text inside the given stretches, sorted by start, then period."""
    places = np.concatenate([np.r_[-1, np.arange(a, b)] for a, b in bounds] + [[-1]])
    gap = places < 0
    kinds, symbols = np.unique(word[places], return_inverse=True)
    symbols[gap] = len(kinds) + np.arange(gap.sum())  # each gap is a word of its own
    runs = find_runs(symbols.tolist(), len(kinds) + int(gap.sum()))
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * runs[:, 2])]
    runs[:, 0] = places[runs[:, 0]]
    return [tuple(r) for r in runs[np.lexsort((runs[:, 2], runs[:, 0]))].tolist()]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period left of each run, its words joined by one space."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return b" ".join(w for w, d in zip(words, np.cumsum(drop).tolist(), strict=False) if not d)


def collapse_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find every periodic run of words in the column ``text`` and collapse it.

    Returns the ``keep`` columns, ``runs`` (word number of the start, length in words,
    smallest period; sorted by start, then period) and ``collapsed``: the words outside
    runs and the first period of each run, joined by one space. A run repeats its period at
    least four times over at least six words, and no word beside it continues it. Words are
    what ASCII white space separates. A null or blank text has no runs and collapses to an
    empty one. Texts are handled whole, one by one; a text takes about 400 bytes of memory
    for each word in stretches that repeat.
    """
    ship_package(docs.sparkSession)
    fields = [docs.schema[name] for name in keep]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = [t.split() for t in texts_as_bytes(part.column("_text"))]
                numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
                sizes = [len(t) for t in texts]
                word = np.fromiter((numbers[w] for t in texts for w in t), np.int64, sum(sizes))
                owner = np.repeat(np.arange(len(texts)), sizes)
                first = np.cumsum([0, *sizes])
                bounds = defaultdict(list)
                for a, b in zip(*(x.tolist() for x in _repeating_stretches(word, owner)), strict=True):
                    bounds[int(owner[a])].append((a - int(first[owner[a]]), b - int(first[owner[a]])))
                runs = [text_runs(word[first[k]:first[k + 1]], bounds[k]) if k in bounds else [] for k in range(len(texts))]
                left = [_collapse(t, r) if r else b" ".join(t) for t, r in zip(texts, runs, strict=True)]
                rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
                kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
                yield pa.record_batch([*(part.column(f"_{k}") for k in range(len(fields))), pa.array(rows, kind),
                                       pa.array(left, pa.binary()).cast(pa.string())],
                                      names=[*(f.name for f in fields), "runs", "collapsed"])

    schema = with_fields(docs.select(*keep).schema, runs=_RUN, collapsed=StringType())
    ready = docs.select(*(F.col(f.name).alias(f"_{k}") for k, f in enumerate(fields)), F.col("text").alias("_text"))
    return ready.mapInArrow(collapse, schema)
