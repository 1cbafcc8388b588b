"""Words that differ by one letter, grouped around their most frequent spelling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import materialize, ship_package

#: Runs of these characters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: Words of one length that are searched in one task; more are split by letter counts.
CELL_WORDS = 50_000
#: Words that decide where to split (expected number). Splits never change a result.
SAMPLE_WORDS = 100_000
#: Columns of a letter-count vector. Letters whose code points are equal modulo this share one.
_KINDS = 32
_LEAF = 12
_STEP = 1 << 15
_PAIRS = 1 << 20


def letter_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each run of letters of each text as a row (``keep``, word), with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word"))


@dataclass
class Node:
    """A box of a k-d tree: the smallest and largest count of each letter, and either the
    rows inside or two smaller boxes split at ``cut`` in one column."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    name: int = 0
    column: int = -1
    cut: int = 0
    parts: tuple[Node, ...] = field(default=())


def grow(counts: np.ndarray, leaf: int, rows: np.ndarray | None = None, name: int = 1) -> Node:
    """A k-d tree over letter-count vectors whose leaves hold about ``leaf`` rows, more only
    where all vectors are equal. Boxes are split near the median of their widest column."""
    rows = np.arange(len(counts)) if rows is None else rows
    inside = counts[rows]
    node = Node(inside.min(0), inside.max(0), rows, name)
    if len(rows) <= leaf:
        return node
    spread = inside.var(0)
    column = int(spread.argmax())
    if not spread[column]:
        return node
    values = inside[:, column]
    middle = int(np.median(values))
    cuts = [c for c in (middle, middle + 1) if node.low[column] < c <= node.high[column]]
    cut = min(cuts, key=lambda c: abs((values < c).mean() - 0.5))
    left = values < cut
    node.column, node.cut = column, cut
    node.parts = grow(counts, leaf, rows[left], 2 * name), grow(counts, leaf, rows[~left], 2 * name + 1)
    return node


def home(node: Node, counts: np.ndarray) -> np.ndarray:
    """The name of the leaf that each vector belongs to."""
    out = np.zeros(len(counts), np.int64)
    todo = [(node, np.arange(len(counts)))]
    while todo:
        node, rows = todo.pop()
        if not node.parts:
            out[rows] = node.name
            continue
        left = counts[rows, node.column] < node.cut
        todo += [(node.parts[0], rows[left]), (node.parts[1], rows[~left])]
    return out


def reach(node: Node, counts: np.ndarray, added: int, removed: int, open_ends: bool = False) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the rows of ``counts`` that may come to lie in them when at most ``added``
    letters are added and ``removed`` taken away. With ``open_ends``, boxes reach as far as
    the splits around them, as they may hold vectors that the tree was not grown from."""
    far = np.iinfo(counts.dtype).max
    start = (np.zeros_like(node.low), np.full_like(node.high, far)) if open_ends else (node.low, node.high)
    todo = [(node, *start, np.arange(len(counts)))]
    while todo:
        node, low, high, rows = todo.pop()
        here = counts[rows]
        more = np.maximum(low - here, 0).sum(1)
        less = np.maximum(here - high, 0).sum(1)
        rows = rows[(more <= added) & (less <= removed)]
        if not len(rows):
            continue
        if not node.parts:
            yield node, rows
            continue
        for k, part in enumerate(node.parts):
            box = [part.low, part.high]
            if open_ends:
                box = [low.copy(), high.copy()]
                box[1 - k][node.column] = node.cut - (k == 0)
            todo.append((part, *box, rows))


def as_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    n = len(codes)
    cells = (codes % _KINDS + np.arange(n)[:, None] * _KINDS).ravel()
    return np.bincount(cells, minlength=n * _KINDS).reshape(n, _KINDS).astype(np.int32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters become equal when one letter of ``a`` is replaced or, where
    ``b`` is one letter longer, one is inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ends = np.ones((len(a), 1), bool)
    head = np.hstack([a != b[:, :-1], ends]).argmax(1)  # letters that agree from the front
    tail = np.hstack([(a != b[:, 1:])[:, ::-1], ends]).argmax(1)
    return head + tail >= a.shape[1]


def _sums(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def near_rows(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all words ``a`` and ``b`` that are one edit apart; ``b`` has words of
    the same length, or one letter longer.

    A range search in a k-d tree over the letter counts of ``b`` finds the boxes that one
    edit can reach. One edit leaves the first or the second half of a word as it is, which
    sorts out most of the words there; the order of the letters decides the rest.
    """
    tree = grow(letter_counts(b), _LEAF)
    half = a.shape[1] // 2
    rest = a.shape[1] - half
    heads, tails = _sums(b[:, :half]), _sums(b[:, b.shape[1] - rest:])
    held, size = [], 0
    for start in range(0, len(a), _STEP):
        part = a[start:start + _STEP]
        head, tail = _sums(part[:, :half]), _sums(part[:, half:])
        for leaf, rows in reach(tree, letter_counts(part), 1, int(a.shape[1] == b.shape[1])):
            for inner in range(0, len(leaf.rows), _STEP):
                other = leaf.rows[inner:inner + _STEP]
                step = max(1, _PAIRS // len(other))
                for k in range(0, len(rows), step):
                    some = rows[k:k + step]
                    x, y = np.nonzero((head[some, None] == heads[other]) | (tail[some, None] == tails[other]))
                    held.append((some[x] + start, other[y]))
                    size += len(x)
                    if size >= _PAIRS:
                        yield _checked(a, b, held)
                        held, size = [], 0
    if held:
        yield _checked(a, b, held)


def _checked(a: np.ndarray, b: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    x, y = (np.concatenate([h[k] for h in held]) for k in (0, 1))
    right = one_edit(a[x], b[y])
    return x[right], y[right]


def _trees(words: DataFrame, cell_words: int, sample_words: int) -> dict[int, Node]:
    """A k-d tree for each length with more words than fit one cell, grown from a sample."""
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count()
             .where(F.col("count") > cell_words).collect()}
    if not sizes:
        return {}
    total = sum(sizes.values())
    draw = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(min(1.0, sample_words / total) * (1 << 30))
    drawn = words.where(draw & F.length("word").isin(list(sizes))).select("word").toPandas()["word"]
    lengths = drawn.str.len()
    return {size: grow(letter_counts(as_codes(drawn[lengths == size].tolist())),
                       max(1, int(cell_words * (lengths == size).sum() / n)))
            for size, n in sizes.items() if (lengths == size).any()}


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter turns into
    each other, from distinct rows (word, n): (word, near, near_n), both ways round.

    Each word lies in one cell of a k-d tree for its length and is looked up in every cell of
    its own and the next length that one edit can reach. Cells stay near ``cell_words`` words
    however many there are, except for words made of the same letters.
    """
    spark = words.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(_trees(words, cell_words, sample_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len(), sort=False):
                counts = letter_counts(as_codes(rows["word"].tolist()))
                own = home(trees[size], counts) if size in trees else 0
                yield rows.assign(size=size, cell=own, wanted=False)
                for other in (size, size + 1):
                    if other not in trees:
                        yield rows.assign(size=other, cell=0, wanted=True)
                        continue
                    for leaf, some in reach(trees[other], counts, 1, int(other == size), open_ends=True):
                        yield rows.iloc[some].assign(size=other, cell=leaf.name, wanted=True)

    def search(key: tuple[int, int], rows: pa.Table) -> pa.Table:
        size, wanted = key[0].as_py(), rows["wanted"].to_numpy()
        words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
        length = np.array([len(w) for w in words])
        here = np.flatnonzero(~wanted)
        found = []
        for other in (size, size - 1):
            asked = np.flatnonzero(wanted & (length == other))
            if not len(here) or not len(asked):
                continue
            for x, y in near_rows(as_codes(words[asked].tolist()), as_codes(words[here].tolist())):
                found.append((asked[x], here[y]))
                if other < size:
                    found.append((here[y], asked[x]))
        a, b = (np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
        column = rows["word"].combine_chunks()
        return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": pa.array(n[b])})

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, size long, cell long, wanted boolean")
    return dealt.groupBy("size", "cell").applyInArrow(search, "word string, near string, near_n long")


def spelling_variants(runs: DataFrame) -> DataFrame:
    """Group the words in the column ``word``, one row for each occurrence.

    Returns one row for each different word of at least 5 letters that occurs at least 3
    times: ``n`` occurrences, ``n_near`` such words one edit away, ``form`` the most frequent
    of those (the first in code-point order of equal ones) with ``form_n``, null unless it is
    at least twice as frequent, and ``root``, where following forms ends. Null words and an
    empty table give no rows.
    """
    words = materialize(runs.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= LEAST_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.rank") >= 2 * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.rank")).alias("form_n")))
    # Each look-up doubles how far a word has followed its forms; n doubles with each form,
    # so few are needed.
    hops = materialize(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(hops.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        hops = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(hops, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
