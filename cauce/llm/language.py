"""Language identification by prediction with partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cauce.llm.arrow import slices, texts_as_bytes, with_fields
from cauce.session import ship_package

#: Bytes before a symbol that may form its context.
ORDER = 3
#: Documents of each language that the statistics are taken from (expected number).
SAMPLE_DOCS = 2000
#: A context seen less often than this in all languages together is not kept.
LEAST_CONTEXT = 8
#: What a text is taken to follow, so that its first bytes have a context too.
_BEFORE = b"\n" * ORDER
UNKNOWN = "und"
#: Share of held-out texts whose code length counts as usual.
USUAL_SHARE = 0.999
#: Bytes whose code lengths are looked up at once; each takes four bytes of memory a language.
_STEP = 1 << 17
#: Contexts whose code lengths are computed at once, which bounds the memory of fitting.
_NODES = 1 << 10


@dataclass
class ContextTrees:
    """One byte context tree per language, laid over each other.

    ``symbol`` maps a byte to its column (0: never seen). ``child[node, symbol]`` extends
    a context by the byte before it; the last node stands for "no such context".
    ``bits[node, symbol, language]`` is the code length of a symbol after a context, with
    the escapes to shorter contexts already added in.
    """

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each run of ORDER + 1 bytes, by language."""
    for batch in batches:
        for part in slices(batch):
            texts = np.array(texts_as_bytes(part.column("text")), object)
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                data = np.frombuffer(b"".join(_BEFORE + t for t in texts[langs == lang]), np.uint8).astype(np.uint32)
                gram = sum(data[k:len(data) - ORDER + k] << np.uint32(8 * (ORDER - k)) for k in range(ORDER + 1))
                grams, counts = np.unique(gram, return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


def fit_language_trees(docs: DataFrame, sample_docs: int | None = SAMPLE_DOCS) -> ContextTrees | None:
    """Learn byte statistics per language from the rows of (doc_id, text, lang) that have
    both a text and a language.

    With ``sample_docs`` None, every row is counted. A context must then be seen more often, in
    proportion to the rows, so that the trees stay as small as those of a sample.

    The statistics come from a sample of about ``sample_docs`` whole documents of each
    language, chosen by a hash of doc_id and text, and are frozen afterwards. Returns None
    when there is nothing to learn from.
    """
    ship_package(docs.sparkSession)
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    least = LEAST_CONTEXT
    if sample_docs is None:
        least *= max(1.0, sum(sizes.values()) / (SAMPLE_DOCS * len(sizes)))
    else:
        draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30))
        chosen = [(F.col("lang") == lang) & (draw < min(1.0, sample_docs / n) * (1 << 30)) for lang, n in sizes.items()]
        wanted = chosen[0]
        for more in chosen[1:]:
            wanted = wanted | more
        known = known.where(wanted)
    grams = (known.mapInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())  # columns take far less memory than rows
    if not len(grams):
        return None
    return _build_trees(sorted(sizes), *(grams.column(c).to_numpy() for c in ("lang", "gram", "n")), least)


def _build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
                 least: float = LEAST_CONTEXT) -> ContextTrees:
    which = np.searchsorted(languages, lang.astype(str))
    parts = [(gram >> 8 * k) & 255 for k in range(ORDER + 1)]  # the symbol, then the bytes before it, nearest first
    symbol = np.zeros(256, np.int32)
    seen = np.unique(np.concatenate(parts))
    symbol[seen] = np.arange(1, len(seen) + 1)
    parts = [symbol[p] for p in parts]
    width, count = len(seen) + 1, len(languages)

    # Level by level: the statistics of each context, and its code lengths from those of
    # the context that is one byte shorter.
    parents, shorter = np.zeros(1, np.int64), np.full((1, width, count), 1.0 / 256)
    at = np.zeros(len(gram), np.int64)  # the node of each gram's context so far, within its level
    levels, links = [], []
    for depth in range(ORDER + 1):
        if depth:
            pairs, inverse = np.unique(at * width + parts[depth], return_inverse=True)
            keep = np.bincount(inverse, weights=n) >= least
            number = np.where(keep, np.cumsum(keep) - 1, -1)
            if not keep.any():
                break
            parents = pairs[keep] // width
            links.append((parents, pairs[keep] % width))
            inside = number[inverse] >= 0
            parts, which, n, at = [p[inside] for p in parts], which[inside], n[inside], number[inverse][inside]
        order = np.argsort(at, kind="stable")
        parts, which, n, at = [p[order] for p in parts], which[order], n[order], at[order]
        bits, chances = [], []
        for a in range(0, len(parents), _NODES):
            above = parents[a:a + _NODES]
            some = slice(*np.searchsorted(at, (a, a + len(above))))
            place = ((at[some] - a) * width + parts[0][some]) * count + which[some]
            found = np.bincount(place, weights=n[some], minlength=len(above) * width * count).reshape(-1, width, count)
            total, kinds = found.sum(1, keepdims=True), (found > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            chance = np.where(found > 0, found / np.maximum(total + kinds, 1), escape * shorter[above])
            bits.append(-np.log2(chance).astype(np.float32))
            if depth < ORDER:
                chances.append(chance)
        levels.append(np.concatenate(bits))
        shorter = np.concatenate(chances) if chances else None

    first = np.cumsum([0, *map(len, levels)])
    child = np.full((first[-1] + 1, width), first[-1], np.int32)
    for depth, (parent, by) in enumerate(links):
        child[first[depth] + parent, by] = first[depth + 1] + np.arange(len(parent))
    return ContextTrees(languages, symbol, child, np.concatenate(levels))


def code_lengths(texts: list[bytes], trees: ContextTrees) -> np.ndarray:
    """Bits that each text takes under each language's tree."""
    width, count = trees.child.shape[1], len(trees.languages)
    none, child, bits = len(trees.bits), trees.child.ravel(), trees.bits.reshape(-1, count)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + ORDER) - sizes
    data = trees.symbol[np.frombuffer(b"".join(_BEFORE + t for t in texts), np.uint8)]
    out = np.zeros((len(texts), count))
    for a in range(ORDER, len(data), _STEP):
        b = min(a + _STEP, len(data))
        node = deepest = np.zeros(b - a, np.int32)
        for back in range(1, ORDER + 1):
            node = child[node * width + data[a - back:b - back]]
            deepest = np.where(node != none, node, deepest)
        cost = np.concatenate([bits[deepest * width + data[a:b]], np.zeros((1, count), np.float32)])
        inside = np.flatnonzero((starts < b) & (starts + sizes > a))
        edges = np.stack([np.maximum(starts[inside], a) - a, np.minimum(starts[inside] + sizes[inside], b) - a], 1)
        if len(inside):
            out[inside] += np.add.reduceat(cost, edges.ravel(), axis=0, dtype=np.float64)[::2]
    return out


def predict_language(docs: DataFrame, trees: ContextTrees | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``keep`` columns with (lang_pred, score, bits_per_byte) for every row.

    The language whose tree codes the whole text in the fewest bits wins; equal lengths go
    to the first in alphabetical order. ``score`` is its share when each language's
    probability of the text is weighed equally. A null text, or one without a letter, gets
    ``und`` with score 0, and so does every text when there are no trees.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees)  # its size follows the sample's bound
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = [docs.schema[name] for name in keep]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = texts_as_bytes(part.column("_text"))
                known = part.column("_letters").to_numpy(zero_copy_only=False) & (trees is not None)
                names, score, each = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
                if known.any():
                    cost = code_lengths([t if k else b"" for t, k in zip(texts, known, strict=True)], trees)
                    best = cost.argmin(1)
                    least = cost[np.arange(len(texts)), best]
                    share = 1 / np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(1)
                    names = [trees.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                    score = np.where(known, share, 0.0)
                    each = np.where(known, least / np.maximum([len(t) for t in texts], 1), np.nan)
                yield pa.record_batch([*(part.column(f"_{k}") for k in range(len(fields))), pa.array(names, pa.string()),
                                       pa.array(score), pa.array(each, from_pandas=True)],
                                      names=[*(f.name for f in fields), "lang_pred", "score", "bits_per_byte"])

    schema = with_fields(docs.select(*keep).schema, lang_pred=StringType(), score=DoubleType(), bits_per_byte=DoubleType())
    ready = docs.select(*(F.col(f.name).alias(f"_{k}") for k, f in enumerate(fields)),
                        F.col("text").alias("_text"), letters.alias("_letters"))
    return ready.mapInArrow(predict, schema)


def known_language(docs: DataFrame) -> DataFrame:
    """Keep the rows whose text is in a learned language, with all their columns.

    The statistics count four fifths of the rows that have a ``lang``, all of them. A text is
    rejected if it has no letter, or if its best tree needs more bits a byte than both the
    plain bytes take and a quarter above what nearly all of the remaining fifth need. Where
    nothing can be learned, any text with a letter is kept.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    draw = F.xxhash64("text", F.lit(1))
    trees = fit_language_trees(labelled.where(F.pmod(draw, F.lit(5)) != 0), None)
    if trees is None:
        return written
    held_out = labelled.where(F.pmod(draw, F.lit(5)) == 0)
    scored = predict_language(held_out, trees)
    usual = scored.agg(F.percentile_approx("bits_per_byte", USUAL_SHARE)).first()[0] or 0.0
    shared, limit = docs.sparkSession.sparkContext.broadcast(trees), max(8.0, 1.25 * usual)

    @F.arrow_udf("boolean")
    def fits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in slices(pa.record_batch({"text": batch})):
                texts = texts_as_bytes(part.column("text"))
                found.append(code_lengths(texts, shared.value).min(1) <= limit * np.array([len(t) for t in texts]))
            yield pa.array(np.concatenate(found) if found else [], pa.bool_())

    return written.where(fits("text"))
