"""Find and mask personal data: fixed patterns, and a semi-Markov random field for spans
that the patterns miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.llm.arrow import slices
from cauce.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind changes no match: one never starts inside a run of digits. It spares a
# failing search from every digit of a long run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their
    ``@`` so that text without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start: leftmost matches that do not overlap
    within a kind, less those that fail their kind's check."""
    spans: list[Span] = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


# --- The random field ---------------------------------------------------------------------

#: Longest entity, in tokens.
MAX_TOKENS = 6
#: Documents that the weights are learned from (expected number), passes over them, and step.
SAMPLE_DOCS, EPOCHS, RATE = 20_000, 6, 0.2
#: Different runs of tokens of each kind that the field learns from, and their longest part.
SAMPLE_RUNS, MAX_RUN = 800, 200
#: How much likelier than plain text a span must be to count, as a log ratio.
MARGIN = 2.0
#: Longest entity, in characters.
MAX_CHARS = 64
_TELLING, _SPACE = re.compile(r"[0-9@]"), re.compile(r"\s")
_EDGE = ".,;:!?\"'"

Weights = dict[tuple[str, str], float]
Region = tuple[list[tuple[int, int]], str]


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold a digit or ``@``: only they can be entities.
    Sentence marks at a token's edge do not belong to it."""
    run: list[tuple[int, int]] = []
    stop = 0
    while hit := _TELLING.search(text, stop):
        a = hit.start()
        while a > stop and not text[a - 1].isspace():
            a -= 1
        space = _SPACE.search(text, hit.end())
        b = stop = space.start() if space else len(text)
        while a < b and text[a] in _EDGE:
            a += 1
        while a < b and text[b - 1] in _EDGE:
            b -= 1
        if a == b:
            continue
        if run and a - run[-1][1] != 1:
            yield run
            run = []
        run.append((a, b))
    if run:
        yield run


@lru_cache(maxsize=1 << 16)
def _features(span: str) -> tuple[str, ...]:
    """What a whole span looks like: its shape with runs shortened, the sizes of its digit
    groups, how many digits it has, and its marks. No check digit or value range is among
    them, so a mistyped number still looks like its kind."""
    shape = re.sub(r"(.)\1+", r"\1+", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", span)))
    groups = "-".join(str(min(len(g), 20)) for g in re.findall(r"\d+", span))
    return ("bias", f"shape {shape}", f"groups {groups}", f"digits {min(sum(c.isdigit() for c in span), 24)}",
            f"at {'@' in span}", f"plus {span[:1] == '+'}", f"dots {min(span.count('.'), 4)}")


def _segment_scores(text: str, run: list[tuple[int, int]], weights: Weights) -> dict[tuple[int, int], list[float]]:
    """Score of every segment of up to MAX_TOKENS tokens as each kind."""
    scores = {}
    for i in range(len(run)):
        for j in range(i + 1, min(i + MAX_TOKENS, len(run)) + 1):
            if run[j - 1][1] - run[i][0] > MAX_CHARS:
                break
            seen = _features(text[run[i][0]:run[j - 1][1]])
            scores[i, j] = [sum(weights.get((kind, f), 0.0) for f in seen) for kind in KINDS]
    return scores


def _gradient(text: str, run: list[tuple[int, int]], gold: list[tuple[int, int, str]], weights: Weights) -> Weights:
    """Observed less expected feature counts of a region: forward and backward sums over all
    ways to cut it into entities and plain tokens."""
    n, scores = len(run), _segment_scores(text, run, weights)
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0.0
    for j in range(1, n + 1):
        ways = [ahead[j - 1]] + [ahead[i] + s for i in range(max(0, j - MAX_TOKENS), j) for s in scores.get((i, j), ())]
        ahead[j] = np.logaddexp.reduce(ways)
    for i in range(n - 1, -1, -1):
        ways = [back[i + 1]] + [back[j] + s for j in range(i + 1, min(i + MAX_TOKENS, n) + 1) for s in scores.get((i, j), ())]
        back[i] = np.logaddexp.reduce(ways)
    change: Weights = {}
    for (i, j), each in scores.items():
        seen = _features(text[run[i][0]:run[j - 1][1]])
        for kind, score in zip(KINDS, each, strict=True):
            diff = ((i, j, kind) in gold) - float(np.exp(ahead[i] + score + back[j] - ahead[n]))
            if abs(diff) > 1e-4:
                for f in seen:
                    change[kind, f] = change.get((kind, f), 0.0) + diff
    return change


def _decode(text: str, run: list[tuple[int, int]], weights: Weights, margin: float) -> list[Span]:
    """The best cut of a region into entities and plain tokens, by dynamic programming."""
    scores = _segment_scores(text, run, weights)
    best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
    for j in range(1, len(run) + 1):
        ways = [(best[j - 1][0], j - 1, None)]
        for i in range(max(0, j - MAX_TOKENS), j):
            if (i, j) not in scores:
                continue
            top = int(np.argmax(scores[i, j]))
            ways.append((best[i][0] + scores[i, j][top] - margin, i, KINDS[top]))
        best.append(max(ways, key=lambda w: w[0]))
    found, j = [], len(run)
    while j:
        _, i, kind = best[j]
        if kind:
            found.append((kind, run[i][0], run[j - 1][1]))
        j = i
    return found[::-1]


def fit_field(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_runs: int = SAMPLE_RUNS) -> Weights:
    """Learn the field's weights from about ``sample_docs`` texts, chosen by a hash.

    The fixed patterns label the sample. The field sees only shapes, so it carries their
    kinds over to spans that a pattern's check rejects. Only the sample's runs of tokens
    with digits or ``@`` travel to the driver: up to ``sample_runs`` different ones for each
    kind of data that they hold and for those without any, chosen by a hash. Of a longer run
    they hold the first MAX_RUN characters.
    """
    ship_package(docs.sparkSession)
    n = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) < min(1.0, sample_docs / max(n, 1)) * (1 << 30)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs = [text[run[0][0]:run[-1][1]][:MAX_RUN] for text in part.column(0).to_pylist() for run in _regions(text)]
                kinds = [min((kind for kind, _, _ in pattern_spans(run)), default="") for run in runs]
                yield pa.record_batch({"run": pa.array(runs, pa.string()), "kind": pa.array(kinds, pa.string())})

    order = Window.partitionBy("kind").orderBy(F.xxhash64("run"), "run")
    runs = (docs.select("doc_id", "text").where(draw & F.col("text").rlike("[0-9@]")).select("text")
            .mapInArrow(extract, "run string, kind string").distinct()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_runs)
            .orderBy(F.xxhash64("run"), "run").toPandas())
    weights: Weights = {}
    regions = []
    for text in runs["run"]:
        for run in _regions(text):
            where = {(a, b): (i, j + 1) for i, (a, _) in enumerate(run) for j, (_, b) in enumerate(run) if i <= j}
            gold = [(*where[a, b], kind) for kind, a, b in pattern_spans(text) if (a, b) in where]
            regions.append((text, run, gold))
    for epoch in range(EPOCHS):
        for text, run, gold in regions:
            for key, diff in _gradient(text, run, gold, weights).items():
                weights[key] = weights.get(key, 0.0) + RATE / (1 + epoch) * diff
    return weights


def find_spans(text: str, weights: Weights, margin: float = MARGIN) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and all spans with those that the field adds. An added
    span overlaps no other."""
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    added: list[Span] = []
    if weights:
        for run in _regions(text):
            hit = any(a < run[-1][1] and b > run[0][0] for a, b in taken)
            added += [s for s in _decode(text, run, weights, margin)
                      if not hit or not any(a < s[2] and b > s[1] for a, b in taken)]
    order = {kind: k for k, kind in enumerate(KINDS)}
    return base, sorted(base + added, key=lambda s: (order[s[0]], s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_spans(docs: DataFrame, weights: Weights, margin: float = MARGIN) -> DataFrame:
    """Return (doc_id, base_spans, spans) for every row of (doc_id, text): the pattern spans
    and all spans, written ``kind:start:end`` in code points and joined by commas. A null or
    empty text has none. Rows are kept one to one, and other columns are left out."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = [find_spans(t or "", shared.value, margin) for t in rows.column("text").to_pylist()]
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "base_spans": pa.array([_listed(b) for b, _ in found], pa.string()),
                                       "spans": pa.array([_listed(s) for _, s in found], pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base_spans string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; spans that overlap
    are replaced as one, under the first one's kind."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, weights: Weights, margin: float = MARGIN) -> DataFrame:
    """Replace every personal span in ``text`` by its kind; all other columns and null texts
    stay as they are."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = [t and masked(t, find_spans(t, shared.value, margin)[1]) for t in rows.column(at).to_pylist()]
                yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
