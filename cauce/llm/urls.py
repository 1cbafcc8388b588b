"""Judge urls by host and path rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import ship_package

#: One of these words in a url rejects it.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "viagra", "spam", "escort", "jackpot", "hentai", "gambling",
                "adult-x")
#: Each of these is harmless alone; several different ones together reject a url.
SOFT_TERMS = ("adult", "bet", "bets", "betting", "bonus", "buy", "cheap", "dating", "deal", "discount", "farm",
              "free", "loan", "nude", "pills", "poker", "promo", "sex", "sexy", "slots", "win", "winner", "ads",
              "track", "tracker")
#: Different soft terms that reject a url.
SOFT_LIMIT = 2

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _automaton(strict: Iterable[str], soft: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for weight, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term, (weight, term))
    if len(found):
        found.make_automaton()
    return found


def _terms(url: str, words: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand in the url as whole words."""
    seen: dict[str, set[str]] = {"strict": set(), "soft": set()}
    if not len(words):
        return 0, 0
    for last, (weight, term) in words.iter(url):
        first = last - len(term) + 1
        if (first == 0 or not url[first - 1].isalnum()) and (last + 1 == len(url) or not url[last + 1].isalnum()):
            seen[weight].add(term)
    return len(seen["strict"]), len(seen["soft"])


def _fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule whose host is the url's host or a parent domain of it and whose
    path begins the url's path."""
    best: tuple[str | None, str | None] = (None, None)
    while host:
        for path_start, verdict in rules.get(host, ()):
            if path.startswith(path_start) and len(host + path_start) > len(best[0] or ""):
                best = host + path_start, verdict
        host = host.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, n_strict, n_soft) for every row of
    (page_id, url).

    ``rules`` are (host and path, ``allow`` or ``block``) pairs, such as
    ``("example.com/en/", "block")``; the longest fitting one decides. Without one, an
    Aho-Corasick scan of the lower-cased url counts vocabulary terms that stand between
    characters other than letters and digits: one strict term or ``soft_limit`` different
    soft terms block the url.

    A null url, or one without ``://``, has an empty host and path and no terms unless the
    text holds some; it is allowed in that case. Rows are kept one to one, and other
    columns are left out.
    """
    ship_package(pages.sparkSession)
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))
    strict, soft = tuple(strict), tuple(soft)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _automaton(strict, soft)
        for batch in batches:
            rows = []
            for url, host, path in zip(*(batch.column(n).to_pylist() for n in ("url", "host", "path")), strict=True):
                counts = _terms((url or "").lower(), words)
                rule, verdict = _fitting_rule(host, path, by_host)
                by_terms = "block" if counts[0] or counts[1] >= soft_limit else "allow"
                rows.append((rule, verdict or by_terms, *counts))
            told = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.record_batch([*(batch.column(n) for n in ("page_id", "host", "path")),
                                   pa.array(told[0], pa.string()), pa.array(told[1], pa.string()),
                                   pa.array(told[2], pa.int64()), pa.array(told[3], pa.int64())],
                                  names=["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"])

    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", "url", host.alias("host"), F.regexp_extract(url, _PARTS, 2).alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string, "
                                   "n_strict long, n_soft long")
