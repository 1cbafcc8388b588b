"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cauce.llm.arrow import slices, texts_as_bytes, with_fields
from cauce.llm.components import link_batch, local_stars, smallest_reachable
from cauce.session import job_dir, materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_PIECE = 1 << 20
_BYTES = 8


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded run of them at a time."""
    at = 0
    while at < len(text):
        to = min(at + _PIECE, len(text))
        while to < len(text) and not text[to:to + 1].isspace():
            to += 1
        yield text[at:to].split()
        at = to


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included: bit k is set if more than half
    of the shingles' XXH64 values have it. A text with fewer words is one shingle; without
    words the fingerprint is 0."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in _words(text.lower()):
        last += words
        if len(last) >= shingle:
            grams = map(b" ".join, zip(*(islice(last, k, None) for k in range(shingle)), strict=False))
            found = np.array([xxhash.xxh64_intdigest(g, _SEED) for g in grams], "<u8")
            ones += np.unpackbits(found.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
            total += len(found)
            last = last[len(last) - shingle + 1:]
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), _SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a long. ASCII letters are lower-cased, words are
    split at ASCII white space, and a null text has no words."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(t, shingle) for t in texts_as_bytes(part.column(at))], np.uint64)
                yield pa.record_batch([*part.columns, pa.array(found.view(np.int64))], names=[*part.schema.names, name])

    return docs.mapInArrow(mark, with_fields(docs.schema, **{name: LongType()}))


def _close(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``max_bits`` of each other.

    Two values that differ in an even number of bits meet half-way: each value marks all
    that lie half of ``max_bits`` from it, so a crowded list needs no comparison of all its
    pairs, and no two values that share a mark differ in more than ``max_bits`` bits."""
    own = [v & (1 << 64) - 1 for v in values]
    if len(values) == 2:
        return [(values[0], values[1])] if (own[0] ^ own[1]).bit_count() <= max_bits else []
    differing = 0
    for v in own:
        differing |= v ^ own[0]
    bits = [1 << k for k in range(64) if differing >> k & 1]
    marks = [sum(c) for r in range(max_bits // 2 + 1) for c in combinations(bits, r)]
    first: dict[int, int] = {}
    return local_stars((value, first.setdefault(v ^ m, value)) for value, v in zip(values, own, strict=True) for m in marks)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``.

    The inverted index posts every fingerprint under its bytes and their positions. Two
    that differ in ``max_bits`` bits share at least 8 - max_bits positional bytes, so the
    postings are keyed by that many bytes together: values that meet there have reached
    the guaranteed count of matches, and only these are verified bit by bit. A posting
    list can hold no more than 256 ** max_bits values, however large the table is.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    ship_package(prints.sparkSession)
    dropped = [sum(255 << 8 * k for k in free) for free in combinations(range(_BYTES), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in ((1 << 64) - 1 - d for d in dropped)]
    postings = F.explode(F.array(*(F.struct(F.lit(k).cast("byte").alias("places"),
                                            F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                                   for k, m in enumerate(signed)))).alias("key")
    lists = (prints.select("fingerprint").distinct().select("fingerprint", postings)
             .groupBy("key.places", "key.bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield link_batch([pair for members in batch.column(0).to_pylist() for pair in _close(members, max_bits)])

    return lists.mapInArrow(verify, "a long, b long")


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """For rows of (doc_id, fingerprint), return one row per distinct fingerprint with its
    group: (fingerprint, component_id, group), where component_id is the smallest doc_id
    that links lead to and ``group`` names the component itself. Null ids never become a
    component_id, unless a group has no other."""
    ids = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    linked = smallest_reachable(near_fingerprints(prints, max_bits))
    grouped = materialize(ids.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("group")))
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group").select("fingerprint", "component_id", "group")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id that links lead to. Rows are kept one to one:
    repeated rows and null ids too. Other columns are left out.
    """
    prints = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    return (prints.join(group_fingerprints(prints, max_bits), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group that ``near_duplicates`` finds, with all its columns: one
    with the group's smallest doc_id. The documents are written once with their fingerprints
    and a number for each row, under the shared checkpoint folder, and read from there, so the
    rows to keep are chosen without their texts."""
    spark, columns = docs.sparkSession, docs.columns
    mark = "fingerprint"
    while any(c.lower().startswith(mark) for c in columns):
        mark = f"_{mark}"
    path, row = job_dir(spark, "fingerprinted"), f"{mark} row"
    with_fingerprints(docs, shingle, mark).withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.select("doc_id", F.col(mark).alias("fingerprint"), F.col(row).alias("row"))
    groups = group_fingerprints(prints, max_bits).select("fingerprint", "group")
    least = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row")
    first = (prints.groupBy("fingerprint").agg(F.min(least).alias("first")).join(groups, "fingerprint")
             .groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row)))
    # Hashing the short side lets the texts stream past it; a merge join would sort them.
    return marked.join(first.hint("shuffle_hash"), row, "left_semi").select(*columns)
