"""Remove passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.arrow import each_row, slices, texts_as_bytes
from cauce.llm.suffixes import sort_suffixes
from cauce.session import job_dir, ship_package

#: Length of a repeated passage, in bytes.
LENGTH = 200
#: Neighbouring places of which the anchor with the smallest hash is chosen.
REACH = 128
#: The same for the second, closer look.
FINE = 16
#: Keys that one task looks up at a time, about; and the least number of such lots.
LOT, LEAST_LOTS = 200_000, 64
#: A key with a mark, and the mark of keys that need no answer.
PAIR, SETTLED = np.dtype([("key", "<u8"), ("mark", "<u4")]), (1 << 32) - 1
_STEP = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE)
        power[0] = 1
        power = np.multiply.accumulate(power)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:-1], out=self.sums[1:])
        back = np.full(len(data) + 1, _INVERSE)
        back[0] = 1
        self.back = np.multiply.accumulate(back)

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.back[start])


def _anchors(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places that equal strings have in common, in a block of texts that end at ``ends``.

    Each string of ``length`` bytes holds REACH grams; the one with the smallest hash is its
    anchor. Equal strings have their anchor at the same place, whatever surrounds them.
    """
    gram, found = length - REACH + 1, [np.zeros(0, np.int64)]
    for core in range(0, len(data), _STEP):
        low, high = max(0, core - 2 * length), min(len(data), core + _STEP + 2 * length)
        n = high - low
        if n < length:
            continue
        own = _Hashes(data[low:high]).of(slice(0, n - gram + 1), slice(gram, n + 1))
        least = own
        for k in range(REACH.bit_length() - 1):
            least = np.minimum(least[:-(1 << k)], least[1 << k:])
        start = np.arange(low, low + len(least))
        # A string that would leave its text has no anchor.
        least = np.where(start + length > ends[np.searchsorted(ends, start, side="right")], np.uint64(0), least)
        most = np.concatenate([np.zeros(REACH - 1, np.uint64), least, np.zeros(REACH - 1, np.uint64)])
        for k in range(REACH.bit_length() - 1):
            most = np.maximum(most[:-(1 << k)], most[1 << k:])
        at = np.flatnonzero((own == most) & (most > 0)) + low
        found.append(at[(at >= core) & (at < core + _STEP)])
    return np.concatenate(found)


@dataclass
class _Stretches:
    """Stretches of up to ``width`` neighbouring starts of strings, the last of which would
    be at ``place``; texts' edges can cut them short, to ``low`` up to before ``high``.

    ``core`` is a hash of what all strings of a full stretch share, so strings can only
    equal those of stretches with the same core. ``whole`` is a hash of all that the
    stretch's strings cover: where it repeats, each of them does.
    """

    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    core: np.ndarray
    whole: np.ndarray

    @classmethod
    def at(cls, data: np.ndarray, ends: np.ndarray, place: np.ndarray, width: int, length: int) -> _Stretches:
        text = np.minimum(np.searchsorted(ends, place, side="right"), len(ends) - 1)
        low = np.maximum(np.append(0, ends)[text], place - width + 1)
        high = np.minimum(place, ends[text] - length) + 1
        some = low < high
        place, low, high, hashes = place[some], low[some], high[some], _Hashes(data)
        whole = hashes.of(low, high - 1 + length) + (place - low).astype(np.uint64) * np.uint64(1 << 32) + (high - low).astype(np.uint64)
        return cls(place, low, high, hashes.of(place, place - width + 1 + length), _mix(whole))

    def keys(self) -> tuple[bytes, bytes]:
        """Its different cores and wholes, as keys to look up. A core is marked with a hash
        of its stretch, or with 0 if it has several."""
        by = np.argsort(self.core)
        core, whole = self.core[by], self.whole[by]
        first = np.flatnonzero(np.append(True, core[1:] != core[:-1])) if len(by) else by
        low, high = (f.reduceat(whole, first) if len(by) else whole for f in (np.minimum, np.maximum))
        marks = np.where(low == high, low & np.uint64(SETTLED) | np.uint64(1), np.uint64(0))
        return _pairs(core[first], marks), _pairs(np.unique(self.whole), 0)

    def judge(self, told_core: list[bytes] | None, told_whole: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches repeat as a whole, and which must be looked at more closely: their
        core occurs in different stretches, and no other block looks at the same one."""
        mixed, shared = (np.frombuffer(b"".join(t or []), PAIR) for t in (told_core, told_whole))
        _, first, number, count = np.unique(self.whole, return_index=True, return_inverse=True, return_counts=True)
        look = np.isin(self.core, mixed["key"]) & ~np.isin(self.whole, shared["key"][shared["mark"] == 0])
        return (count[number] > 1) | np.isin(self.whole, shared["key"]), look & np.isin(np.arange(len(self.whole)), first)


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(rows) as stream:
        return next(iter(stream))


def _write_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Write the rows in blocks of about 2 MB of text, packed as they are, with their
    anchors. The table is bucketed by block: each later step joins what it knows about the
    blocks without moving the texts again. Blocks get their number as they are written, so
    it stays the same for every reader."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch):
                data, ends = _texts(rows)
                place = _anchors(data, ends, length)
                yield pa.record_batch({"block": [block], "rows": [_packed(rows)], "place": [place.astype("<u4").tobytes()],
                                       "n": [len(place)]})
                block += 1

    spark = docs.sparkSession
    path, buckets = job_dir(spark, "blocks"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"blocks_{path.rpartition('/')[2]}"
    (docs.mapInArrow(pack, "block long, rows binary, place binary, n long").repartition(buckets, "block")
     .write.bucketBy(buckets, "block").option("path", path).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def _texts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts together, and where each ends."""
    texts = texts_as_bytes(rows.column("text"))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _pairs(keys: np.ndarray, marks: np.ndarray | int) -> bytes:
    pairs = np.zeros(len(keys), PAIR)
    pairs["key"], pairs["mark"] = keys, marks
    return pairs.tobytes()


def _look_up(found: DataFrame, lots: int, *kinds: str) -> DataFrame:
    """Let blocks compare their keys: the columns that ``kinds`` names, which hold PAIRs, no
    key twice. Returns (block, told_core, ...) with a list for each kind of what the block
    is told:

    - ``core``: its keys that come with different marks somewhere, or with mark 0;
    - ``whole``: its keys that other blocks have too, marked 1 in the first of these blocks;
    - ``string``: the marks of such keys, less SETTLED ones.

    Keys are dealt by value into lots of bounded size. A key that every block has counts once
    for each, so a passage that most documents share makes no lot much larger."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, kind, raw in ((row["block"], kind, row[kind]) for row in each_row(batch) for kind in kinds):
                pairs = np.frombuffer(raw, PAIR)
                lot = (pairs["key"] % np.uint64(lots)).astype(np.int64)
                by = np.argsort(lot, kind="stable")
                parts = np.split(pairs[by], np.flatnonzero(np.diff(lot[by])) + 1) if len(by) else []
                yield pa.record_batch({"lot": np.unique(lot), "block": np.full(len(parts), block, np.int64),
                                       "kind": pa.array([kind] * len(parts), pa.string()),
                                       "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    def meet(lot: pa.Table) -> pa.Table:
        lot, kind = lot.sort_by("block"), lot.column("kind")[0].as_py()
        each = [np.frombuffer(k, PAIR) for k in lot.column("keys").to_pylist()]
        owner = np.repeat(np.arange(len(each)), [len(k) for k in each])
        pairs = np.concatenate(each)
        by = np.argsort(pairs["key"], kind="stable")
        pairs, owner = pairs[by], owner[by]
        new = np.append(True, pairs["key"][1:] != pairs["key"][:-1])
        first, number = np.flatnonzero(new), np.cumsum(new) - 1
        if kind == "core":
            tell = np.logical_or.reduceat((pairs["mark"] != pairs["mark"][first][number]) | (pairs["mark"] == 0), first)[number]
        else:
            tell = (np.bincount(number) > 1)[number]
        if kind == "whole":
            pairs["mark"] = new
        if kind == "string":
            pairs = pairs["mark"]
            tell &= pairs != SETTLED
        pairs, owner = pairs[tell], owner[tell]
        ends = np.cumsum(np.bincount(owner, minlength=len(each)))[:-1]
        told = [t.tobytes() for t in np.split(pairs[np.argsort(owner, kind="stable")], ends)]
        return pa.table({"block": lot.column("block"), "kind": lot.column("kind"), "told": pa.array(told, pa.binary())})

    answers = (found.select("block", *kinds).mapInArrow(deal, "lot long, block long, kind string, keys binary")
               .groupBy("kind", "lot").applyInArrow(meet, "block long, kind string, told binary"))
    return answers.where("length(told) > 0").groupBy("block").agg(
        *(F.collect_list(F.when(F.col("kind") == k, F.col("told"))).alias(f"told_{k}") for k in kinds))


def _spread(n: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A mask of n places that the stretches from start to before stop cover."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, stop, -1)
    return np.cumsum(edge[:-1]) > 0


def _row(block: int, known: np.ndarray | None, place: np.ndarray, keys: dict[str, bytes]) -> pa.RecordBatch:
    return pa.record_batch({
        "block": pa.array([block], pa.int64()), "known": pa.array([known is not None and np.packbits(known).tobytes() or b""]),
        "place": pa.array([place.astype("<u4").tobytes()], pa.binary()), "n": pa.array([len(place)], pa.int64()),
        **{k: pa.array([keys.get(k, b"")], pa.binary()) for k in ("core", "whole", "string")}})


_FOUND = "block long, known binary, place binary, n long, core binary, whole binary, string binary"


def _first_keys(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches that share an anchor, to be looked up."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                place = np.frombuffer(row["place"], "<u4").astype(np.int64)
                core, whole = _Stretches.at(*_texts(_unpacked(row["rows"])), place, REACH, length).keys()
                yield _row(row["block"], None, place[:0], {"core": core, "whole": whole})
    return find


def _narrow(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Settle the stretches that repeat as a whole, and cut those that may repeat in part
    into FINE ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                data, ends = _texts(_unpacked(row["rows"]))
                now = _Stretches.at(data, ends, np.frombuffer(row["place"], "<u4").astype(np.int64), REACH, length)
                repeated, look = now.judge(row["told_core"], row["told_whole"])
                known = _spread(len(data), now.low[repeated], now.high[repeated])
                text = np.append(0, ends)[np.searchsorted(ends, now.place[look], side="right")]
                parts = now.place[look][:, None] - np.arange(0, REACH, FINE)
                fine = _Stretches.at(data, ends, np.unique(parts[parts >= text[:, None]]), FINE, length)
                core, whole = fine.keys()
                yield _row(row["block"], known, fine.place, {"core": core, "whole": whole})
    return find


def _sort_rest(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort the strings of all stretches that may still repeat in part. Equal neighbours
    repeat within the block; each different string gives a key for the other blocks."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                data, ends = _texts(_unpacked(row["rows"]))
                now = _Stretches.at(data, ends, np.frombuffer(row["found"], "<u4").astype(np.int64), FINE, length)
                repeated, look = now.judge(row["told_core"], row["told_whole"])
                known = _mask(row["known"], len(data)) | _spread(len(data), now.low[repeated], now.high[repeated])
                starts = np.flatnonzero(_spread(len(data), now.low[look], now.high[look]))
                order, same = sort_suffixes(data, starts, length) if len(starts) else (starts, np.zeros(0, bool))
                heads = np.flatnonzero(~same)
                size = np.diff(np.append(heads, len(order)))
                known[order[np.repeat(size > 1, size)]] = True
                at = order[heads]
                keys = _pairs(_Hashes(data).of(at, at + length), np.where(known[at], SETTLED, at))
                yield _row(row["block"], known, at, {"string": keys})
    return find


def _mask(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def _lots(table: DataFrame) -> int:
    return max(LEAST_LOTS, (table.agg(F.sum("n")).first()[0] or 0) // LOT)


def _cut_repeats(docs: DataFrame, length: int, finish: Callable[[pa.RecordBatch, list[np.ndarray], list[np.ndarray]], pa.RecordBatch],
                 schema: object) -> DataFrame:
    """Find the repeated bytes of every text, and let ``finish`` turn a block's rows, the
    texts' bytes and the masks of repeated ones into the result.

    1. Rows are written in blocks, with anchors: places that equal strings have in common.
    2. Blocks compare the stretches of strings around their anchors. This settles whole
       copies and all that is unique, and leaves the edges of shared passages.
    3. The same with shorter stretches leaves a few strings at each edge.
    4. Each block sorts the suffixes that remain; equal neighbours repeat.
    5. Blocks compare one key for each different string that is left.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = _write_blocks(docs, length)

    def write(found: DataFrame, name: str) -> DataFrame:
        path = job_dir(spark, name)
        found.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    first = blocks.drop("n").mapInArrow(_first_keys(length), _FOUND)
    fine = write(blocks.drop("n").join(_look_up(first, _lots(blocks), "core", "whole"), "block", "left")
                 .mapInArrow(_narrow(length), _FOUND), "stretches")
    rest = write(blocks.select("block", "rows").join(fine.select("block", "known", F.col("place").alias("found")), "block")
                 .join(_look_up(fine, _lots(fine), "core", "whole"), "block", "left")
                 .mapInArrow(_sort_rest(length), _FOUND), "strings")
    answers = rest.select("block", "known").join(_look_up(rest, _lots(rest), "string"), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                rows = _unpacked(row["rows"])
                texts = [np.frombuffer(t, np.uint8) for t in texts_as_bytes(rows.column("text"))]
                ends = np.cumsum([len(t) for t in texts])
                known = _mask(row["known"], int(ends[-1]))
                known[np.frombuffer(b"".join(row["told_string"] or []), "<u4")] = True
                start = np.flatnonzero(known)
                yield finish(rows, texts, np.split(_spread(len(known), start, start + length), ends[:-1]))

    return blocks.select("block", "rows").join(answers, "block").mapInArrow(cut, schema)


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Measure what ``without_repeats`` removes from every row of (doc_id, text).

    A byte goes if a ``length``-byte string covers it that starts anywhere else too, in the
    same text or another; all copies go, and strings are judged on the texts as given.
    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256): the UTF-8 length, the bytes
    removed, the runs they form, and the SHA-256 of the rest. Null texts are empty. Repeated
    rows are copies of each other. Other columns are left out.
    """
    def digest(rows: pa.RecordBatch, texts: list[np.ndarray], gone: list[np.ndarray]) -> pa.RecordBatch:
        runs = [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g in gone]
        return pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                                "n_removed": pa.array([int(g.sum()) for g in gone], pa.int64()),
                                "n_spans": pa.array(runs, pa.int64()),
                                "kept_sha256": pa.array([sha256(t[~g].tobytes()).hexdigest() for t, g in zip(texts, gone, strict=True)])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _cut_repeats(docs.select("doc_id", "text"), length, digest,
                        f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove repeated passages from ``text``, as ``repeated_passages`` defines them. All
    other columns and null texts stay. A character that a passage cuts in two goes whole."""
    def shorten(rows: pa.RecordBatch, texts: list[np.ndarray], gone: list[np.ndarray]) -> pa.RecordBatch:
        at = rows.schema.get_field_index("text")
        left = [t[~g].tobytes().decode(errors="ignore") if known else None
                for t, g, known in zip(texts, gone, rows.column(at).is_valid().to_pylist(), strict=True)]
        return rows.set_column(at, rows.schema.field(at), pa.array(left, rows.schema.field(at).type))

    return _cut_repeats(docs, length, shorten, docs.schema)
