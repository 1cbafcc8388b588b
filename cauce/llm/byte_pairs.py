"""Encode texts with a byte-level BPE vocabulary, and decode the ids."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cauce.llm.arrow import slices
from cauce.session import ship_package

#: How texts are split before merging, for GPT-2-like vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of one chunk, and of the stretch that it shares with the next.
CHUNK, OVERLAP = 1 << 16, 1 << 8


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding from the text of a rank file: base64 token and rank on each line."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _ends(text: str, split: regex.Pattern, start: int, stop: int) -> list[int]:
    """Ends of the pre-tokens from ``start`` to ``stop``, without the last two when the text
    goes on, since what follows may change them."""
    stop = min(stop, len(text))
    ends = [m.end() for m in split.finditer(text, start, stop, concurrent=True)]
    return ends if stop == len(text) else ends[:-2]


def chunk_starts(text: str, split: regex.Pattern, chunk: int = CHUNK, overlap: int = OVERLAP,
                 threads: int = 1) -> list[int]:
    """Places, about ``chunk`` characters apart, where the whole text's pre-tokens meet.

    All chunks are pre-tokenised side by side, each from its own start to a little beyond
    the next one's. A chunk that starts inside a pre-token soon falls into step with the
    chunk before it: from the first boundary that both have on, they agree for good, as the
    pattern never looks back. Where the shared stretch has no such boundary, as in a very
    long word, the chunk before is followed further. They never meet after white space: how
    that is split depends on the character behind it, which the piece before would lack.
    """
    def meeting(k: int, sure: list[int], own: set[int]) -> int | None:
        return next((e for e in sure if e >= k * chunk and e in own and not text[e - 1].isspace()), None)

    with ThreadPoolExecutor(threads) as pool:
        ends = list(pool.map(lambda at: _ends(text, split, at, at + chunk + overlap), range(0, len(text), chunk)))
    found, sure = [0], ends[0]
    for k, own in enumerate(ends[1:], 1):
        mine = set(own)
        meet = meeting(k, sure, mine)
        if meet is None:
            sure = _ends(text, split, sure[-1] if sure else found[-1], (k + 1) * chunk + overlap) or sure
            meet = meeting(k, sure, mine)
        if meet is not None and meet < len(text):
            found.append(meet)
            sure = [e for e in own if e >= meet]
    return found


def encode_text(text: str, encoding: tiktoken.Encoding, split: regex.Pattern, chunk: int = CHUNK,
                overlap: int = OVERLAP, threads: int = 1) -> list[int]:
    """Ids of a text. A long one is cut where its chunks' pre-tokens meet; the pieces are
    encoded apart and their ids put together."""
    if len(text) <= chunk:
        return encoding.encode_ordinary(text)
    starts = chunk_starts(text, split, chunk, overlap, threads)
    pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]
    return [i for ids in encoding.encode_ordinary_batch(pieces, num_threads=threads) for i in ids]


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK,
                     overlap: int = OVERLAP) -> DataFrame:
    """Return (doc_id, ids) for every row of (doc_id, text): the ids of the whole text as
    an array of ints. A null or empty text has none. Rows are kept one to one, and other
    columns are left out."""
    return _encoded(docs, ranks_path, pattern, chunk, overlap, "ids array<int>", lambda ids, _: {
        "ids": pa.array(ids, pa.list_(pa.int32()))})


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return (doc_id, text) for rows of (doc_id, ids): the ids' bytes joined and read as
    UTF-8, with a replacement character for what is not. Null ids give an empty text."""
    ship_package(encoded.sparkSession)
    shared = _broadcast_file(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        for batch in batches:
            texts = [encoding.decode_bytes(i or []).decode(errors="replace") for i in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def encoding_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK,
                     overlap: int = OVERLAP) -> DataFrame:
    """Encode every text, decode its ids, and return (doc_id, n_tokens, ids_sha256,
    decoded_sha256), which show whether two systems agree without moving the ids. The ids
    are hashed as decimals joined by commas. Rows behave as in ``encode_documents``."""
    def digest(ids: list[list[int]], encoding: tiktoken.Encoding) -> dict[str, pa.Array]:
        decimal = _decimals(encoding.n_vocab)
        return {"n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": pa.array([sha256(",".join(map(decimal.__getitem__, i)).encode()).hexdigest() for i in ids]),
                "decoded_sha256": pa.array([sha256(encoding.decode_bytes(i)).hexdigest() for i in ids])}

    return _encoded(docs, ranks_path, pattern, chunk, overlap,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


@lru_cache(maxsize=2)
def _decimals(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def _broadcast_file(df: DataFrame, path: str) -> Broadcast[bytes]:
    """The driver reads the vocabulary, a few MB at most; workers need no such file."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _encoded(docs: DataFrame, ranks_path: str, pattern: str, chunk: int, overlap: int, columns: str,
             finish: Callable[[list[list[int]], tiktoken.Encoding], dict[str, pa.Array]]) -> DataFrame:
    ship_package(docs.sparkSession)
    shared = _broadcast_file(docs, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, split = load_encoding(shared.value, pattern), regex.compile(pattern)
        for batch in batches:
            for rows in slices(batch):
                ids = [encode_text(t or "", encoding, split, chunk, overlap) for t in rows.column("text").to_pylist()]
                yield pa.record_batch({"doc_id": rows.column("doc_id"), **finish(ids, encoding)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {columns}")
