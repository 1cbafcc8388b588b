"""Tokenise documents and pack them into sequences of one length."""

from __future__ import annotations

import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm.arrow import slices, texts_as_bytes
from cauce.session import job_dir, ship_package

SEQUENCE_TOKENS = 2048
#: New words after which a worker forgets those that it has not met since the last time.
_REMEMBERED = 300_000
_PUNCTUATION = b".,;:!?"
#: How the tokenizer splits lower-case ASCII text.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Byte-level vocabularies write bytes without a visible Latin-1 character as U+0100 onwards.
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds:
    """The ids of white-space separated words, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins words across it, so a text's ids are
    those of its words in turn, and each different word is encoded once.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Special tokens are found before a text is lower-cased, so they are cut out first.
        # What lower case turns into their strings is ordinary text.
        self.special = {t.content.encode(): array("I", [i]).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cuts = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        if self.cuts and self.cuts.search(text):
            return b"".join(self.special.get(part) or self._encode(part) for part in self.cuts.split(text))
        return self._encode(text)

    def _encode(self, text: bytes) -> bytes:
        words = text.lower().split()
        if len(self.known) >= _REMEMBERED:
            self.before, self.known = self.known, {}
        ids = list(map(self.known.get, words))
        if None in ids:
            for k, word in enumerate(words):
                if ids[k] is None:
                    ids[k] = self._word(word)
        return b"".join(ids)

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word) or self.before.get(word) or self._encode_word(word)
        self.known[word] = ids
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isprintable():
            # These pass the normaliser as they are, and each piece is encoded apart.
            pieces = [text] if text.isalpha() else _PIECES.findall(text)
            if len(pieces) > 1:
                return b"".join(self._word(p.encode()) for p in pieces)
        elif (stem := word.rstrip(_PUNCTUATION)) != word and unicodedata.normalize("NFC", stem.decode()).lower()[-1:].isalpha():
            # Not so after a combining mark, which stays with the punctuation behind it.
            return self._word(stem) + self._word(word[len(stem):])
        elif (low := text.lower()).isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            # So do composed lower-case letters, once their bytes are written as characters.
            # (A capital sigma is left to the tokenizer: its lower case depends on its place.)
            pieces = [low.encode().decode("latin-1").translate(_BYTE_LETTERS)]
        else:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()


@lru_cache(maxsize=1)
def load_words(tokenizer_json: str) -> WordIds:
    """The words of a worker, which all its tasks share."""
    return WordIds(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenise every text once into a table under the shared checkpoint folder.

    Its rows are (doc_id, ids, n, part, start): the ids as little-endian 32-bit integers
    with ``end_id`` after them, their number, the task that wrote the row, and how many ids
    that task had written before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # one vocabulary, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = load_words(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in slices(batch):
                ids = [words.encode(t) + end for t in texts_as_bytes(rows.column("text"))]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = start + np.cumsum(sizes)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": pa.array(ids, pa.binary()), "n": sizes,
                                       "part": np.full(len(ids), part, np.int32), "start": ends - sizes})
                start = int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    path = job_dir(spark, "tokens")
    (docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, n long, part int, start long")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Concatenate the tokens of all documents and cut them every ``length`` ids.

    The first pass tokenises and totals the ids of each task. A prefix sum over these
    totals gives every task, and so every document, its place in the whole. The second
    pass cuts at the multiples of ``length``; a document that crosses one gives a record
    on either side. Only the last sequence can be short.

    Returns one row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, ids), where ``start`` counts the document's ids before the piece, ``offset``
    those before it in its sequence, and ``ids`` holds little-endian 32-bit integers. A
    null or empty text gives its end id alone. Repeated rows are packed as often as they
    occur, null ids are kept, and other columns are left out.
    """
    tokens = write_tokens(docs, tokenizer_path, end_id)
    totals = tokens.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # a row per task
    before = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    base = docs.sparkSession.sparkContext.broadcast({r["part"]: b for r, b in zip(totals, before, strict=False)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "ids"):
                owner, pieces, held = [], [], []
                for k, (ids, n, part, start) in enumerate(zip(*(c.to_pylist() for c in rows.columns[1:]), strict=True)):
                    at = base.value[part] + start
                    cuts = [0, *range(length - at % length, n, length), n]
                    for a, b in zip(cuts, cuts[1:], strict=False):
                        piece = ids[4 * a:4 * b]
                        owner.append(k)
                        held.append(piece)
                        pieces.append((a, b - a, zlib.crc32(piece), n, (at + a) // length, (at + a) % length))
                columns = np.array(pieces, np.int64).reshape(-1, 6).T
                yield pa.record_batch([rows.column("doc_id").take(pa.array(owner, pa.int64())),
                                       *map(pa.array, columns), pa.array(held, pa.binary())],
                                      names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                             "offset", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids", "n", "part", "start").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")
