import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cauce.llm import packing
from cauce.llm.queries import tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")
TEXTS = [None, "", " \n ", "Hello, World...", "It's O'Neil's can't 1234 x2", "Ünïcode İstanbul ΣΟΦΟΣ Σ e\u0301 ﬁ 漢字 ñandú,",
         "<|endoftext|> <|startoftext|>x", "a\u00a0b\u2003c\x1cd\x85e", "!?.,;: ... .word. -- (a), 'tis", "🙂 ok🙂.", "z" * 3000,
         "ÉCOLE École école, ß ẞ", "word " * 9000]


def test_pieces_join_to_each_text_and_fill_the_sequences(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, start int").repartition(5)
    rows = packing.pack_sequences(docs, PATH).collect()
    plain = Tokenizer.from_file(PATH)
    for i, text in enumerate(TEXTS * 3):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1], repr(text)[:60]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in pieces)
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    at = [r.sequence_id * 2048 + r.offset for r in rows]
    assert at == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()
    assert all(r.offset + r.length <= 2048 for r in rows)


def test_every_letter_with_punctuation():
    with open(PATH, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    texts = [t for c in letters for t in (c, f"{c}.", f"a{c}!")]
    for text, plain in zip(texts, Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == plain.ids, repr(text)


def test_empty_table(spark):
    assert packing.pack_sequences(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_vocabulary_comes_from_the_environment():
    assert PATH.startswith(os.environ["TOKENIZER_DIR"])
