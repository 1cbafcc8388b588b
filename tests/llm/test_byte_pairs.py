import random
from hashlib import sha256

import pytest
import regex

from cauce.llm import byte_pairs
from cauce.llm.queries import tokenizer_file

PATH = tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_chunks_agree_with_the_whole():
    with open(PATH, "rb") as file:
        encoding = byte_pairs.load_encoding(file.read())
    split, draw = regex.compile(byte_pairs.SPLIT_PATTERN), random.Random(3)
    for trial in range(200):
        text = "".join(draw.choice(["don't", " ", "  ", "\n", "abc", "ñ", "12", "...", "'s", "🙂", "x" * 90, " " * 70])
                       for _ in range(draw.randint(0, 120)))
        got = byte_pairs.encode_text(text, encoding, split, chunk=40 + trial, overlap=draw.choice([4, 16, 60]), threads=2)
        assert got == encoding.encode_ordinary(text)
    assert len(byte_pairs.chunk_starts("some words " * 1000, split, 500, 50)) > 15


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_cuts_beside_white_space(name):
    with open(tokenizer_file(name), "rb") as file:
        encoding = byte_pairs.load_encoding(file.read())
    split, text = regex.compile(byte_pairs.SPLIT_PATTERN), "end.\n\nNext  one \u00a0two\n \u00a0\u00a0three. " * 3
    for chunk in range(1, len(text)):
        assert byte_pairs.encode_text(text, encoding, split, chunk, overlap=12) == encoding.encode_ordinary(text), chunk


def test_round_trip_and_digests(spark):
    texts = [None, "", "Grüße, it's 42!", "\x00 <|endoftext|>", "long text " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 2)], "doc_id long, text string, ids int")
    encoded = byte_pairs.encode_documents(docs, PATH)
    assert {r.doc_id: r.text for r in byte_pairs.decode_documents(encoded, PATH).collect()} == {
        **{i: t or "" for i, t in enumerate(texts)}, None: "a"}
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    for r in byte_pairs.encoding_digests(docs.where("doc_id is not null"), PATH).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == sha256(",".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    assert byte_pairs.encoding_digests(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
