import hashlib
import random
from collections import Counter

import pytest

from cauce.llm import repeats

LENGTH = 200


def by_counting(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(x for x, g in zip(d, gone, strict=True) if not g)
        runs = sum(g and not before for before, g in zip([0, *gone], gone, strict=False))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed):
    draw = random.Random(seed)
    texts = ["".join(draw.choice(["the", "of", "añ", "ing", "er ", "zu"]) for _ in range(draw.randint(0, 600))) for _ in range(40)]
    shared = texts[1][:230], texts[2][100:310]
    texts += [texts[3], texts[3], texts[4][:300] + "X" + texts[4][301:], "ab" * 300, "a" * 199, "a" * 200, "a" * 201, None, ""]
    return texts + [draw.choice(texts[:40])[:draw.randint(0, 400)] + shared[0] + draw.choice(texts[:40])[50:400] + shared[1]
                    for _ in range(30)]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_counting_every_string(spark, monkeypatch, small_blocks):
    texts = made_up_texts(5 + small_blocks)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    got = {r[0]: tuple(r[1:]) for r in repeats.repeated_passages(docs.repartition(9 if small_blocks else 1)).collect()}
    assert [got[i] for i in range(len(texts))] == by_counting(texts)


def test_texts_lose_their_passages_and_keep_their_columns(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(40)) * 3 + "ñandú " * 20
    rows = [(1, "one " + passage + " end", "a"), (2, passage, "b"), (None, None, None), (4, "alone", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows string")
    got = {r.doc_id: (r.text, r.rows) for r in repeats.without_repeats(docs).collect()}
    assert got == {1: ("one  end", "a"), 2: ("", "b"), None: (None, None), 4: ("alone", "c")}


def test_empty_table(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
