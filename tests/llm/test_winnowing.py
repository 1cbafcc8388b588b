import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.llm import winnowing


def plain(text, gram, window):
    """Positions that the definition chooses, window by window."""
    if not text:
        return []
    gram = min(gram, len(text))
    hashes = [int(winnowing.rolling_hashes(np.array([ord(c) for c in text[i:i + gram]], np.uint64), gram)[0]) >> 20 for i in range(len(text) - gram + 1)]
    chosen = set()
    for i in range(max(len(hashes) - window, 0) + 1):
        seen = hashes[i:i + window]
        chosen.add(i + max(k for k, h in enumerate(seen) if h == min(seen)))
    return sorted(chosen)


@pytest.mark.parametrize("step", [64, winnowing._STEP])
def test_marks_follow_the_definition(monkeypatch, step):
    monkeypatch.setattr(winnowing, "_STEP", step)
    draw = random.Random(1)
    for _ in range(150):
        text = "".join(draw.choice("ab") for _ in range(draw.randrange(200)))
        gram, window = draw.choice([(3, 4), (5, 9), (24, 77), (2, 1)])
        # A hash does not depend on where its run stands, so both ways agree.
        assert winnowing.fingerprint(text, gram, window)[1].tolist() == plain(text, gram, window)


def test_shared_passages_share_a_mark():
    draw = random.Random(2)
    word = lambda n: "".join(draw.choice("abcdef é") for _ in range(n))
    for _ in range(50):
        passage = word(100)
        a, b = (set(winnowing.fingerprint(word(draw.randrange(300)) + passage + word(draw.randrange(300)))[0].tolist()) for _ in range(2))
        assert a & b


def test_odd_rows(spark):
    long = "palabra " * 40_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "corto", "x"), (4, "corto", "y"), (5, long, "z"), (6, "🙂" * 30, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_marks string")
    got = {r["doc_id"]: r["text_marks"] for r in winnowing.fingerprint_texts(docs).collect()}
    assert got[1] == got[2] == []
    assert [m["at"] for m in got[3]] == [0] and got[3] == got[4]
    assert got[5][-1]["at"] >= len(long) - 100
    assert winnowing.fingerprint_texts(docs.where("false")).count() == 0


def test_likeness(spark):
    texts = spark.createDataFrame([(1, "a" * 500 + "b" * 500, "a" * 500), (2, None, ""), (3, "uno", None)], "doc_id long, a string, b string")
    marks = winnowing.fingerprint_texts(texts, ("a", "b"))
    got = {r["doc_id"]: r["x"] for r in marks.select("doc_id", winnowing.likeness("a_marks", "b_marks").alias("x")).collect()}
    assert 0 < got[1] < 1 and got[2] == 1.0 and got[3] == 0.0
    assert marks.select(F.min(winnowing.likeness("a_marks", "a_marks"))).first()[0] == 1.0
