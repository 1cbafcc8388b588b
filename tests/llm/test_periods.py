import random

import numpy as np

from cauce.llm import periods


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(6, 4 * period) and not any((s, n) == (at, length) for s, n, _ in found):
                found.add((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_common_extensions():
    draw = random.Random(1)
    for _ in range(50):
        word = [draw.randrange(2) for _ in range(draw.randrange(2, 60))] + [2]
        ask = np.array([(a, b) for a in range(len(word)) for b in range(len(word)) if a != b])
        got = periods.CommonExtensions(word, 3)(ask[:, 0], ask[:, 1])
        for (a, b), n in zip(ask.tolist(), got.tolist(), strict=True):
            assert word[a:a + n] == word[b:b + n] and word[a + n] != word[b + n]


def test_runs_match_every_period_tried(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(1500):
        words = [draw.choice("abcde"[:draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.6:  # made-up periodic end
            a = draw.randrange(len(words))
            p = 1 + (len(words) - a) // draw.randrange(3, 11)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(words)
    docs = spark.createDataFrame([(k, "\n ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    for row in periods.collapse_runs(docs).collect():
        words = texts[row["doc_id"]]
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, " \t\n", "x"), (3, "si " * 50_000, "x"), (4, "no no " * 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.collapse_runs(docs).collect()))
    assert got == [(1, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 50_000, 1)], "si"), (4, [(0, 7, 1)], "no no")]
    assert periods.collapse_runs(docs.where("false")).count() == 0
