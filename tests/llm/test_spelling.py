import random

import pytest

from cauce.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20, 100, 50_000])
def test_near_words_match_all_pairs(spark, cell_words):
    draw = random.Random(3)
    words = {"".join(draw.choice("abcdèé") for _ in range(draw.choice([5, 5, 6, 7]))) for _ in range(900)}
    words |= {w[1:] for w in sorted(words)[::9]} | {"x" * 400, "x" * 401}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [(r["word"], r["near"]) for r in spelling.near_words(table, cell_words, 400).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if a != b and near(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    often = {"distrito": 50, "distrit": 12, "distrt": 4, "distrita": 12, "agua": 90, "cisterna": 3, "cisternas": 5, "raro1": 2}
    rows = [(w,) for w, n in often.items() for _ in range(n)] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "distrito": (None, "distrito", 50, 2, None), "distrit": ("distrito", "distrito", 12, 3, 50),
        "distrita": ("distrito", "distrito", 12, 2, 50), "distrt": ("distrit", "distrito", 4, 1, 12),
        "cisterna": (None, "cisterna", 3, 1, None), "cisternas": (None, "cisternas", 5, 1, None)}


def test_empty_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Ágil-ÁGIL 12 ñandú", "x")], "doc_id long, text string, word string")
    assert [r["word"] for r in spelling.letter_runs(docs).collect()] == ["Ágil", "Ágil", "ñandú"]
    assert spelling.spelling_variants(spelling.letter_runs(docs.where("false"))).count() == 0
