import random

from pyspark.sql import functions as F

from cauce.functions.windows import name_windows
from cauce.operators import places


def test_no_name_inside_a_text_is_missed(spark):
    draw = random.Random(7)
    word = lambda n: "".join(draw.choice("abcñ 😀") for _ in range(n))
    names = sorted({word(draw.randrange(1, 12)) for _ in range(150)})
    texts = [word(draw.randrange(60)) for _ in range(300)] + ["", names[-1], "z" * 300_000 + names[-1]]
    find = name_windows(spark.createDataFrame([(n,) for n in names], "name string"))
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "id long, text string").select("id", find(F.col("text")).alias("w")).collect()
    for r in rows[:-1]:
        assert {n for n in names if n in texts[r["id"]]} == set(r["w"]) & set(names)
        assert len(r["w"]) == len(set(r["w"])) and all(w in texts[r["id"]] for w in r["w"])
    assert rows[-1]["w"] == []


def test_no_names(spark):
    find = name_windows(spark.createDataFrame([], "name string"))
    assert spark.createDataFrame([("abc",)], "text string").select(find(F.col("text"))).first()[0] == []


def test_short_names_meet_few_options():
    """Names of five letters share a key with a small part of other names of that length."""
    draw = random.Random(8)
    names = ["".join(draw.choice("abcdefghijklmnopqrstu") for _ in range(5)) for _ in range(400)]
    rank = {c: k for k, c in enumerate("abcdefghijklmnopqrstu")}
    keys = [set(k) for k in places.rare_pairs(names, rank, 0.75)]
    met = sum(bool(a & b) for a in keys[:100] for b in keys[100:]) / 30_000
    assert met < 0.15
