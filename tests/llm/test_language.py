import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from cauce.llm import language

PIECES = {"aa": ["the ", "ing ", "of "], "bb": ["der ", "ung ", "ö "], "cc": ["que ", "ción ", "de "]}


def made_up_docs(spark, n=300):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choices(PIECES[lang], k=30)), lang, 0.5) for i in range(n) for lang in [sorted(PIECES)[i % 3]]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_accuracy_and_odd_texts(spark):
    rows, docs = made_up_docs(spark)
    trees = language.fit_language_trees(docs.where("doc_id < 150"))
    odd = spark.createDataFrame([(1000, None, None, 0.0), (1001, "", "aa", 0.0), (1002, "12 !", "aa", 0.0),
                                 (1003, "ing of " * 400_000, None, 0.0), (None, "der ung", None, 0.0)], docs.schema)
    got = {r.doc_id: r for r in language.predict_language(docs.where("doc_id >= 150").unionAll(odd), trees).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[150:])
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_code_lengths_are_those_of_probabilities():
    """After any context the escapes must leave the symbols a total of at most one."""
    texts = [b"abracadabra " * 9, b"banana band " * 9]
    grams = [(k, int.from_bytes((b"\n\n\n" + t)[i:i + 4], "big")) for k, t in enumerate(texts) for i in range(len(t))]
    lang, gram = np.array(["x", "y"], object)[[g[0] for g in grams]], np.array([g[1] for g in grams])
    trees = language._build_trees(["x", "y"], lang, gram, np.ones(len(gram)))
    assert (np.exp2(-trees.bits[:, 1:].astype(float)).sum(1) <= 1 + 1e-6).all()
    cost = language.code_lengths(texts + [b""], trees)
    assert cost[0, 0] < cost[0, 1] and cost[1, 1] < cost[1, 0] and not cost[2].any()


def test_filter_keeps_columns_and_clean_rows(spark):
    rows, docs = made_up_docs(spark, 60)
    docs = docs.unionAll(spark.createDataFrame([(99, None, "aa", 1.0), (98, "77", None, 1.0)], docs.schema))
    kept = language.known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows)


def test_filter_rejects_texts_in_no_language(spark):
    rows, docs = made_up_docs(spark)
    draw = random.Random(5)
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=400)) for _ in range(5)]
    odd = spark.createDataFrame([(1000 + k, t, None, 0.0) for k, t in enumerate([*noise, "вода " * 50])], docs.schema)
    kept = language.known_language(docs.unionAll(odd).withColumn("_text", F.lit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in rows]


def test_filter_counts_every_row(spark, monkeypatch):
    seen, build = [], language._build_trees
    monkeypatch.setattr(language, "_build_trees", lambda names, lang, gram, n, *rest: seen.append(n.sum()) or build(names, lang, gram, n, *rest))
    docs = made_up_docs(spark, 9000)[1]
    language.known_language(docs)
    learned = docs.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) != 0)
    assert len(seen) == 1 and seen[0] >= learned.agg(F.sum(F.octet_length("text"))).first()[0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    trees = language.fit_language_trees(docs)
    assert trees is None
    assert [tuple(r)[:3] for r in language.predict_language(docs, trees).collect()] == [(1, "und", 0.0)]
    assert language.known_language(docs).count() == 1
    assert language.known_language(docs.limit(0)).count() == 0


def test_fitting_takes_little_more_memory_than_the_trees():
    gram = np.array([a << 24 | b << 16 | c << 8 | d for a in (40, 41) for b in range(100) for c in range(100) for d in (40, 41)])
    lang = np.array(["aa", "bb"] * (len(gram) // 2), object)
    tracemalloc.start()
    trees = language._build_trees(["aa", "bb"], lang, gram, np.full(len(gram), 8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * trees.bits.nbytes
