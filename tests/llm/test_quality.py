import random
import re
from collections import Counter

from cauce.llm import quality


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdicts(spark):
    draw = random.Random(6)
    texts = [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "🙂 #é\x0b\x0cb\u00a0c\n\n \nq\nq\nq ",
             *(" ".join(draw.choice(["a", "b", "c\n", "é$", "long"]) for _ in range(draw.randint(0, 60))) for _ in range(80)),
             *(" ".join(f"w{draw.randint(0, 999)}" for _ in range(50)) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, draw.choice(["s", "t", None]), True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, kept boolean")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, most_failing=1.0, outlying=1000.0).collect()}
    for i, text in enumerate(texts):
        r, want = rows[i], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)


GOOD = " ".join(f"word{i}" for i in range(30))


def judged(spark, rows):
    return {r.doc_id: r for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}


def test_bad_hosts_take_their_documents_along(spark):
    rows = [(i, "bad" if i % 10 else GOOD, "junk") for i in range(200)] + [(1000 + i, GOOD, f"host{i % 20}") for i in range(400)]
    rows.append((2000, "bad", "small"))
    rows.append((2001, GOOD, None))
    got = judged(spark, rows)
    assert not got[0].base_failed and not got[0].kept and "words" in got[0].host_failed
    assert got[1000].kept and got[1000].host_failed == []
    assert got[2001].kept


def test_a_host_that_stands_out_by_one_rule(spark):
    # Every third text of one host holds symbols; of the others, one in forty does.
    rows = [(100 * h + i, GOOD + (" # # # # # #" if i % (3 if h == 7 else 40) == 0 else ""), f"host{h}")
            for h in range(20) for i in range(80)]
    got = judged(spark, rows)
    assert {d // 100 for d, r in got.items() if not r.kept} == {7}
    assert got[701].host_failed == ["symbols"] and not got[701].base_failed


def test_hosts_that_are_alike_all_stay(spark):
    rows = [(100 * h + i, "bad" if (i + h) % 13 == 0 else GOOD, f"host{h}") for h in range(20) for i in range(100)]
    assert all(r.kept != r.base_failed for r in judged(spark, rows).values())


def test_rates_equal_a_plain_calculation(spark):
    sizes = {"a": (40, 4), "b": (10, 5), "c": (2, 0), None: (100, 8)}
    rows = [(s, i < k) for s, (n, k) in sizes.items() for i in range(n)]
    got = {r.source: r for r in quality.host_rates(spark.createDataFrame(rows, "source string, words boolean")).collect()}
    rates = [k / n for n, k in sizes.values()]
    mean = sum(rates) / 4
    var = sum((r - mean) ** 2 for r in rates) / 3
    between = max(var - mean * (1 - mean) * sum(1 / n for n, _ in sizes.values()) / 4, mean * (1 - mean) / 10_000)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    for s, (n, k) in sizes.items():
        assert abs(got[s].host_rate - (k + mean * weight) / (n + weight)) < 1e-12


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
