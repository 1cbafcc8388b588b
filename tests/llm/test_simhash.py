import random

import pytest
import xxhash

from cauce.llm import components, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))


def groups(ids, linked):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and top[a] != top[b]:
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    return top


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    base = [" ".join(draw.choice(["River", "stone", "a", "of", "\x0b", "Ñu\xa0x"]) + str(draw.randint(0, 30)) for _ in range(n))
            for n in (0, 1, 2, 3, 5, 150, 200, 300)]
    out = [*base, None, "", "ONE Two", "one two"]
    for text in base[5:]:
        for _ in range(12):
            words = text.split(" ")
            words[draw.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out


def test_equals_comparing_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    want = groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(prints)) < len(texts)


def test_links_in_crowded_lists(spark):
    draw = random.Random(9)
    values = {0, 3, 7 << 61} | {sum(1 << k for k in draw.sample(range(12), draw.randint(0, 6))) for _ in range(60)}
    values |= {v ^ 1 << draw.randrange(64) for v in list(values)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(v, v) for v in signed], "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.group_fingerprints(frame).collect()}
    assert got == groups(signed, lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2)


def test_long_text_is_read_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    want = plain_fingerprint(text)
    monkeypatch.setattr(simhash, "_PIECE", 50)
    assert simhash.fingerprint(text.encode()) == want


def test_one_row_of_each_group_stays(spark, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "quite another text here", 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    components_ = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id is None and -1 or r.doc_id for r in kept.collect()) == sorted(c is None and -1 or c for c in components_)


def test_components_of_random_links(spark):
    draw = random.Random(1)
    links = [(draw.randint(-50, 250), draw.randint(-50, 250)) for _ in range(150)] + [(i, i + 1) for i in range(1000, 1100)]
    frame = spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long").repartition(6)
    got = {r.node: r.component for r in components.smallest_reachable(frame).collect()}
    joined = set(links) | {(b, a) for a, b in links}
    want = groups(sorted({x for l in links if l[0] != l[1] for x in l}), lambda a, b: (a, b) in joined)
    assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == [] == simhash.without_near_duplicates(docs).collect()


def test_rows_to_keep_are_chosen_without_their_texts(spark, capsys):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, "another text")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    kept.explain()
    plan = capsys.readouterr().out.splitlines()
    assert not [line for line in plan if "Aggregate" in line and "text#" in line]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
