"""The chunked running scan equals a plain sequential scan, across chunk borders."""

import random

from cauce.functions.scan import carry_last


def _expected(rows, inclusive):
    out = {}
    last = {}
    for g, o, v in sorted(rows):
        if inclusive and v is not None:
            last[g] = v
        out[(g, o)] = last.get(g)
        if not inclusive and v is not None:
            last[g] = v
    return out


def test_carry_last_matches_sequential(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(4):
        for o in rnd.sample(range(200), 60):
            rows.append((g, o, rnd.choice([None, None, rnd.randint(0, 9)])))
    df = spark.createDataFrame(rows, "g int, o int, v int")
    for inclusive in (True, False):
        got = {(r["g"], r["o"]): r["c"] for r in
               carry_last(df, ["g"], "o", "v", "c", inclusive=inclusive, chunk=7).collect()}
        assert got == _expected(rows, inclusive)
