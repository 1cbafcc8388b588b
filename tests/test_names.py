"""Name resolution by joins equals comparing every name with every option."""

import difflib
import random

from cauce.operators import places


def _brute(t, options):
    """The rule applied to the whole list of options."""
    if not t:
        return None, "none"
    if t in options:
        return t, "exact"
    held = [o for o in options if t in o or o in t]
    if len(held) == 1:
        return held[0], "containment"
    close = [(difflib.SequenceMatcher(None, o, t, autojunk=False).ratio(), o) for o in options]
    ratio, best = max(close, default=(0, None))
    return (best, "fuzzy") if ratio >= 0.75 else (None, "none")


def test_joined_names_equal_all_pairs(spark):
    # Made-up names over few letters, so that many are alike, from one character up.
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("ABCD ") for _ in range(rng.randint(1, 14))).strip() or "A"

    options = sorted({word() for _ in range(120)})
    names = sorted({word() for _ in range(400)})
    got = places.resolve(spark.createDataFrame([(n,) for n in names], "name string"), "name",
                         spark.createDataFrame([(o,) for o in options], "option string"))
    assert {r["name"]: (r["resolved"], r["method"]) for r in got.collect()} == {
        n: _brute(n, options) for n in names}


def test_no_options_resolve_nothing(spark):
    names = spark.createDataFrame([("ATE",)], "name string")
    got = places.resolve(names, "name", spark.createDataFrame([], "option string")).collect()
    assert [(r["resolved"], r["method"]) for r in got] == [(None, "none")]
