"""All addresses and numbers are made up for these tests."""

import random
import re

from cauce.llm import personal

SHAPES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def sound(kind, found):
        digits = re.sub("[^0-9]", "", found)
        total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
    return [(k, *m.span()) for k, shape in SHAPES.items() for m in re.finditer(shape, text) if sound(k, m[0])]


def test_patterns_equal_plain_search():
    draw = random.Random(8)
    parts = ["a", "@", ".", "b.c", "+1", " ", "-", "(2)", "10", "255", "4111111111111111", "999", "é", "x_%", "5555 5555 5555 4444", "0"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert personal.pattern_spans(text) == plain_spans(text), repr(text)


def test_long_runs_stay_fast():
    for text in ("9" * 200_000, "a" * 200_000, "a" * 200_000 + "@", "@" * 100_000, "+1" + " " * 200_000, "1." * 100_000, "1 " * 20_000):
        personal.find_spans(text, {("card", "bias"): -9.0})


def made_up_docs(spark):
    draw = random.Random(5)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = []
    for i in range(400):
        card = next(c for c in (digits(16) for _ in range(999)) if personal.luhn(c))
        rows.append((i, f"Some words +1 ({digits(3)}) 555-{digits(4)} and {card} then ab{digits(2)}@mail.example.com, "
                        f"or 10.2.{draw.randint(0, 255)}.7. In {draw.randint(1900, 2030)} there were {digits(2)} of them", "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_field_finds_mistyped_numbers_and_leaves_plain_ones(spark):
    weights = personal.fit_field(made_up_docs(spark))
    number = next(c for c in ("4929123412341234", "4929123412341235") if not personal.luhn(c))
    text = f"In 1999 about 20 people paid with {number}, v2 of 3.5 or 12 34"
    base, spans = personal.find_spans(text, weights)
    at = text.index(number)
    assert base == [] and spans == [("card", at, at + 16)]


def test_masks_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "to a.b@c.example now", None), (2, None, "k"), (None, "", "k")], "doc_id long, text string, spans string")
    masked = personal.mask_personal_data(docs, {})
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.collect()] == [(1, "to <email> now", None), (2, None, "k"), (None, "", "k")]
    assert [tuple(r) for r in personal.personal_spans(docs, {}).collect()] == [
        (1, "email:3:16", "email:3:16"), (2, "", ""), (None, "", "")]
    assert personal.fit_field(docs.limit(0)) == {}
