"""String building blocks that stay inside the JVM.

Spark has no Unicode normalisation function, so accent folding is expressed as a
``translate`` from every precomposed or compatibility character whose NFKD form,
without combining marks, is a single character, followed by removal of combining
marks. Both tables are generated from ``unicodedata`` at import, not written out.
"""

from __future__ import annotations

import functools
import json
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes besides the Unicode White_Space set.
_EXTRA_SPACE = "\\x{1c}-\\x{1f}"
WS_CLASS = f"[\\s{_EXTRA_SPACE}]"
_EDGE_WS = f"(?U)^{WS_CLASS}+|{WS_CLASS}+$"


def _ranges(codes: list[int]) -> str:
    """Regex character-class body for a sorted list of code points."""
    parts = []
    start = prev = None
    for c in codes:
        if start is None:
            start = prev = c
        elif c == prev + 1:
            prev = c
        else:
            parts.append((start, prev))
            start = prev = c
    if start is not None:
        parts.append((start, prev))
    out = []
    for a, b in parts:
        out.append(f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}")
    return "".join(out)


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, str, str]:
    src, dst, drop, several = [], [], [], {}
    combining = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            combining.append(cp)
            continue
        nfkd = unicodedata.normalize("NFKD", ch)
        if nfkd == ch:
            continue
        base = "".join(c for c in nfkd if not unicodedata.combining(c))
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif not base:
            drop.append(ch)
        elif not 0xAC00 <= cp <= 0xD7A3:  # Korean syllables follow a rule instead
            several[ch] = base
    # translate deletes matching characters that have no counterpart, so the
    # characters to drop go last.
    return ("".join(src + drop), "".join(dst), "[" + _ranges(combining) + "]",
            "[" + _ranges([ord(c) for c in several]) + "]", json.dumps(several))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces too)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def _korean_letters(ch: Column) -> Column:
    """The two or three letters of a composed Korean syllable: syllables are numbered by 19
    first letters, 21 vowels and 27 last letters or none."""
    n = F.conv(F.hex(F.encode(ch, "UTF-16BE")), 16, 10).cast("int") - 0xAC00
    letter = lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")
    last = F.when(n % 28 == 0, "").otherwise(letter(n % 28 + 0x11A7))
    return F.concat(letter(F.floor(n / 588) + 0x1100), letter(F.floor(n % 588 / 28) + 0x1161), last)


#: Accented letters of western European languages, none of which folds to several characters.
_LATIN = [chr(cp) for cp in range(0xC0, 0x100) if unicodedata.normalize("NFKD", chr(cp)) != chr(cp)]


def fold(c: Column) -> Column:
    """NFKD with combining marks removed.

    Plain ASCII stays as it is and western European letters need one small table, so only
    other texts are searched for marks, syllables and ligatures."""
    latin = F.translate(c, "".join(_LATIN), "".join(unicodedata.normalize("NFKD", ch)[0] for ch in _LATIN))
    return (F.when(~c.rlike(r"[^\x00-\x7F]"), c).when(~c.rlike(r"[^\x00-\x7F\x{C0}-\x{FF}]"), latin)
            .otherwise(_fold_any(c)))


def _fold_any(c: Column) -> Column:
    src, dst, marks, odd, several = _fold_tables()
    korean = "[\\x{AC00}-\\x{D7A3}]"
    c = F.when(c.rlike(korean), F.array_join(F.transform(
        F.split(c, ""), lambda ch: F.when(ch.rlike(korean), _korean_letters(ch)).otherwise(ch)), "")).otherwise(c)
    # Few texts hold a character that folds to several, such as a ligature.
    parts = F.from_json(F.lit(several), "map<string,string>")
    spelt = F.when(c.rlike(odd), F.array_join(F.transform(
        F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(parts, ch), ch)), "")).otherwise(c)
    return F.regexp_replace(F.translate(spelt, src, dst), marks, "")


def fold_lower(c: Column) -> Column:
    """Folded and lower-cased text, not trimmed: the form message rules match on."""
    return F.lower(fold(F.coalesce(c, F.lit(""))))


def place_key(c: Column) -> Column:
    """Search key of a place name: folded, trimmed, upper-cased; null gives ''."""
    return F.upper(strip_ws(fold(F.coalesce(c, F.lit("")))))


def nullif_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\D", "")


def word_count(c: Column) -> Column:
    """Number of whitespace-separated words, as Python's str.split() counts them."""
    return F.regexp_count(c, F.lit(f"(?U)[^\\s{_EXTRA_SPACE}]+"))


# DuckDB spellings of the same string rules, for reference SQL over the raw tables.
_SQL_SPACE = "||".join(f"chr({c})" for c in [
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233,
    8239, 8287, 12288])


def sql_strip(expr: str) -> str:
    """DuckDB: remove leading and trailing Unicode whitespace."""
    return f"trim({expr}, {_SQL_SPACE})"


def sql_key(expr: str) -> str:
    """DuckDB: folded, trimmed, upper-cased place key; null gives ''."""
    return f"upper({sql_strip(f'strip_accents(coalesce({expr}, {chr(39)}{chr(39)}))')})"
