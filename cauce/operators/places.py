"""Typo-tolerant resolution of typed place names to known district keys.

Tiers, on the folded name: exact match, then the only option containing it or
contained in it, then the closest spelling by Ratcliff-Obershelp ratio at or
above a cutoff. Names and options meet in an equi-join on short character
sequences that any acceptable pair must share, so neither list is ever held in
one place and both may grow with the data. Names are resolved once per distinct
text and joined back to the requests.
"""

from __future__ import annotations

import math
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce import config
from cauce.functions.text import place_key
from cauce.functions.udfs import spelling_ratio_udf
from cauce.functions.windows import name_windows
from cauce.session import materialize, ship_package

ANYWHERE = ""  # the scope that offers the districts of every province


def options(outages: DataFrame, column: str = "district_key") -> DataFrame:
    """Distinct non-empty keys of ``column``, as ``option``."""
    return outages.select(F.col(column).alias("option")).filter(F.col("option") != "").distinct()


def scopes() -> Column:
    """The scopes that offer a record's district: all of them, and its province."""
    return F.explode(F.array_distinct(F.array(
        F.lit(ANYWHERE), F.coalesce(F.col("province_key"), F.lit(ANYWHERE)))))


def rare_pairs(texts: list[str], rank: dict[str, int], cutoff: float) -> list[list[str]]:
    """Keys of each text, at least one of which it shares with every other text whose ratio
    to it reaches the cutoff.

    A text of n characters has at least a = n c / (2 - c) of them in common with such a
    partner. With the characters of both in one order, the rarest first, two of those lie
    among the first n - a + 2 of either, so pairs of these are enough as keys. Texts so
    short that one common character can do are keyed by single characters too.
    """
    out = []
    for text in texts:
        seen: dict[str, int] = {}
        tokens = []
        for c in text:
            seen[c] = seen.get(c, 0) + 1
            tokens.append((rank.get(c, -1), c, seen[c]))  # characters that no option has come first
        least = math.ceil(len(text) * cutoff / (2 - cutoff) - 1e-9)
        first = [f"{c}{k}" for _, c, k in sorted(tokens)[:len(text) - least + 2]]
        keys = {a + b for a, b in combinations(first, 2)}
        out.append([*keys, *(first if len(text) < 2 / cutoff else [])])
    return out


def _rare_pairs(rank: dict[str, int], cutoff: float):
    @F.arrow_udf("array<string>")
    def keys(batch: pa.Array) -> pa.Array:
        return pa.array(rare_pairs(batch.to_pylist(), rank, cutoff), pa.list_(pa.string()))
    return keys


def similar(texts: DataFrame, known: DataFrame, cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """(t, option, held, ratio) for every folded text ``t`` and option where one holds
    the other or their spelling ratio may reach the cutoff.

    Options inside a text are found by rolling hashes, texts inside an option among the
    option's parts, and close spellings by their pairs of rare characters; lengths that
    cannot reach the cutoff are left out before any ratio is computed.
    """
    ship_package(texts.sparkSession)
    t, o = F.col("t"), F.col("option")
    asked = materialize(texts.select("t").filter(t != "").distinct())
    options = materialize(known.select("option").filter(o != "").distinct())
    letters = (options.select(F.explode(F.split("option", "")).alias("c"), F.length("option").alias("size"))
               .groupBy("c").agg(F.count("*").alias("count"), F.max("size").alias("size")).collect())  # one alphabet
    rank = {r["c"]: k for k, r in enumerate(sorted(letters, key=lambda r: (r["count"], r["c"])))}
    longest = max((r["size"] for r in letters), default=0)
    holds = (asked.select("t", F.explode(name_windows(options.withColumnRenamed("option", "name"))(t)).alias("option"))
             .join(options, "option").select("t", "option"))
    starts = F.explode(F.sequence(F.lit(1), F.length(o))).alias("_at")
    parts = options.select("option", starts).select(
        "option", F.explode(F.transform(F.sequence(F.lit(1), F.length(o) - F.col("_at") + 1),
                                        lambda n: F.substring(o, F.col("_at"), n))).alias("t")).distinct()
    inside = asked.join(parts, "t").select("t", "option")
    keys = _rare_pairs(rank, cutoff)
    near = asked.where(F.length(t) * cutoff <= longest * (2 - cutoff)).select("t", F.explode(keys(t)).alias("_key"))
    reach = 2 * F.least(F.length(t), F.length(o)) >= cutoff * (F.length(t) + F.length(o))
    close = near.join(options.select("option", F.explode(keys(o)).alias("_key")), "_key").where(reach).select("t", "option")
    pairs = holds.unionByName(inside).unionByName(close).distinct()
    return pairs.withColumn("held", F.contains(o, t) | F.contains(t, o)).withColumn("ratio", spelling_ratio_udf(o, t))


def decide(pairs: DataFrame, keys: list[str], cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """The option each key takes among its pairs (repeats count once): ``resolved``
    and ``method``. ``keys`` must fix ``t``; keys without a choice may be missing."""
    held = F.when(F.col("held"), F.col("option"))
    best = pairs.groupBy(*keys).agg(
        F.max(F.when(F.col("t") == F.col("option"), F.col("option"))).alias("_same"),
        F.min(held).alias("_first"), F.max(held).alias("_last"),
        F.max(F.when(F.col("ratio") >= cutoff, F.struct("ratio", "option"))).alias("_close"))
    only = F.when(F.col("_first") == F.col("_last"), F.col("_first"))
    close = F.col("_close.option")
    return best.select(
        *keys, F.coalesce("_same", only, close).alias("resolved"),
        F.when(F.col("_same").isNotNull(), "exact").when(only.isNotNull(), "containment")
        .when(close.isNotNull(), "fuzzy").otherwise("none").alias("method"))


def resolve(names: DataFrame, text_col: str, known: DataFrame,
            cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """Add ``resolved`` and ``method`` for the name in ``text_col``; ``known`` holds
    the ``option`` values."""
    folded = names.withColumn("t", place_key(F.col(text_col)))
    found = decide(similar(folded, known, cutoff), ["t"], cutoff)
    return folded.join(found, "t", "left").drop("t").withColumn(
        "method", F.coalesce("method", F.lit("none")))


def resolve_names(requests: DataFrame, outages: DataFrame,
                  cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """One row per distinct typed or chosen district text: resolved key and method."""
    names = (requests.filter(F.col("channel").isin("typed", "dropdown"))
             .select("district_text").distinct())
    return resolve(names, "district_text", options(outages), cutoff)


def resolve_places(requests: DataFrame, outages: DataFrame,
                   cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """Distinct (district_text, province_text) pairs with the resolved district,
    the province used to narrow it (null when the province did not resolve) and
    the method of the district tier. A province without named districts offers none."""
    pairs = (requests.filter(F.col("channel").isin("typed", "dropdown"))
             .select("district_text", "province_text").distinct())
    names = materialize(
        resolve(pairs, "province_text", options(outages, "province_key"), cutoff)
        .withColumnRenamed("resolved", "province_used").drop("method")
        .withColumn("t", place_key(F.col("district_text")))
        .withColumn("scope", F.coalesce("province_used", F.lit(ANYWHERE))))
    offered = (outages.filter(F.col("district_key") != "")
               .select(scopes().alias("scope"), F.col("district_key").alias("option")).distinct())
    pairs = (names.select("t", "scope").distinct()
             .join(similar(names, offered, cutoff), "t").join(offered, ["scope", "option"]))
    found = decide(pairs, ["t", "scope"], cutoff)
    return names.join(found, ["t", "scope"], "left").select(
        "district_text", "province_text", "resolved", "province_used",
        F.coalesce("method", F.lit("none")).alias("method"))


def name_requests(requests: DataFrame) -> DataFrame:
    return (requests.filter(F.col("channel").isin("typed", "dropdown"))
            .select("request_id", "district_text", "province_text")
            .dropDuplicates(["request_id"]))


def resolved_requests(requests: DataFrame, outages: DataFrame,
                      cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """Name requests with resolved district, province used and method."""
    places = resolve_places(requests, outages, cutoff).select(
        F.col("district_text").alias("_dt"), F.col("province_text").alias("_pt"),
        "resolved", "province_used", "method")
    req = name_requests(requests)
    cond = (F.col("district_text").eqNullSafe(F.col("_dt"))
            & F.col("province_text").eqNullSafe(F.col("_pt")))
    return req.join(places, cond, "left").select(
        "request_id", "resolved", "province_used",
        F.coalesce(F.col("method"), F.lit("none")).alias("method"))


def place_matches(keys: DataFrame, outages: DataFrame) -> DataFrame:
    """Outage rows of each distinct (resolved, province_used) place, keyed by
    ``m_resolved`` and ``m_province``."""
    places = (keys.filter(F.col("resolved").isNotNull())
              .select(F.col("resolved").alias("m_resolved"),
                      F.col("province_used").alias("m_province")).distinct())
    j = places.join(outages, places["m_resolved"] == outages["district_key"])
    return j.filter(F.col("m_province").isNull()
                    | (F.col("province_key") == F.col("m_province")))


def locate_districts(requests: DataFrame, outages: DataFrame,
                     cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """All outages of each name request's resolved district (one row per pair);
    an unresolved request gives one row with null objectid."""
    rr = resolved_requests(requests, outages, cutoff)
    m = place_matches(rr, outages).select("m_resolved", "m_province", "objectid")
    cond = ((F.col("resolved") == F.col("m_resolved"))
            & F.col("province_used").eqNullSafe(F.col("m_province")))
    located = rr.filter(F.col("resolved").isNotNull()).join(m, cond)
    located = located.select("request_id", "resolved", "province_used", "method", "objectid")
    missing = rr.filter(F.col("resolved").isNull()).select(
        "request_id", "resolved", "province_used", "method",
        F.lit(None).cast("bigint").alias("objectid"))
    return located.unionByName(missing)
