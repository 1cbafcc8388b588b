"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import materialize, ship_package

_LINK = "a long, b long"


def local_stars(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect what the given links connect, one per node at most: each node
    with the smallest member of its set, over these links alone."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, top) for x in parent if (top := root(x)) != x]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield link_batch(local_stars(zip(*(c.to_pylist() for c in batch.columns), strict=True)))


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                            "b": pa.array([b for _, b in links], pa.int64())})


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step: hang a node's larger neighbours (large), or its smaller ones and
    itself (small), on the smallest member of its neighbourhood."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a")
    hung = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")) if large else (
        near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b"))))
    return hung.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids, return (node, component): each linked node with
    the smallest id that links lead to. Nodes without a link are left out; loops, repeated
    links and links with a null end have no effect.

    Batches first reduce their own links to one per node, then large-star and small-star
    steps alternate until nothing changes. The step count follows the logarithm of the
    component size. Every step is checkpointed, so a lost executor costs one step.
    """
    ship_package(links.sparkSession)
    now = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    now = materialize(now.mapInArrow(_contract, _LINK).distinct())
    state = F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))
    before = now.agg(*state).first()
    while before[0]:
        now = materialize(_star(_star(now, large=True), large=False))
        after = now.agg(*state).first()
        if after == before:
            break
        before = after
    ends = now.groupBy("a").agg(F.min("b").alias("component"))
    tops = now.select(F.col("b").alias("node")).distinct().join(ends.select(F.col("a").alias("node")), "node", "left_anti")
    return ends.withColumnRenamed("a", "node").unionAll(tops.select("node", F.col("node").alias("component")))
