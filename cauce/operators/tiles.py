"""Points and the many polygons around them, joined or counted tile by tile.

Points and polygons meet in the tiles of a grid. Inside a task, one polygon is tested against
all points near it at once, so a pair costs a few nanoseconds. Where only the number of
polygons is asked for, pairs never leave the task. A crowded tile is dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce import config
from cauce.functions import geometry as G
from cauce.functions.udfs import bounds_udf
from cauce.session import materialize, ship_package

_TILE = ["_tx", "_ty"]
#: How a little-endian WKB polygon of a single ring begins.
_ONE_RING = b"\x01\x03\x00\x00\x00\x01\x00\x00\x00"
#: Rows of one batch of pairs.
_BATCH = 1 << 16


def _edges(blob: bytes) -> tuple[np.ndarray, ...]:
    """Edges of all rings as four columns: x1, y1, x2, y2."""
    if blob[:9] == _ONE_RING:
        ring = np.frombuffer(blob, "<f8", offset=13).reshape(-1, 2)
        if len(ring) and (ring[0] == ring[-1]).all():
            return ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    return tuple(np.array(c, float) for c in G.edges(G.decode_wkb(blob)))


def _strictly_inside(x: np.ndarray, y: np.ndarray, edges: tuple[np.ndarray, ...]) -> np.ndarray:
    """Even-odd ray cast, with points on any edge (or vertex) excluded. Points come by rising
    ``y``, so each edge meets one stretch of them."""
    odd, on_edge = np.zeros(len(x), bool), np.zeros(len(x), bool)
    low, high = np.minimum(edges[1], edges[3]), np.maximum(edges[1], edges[3])
    first, end, last = np.searchsorted(y, low), np.searchsorted(y, high), np.searchsorted(y, high, "right")
    for x1, y1, x2, y2, a, b, c in zip(*(e.tolist() for e in (*edges, first, end, last))):
        if a == c:
            continue
        right, up = x[a:c] - x1, y[a:c] - y1
        level = (x2 - x1) * up == (y2 - y1) * right
        if level.any():
            on_edge[a:c] |= level & (x[a:c] >= min(x1, x2)) & (x[a:c] <= max(x1, x2))
        if a < b:
            odd[a:b] ^= x[a:b] < x1 + up[:b - a] * (x2 - x1) / (y2 - y1)
    return odd & ~on_edge


def _insides(points: pa.Table, shapes: pa.Table) -> Iterator[np.ndarray]:
    """For each shape, the numbers of the points strictly inside it."""
    x, y = (points.column(c).to_numpy() for c in ("x", "y"))
    order = np.argsort(y, kind="stable")
    x, y = x[order], y[order]
    for blob in shapes.column("geometry"):
        edges = _edges(blob.as_py())
        if not len(edges[0]):
            yield order[:0]
            continue
        a, b = np.searchsorted(y, edges[1].min()), np.searchsorted(y, edges[1].max(), "right")
        near = a + np.flatnonzero((x[a:b] >= edges[0].min()) & (x[a:b] <= edges[0].max()))
        yield order[near[_strictly_inside(x[near], y[near], edges)]]


def _sides(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    table = pa.Table.from_batches(list(batches))
    shape = table.column("geometry").is_valid()
    return table.filter(pc.invert(shape)), table.filter(shape)


def _by_tile(points: DataFrame, shapes: DataFrame, tile: float, most: int) -> DataFrame:
    """Points and shapes in one table, in groups (``_tx``, ``_ty``, ``_part``) of about
    ``most`` of each, in which any point meets every shape around it exactly once."""
    ship_package(points.sparkSession)

    def cell(v: str) -> Column:
        return F.floor(F.col(v) / F.lit(tile))

    points = points.withColumns({"_tx": cell("x"), "_ty": cell("y")})
    crowds = materialize(points.groupBy(*_TILE).agg(F.count("*").alias("_points")))
    span = crowds.agg(F.struct(*(f(c).alias(f"{n}{c}") for c in _TILE for n, f in (("lo", F.min), ("hi", F.max)))).alias("_span"))
    columns = shapes.columns

    def across(axis: str) -> Column:
        first = F.greatest(cell(f"_b.{axis}min"), F.col(f"_span.lo_t{axis}"))
        last = F.least(cell(f"_b.{axis}max"), F.col(f"_span.hi_t{axis}"))
        return F.explode(F.when(first <= last, F.sequence(first, last))).alias(f"_t{axis}")

    laid = (shapes.filter(F.col("geometry").isNotNull()).withColumn("_b", bounds_udf(F.col("geometry")))
            .join(F.broadcast(span)))  # one row
    laid = laid.select(*columns, "_b", "_span", across("x")).select(*columns, "_tx", across("y"))
    parts = materialize(laid.groupBy(*_TILE).agg(F.count("*").alias("_shapes")).join(crowds, _TILE).select(
        *_TILE, F.ceil(F.col("_points") / most).alias("_p"), F.ceil(F.col("_shapes") / most).alias("_s")))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        kept = [c for c in table.columns if c not in _TILE]
        number = {own: F.pmod(F.xxhash64(*kept), F.col(own)), other: F.col("_each")}
        return (table.join(parts, _TILE).withColumn("_each", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*_TILE, (number["_p"] * F.col("_s") + number["_s"]).cast("long").alias("_part"), *kept))

    both = dealt(points, "_p", "_s").unionByName(dealt(laid, "_s", "_p"), allowMissingColumns=True)
    # A fixed number of tasks: the rows are few bytes but much work, so they must not be put together.
    spark = points.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return both.repartition(tasks, *_TILE, "_part")


def points_within(points: DataFrame, shapes: DataFrame, tile: float = config.POINT_TILE,
                  most: int = config.MOST_IN_TILE) -> DataFrame:
    """Every pair of a point and a shape that strictly contains it.

    ``points`` has ``x``, ``y`` and other columns, ``shapes`` has ``geometry`` and others; the
    pairs carry the other columns of both, whose names must differ."""
    own = [f.name for f in points.schema.fields if f.name not in ("x", "y")]
    keep = [f.name for f in shapes.schema.fields if f.name != "geometry"]
    fields = [T.StructField(f.name, f.dataType) for f in [*points.schema.fields, *shapes.schema.fields] if f.name in own + keep]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, around = _sides(batches)
        if not len(here) or not len(around):
            return
        left, right = (t.select(c).combine_chunks() for t, c in ((here, own), (around, keep)))
        inside, owner, size = [], [], 0
        for k, found in enumerate(_insides(here, around)):
            inside.append(found)
            owner.append(np.full(len(found), k))
            size += len(found)
            if size and (size >= _BATCH or k == len(around) - 1):
                taken = [*left.take(np.concatenate(inside)).columns, *right.take(np.concatenate(owner)).columns]
                yield from pa.table(taken, names=own + keep).combine_chunks().to_batches()
                inside, owner, size = [], [], 0

    return _by_tile(points, shapes, tile, most).groupBy(*_TILE, "_part").applyInArrow(pairs, T.StructType(fields))


def _encoded(column: pa.ChunkedArray) -> pa.DictionaryArray:
    names = column.combine_chunks().dictionary_encode("encode")
    return names if isinstance(names, pa.DictionaryArray) else names.combine_chunks()


def count_within(points: DataFrame, shapes: DataFrame, key: str, group: str, tile: float = config.POINT_TILE,
                 most: int = config.MOST_IN_TILE) -> DataFrame:
    """(key, group, n): how many shapes of each ``group`` strictly contain each point."""
    fields = [points.schema[key], shapes.schema[group], T.StructField("n", T.LongType())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, around = _sides(batches)
        if not len(here) or not len(around):
            return
        around = around.sort_by(group)
        names = _encoded(around.column(group))
        codes, ids = names.indices.to_numpy(zero_copy_only=False), here.column(key).combine_chunks()
        n = np.zeros(len(here), np.int64)
        for k, found in enumerate(_insides(here, around)):
            n[found] += 1
            if k == len(codes) - 1 or codes[k + 1] != codes[k]:
                some = np.flatnonzero(n)
                if len(some):
                    name = names.dictionary.take(pa.array(np.full(len(some), codes[k])))
                    yield pa.record_batch([ids.take(pa.array(some)), name, pa.array(n[some])], names=[key, group, "n"])
                n[:] = 0

    parts = _by_tile(points.select(key, "x", "y"), shapes.select(group, "geometry"), tile, most)
    found = parts.groupBy(*_TILE, "_part").applyInArrow(count, T.StructType(fields))
    return found.groupBy(key, group).agg(F.sum("n").alias("n"))


def first_within(points: DataFrame, shapes: DataFrame, key: str, group: str, order: list[str], k: int,
                 distinct: str | None = None, tile: float = config.POINT_TILE, most: int = config.MOST_IN_TILE) -> DataFrame:
    """The first shapes of each ``group`` around each point, by rising ``order``: ``key`` and the
    columns of ``shapes`` but the geometry.

    Every task passes on the ``k`` first that it sees of each point and group, so where tiles are
    dealt to several tasks there may be more than ``k``, always with the true first ones among
    them. With ``distinct``, shapes that repeat an earlier value of that column do not count."""
    keep = [c for c in shapes.columns if c != "geometry"]
    fields = [points.schema[key], *(shapes.schema[c] for c in keep)]

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, around = _sides(batches)
        if not len(here) or not len(around):
            return
        around = around.sort_by([(c, "ascending") for c in (group, *order)])
        ids, columns = here.column(key).combine_chunks(), around.select(keep).combine_chunks()
        groups = _encoded(around.column(group)).indices.to_numpy(zero_copy_only=False)
        values = _encoded(around.column(distinct)).indices.to_numpy(zero_copy_only=False) if distinct else None
        n, seen = np.zeros(len(here), np.int32), np.full((len(here), k if distinct else 0), -1, np.int64)
        inside, owner, size = [], [], 0
        for i, found in enumerate(_insides(here, around)):
            if i and groups[i] != groups[i - 1]:
                n[:], seen[:] = 0, -1
            new = found[n[found] < k]
            if distinct:
                new = new[(seen[new] != values[i]).all(1)]
                seen[new, n[new]] = values[i]
            n[new] += 1
            inside.append(new)
            owner.append(np.full(len(new), i))
            size += len(new)
            if size and (size >= _BATCH or i == len(around) - 1):
                taken = [ids.take(pa.array(np.concatenate(inside))), *columns.take(pa.array(np.concatenate(owner))).columns]
                yield from pa.table(taken, names=[key, *keep]).combine_chunks().to_batches()
                inside, owner, size = [], [], 0

    parts = _by_tile(points.select(key, "x", "y"), shapes, tile, most)
    return parts.groupBy(*_TILE, "_part").applyInArrow(lead, T.StructType(fields))
