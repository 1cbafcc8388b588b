"""Located points and per-district geometry summaries.

Many points meet polygons in :mod:`cauce.operators.tiles`. For the few anchors of districts,
:func:`contains_join` is used: Catalyst has no spatial index, so the theta join "polygon strictly contains
point" is rewritten as an equi-join on the cells of a linear quadtree. A polygon
is cut into cells of a size that suits it, at most 25 however large it is, and a
point lies in one cell of each size. Points in a cell wholly inside a polygon need
no further test; for the others, an even-odd ray cast runs in the JVM over the few
edges that matter in that cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce import config
from cauce.functions import geometry as G
from cauce.functions import quadtree
from cauce.functions.udfs import bounds_udf
from cauce.operators import tiles
from cauce.session import materialize, ship_package


def coverage_flag(lat: Column, lon: Column, lat_box=config.COVERAGE_LAT,
                  lon_box=config.COVERAGE_LON) -> Column:
    """Inside the service box (inclusive); null when either coordinate is null."""
    inside = lat.between(lat_box[0], lat_box[1]) & lon.between(lon_box[0], lon_box[1])
    return F.when(lat.isNotNull() & lon.isNotNull(), inside)


# Coordinate requests flagged by the service box.
IN_COVERAGE_SQL = (
    "SELECT request_id, lat, lon, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN "
    "lat BETWEEN -13.6 AND -10.2 AND lon BETWEEN -77.9 AND -76.0 END AS in_coverage FROM place_requests WHERE channel IN ('gps', 'click')")


def in_coverage(requests: DataFrame) -> DataFrame:
    pts = requests.filter(F.col("channel").isin("gps", "click"))
    return pts.select("request_id", "lat", "lon",
                      coverage_flag(F.col("lat"), F.col("lon")).alias("in_coverage"))


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Rows with a geometry, and its bounds."""
    ship_package(shapes.sparkSession)
    polys = shapes.filter(F.col("geometry").isNotNull()).withColumn("_b", bounds_udf(F.col("geometry")))
    return polys.select("*", "_b.*").drop("_b")


def strictly_inside(x: Column, y: Column, edges: Column) -> Column:
    """Even-odd ray cast, with points on any edge (or vertex) excluded."""
    on_edge = F.exists(edges, lambda e: (
        (((e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])) == 0)
        & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))))
    crossings = F.size(F.filter(edges, lambda e: (
        ((e["y1"] > y) != (e["y2"] > y))
        & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))))
    return ~on_edge & (crossings % 2 == 1)


def _cell(v: Column, size: Column) -> Column:
    return F.floor(v / size)


_CELLS = [T.StructField("cell", T.LongType()), T.StructField("whole", T.BooleanType()),
          T.StructField("edges", T.ArrayType(T.StructType([T.StructField(c, T.DoubleType()) for c in ("x1", "y1", "x2", "y2")])))]


def polygon_cells(table: DataFrame, keep: list[str]) -> DataFrame:
    """One row per polygon and cell that it covers: the ``keep`` columns, the cell's name,
    whether it lies wholly inside the polygon, and else the edges that decide there."""
    ship_package(table.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, names, whole, edges = [], [], [], []
            for k, blob in enumerate(batch.column("geometry").to_pylist()):
                found = quadtree.cover(np.array(G.edges(G.decode_wkb(blob))).T)
                owner += [k] * len(found[0])
                names.append(found[0])
                whole.append(found[1])
                edges += found[2]
            ends = np.cumsum([0, *map(len, edges)])
            flat = np.concatenate([np.empty((0, 4)), *edges])
            rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c) for c in flat.T.copy()], ["x1", "y1", "x2", "y2"]))
            yield pa.record_batch([*(batch.column(c).take(pa.array(owner, pa.int64())) for c in keep),
                                   pa.array(np.concatenate([np.empty(0, np.int64), *names])),
                                   pa.array(np.concatenate([np.empty(0, bool), *whole])), rows],
                                  names=[*keep, "cell", "whole", "edges"])

    shapes = table.filter(F.col("geometry").isNotNull()).select(*keep, "geometry")
    return shapes.mapInArrow(cut, T.StructType([*shapes.schema.fields[:-1], *_CELLS]))


def _spread_bits(c: Column) -> Column:
    """The bits of a number below 2^32 with a zero before each, as cell names have them."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
    return c


def point_cells(x: Column, y: Column, levels: list[int]) -> Column:
    """The names of the cells around a point, one for each of the levels."""
    size = 360 / (1 << quadtree.DEPTH)
    cx, cy = (_cell(v + 180, F.lit(size)).cast("long") for v in (x, y))
    smallest = _spread_bits(cx).bitwiseOR(F.shiftleft(_spread_bits(cy), 1)).bitwiseOR(F.lit(1 << 2 * quadtree.DEPTH))
    return F.array(*(F.shiftright(smallest, 2 * (quadtree.DEPTH - level)) for level in levels)).cast("array<long>")


def contains_join(points: DataFrame, cells: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Every (point row, polygon row) pair where the polygon strictly contains the point.

    ``cells`` comes from :func:`polygon_cells`. Output carries both sides' columns except
    those that describe cells. Points only look into cells of sizes that some polygon has.
    """
    cells = materialize(cells)
    levels = [r[0] // 2 for r in cells.select(F.length(F.bin("cell")).alias("n")).distinct().collect()]  # at most 25
    on_globe = F.col(x).between(-180, 180) & F.col(y).between(-180, 180)
    pairs = points.filter(on_globe).withColumn("cell", F.explode(point_cells(F.col(x), F.col(y), levels))).join(cells, "cell")
    return pairs.filter(F.col("whole") | strictly_inside(F.col(x), F.col(y), F.col("edges"))).drop("cell", "whole", "edges")


def point_requests(requests: DataFrame) -> DataFrame:
    """Distinct coordinate requests inside the service box, as (request_id, x, y)."""
    pts = (requests.filter(F.col("channel").isin("gps", "click")
                           & F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .select("request_id", "session_id", "lat", "lon")
           .dropDuplicates(["request_id"]))
    return (pts.filter(coverage_flag(F.col("lat"), F.col("lon")))
            .select("request_id", F.col("lon").alias("x"), F.col("lat").alias("y")))


def locate_points(requests: DataFrame, outages: DataFrame) -> DataFrame:
    """(request_id, objectid) for every outage polygon strictly containing the point."""
    return tiles.points_within(point_requests(requests), outages.select("objectid", "district_key", "start_at", "geometry"))


def modal_district(points: DataFrame, outages: DataFrame, key: str = "request_id") -> DataFrame:
    """Most frequent district among the outages whose polygon strictly contains each point
    (``key``, x, y), ties to the smallest key, and the number of those outages."""
    counts = tiles.count_within(points, outages, key, "district_key")
    most = F.min(F.when(F.col("district_key").isNotNull(), F.struct(-F.col("n"), "district_key")))
    return counts.groupBy(key).agg(most["district_key"].alias("district"), F.sum("n").alias("hits"))


# ---------------------------------------------------------------- district anchor
_PIECE_TYPE = T.StructType([
    T.StructField("district_key", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("mx", T.DoubleType()),
    T.StructField("my", T.DoubleType()),
    T.StructField("span", T.DoubleType()),
    T.StructField("px", T.DoubleType()),
    T.StructField("py", T.DoubleType()),
])


def _cell_union(pdf: pd.DataFrame) -> pd.DataFrame:
    """Union of a district's polygons clipped to one grid cell: area, moments and
    an interior point (middle of the widest covered span)."""
    size = float(pdf["_size"].iloc[0])
    cx, cy = float(pdf["_cx"].iloc[0]), float(pdf["_cy"].iloc[0])
    x0, y0, x1, y1 = cx * size, cy * size, (cx + 1) * size, (cy + 1) * size
    parts = []
    for blob in pdf["geometry"]:
        shape = G.decode_wkb(blob)
        rings = G.clip_to_box(shape, x0, y0, x1, y1)
        if rings:
            parts.append(rings)
    traps = G.trapezoids(parts) if parts else []
    area, mx, my = G.trapezoid_stats(traps)
    best = None
    for xa, xb, a_lo, a_hi, b_lo, b_hi in traps:
        w = ((a_hi + b_hi) - (a_lo + b_lo)) / 2.0
        if w > 0 and (best is None or w > best[0]):
            best = (w, (xa + xb) / 2.0, ((a_lo + b_lo) + (a_hi + b_hi)) / 4.0)
    row = {"district_key": pdf["district_key"].iloc[0], "area": area, "mx": mx, "my": my,
           "span": best[0] if best else None, "px": best[1] if best else None,
           "py": best[2] if best else None}
    return pd.DataFrame([row])


def district_anchor(outages: DataFrame, cell: float = config.GRID_CELL,
                    max_shapes: int = config.MAX_CELL_SHAPES,
                    split: int = config.CELL_SPLIT) -> DataFrame:
    """Map anchor per district: centroid of the union of its polygons if strictly
    inside the union, else a point strictly inside it.

    The union is never built whole: area and moments add up over disjoint grid
    cells, so each task handles one (district, cell) piece and a small aggregate
    combines them. A cell holding more than ``max_shapes`` of a district's shapes
    is split into ``split`` x ``split`` sub-cells, which partition it, so no task
    unions an unbounded number of shapes.
    """
    ship_package(outages.sparkSession)
    shapes = (outages.filter(F.col("geometry").isNotNull())
              .select("district_key", "geometry").dropDuplicates())
    polys = with_bounds(shapes)
    size = F.lit(cell)
    cells = (polys
             .withColumn("_cx", F.explode(F.sequence(_cell(F.col("xmin"), size),
                                                     _cell(F.col("xmax"), size))))
             .withColumn("_cy", F.explode(F.sequence(_cell(F.col("ymin"), size),
                                                     _cell(F.col("ymax"), size)))))
    crowd = cells.groupBy("district_key", "_cx", "_cy").agg(F.count(F.lit(1)).alias("_n"))
    cells = cells.join(crowd, ["district_key", "_cx", "_cy"])
    crowded = F.col("_n") > max_shapes
    sub = F.lit(cell / split)

    def span(lo: str, hi: str, c: str) -> Column:
        first = F.greatest(_cell(F.col(lo), sub), F.col(c) * split)
        last = F.least(_cell(F.col(hi), sub), F.col(c) * split + (split - 1))
        return F.when(crowded, F.sequence(first, F.greatest(first, last))).otherwise(
            F.array(F.col(c)))

    cells = (cells.withColumn("_gx", F.explode(span("xmin", "xmax", "_cx")))
             .withColumn("_gy", F.explode(span("ymin", "ymax", "_cy")))
             .withColumn("_size", F.when(crowded, sub).otherwise(size))
             .withColumn("_lvl", crowded.cast("int")))
    pieces = (cells.select("district_key", "geometry",
                           F.col("_gx").alias("_cx"), F.col("_gy").alias("_cy"), "_size", "_lvl")
              .groupBy("district_key", "_lvl", "_cx", "_cy")
              .applyInPandas(_cell_union, _PIECE_TYPE))
    per_district = pieces.groupBy("district_key").agg(
        F.sum("area").alias("area"), F.sum("mx").alias("mx"), F.sum("my").alias("my"),
        F.max_by(F.struct("px", "py"), "span").alias("inner"))
    per_district = per_district.filter(F.col("area") > 0).select(
        "district_key", "area", (F.col("mx") / F.col("area")).alias("cx"),
        (F.col("my") / F.col("area")).alias("cy"), "inner")
    # Is the centroid strictly inside one of the district's polygons?
    inside = contains_join(
        per_district.select("district_key", F.col("cx").alias("x"), F.col("cy").alias("y")),
        polygon_cells(shapes.withColumnRenamed("district_key", "_dk"), ["_dk"]))
    inside = (inside.filter(F.col("_dk") == F.col("district_key"))
              .select("district_key").distinct().withColumn("_in", F.lit(True)))
    out = per_district.join(inside, "district_key", "left")
    ok = F.coalesce(F.col("_in"), F.lit(False))
    return out.select(
        "district_key",
        F.when(ok, F.col("cy")).otherwise(F.col("inner.py")).alias("lat"),
        F.when(ok, F.col("cx")).otherwise(F.col("inner.px")).alias("lon"),
        ok.alias("inside_centroid"),
        "area",
    )


def locate_coordinates(coords: DataFrame, outages: DataFrame, key: str = "message_id") -> DataFrame:
    """Coordinates typed in messages located against outage polygons: coverage,
    match count and modal district (null counts outside coverage)."""
    flagged = coords.withColumn("in_coverage", coverage_flag(F.col("lat"), F.col("lon")))
    pts = flagged.filter(F.col("in_coverage")).select(
        key, F.col("lon").alias("x"), F.col("lat").alias("y"))
    stats = modal_district(pts.dropDuplicates([key]), outages, key)
    j = flagged.join(stats, key, "left")
    return j.select(
        key, "lat", "lon", "in_coverage",
        F.when(F.col("in_coverage"), F.coalesce(F.col("hits"), F.lit(0))).cast("bigint")
        .alias("matches"),
        F.when(F.col("in_coverage"), F.col("district")).alias("district"))
