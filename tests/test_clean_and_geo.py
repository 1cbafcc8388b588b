"""Cleaning rules and the grid spatial join on small rows built here."""

import random

from pyspark.sql import functions as F

from cauce.functions import geometry as G
from cauce.operators import clean, geo, places


def test_zone_and_keys(spark):
    rows = [("Ate", "Mayorazgo", "101", "Lima "), ("Cerro Azul", "CERRO AZUL", "Centro", "Cañete "),
            ("Ate", None, "101", "LIM"), ("", None, "101", "VILLA EL SALVADOR"),
            ("Míraflores", "\tSector Norte ", None, "CAÑETE")]
    df = spark.createDataFrame(rows, "d string, l string, s string, p string")
    got = df.select(clean.zone_value(F.col("l"), F.col("s"), F.col("d")).alias("z"),
                    clean.province_key(F.col("p")).alias("pk")).collect()
    assert [r["z"] for r in got] == ["Mayorazgo", "Centro", "sector 101 de Ate", "tu zona",
                                     "Sector Norte"]
    assert [r["pk"] for r in got] == ["LIMA", "CANETE", "LIMA", "LIMA", "CANETE"]


def test_connections(spark):
    df = spark.createDataFrame([(" 1200 ",), ("1,200",), ("s/d",), ("",), (None,), ("1e3",),
                                ("NaN",)], "c string")
    got = [r[0] for r in df.select(clean.connections_value(F.col("c"))).collect()]
    assert got == [1200.0, None, None, None, None, 1000.0, None]


def test_cell_join_equals_brute_force(spark):
    rnd = random.Random(3)
    polys, pts = [], []
    for i in range(60):
        x0, y0 = rnd.uniform(-77.2, -76.8), rnd.uniform(-12.2, -11.8)
        w, h = rnd.choice([(0.3, 0.2), (0.0001, 0.2), (0.02, 0.03), (1e-5, 1e-5), (40, 9)])
        x0, y0 = (x0 - w / 2, y0 - h / 2) if w > 1 else (x0, y0)
        if i % 3 == 0:
            ring = [(x0, y0), (x0 + w, y0), (x0, y0 + h), (x0, y0)]
        else:
            ring = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)]
        polys.append((i, "D%d" % (i % 4), G.encode_wkb([[ring]])))
    for j in range(300):
        pts.append((j, rnd.uniform(-77.25, -76.75), rnd.uniform(-12.25, -11.75)))
    for i, _, wkb in polys[::2]:  # near, on and between the corners of small and large shapes
        (ax, ay), (bx, by) = G.decode_wkb(wkb)[0][0][:2]
        pts += [(1000 + 3 * i, ax + (bx - ax) / 3, ay + (by - ay) / 3), (1001 + 3 * i, ax + abs(bx - ax) * 0.4, ay + 4e-6), (1002 + 3 * i, bx, by)]
    # a point exactly on a polygon vertex never matches
    pts.append((999, polys[1][2] and G.decode_wkb(polys[1][2])[0][0][0][0],
                G.decode_wkb(polys[1][2])[0][0][0][1]))
    pdf = spark.createDataFrame(polys, "objectid long, district_key string, geometry binary")
    qdf = spark.createDataFrame(pts, "request_id long, x double, y double")
    got = {(r[0], r[1]) for r in geo.contains_join(qdf, geo.polygon_cells(pdf, ["objectid"])).select(
        "request_id", "objectid").collect()}
    want = set()
    for j, x, y in pts:
        for i, _, wkb in polys:
            if G.point_in_shape(x, y, G.decode_wkb(wkb)):
                want.add((j, i))
    assert got == want
    assert (999, 1) not in got


def test_name_tiers(spark):
    opts = ["CERRO AZUL", "LURIGANCHO", "MIRAFLORES", "SAN JUAN DE LURIGANCHO",
            "SAN JUAN DE MIRAFLORES", "VILLA EL SALVADOR"]
    names = spark.createDataFrame([("lurigancho",), ("salvador",), ("cero asul",), ("san juan",),
                                   ("miraflorez",), ("",), (None,)], "name string")
    known = spark.createDataFrame([(o,) for o in opts], "option string")
    got = {r["name"]: (r["resolved"], r["method"])
           for r in places.resolve(names, "name", known).collect()}
    assert got["lurigancho"] == ("LURIGANCHO", "exact")
    assert got["salvador"] == ("VILLA EL SALVADOR", "containment")
    assert got["cero asul"] == ("CERRO AZUL", "fuzzy")
    assert got["san juan"] == (None, "none")
    assert got["miraflorez"][0] == "MIRAFLORES"
    assert got[""] == (None, "none")


def test_district_anchor_area_and_point(spark):
    # A large square overlapping small ones of the same district, plus a U shape
    # whose centroid falls outside it.
    big = [(-77.10, -12.10), (-76.90, -12.10), (-76.90, -11.90), (-77.10, -11.90),
           (-77.10, -12.10)]
    small = [(-77.00, -12.00), (-76.99, -12.00), (-76.99, -11.99), (-77.00, -11.99),
             (-77.00, -12.00)]
    edge = [(-76.95, -12.05), (-76.85, -12.05), (-76.85, -12.00), (-76.95, -12.00),
            (-76.95, -12.05)]
    u = [(-77.50, -12.50), (-77.20, -12.50), (-77.20, -12.20), (-77.25, -12.20),
         (-77.25, -12.45), (-77.45, -12.45), (-77.45, -12.20), (-77.50, -12.20),
         (-77.50, -12.50)]
    rows = [(1, "A", G.encode_wkb([[big]])), (2, "A", G.encode_wkb([[small]])),
            (3, "A", G.encode_wkb([[edge]])), (4, "U", G.encode_wkb([[u]]))]
    df = spark.createDataFrame(rows, "objectid long, district_key string, geometry binary")
    got = {r["district_key"]: r for r in geo.district_anchor(df).collect()}
    # Splitting every cell into sub-cells gives the same union.
    split = {r["district_key"]: r
             for r in geo.district_anchor(df, cell=0.1, max_shapes=0, split=4).collect()}
    for k in got:
        assert abs(split[k]["area"] - got[k]["area"]) < 1e-12
        assert abs(split[k]["lat"] - got[k]["lat"]) < 1e-9 or not got[k]["inside_centroid"]
    union_a = G.trapezoid_stats(G.trapezoids([[big], [small], [edge]]))[0]
    assert abs(got["A"]["area"] - union_a) < 1e-12
    assert abs(got["U"]["area"] - G.trapezoid_stats(G.trapezoids([[u]]))[0]) < 1e-12
    assert got["U"]["inside_centroid"] is False
    for key, parts in (("A", [[big], [small], [edge]]), ("U", [[u]])):
        r = got[key]
        assert any(G.point_in_shape(r["lon"], r["lat"], [p]) for p in parts)
