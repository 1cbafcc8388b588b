"""Points and polygons that meet in tiles, against a plain loop over all pairs."""

import random
from collections import Counter

from cauce.functions import geometry as G
from cauce.operators import geo, tiles


def test_pairs_and_counts_equal_brute_force(spark):
    rnd = random.Random(5)
    shapes, points = [], []
    for i in range(80):
        x, y = rnd.uniform(-77.2, -76.8), rnd.uniform(-12.2, -11.8)
        w, h = rnd.choice([(0.3, 0.2), (0.0001, 0.2), (0.02, 0.03), (40, 9)])
        ring = [(x - w, y - h), (x + w, y - h), (x + w, y + h), (x - w, y + h), (x - w, y - h)]
        hole = [(x - w / 2, y - h / 2), (x + w / 2, y - h / 2), (x, y + h / 2), (x - w / 2, y - h / 2)]
        far = [(a + 3 * w, b) for a, b in ring]
        shape = ([[ring]], [[ring, hole]], [[ring], [far]])[i % 3]
        shapes.append((i, rnd.choice(["A", "B", "C", None]), G.encode_wkb(shape)))
        points += [(1000 + 2 * i, x - w, y), (1001 + 2 * i, x + w, y + h)]  # on an edge and on a corner
    shapes.append((80, "A", None))
    points += [(j, rnd.uniform(-77.25, -76.75), rnd.uniform(-12.25, -11.75)) for j in range(300)]
    polygons = spark.createDataFrame(shapes, "objectid long, district_key string, geometry binary")
    asked = spark.createDataFrame(points, "request_id long, x double, y double")
    want = {(j, i): d for j, x, y in points for i, d, blob in shapes if blob and G.point_in_shape(x, y, G.decode_wkb(blob))}
    for most in (20_000, 40):  # whole tiles, and tiles dealt to many tasks
        got = tiles.points_within(asked, polygons, most=most).collect()
        assert len(got) == len(want) and {(r.request_id, r.objectid): r.district_key for r in got} == want
        modal = geo.modal_district(asked, polygons).collect()
        assert {r.request_id: r.hits for r in modal} == Counter(j for j, _ in want)
        for r in modal:
            seen = Counter(d for (j, _), d in want.items() if j == r.request_id and d)
            assert r.district == min(seen, key=lambda d: (-seen[d], d), default=None)


def test_first_shapes_around_points_without_all_pairs(spark):
    rnd = random.Random(6)
    shapes, points = [], [(j, rnd.uniform(-77.1, -76.9), rnd.uniform(-12.1, -11.9)) for j in range(40)]
    for i in range(150):
        x, y, w = rnd.uniform(-77.1, -76.9), rnd.uniform(-12.1, -11.9), rnd.uniform(0.02, 0.2)
        ring = [(x - w, y - w), (x + w, y - w), (x + w, y + w), (x - w, y + w), (x - w, y - w)]
        shapes.append((i, rnd.choice("AB"), rnd.randint(0, 9), rnd.choice("pqrs"), G.encode_wkb([[ring]])))
    polygons = spark.createDataFrame(shapes, "objectid long, kind string, start long, told string, geometry binary")
    asked = spark.createDataFrame(points, "request_id long, x double, y double")
    for most, distinct in ((20_000, None), (20_000, "told"), (30, None), (30, "told")):
        got = tiles.first_within(asked, polygons, "request_id", "kind", ["start", "objectid"], 3, distinct, most=most).collect()
        pairs = 0
        for j, x, y in points:
            for kind in "AB":
                around = sorted((s[2], s[0], s[3]) for s in shapes if s[1] == kind and G.point_in_shape(x, y, G.decode_wkb(s[4])))
                pairs += len(around)
                if distinct:
                    around = [a for n, a in enumerate(around) if a[2] not in [b[2] for b in around[:n]]]
                found = sorted((r.start, r.objectid, r.told) for r in got if (r.request_id, r.kind) == (j, kind))
                if distinct:
                    found = [a for n, a in enumerate(found) if a[2] not in [b[2] for b in found[:n]]]
                assert found[:3] == around[:3]
                assert most == 30 or len(found) <= 3
        assert len(got) < pairs
