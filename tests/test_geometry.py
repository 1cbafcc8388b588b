"""Planar geometry helpers: repair keeps the even-odd covered set."""

import random

from cauce.functions import geometry as G


def area(shape):
    return G.trapezoid_stats(G.trapezoids(shape))[0]


def test_valid_square_passes_unchanged():
    sq = [[[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]]]
    fixed, status = G.repair(sq)
    assert status == "valid" and fixed == sq


def test_bow_tie_becomes_two_triangles():
    bow = [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]]
    fixed, status = G.repair(bow)
    assert status == "repaired"
    assert len(fixed) == 2
    assert G.is_valid(fixed)
    assert abs(area(fixed) - 2.0) < 1e-12


def test_empty_and_degenerate_are_dropped():
    assert G.repair([[]]) == (None, "dropped")
    assert G.repair([[[(0, 0), (1, 1), (2, 2), (0, 0)]]]) == (None, "dropped")
    assert G.repair(None) == (None, "null")


def test_unclosed_ring_is_closed():
    fixed, status = G.repair([[[(0, 0), (2, 0), (2, 2), (0, 2)]]])
    assert status == "repaired"
    assert fixed[0][0][0] == fixed[0][0][-1]


def test_hole_excludes_points_and_edges():
    shape = [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]]]
    assert G.is_valid(shape)
    assert not G.point_in_shape(2, 2, shape)
    assert G.point_in_shape(0.5, 0.5, shape)
    assert not G.point_in_shape(1, 2, shape)
    assert not G.point_in_shape(0, 0, shape)


def test_overlapping_parts_dissolve_with_same_area():
    ov = [[[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]], [[(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]]]
    fixed, status = G.repair(ov)
    assert status == "repaired" and G.is_valid(fixed)
    assert abs(area(fixed) - 7.0) < 1e-12


def test_repair_keeps_covered_set_of_random_rings():
    rnd = random.Random(7)
    for _ in range(300):
        ring = [(rnd.randint(0, 20), rnd.randint(0, 20)) for _ in range(rnd.randint(4, 8))]
        shape = [[ring + [ring[0]]]]
        fixed, status = G.repair(shape)
        a = area(shape)
        if fixed is None:
            assert a == 0
        else:
            assert G.is_valid(fixed)
            assert abs(area(fixed) - a) <= 1e-9 * max(1.0, a)
            # points on a lattice agree between the raw even-odd set and the repair
            for _ in range(10):
                x, y = rnd.uniform(0, 20), rnd.uniform(0, 20)
                assert G.point_in_shape(x, y, fixed) == _even_odd(x, y, shape)


def _even_odd(x, y, shape):
    inside = False
    for part in shape:
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    inside = not inside
    return inside


def test_wkb_round_trip():
    shape = [[[(0.5, 1.5), (2.0, 1.5), (2.0, 3.0), (0.5, 1.5)]], [[(5, 5), (6, 5), (6, 6), (5, 5)]]]
    assert G.decode_wkb(G.encode_wkb(shape)) == shape


def test_feed_shapes_repair_valid_with_same_area(data_dir):
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, "sf0.001", "outage_raw.parquet"),
                          columns=["geometry"])
    repaired = 0
    for blob in table.column("geometry").to_pylist():
        if blob is None:
            continue
        shape = G.decode_wkb(blob)
        fixed, status = G.repair(shape)
        if status == "repaired":
            repaired += 1
            assert G.is_valid(fixed)
            assert abs(area(fixed) - area(shape)) <= 1e-9 * max(area(shape), 1e-12)
        elif status == "valid":
            assert fixed == shape
    assert repaired > 0
