"""Rings examined many at a time, against the closer look at one shape."""

import random

from cauce.functions import geometry as G
from cauce.functions import rings, udfs


def test_batches_of_shapes_are_repaired_as_single_ones():
    rnd = random.Random(11)
    blobs = [None, b"", b"\x01\x03"]
    for _ in range(2000):
        ring = [(float(rnd.randint(0, 9)), float(rnd.randint(0, 9))) for _ in range(rnd.randint(2, 8))]
        blobs.append(G.encode_wkb([[ring + [ring[0]] * (rnd.random() < 0.9)]]))
    assert udfs.repair_all(blobs) == [udfs._repair_one(blob) for blob in blobs]


def test_only_rings_without_contacts_are_plainly_valid():
    square, bow = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)], [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]
    (rows, xy), = rings.single_rings([G.encode_wkb([[square]]), None, G.encode_wkb([[bow]])])
    assert rows.tolist() == [0, 2] and rings.plainly_valid(xy).tolist() == [True, False]
