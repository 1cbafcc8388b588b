"""Polygons of a single ring, examined many at a time.

Most shapes of a feed are such polygons and valid as they are. Those with the same number
of vertices lie in one array, so each test runs over all of them at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: How a little-endian WKB polygon of a single ring begins.
ONE_RING = b"\x01\x03\x00\x00\x00\x01\x00\x00\x00"
_HEAD = len(ONE_RING) + 4
#: Vertices that are examined at once.
_MOST = 1 << 16


def single_rings(blobs: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``blobs`` and coordinates (shape, vertex, axis) of the WKB polygons that
    have one ring of finite coordinates."""
    alike = defaultdict(list)
    for k, blob in enumerate(blobs):
        if blob is not None and blob[:len(ONE_RING)] == ONE_RING:
            vertices = int.from_bytes(blob[len(ONE_RING):_HEAD], "little")
            if vertices and len(blob) == _HEAD + 16 * vertices:
                alike[vertices].append(k)
    for vertices, found in alike.items():
        step = max(1, _MOST // vertices)
        for start in range(0, len(found), step):
            rows = np.array(found[start:start + step])
            data = np.frombuffer(b"".join(blobs[k] for k in rows), np.uint8).reshape(len(rows), -1)
            xy = np.ascontiguousarray(data[:, _HEAD:]).view("<f8").reshape(len(rows), vertices, 2)
            finite = np.isfinite(xy).all((1, 2))
            yield rows[finite], xy[finite]


def plainly_valid(xy: np.ndarray) -> np.ndarray:
    """Which rings are closed, have an area, and edges that meet only at the vertex between
    them. It takes the steps of :func:`cauce.functions.geometry.is_valid` in the same order;
    rings with contacts that need a closer look count as not plainly valid."""
    x, y = xy[:, :, 0], xy[:, :, 1]
    edges = xy.shape[1] - 1
    if edges < 3:
        return np.zeros(len(xy), bool)
    ax, ay, bx, by = x[:, :-1], y[:, :-1], x[:, 1:], y[:, 1:]
    good = (x[:, 0] == x[:, -1]) & (y[:, 0] == y[:, -1]) & ~((ax == bx) & (ay == by)).any(1)
    area = np.zeros(len(xy))
    for k in range(edges):
        area += ax[:, k] * by[:, k] - bx[:, k] * ay[:, k]
    good &= area != 0
    left, right, low, high = np.minimum(ax, bx), np.maximum(ax, bx), np.minimum(ay, by), np.maximum(ay, by)
    rx, ry = bx - ax, by - ay
    with np.errstate(all="ignore"):
        for apart in range(1, edges):
            i, j = np.s_[:, :edges - apart], np.s_[:, apart:]
            near = (right[i] >= left[j]) & (right[j] >= left[i]) & (high[i] >= low[j]) & (high[j] >= low[i])
            if not near.any():
                continue
            qx, qy = ax[j] - ax[i], ay[j] - ay[i]
            level = (rx[i] * qy - ry[i] * qx == 0) & (rx[i] * (by[j] - ay[i]) - ry[i] * (bx[j] - ax[i]) == 0)
            if apart in (1, edges - 1):
                good &= ~(near & level).any(1)
                continue
            turn = rx[i] * ry[j] - ry[i] * rx[j]
            t, u = (qx * ry[j] - qy * rx[j]) / turn, (qx * ry[i] - qy * rx[i]) / turn
            meet = (turn != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
            for px, py in ((ax, ay), (bx, by)):
                for ox, oy in ((ax, ay), (bx, by)):
                    meet |= (px[i] == ox[j]) & (py[i] == oy[j])
            good &= ~(near & (meet | level)).any(1)
    return good


def ring_bounds(xy: np.ndarray) -> np.ndarray:
    """Smallest x and y, then largest x and y of each ring."""
    return np.concatenate([xy.min(1), xy.max(1)], 1)
