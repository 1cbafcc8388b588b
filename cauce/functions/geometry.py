"""Planar polygon helpers used inside Arrow-batched UDFs.

Geometry is WKB (Polygon or MultiPolygon, x = longitude, y = latitude). The
covered set of a shape is the union over its parts of the points inside an odd
number of that part's rings. Everything that needs that set exactly (repair,
area, centroid, interior point) goes through a vertical slab decomposition:
between consecutive x-coordinates of vertices and edge crossings no two edges
cross, so each slab's covered set is a list of trapezoids.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict

Ring = list  # list of (x, y)
Part = list  # list of rings, shell first
Shape = list  # list of parts

_POLYGON = 3
_MULTIPOLYGON = 6


# ----------------------------------------------------------------------------
# WKB
# ----------------------------------------------------------------------------
def decode_wkb(blob: bytes | None) -> Shape | None:
    """Decode a WKB Polygon or MultiPolygon into parts of rings of (x, y)."""
    if blob is None:
        return None
    buf = bytes(blob)
    if len(buf) < 5:
        raise ValueError("WKB too short")

    def read_polygon(off: int) -> tuple[Part, int]:
        bo = "<" if buf[off] == 1 else ">"
        gtype = struct.unpack_from(bo + "I", buf, off + 1)[0] & 0xFFFF
        if gtype != _POLYGON:
            raise ValueError(f"expected polygon, got WKB type {gtype}")
        off += 5
        (nrings,) = struct.unpack_from(bo + "I", buf, off)
        off += 4
        rings = []
        for _ in range(nrings):
            (n,) = struct.unpack_from(bo + "I", buf, off)
            off += 4
            vals = struct.unpack_from(bo + f"{2 * n}d", buf, off)
            off += 16 * n
            rings.append(list(zip(vals[0::2], vals[1::2])))
        return rings, off

    bo = "<" if buf[0] == 1 else ">"
    gtype = struct.unpack_from(bo + "I", buf, 1)[0] & 0xFFFF
    if gtype == _POLYGON:
        part, _ = read_polygon(0)
        return [part]
    if gtype == _MULTIPOLYGON:
        (nparts,) = struct.unpack_from(bo + "I", buf, 5)
        off = 9
        parts = []
        for _ in range(nparts):
            part, off = read_polygon(off)
            parts.append(part)
        return parts
    raise ValueError(f"unsupported WKB type {gtype}")


def _polygon_bytes(part: Part) -> bytes:
    out = [struct.pack("<BII", 1, _POLYGON, len(part))]
    for ring in part:
        out.append(struct.pack("<I", len(ring)))
        flat = [v for p in ring for v in p]
        out.append(struct.pack(f"<{len(flat)}d", *flat))
    return b"".join(out)


def encode_wkb(shape: Shape, multi: bool | None = None) -> bytes:
    """Encode parts as a little-endian Polygon (one part) or MultiPolygon."""
    if multi is None:
        multi = len(shape) != 1
    if not multi:
        return _polygon_bytes(shape[0])
    return struct.pack("<BII", 1, _MULTIPOLYGON, len(shape)) + b"".join(
        _polygon_bytes(p) for p in shape
    )


def to_geojson(shape: Shape) -> dict:
    if len(shape) == 1:
        return {"type": "Polygon", "coordinates": [[list(p) for p in r] for r in shape[0]]}
    return {
        "type": "MultiPolygon",
        "coordinates": [[[list(p) for p in r] for r in part] for part in shape],
    }


def from_geojson(geom: dict | None) -> Shape | None:
    if geom is None:
        return None
    kind = geom.get("type")
    coords = geom.get("coordinates") or []
    if kind == "Polygon":
        return [[[tuple(p[:2]) for p in r] for r in coords]]
    if kind == "MultiPolygon":
        return [[[tuple(p[:2]) for p in r] for r in part] for part in coords]
    raise ValueError(f"unsupported GeoJSON geometry {kind}")


# ----------------------------------------------------------------------------
# Rings and segments
# ----------------------------------------------------------------------------
def _clean_ring(ring: Ring) -> Ring:
    """Closed ring without consecutive repeated vertices (last equals first)."""
    pts = []
    for p in ring:
        p = (float(p[0]), float(p[1]))
        if not pts or pts[-1] != p:
            pts.append(p)
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts.pop()
    if len(pts) < 3:
        return []
    return pts + [pts[0]]


def signed_area(ring: Ring) -> float:
    s = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def _segments(shape: Shape) -> list[tuple[int, tuple, tuple]]:
    segs = []
    for pi, part in enumerate(shape):
        for ring in part:
            r = _clean_ring(ring)
            for a, b in zip(r, r[1:]):
                if a != b:
                    segs.append((pi, a, b))
    return segs


def _cross(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _on_segment(p, a, b) -> bool:
    return (_cross(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def _intersection(a, b, c, d):
    """Intersection point of segments ab and cd if they cross at a single point."""
    r = (b[0] - a[0], b[1] - a[1])
    s = (d[0] - c[0], d[1] - c[1])
    den = r[0] * s[1] - r[1] * s[0]
    if den == 0:
        return None
    qp = (c[0] - a[0], c[1] - a[1])
    t = (qp[0] * s[1] - qp[1] * s[0]) / den
    u = (qp[0] * r[1] - qp[1] * r[0]) / den
    if t < 0 or t > 1 or u < 0 or u > 1:
        return None
    if t == 0:
        return a
    if t == 1:
        return b
    if u == 0:
        return c
    if u == 1:
        return d
    return (a[0] + t * r[0], a[1] + t * r[1])


def point_in_shape(x: float, y: float, shape: Shape) -> bool:
    """Strictly inside the covered set of a valid shape (edges and holes excluded)."""
    inside = False
    p = (x, y)
    for part in shape:
        for ring in part:
            r = _clean_ring(ring)
            for a, b in zip(r, r[1:]):
                if _on_segment(p, a, b):
                    return False
                if (a[1] > y) != (b[1] > y):
                    xi = a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                    if x < xi:
                        inside = not inside
    return inside


# ----------------------------------------------------------------------------
# Slab decomposition of the even-odd covered set
# ----------------------------------------------------------------------------
def trapezoids(shape: Shape) -> list[tuple[float, float, float, float, float, float]]:
    """Covered set as trapezoids (xa, xb, ya_lo, ya_hi, yb_lo, yb_hi), xa < xb."""
    segs = [(pi, a, b) if a[0] <= b[0] else (pi, b, a) for pi, a, b in _segments(shape)]
    segs = [s for s in segs if s[1][0] != s[2][0]]  # vertical edges bound no slab
    if not segs:
        return []
    xs = set()
    override: dict[tuple[int, float], float] = {}
    points: dict[float, list[float]] = defaultdict(list)
    for _, a, b in segs:
        xs.add(a[0])
        xs.add(b[0])
        points[a[0]].append(a[1])
        points[b[0]].append(b[1])

    def canonical(x: float, y: float) -> float:
        """One y per geometric point: crossings of three or more edges computed
        pairwise differ in the last bits, so reuse a known y within 1e-9."""
        for k in points[x]:
            if abs(k - y) <= 1e-9 * max(1.0, abs(y)):
                return k
        points[x].append(y)
        return y

    n = len(segs)
    for i in range(n):
        _, a, b = segs[i]
        for j in range(i + 1, n):
            _, c, d = segs[j]
            if b[0] < c[0] or d[0] < a[0]:
                continue
            p = _intersection(a, b, c, d)
            if p is not None:
                y = canonical(p[0], p[1])
                xs.add(p[0])
                override[(i, p[0])] = y
                override[(j, p[0])] = y
    xs = sorted(xs)
    # Known points by x (vertices and crossings), to snap interpolated values that
    # float arithmetic puts one ulp away from a point computed another way.
    known = points

    def y_at(i: int, x: float) -> float:
        _, a, b = segs[i]
        if x == a[0]:
            return a[1]
        if x == b[0]:
            return b[1]
        hit = override.get((i, x))
        if hit is not None:
            return hit
        y = a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
        for k in known.get(x, ()):
            if abs(k - y) <= 1e-9 * max(1.0, abs(y)):
                return k
        return y

    order = sorted(range(n), key=lambda i: segs[i][1][0])
    out = []
    active: list[int] = []
    k = 0
    for xa, xb in zip(xs, xs[1:]):
        while k < n and segs[order[k]][1][0] <= xa:
            active.append(order[k])
            k += 1
        active = [i for i in active if segs[i][2][0] >= xb]
        if not active:
            continue
        xm = (xa + xb) / 2.0
        cur = sorted(active, key=lambda i: (y_at(i, xm), y_at(i, xa) + y_at(i, xb)))
        parity: dict[int, int] = defaultdict(int)
        covered = 0
        start = None
        for i in cur:
            pi = segs[i][0]
            parity[pi] ^= 1
            covered += 1 if parity[pi] else -1
            if covered > 0 and start is None:
                start = i
            elif covered == 0 and start is not None:
                lo, hi = start, i
                t = (xa, xb, y_at(lo, xa), y_at(hi, xa), y_at(lo, xb), y_at(hi, xb))
                if (t[3] - t[2]) + (t[5] - t[4]) > 0:
                    out.append(t)
                start = None
    return out


def trapezoid_stats(traps) -> tuple[float, float, float]:
    """Area and first moments (sum of area times centroid x and y)."""
    area = mx = my = 0.0
    for xa, xb, a_lo, a_hi, b_lo, b_hi in traps:
        # split into two triangles: (xa,a_lo)(xb,b_lo)(xb,b_hi) and (xa,a_lo)(xb,b_hi)(xa,a_hi)
        for tri in (((xa, a_lo), (xb, b_lo), (xb, b_hi)), ((xa, a_lo), (xb, b_hi), (xa, a_hi))):
            (x1, y1), (x2, y2), (x3, y3) = tri
            ar = ((x2 - x1) * (y3 - y1) - (x3 - x1) * (y2 - y1)) / 2.0
            area += ar
            mx += ar * (x1 + x2 + x3) / 3.0
            my += ar * (y1 + y2 + y3) / 3.0
    return area, mx, my


def _boundary_rings(traps) -> list[Ring]:
    """Dissolve trapezoids into boundary rings with the covered set on the left."""
    edges: dict[tuple, int] = defaultdict(int)
    vertical: dict[float, list] = defaultdict(list)

    def add(p, q):
        if p == q:
            return
        if edges.get((q, p), 0) > 0:
            edges[(q, p)] -= 1
            if edges[(q, p)] == 0:
                del edges[(q, p)]
        else:
            edges[(p, q)] += 1

    for xa, xb, a_lo, a_hi, b_lo, b_hi in traps:
        add((xa, a_lo), (xb, b_lo))
        add((xb, b_hi), (xa, a_hi))
        if b_hi > b_lo:
            vertical[xb].append((b_lo, b_hi, 1))
        if a_hi > a_lo:
            vertical[xa].append((a_lo, a_hi, -1))
    for x, spans in vertical.items():
        ys = sorted({v for lo, hi, _ in spans for v in (lo, hi)})
        for y0, y1 in zip(ys, ys[1:]):
            net = sum(d for lo, hi, d in spans if lo <= y0 and y1 <= hi)
            if net > 0:
                add((x, y0), (x, y1))
            elif net < 0:
                add((x, y1), (x, y0))
    out_edges: dict[tuple, list] = defaultdict(list)
    for (p, q), cnt in edges.items():
        for _ in range(cnt):
            out_edges[p].append(q)
    rings = []
    while out_edges:
        start = next(iter(out_edges))
        ring = [start]
        prev = None
        cur = start
        while True:
            cands = out_edges.get(cur)
            if not cands:
                break
            if prev is None or len(cands) == 1:
                nxt = cands[0]
            else:
                back = math.atan2(prev[1] - cur[1], prev[0] - cur[0])

                def cw(q):
                    ang = (back - math.atan2(q[1] - cur[1], q[0] - cur[0])) % (2 * math.pi)
                    return ang if ang > 0 else 2 * math.pi

                nxt = min(cands, key=cw)
            cands.remove(nxt)
            if not cands:
                del out_edges[cur]
            ring.append(nxt)
            prev, cur = cur, nxt
            if cur == start and (start not in out_edges or prev is not None):
                if cur == start:
                    break
        if len(ring) >= 4 and ring[0] == ring[-1]:
            rings.extend(_split_pinches(ring))
    # A vertex where rings touch must stay, even when it lies on a straight run.
    seen: dict[tuple, int] = defaultdict(int)
    for r in rings:
        for p in r[:-1]:
            seen[p] += 1
    shared = {p for p, n in seen.items() if n > 1}
    rings = [_drop_collinear(r, shared) for r in rings]
    return [r for r in rings if len(r) >= 4]


def _split_pinches(ring: Ring) -> list[Ring]:
    """Cut a closed ring that passes through a vertex more than once into simple
    closed rings (a shell and the hole touching it, or two touching shells)."""
    out = []
    stack: list = []
    pos: dict = {}
    for p in ring:
        if p in pos:
            i = pos[p]
            loop = stack[i:] + [p]
            if len(loop) >= 4:
                out.append(loop)
            for q in stack[i + 1:]:
                del pos[q]
            stack = stack[:i + 1]
        else:
            pos[p] = len(stack)
            stack.append(p)
    return out


def _drop_collinear(ring: Ring, keep: set | None = None) -> Ring:
    keep = keep or set()
    pts = ring[:-1]
    changed = True
    while changed and len(pts) > 3:
        changed = False
        keep = []
        n = len(pts)
        for i in range(n):
            a, b, c = pts[i - 1], pts[i], pts[(i + 1) % n]
            if b not in keep and _cross(a, b, c) == 0 and (
                    (b[0] - a[0]) * (c[0] - b[0]) + (b[1] - a[1]) * (c[1] - b[1])) > 0:
                changed = True
                continue
            keep.append(b)
        if changed:
            pts = keep
    return pts + [pts[0]]


def _assemble(rings: list[Ring]) -> Shape:
    shells = [r for r in rings if signed_area(r) > 0]
    holes = [r for r in rings if signed_area(r) < 0]
    parts = [[s] for s in shells]
    areas = [signed_area(s) for s in shells]
    for h in holes:
        (x1, y1), (x2, y2) = h[0], h[1]
        mx, my = (x1 + x2) / 2.0, (y1 + y2) / 2.0
        best = None
        for i, s in enumerate(shells):
            if point_in_shape(mx, my, [[s]]) and (best is None or areas[i] < areas[best]):
                best = i
        if best is not None:
            parts[best].append(h)
    return parts


def is_valid(shape: Shape) -> bool:
    """OGC validity, conservatively: closed rings, no edge contacts between
    non-adjacent edges, holes inside their shell, parts apart."""
    if not shape:
        return False
    all_segs = []
    for pi, part in enumerate(shape):
        if not part:
            return False
        for ri, ring in enumerate(part):
            if len(ring) < 4 or tuple(ring[0]) != tuple(ring[-1]):
                return False
            r = [(float(x), float(y)) for x, y in ring]
            if any(a == b for a, b in zip(r, r[1:])):
                return False
            if signed_area(r) == 0:
                return False
            m = len(r) - 1
            for k in range(m):
                all_segs.append((pi, ri, k, m, r[k], r[k + 1]))
    n = len(all_segs)
    for i in range(n):
        pi, ri, k, m, a, b = all_segs[i]
        for j in range(i + 1, n):
            pj, rj, l_, m2, c, d = all_segs[j]
            if max(a[0], b[0]) < min(c[0], d[0]) or max(c[0], d[0]) < min(a[0], b[0]):
                continue
            if max(a[1], b[1]) < min(c[1], d[1]) or max(c[1], d[1]) < min(a[1], b[1]):
                continue
            adjacent = pi == pj and ri == rj and (abs(k - l_) == 1 or abs(k - l_) == m - 1)
            if adjacent:
                # consecutive edges may share only their common vertex
                if _cross(a, b, c) == 0 and _cross(a, b, d) == 0:
                    shared = b if b in (c, d) else a
                    other = d if c == shared else c
                    far = a if shared == b else b
                    if ((far[0] - shared[0]) * (other[0] - shared[0])
                            + (far[1] - shared[1]) * (other[1] - shared[1])) > 0:
                        return False
                continue
            hit = None if {a, b} & {c, d} else _intersection(a, b, c, d)
            if hit is not None:
                # different rings may touch at a shared vertex, never cross
                if (pi, ri) != (pj, rj) and (hit in (a, b) or hit in (c, d)):
                    continue
                return False
            if _cross(a, b, c) == 0 and _cross(a, b, d) == 0:
                axis = 0 if abs(b[0] - a[0]) >= abs(b[1] - a[1]) else 1
                lo = max(min(a[axis], b[axis]), min(c[axis], d[axis]))
                hi = min(max(a[axis], b[axis]), max(c[axis], d[axis]))
                if hi > lo or (hi == lo and (pi, ri) == (pj, rj)):
                    return False
    for part in shape:
        shell = [(float(x), float(y)) for x, y in part[0]]
        for hole in part[1:]:
            # a hole may touch its shell at a vertex, so test the middle of an edge
            mx = (float(hole[0][0]) + float(hole[1][0])) / 2.0
            my = (float(hole[0][1]) + float(hole[1][1])) / 2.0
            if not point_in_shape(mx, my, [[shell]]):
                return False
            for other in part[1:]:
                if other is not hole and point_in_shape(mx, my, [[other]]):
                    return False
    for i, pa in enumerate(shape):
        for j, pb in enumerate(shape):
            if i == j:
                continue
            # parts may nest only inside another part's hole (an island in a lake)
            if any(point_in_shape(float(x), float(y), [pb]) for x, y in pa[0][:-1]):
                return False
    return True


def repair(shape: Shape | None) -> tuple[Shape | None, str]:
    """Valid shape covering the same even-odd set, and a status word."""
    if shape is None:
        return None, "null"
    if not any(any(len(r) for r in part) for part in shape):
        return None, "dropped"
    if is_valid(shape):
        return shape, "valid"
    traps = trapezoids(shape)
    area, _, _ = trapezoid_stats(traps)
    if not traps or area <= 0:
        return None, "dropped"
    parts = _assemble(_boundary_rings(traps))
    if not parts:
        return None, "dropped"
    return parts, "repaired"


def bounds(shape: Shape) -> tuple[float, float, float, float]:
    xs = [p[0] for part in shape for r in part for p in r]
    ys = [p[1] for part in shape for r in part for p in r]
    return min(xs), min(ys), max(xs), max(ys)


def edges(shape: Shape) -> tuple[list, list, list, list]:
    """Edges of all rings as four parallel coordinate lists."""
    x1, y1, x2, y2 = [], [], [], []
    for part in shape:
        for ring in part:
            r = _clean_ring(ring)
            for a, b in zip(r, r[1:]):
                x1.append(a[0])
                y1.append(a[1])
                x2.append(b[0])
                y2.append(b[1])
    return x1, y1, x2, y2


def clip_to_box(shape: Shape, x0: float, y0: float, x1: float, y1: float) -> list[Ring]:
    """Rings of a valid shape clipped to a box (Sutherland-Hodgman per ring).

    Clipping each ring on its own keeps the even-odd covered set inside the box.
    """
    def clip(ring, inside, cut):
        out = []
        if not ring:
            return out
        prev = ring[-1]
        for cur in ring:
            if inside(cur):
                if not inside(prev):
                    out.append(cut(prev, cur))
                out.append(cur)
            elif inside(prev):
                out.append(cut(prev, cur))
            prev = cur
        return out

    def cut_x(xc):
        return lambda p, q: (xc, p[1] + (q[1] - p[1]) * (xc - p[0]) / (q[0] - p[0]))

    def cut_y(yc):
        return lambda p, q: (p[0] + (q[0] - p[0]) * (yc - p[1]) / (q[1] - p[1]), yc)

    res = []
    for part in shape:
        for ring in part:
            r = _clean_ring(ring)[:-1]
            r = clip(r, lambda p: p[0] >= x0, cut_x(x0))
            r = clip(r, lambda p: p[0] <= x1, cut_x(x1))
            r = clip(r, lambda p: p[1] >= y0, cut_y(y0))
            r = clip(r, lambda p: p[1] <= y1, cut_y(y1))
            if len(r) >= 3:
                res.append(r + [r[0]])
    return res
