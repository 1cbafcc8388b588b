"""Arrow-batched UDFs: the only places where rows pass through Python.

Each wraps a small per-row helper from ``cauce.functions.geometry`` or the
standard library; Spark partitions and shuffles the work around them.
"""

from __future__ import annotations

import difflib
import json
import math
import re
import struct

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions import geometry as G
from cauce.functions import rings

REPAIR_TYPE = T.StructType([
    T.StructField("geometry", T.BinaryType()),
    T.StructField("status", T.StringType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])


def _repair_one(blob):
    try:
        shape = G.decode_wkb(blob)
    except (ValueError, IndexError, struct.error):  # no WKB polygon
        return None, ("null" if blob is None else "dropped"), None, None, None, None
    fixed, status = G.repair(shape)
    if fixed is None:
        return None, status, None, None, None, None
    out = bytes(blob) if status == "valid" else G.encode_wkb(fixed)
    x0, y0, x1, y1 = G.bounds(fixed)
    return out, status, x0, y0, x1, y1


def repair_all(blobs: list) -> list[tuple]:
    """Each shape repaired, its status and bounds. Plainly valid rings are told apart first,
    many at a time."""
    rows = [None] * len(blobs)
    for found, xy in rings.single_rings(blobs):
        for k, valid, box in zip(found.tolist(), rings.plainly_valid(xy).tolist(), rings.ring_bounds(xy).tolist()):
            if valid:
                rows[k] = (blobs[k], "valid", *box)
    return [_repair_one(blob) if row is None else row for row, blob in zip(rows, blobs)]


@F.pandas_udf(REPAIR_TYPE)
def _repair_geometry(geom: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(repair_all(geom.tolist()), columns=REPAIR_TYPE.names)


# Declared non-deterministic so that Catalyst neither copies the call into pushed-down
# filters nor inlines it twice: each row is repaired once per plan.
repair_geometry_udf = _repair_geometry.asNondeterministic()


BOUNDS_TYPE = T.StructType([T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")])


@F.pandas_udf(BOUNDS_TYPE)
def _bounds(geom: pd.Series) -> pd.DataFrame:
    blobs = geom.tolist()
    boxes = [None] * len(blobs)
    for found, xy in rings.single_rings(blobs):
        for k, box in zip(found.tolist(), rings.ring_bounds(xy).tolist()):
            boxes[k] = box
    return pd.DataFrame([box or G.bounds(G.decode_wkb(blob)) for box, blob in zip(boxes, blobs)], columns=BOUNDS_TYPE.names)


bounds_udf = _bounds.asNondeterministic()


@F.pandas_udf(T.StringType())
def geojson_geometry_udf(geom: pd.Series) -> pd.Series:
    out = []
    for g in geom:
        out.append(None if g is None else json.dumps(G.to_geojson(G.decode_wkb(g))))
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.DoubleType())
def spelling_ratio_udf(option: pd.Series, name: pd.Series) -> pd.Series:
    """Ratcliff-Obershelp ratio of two strings, option first."""
    return pd.Series([difflib.SequenceMatcher(None, o, t, autojunk=False).ratio()
                      for o, t in zip(option, name)], dtype="float64")


EXTRACTION_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("intent", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("vulnerable", T.BooleanType()),
])

# Intents a structured reading may carry.
INTENTS = {"corte_actual", "corte_programado", "cisternas", "ubicacion", "saludo", "otro"}


_NUMERIC_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(v):
    """(valid, value) for a coordinate: a finite JSON number, a plain decimal
    number written as text, or null."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        try:
            f = float(v)
        except OverflowError:  # a whole number beyond the range of a double
            return False, None
        return (True, f) if math.isfinite(f) else (False, None)
    if isinstance(v, str) and _NUMERIC_TEXT.fullmatch(v.strip()):
        f = float(v)
        return (True, f) if math.isfinite(f) else (False, None)
    return False, None


def check_extraction(payload):
    """Validate a model's JSON reading of a message against the request schema."""
    bad = (False, None, None, None, None, None, None)
    if payload is None:
        return bad
    try:
        obj = json.loads(payload.strip())
    except (ValueError, RecursionError):
        return bad
    if not isinstance(obj, dict):
        return bad
    intent = obj.get("tipo_consulta")
    if not isinstance(intent, str) or intent not in INTENTS:
        return bad
    text = {}
    for key in ("distrito", "direccion"):
        v = obj.get(key)
        if v is not None and not isinstance(v, str):
            return bad
        text[key] = v
    nums = {}
    for key in ("lat", "lon"):
        ok, v = _number(obj.get(key))
        if not ok:
            return bad
        nums[key] = v
    vul = obj.get("caso_vulnerable", False)
    if not isinstance(vul, bool):
        return bad
    return True, intent, text["distrito"], text["direccion"], nums["lat"], nums["lon"], vul


@F.pandas_udf(EXTRACTION_TYPE)
def extraction_udf(payload: pd.Series) -> pd.DataFrame:
    rows = [check_extraction(p) for p in payload]
    return pd.DataFrame(rows, columns=[f.name for f in EXTRACTION_TYPE.fields])
