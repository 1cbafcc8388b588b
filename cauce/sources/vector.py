"""GeoPackage and Shapefile exports, decoded in parallel across files, and
the drop-folder reader that picks the newest export by extension.

The ``binaryFile`` source lists and ships each file to one task; the task
decodes it with the standard library (``sqlite3`` for GeoPackage, ``struct`` and
``zipfile`` for Shapefile) and emits rows, so many files decode at once and no
file passes through the Spark driver.
"""

from __future__ import annotations

import io
import json
import os
import sqlite3
import struct
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions import geometry as G
from cauce.session import ship_package

# Extensions the drop-folder reader considers, and the reader of each.
CANDIDATE_EXTENSIONS = (".parquet", ".gpkg", ".geojson", ".shp", ".csv", ".gdb")

_ROWS_TYPE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
])


def _gpkg_wkb(blob: bytes | None) -> bytes | None:
    """WKB inside a GeoPackage geometry blob (skip the 'GP' header and envelope)."""
    if blob is None:
        return None
    b = bytes(blob)
    if b[:2] != b"GP":
        return b
    flags = b[3]
    env = (flags >> 1) & 0x07
    size = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get(env, 0)
    if flags & 0x10:
        return None
    return b[8 + size:]


def decode_gpkg(content: bytes) -> list[tuple[dict, bytes | None]]:
    con = sqlite3.connect(":memory:")
    con.deserialize(content)
    rows = []
    try:
        tables = con.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features'"
                             ).fetchall()
        for (table,) in tables:
            geom_col = con.execute("SELECT column_name FROM gpkg_geometry_columns WHERE "
                                   "table_name = ?", (table,)).fetchone()
            geom_col = geom_col[0] if geom_col else "geom"
            cur = con.execute(f'SELECT * FROM "{table}"')
            names = [d[0] for d in cur.description]
            for values in cur:
                rec = dict(zip(names, values))
                rows.append(({k: v for k, v in rec.items() if k != geom_col},
                             _gpkg_wkb(rec.get(geom_col))))
    finally:
        con.close()
    return rows


def short_names(columns: list[str]) -> dict[str, str]:
    """Shapefile field names of columns: their first 10 characters, or 8 and a number
    where an earlier column has the same ones."""
    out: dict[str, str] = {}
    for c in columns:
        tries = [c[:10], *(f"{c[:8]}_{k}" for k in range(1, 10))]
        out[c] = next(t for t in tries if t not in out.values())
    return out


def _read_dbf(data: bytes) -> list[dict]:
    n, header_len, record_len = struct.unpack_from("<IHH", data, 4)
    fields = []
    off = 32
    while data[off] != 0x0D:
        name = data[off:off + 11].split(b"\x00")[0].decode("latin-1")
        ftype = chr(data[off + 11])
        # Text fields over 255 bytes keep the high byte where numbers have their decimals.
        width = data[off + 16] + (data[off + 17] << 8 if ftype == "C" else 0)
        fields.append((name, ftype, width))
        off += 32
    out = []
    pos = header_len
    for _ in range(n):
        rec = data[pos:pos + record_len]
        pos += record_len
        if rec[:1] == b"*":
            continue
        vals = {}
        p = 1
        for name, ftype, width in fields:
            raw = rec[p:p + width].decode("utf-8", errors="replace")
            raw = raw.rstrip(" ") if ftype == "C" else raw.strip()
            p += width
            vals[name] = None if raw == "" else raw
        out.append(vals)
    return out


def _read_shp(data: bytes) -> list[bytes | None]:
    """Polygon records as WKB: clockwise rings are shells, the others holes of the
    shell that contains them."""
    out = []
    pos = 100
    while pos + 8 <= len(data):
        _, length = struct.unpack_from(">ii", data, pos)
        body = data[pos + 8:pos + 8 + 2 * length]
        pos += 8 + 2 * length
        (stype,) = struct.unpack_from("<i", body, 0)
        if stype == 0:
            out.append(None)
            continue
        nparts, npoints = struct.unpack_from("<ii", body, 36)
        starts = list(struct.unpack_from(f"<{nparts}i", body, 44))
        pts_off = 44 + 4 * nparts
        coords = struct.unpack_from(f"<{2 * npoints}d", body, pts_off)
        pts = list(zip(coords[0::2], coords[1::2]))
        rings = [pts[s:e] for s, e in zip(starts, starts[1:] + [npoints])]
        shells = [r for r in rings if G.signed_area(r) <= 0]
        holes = [r for r in rings if G.signed_area(r) > 0]
        parts = [[s] for s in shells]
        for h in holes:
            for part in parts:
                if G.point_in_shape(h[0][0], h[0][1], [[part[0]]]) or len(parts) == 1:
                    part.append(h)
                    break
        out.append(G.encode_wkb(parts) if parts else None)
    return out


def decode_shapefile(shp: bytes, dbf: bytes) -> list[tuple[dict, bytes | None]]:
    return list(zip(_read_dbf(dbf), _read_shp(shp)))


def _unzipped(content: bytes) -> tuple[bytes, bytes]:
    """The shapes and the attributes inside a zipped Shapefile."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = {os.path.splitext(n)[1].lower(): n for n in zf.namelist()}
        return zf.read(names[".shp"]), zf.read(names[".dbf"])


def _decode_files(pdf: pd.DataFrame) -> pd.DataFrame:
    """Decode one export: a file, or a Shapefile's ``.shp`` with the ``.dbf`` beside it."""
    files = {path: bytes(content) for path, content in zip(pdf["path"], pdf["content"])}
    path = next((p for p in files if not p.lower().endswith(".dbf")), None)
    if path is None:  # attributes without shapes are no export
        return pd.DataFrame([], columns=["source_file", "record", "geometry"])
    low = path.lower()
    if low.endswith(".gpkg"):
        rows = decode_gpkg(files[path])
    elif low.endswith(".zip"):
        rows = decode_shapefile(*_unzipped(files[path]))
    else:
        sidecar = next((p for p in files if p != path), None)
        if sidecar is None:
            raise ValueError(f"{path}: its .dbf file is missing")
        rows = decode_shapefile(files[path], files[sidecar])
    name = os.path.basename(path)
    return pd.DataFrame([(name, json.dumps(rec, default=str, ensure_ascii=False), wkb) for rec, wkb in rows],
                        columns=["source_file", "record", "geometry"])


def read_vector_files(spark: SparkSession, path: str | list[str], columns: list[str],
                      types: dict[str, str] | None = None) -> DataFrame:
    """Every GeoPackage and Shapefile, zipped or with its sidecar files, under ``path`` as
    one table.

    Attribute names are matched to ``columns``, in a Shapefile by their ``short_names``. ``types`` casts columns from text.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.{gpkg,GPKG,shp.zip,SHP.ZIP,shp,SHP,dbf,DBF}").load(path)
             .select("path", "content", F.regexp_replace("path", r"(?i)\.(shp|dbf)$", "").alias("export")))
    decoded = files.groupBy("export").applyInPandas(_decode_files, _ROWS_TYPE)
    rec = F.from_json(F.col("record"), T.MapType(T.StringType(), T.StringType()))
    fields = [F.coalesce(rec.getItem(c), rec.getItem(short)).alias(c)
              for c, short in short_names(columns).items()]
    out = decoded.select(*fields, "geometry", "source_file")
    for c, t in (types or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    return out


def newest_candidate(spark: SparkSession, folder: str) -> str:
    """Path of the supported export with the newest modification time (ties: the
    greatest name). Fails naming the folder when there is none."""
    listing = (spark.read.format("binaryFile").load(folder)
               .select("path", "modificationTime"))
    low = F.lower(F.col("path"))
    ok = F.lit(False)
    for ext in CANDIDATE_EXTENSIONS:
        ok = ok | low.endswith(ext)
    best = listing.filter(ok).agg(F.max_by("path", F.struct("modificationTime", "path"))
                                  .alias("p")).first()
    if best is None or best["p"] is None:
        raise FileNotFoundError(f"no supported outage export in {folder}")
    return best["p"]


def read_latest_drop(spark: SparkSession, folder: str, columns: list[str],
                     types: dict[str, str] | None = None) -> DataFrame:
    """Read the newest export in a drop folder with the reader its extension names."""
    from cauce.sources import readers

    path = newest_candidate(spark, folder)
    low = path.lower()
    name = os.path.basename(path)
    if low.endswith(".parquet"):
        df = readers.read_geoparquet(spark, path).drop("crs")
    elif low.endswith(".csv"):
        df = readers.read_csv_source(spark, path)
    elif low.endswith(".geojson"):
        df = readers.read_geojson(spark, path, columns)
    elif low.endswith(".gpkg"):
        df = read_vector_files(spark, path, columns).drop("source_file")
    elif low.endswith(".shp"):
        df = read_vector_files(spark, [path, path[:-4] + ".[dD][bB][fF]"], columns).drop("source_file")
    else:
        raise ValueError(f"{path}: format not supported by this reader")
    for c, t in (types or {}).items():
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast(t))
    # A file without any shape may have no binary column.
    binary = isinstance(df.schema["geometry"].dataType, T.BinaryType)
    shape = F.col("geometry") if binary else F.lit(None).cast("binary").alias("geometry")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in columns], shape, F.lit(name).alias("source_file"))
