"""Cleaning raw feed rows into the fixed outage table.

Every step is a narrow projection, so preparing a run never shuffles: the only
join is with the run log, which is small enough for Spark to broadcast after
checking its size (``spark.sql.autoBroadcastJoinThreshold``; a sort-merge join
otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce import config
from cauce.functions.text import place_key, sql_key, sql_strip, strip_ws
from cauce.functions.udfs import repair_geometry_udf
from cauce.session import ship_package, spread


class SchemaError(ValueError):
    """Raised before any job starts when required raw columns are missing."""


# Raw feed column -> clean name.
RENAMES = {
    "provincia": "province",
    "distrito": "district",
    "localidad": "locality",
    "sector": "sector",
    "eps": "provider",
    "tipo_de_interrupci_n": "kind",
    "situacion": "state",
    "clasificacion": "cause_class",
    "motivo_de_interrupci_n": "cause",
    "detalle_de_motivo": "detail",
    "acciones_correctivas": "actions",
    "tiempo_total": "duration_text",
}
TEXT_COLUMNS = list(RENAMES.values())
START_COLUMN = "fecha_de_inicio"
# Estimated-end column of the newer export form, then of the older form.
END_COLUMNS = ("fecha_estimada_de_restablecimie", "fecha_estimada_restablecimiento")
REQUIRED = list(RENAMES) + [START_COLUMN]

CLEAN_COLUMNS = [
    "objectid", "run_id", "province", "district", "locality", "sector", "provider", "kind",
    "state", "cause_class", "cause", "detail", "actions", "duration_text", "start_at",
    "end_at", "connections", "zone", "province_key", "district_key", "department",
    "department_key", "geometry",
]

def _hours() -> Column:
    """The Lima offset from UTC as an interval."""
    return F.expr(f"INTERVAL {config.LOCAL_UTC_OFFSET_HOURS} HOURS")


def missing_columns(columns: list[str]) -> list[str]:
    present = set(columns)
    missing = [c for c in REQUIRED if c not in present]
    if not any(c in present for c in END_COLUMNS):
        missing.append(" or ".join(END_COLUMNS))
    return missing


def check_schema(df: DataFrame) -> None:
    missing = missing_columns(df.columns)
    if missing:
        raise SchemaError("missing required raw columns: " + ", ".join(missing))


def conform_schema(raw: DataFrame) -> DataFrame:
    """Rename raw columns to clean names; fail naming every missing required one.

    Values are untouched: ``start_raw`` and ``end_raw`` keep the raw type, and
    ``end_raw`` takes the newer-form end column first.
    """
    check_schema(raw)
    cols = set(raw.columns)
    ends = [F.col(c) for c in END_COLUMNS if c in cols]
    keep = [c for c in ("objectid", "run_id") if c in cols]
    return raw.select(
        *keep,
        *[F.col(src).alias(dst) for src, dst in RENAMES.items()],
        F.col(START_COLUMN).alias("start_raw"),
        (F.coalesce(*ends) if len(ends) > 1 else ends[0]).alias("end_raw"),
        (F.col("departamento") if "departamento" in cols
         else F.lit(None).cast("string")).alias("department"),
        *[c for c in ("geometry", "n_de_conexiones_afectadas") if c in cols],
    )


def run_flags(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.col("times_in_utc").alias("run_utc"))


def to_local(ts: Column, run_utc: Column) -> Column:
    """Lima wall clock: minus the offset unless the run says times are already local."""
    shifted = ts - _hours()
    return F.when(run_utc == F.lit(False), ts).otherwise(shifted)


def localize_timestamps(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Start and estimated end in Lima wall clock according to each run's flag."""
    conf = conform_schema(raw).join(run_flags(runs), "run_id", "left")
    return conf.select(
        "objectid", "run_id", "run_utc",
        to_local(F.col("start_raw"), F.col("run_utc")).alias("start_at"),
        to_local(F.col("end_raw"), F.col("run_utc")).alias("end_at"),
    )


def clean_text(raw: DataFrame) -> DataFrame:
    """Strip edge whitespace from the twelve text columns and the department."""
    conf = conform_schema(raw)
    return conf.select(
        "objectid", "run_id",
        *[strip_ws(F.col(c).cast("string")).alias(c) for c in TEXT_COLUMNS + ["department"]],
    )


def province_key(c: Column, aliases: dict[str, str] | None = None) -> Column:
    aliases = config.PROVINCE_ALIASES if aliases is None else aliases
    key = place_key(c)
    if not aliases:
        return key
    amap = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(amap, key), key)


def place_keys(raw: DataFrame) -> DataFrame:
    conf = conform_schema(raw)
    return conf.select(
        "objectid", "run_id",
        province_key(F.col("province")).alias("province_key"),
        place_key(F.col("district")).alias("district_key"),
        place_key(F.col("department")).alias("department_key"),
    )


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def connections_value(c: Column) -> Column:
    t = strip_ws(c.cast("string"))
    number = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def coerce_connections(raw: DataFrame) -> DataFrame:
    cols = set(raw.columns)
    src = (F.col("n_de_conexiones_afectadas") if "n_de_conexiones_afectadas" in cols
           else F.lit(None).cast("string"))
    return raw.select("objectid", "run_id", connections_value(src).alias("connections"))


def zone_value(locality: Column, sector: Column, district: Column) -> Column:
    """Zone a resident recognises: a named locality or sector, else 'sector N de D',
    else the district, else 'tu zona'."""
    loc = strip_ws(F.coalesce(locality.cast("string"), F.lit("")))
    sec = strip_ws(F.coalesce(sector.cast("string"), F.lit("")))
    dist = strip_ws(F.coalesce(district.cast("string"), F.lit("")))
    dkey = place_key(dist)

    def named(v: Column) -> Column:
        return (v != "") & ~v.rlike("^[0-9]+$") & (place_key(v) != dkey)

    def digits(v: Column) -> Column:
        return v.rlike("^[0-9]+$")

    numbered = F.when(digits(loc), loc).when(digits(sec), sec)
    return (
        F.when(named(loc), loc)
        .when(named(sec), sec)
        .when(numbered.isNotNull() & (dist != ""),
              F.concat(F.lit("sector "), numbered, F.lit(" de "), dist))
        .when(dist != "", dist)
        .otherwise(F.lit("tu zona"))
    )


def zone_label(raw: DataFrame) -> DataFrame:
    conf = conform_schema(raw)
    return conf.select(
        "objectid", "run_id",
        zone_value(F.col("locality"), F.col("sector"), F.col("district")).alias("zone"),
    )


def repair_geometry(raw: DataFrame) -> DataFrame:
    """Valid WKB covering each shape's even-odd set; empty or zero-area gives null.

    Rows are never dropped; ``status`` says what happened.
    """
    ship_package(raw.sparkSession)
    fixed = repair_geometry_udf(F.col("geometry"))
    return spread(raw).select("objectid", "run_id", fixed.alias("g")).select(
        "objectid", "run_id", "g.geometry", "g.status", "g.xmin", "g.ymin", "g.xmax", "g.ymax")


# Conformed source columns each clean column is computed from.
SOURCES = {
    **{c: [c] for c in TEXT_COLUMNS},
    "start_at": ["start_raw"], "end_at": ["end_raw"],
    "connections": ["n_de_conexiones_afectadas"],
    "zone": ["locality", "sector", "district"],
    "province_key": ["province"], "district_key": ["district"],
    "department": ["department"], "department_key": ["department"],
    "geometry": ["geometry"],
}


def sources_of(columns: list[str]) -> list[str]:
    """Conformed columns needed to compute the given clean columns."""
    out: list[str] = []
    for c in columns:
        for src in SOURCES.get(c, []):
            if src not in out:
                out.append(src)
    return out


def clean_columns(conf: DataFrame, repair: bool = True,
                  columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Clean-table columns from a conformed frame that also carries ``run_utc``;
    all 23, or ``objectid``, ``run_id`` and the requested ``columns``. Columns in ``keep``
    follow as they are."""
    wanted = [c for c in (columns or CLEAN_COLUMNS) if c not in ("objectid", "run_id")]
    cols = set(conf.columns)
    if repair and "geometry" in wanted:
        ship_package(conf.sparkSession)

    def col(name: str, kind: str = "string") -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(kind)

    builders = {
        **{c: (lambda c=c: strip_ws(col(c).cast("string"))) for c in TEXT_COLUMNS},
        "start_at": lambda: to_local(col("start_raw", "timestamp_ntz"), F.col("run_utc")),
        "end_at": lambda: to_local(col("end_raw", "timestamp_ntz"), F.col("run_utc")),
        "connections": lambda: connections_value(col("n_de_conexiones_afectadas")),
        "zone": lambda: zone_value(col("locality"), col("sector"), col("district")),
        "province_key": lambda: province_key(col("province")),
        "district_key": lambda: place_key(col("district")),
        "department": lambda: strip_ws(col("department").cast("string")),
        "department_key": lambda: place_key(col("department")),
        "geometry": lambda: (repair_geometry_udf(col("geometry", "binary")).getField("geometry")
                             if repair else col("geometry", "binary")),
    }
    return conf.select("objectid", "run_id", *[builders[c]().alias(c) for c in wanted], *(keep or []))


def repaired(table: DataFrame) -> DataFrame:
    """A clean table whose shapes are still as delivered, with them repaired."""
    ship_package(table.sparkSession)
    return table.withColumn("geometry", repair_geometry_udf(F.col("geometry"))["geometry"])


def prepare_outages(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Clean every raw row into the fixed 23-column outage table; row count kept."""
    conf = conform_schema(spread(raw)).join(run_flags(runs), "run_id", "left")
    return clean_columns(conf)



# ---------------------------------------------------------------- reference SQL (DuckDB)
_TEXT_SQL = ", ".join(f"{sql_strip(src)} AS {dst}" for src, dst in RENAMES.items())
_LOCAL_SQL = ("CASE WHEN t.times_in_utc = false THEN {c} "
              "ELSE {c} - INTERVAL 5 HOUR END")
_PROVINCE_KEY_SQL = ("CASE WHEN {k} IN ('LIM', 'VILLA EL SALVADOR') THEN 'LIMA' ELSE {k} END"
                     .format(k=sql_key("provincia")))

# Raw rows renamed, untouched.
CONFORM_SCHEMA_SQL = (
    "SELECT objectid, run_id, "
    + ", ".join(f"{src} AS {dst}" for src, dst in RENAMES.items())
    + ", fecha_de_inicio AS start_raw, "
    "coalesce(fecha_estimada_de_restablecimie, fecha_estimada_restablecimiento) AS end_raw, "
    "departamento AS department FROM outage_raw"
)

# Start and end in Lima wall clock by each run's time-zone flag.
LOCALIZE_TIMESTAMPS_SQL = (
    "SELECT r.objectid, r.run_id, t.times_in_utc AS run_utc, "
    + _LOCAL_SQL.format(c="r.fecha_de_inicio") + " AS start_at, "
    + _LOCAL_SQL.format(c="coalesce(r.fecha_estimada_de_restablecimie, "
                          "r.fecha_estimada_restablecimiento)")
    + " AS end_at FROM outage_raw r LEFT JOIN extract_runs t ON r.run_id = t.run_id"
)

# The twelve text columns and the department without edge whitespace.
CLEAN_TEXT_SQL = (f"SELECT objectid, run_id, {_TEXT_SQL}, {sql_strip('departamento')} "
                  "AS department FROM outage_raw")

# Search keys for province, district and department.
PLACE_KEYS_SQL = (f"SELECT objectid, run_id, {_PROVINCE_KEY_SQL} AS province_key, "
                  f"{sql_key('distrito')} AS district_key, "
                  f"{sql_key('departamento')} AS department_key FROM outage_raw")

# Affected connections as a plain decimal number.
COERCE_CONNECTIONS_SQL = (
    "SELECT objectid, run_id, CASE WHEN isfinite(n) THEN n END AS connections FROM ("
    "SELECT objectid, run_id, CASE WHEN regexp_full_match("
    + sql_strip("n_de_conexiones_afectadas")
    + ", '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST("
    + sql_strip("n_de_conexiones_afectadas") + " AS DOUBLE) END AS n FROM outage_raw)"
)

# Zone label from locality, sector and district.
ZONE_LABEL_SQL = (
    "SELECT objectid, run_id, CASE "
    "WHEN loc <> '' AND NOT regexp_full_match(loc, '[0-9]+') AND {kl} <> {kd} THEN loc "
    "WHEN sec <> '' AND NOT regexp_full_match(sec, '[0-9]+') AND {ks} <> {kd} THEN sec "
    "WHEN (regexp_full_match(loc, '[0-9]+') OR regexp_full_match(sec, '[0-9]+')) "
    "AND dist <> '' THEN 'sector ' || CASE WHEN regexp_full_match(loc, '[0-9]+') THEN loc "
    "ELSE sec END || ' de ' || dist "
    "WHEN dist <> '' THEN dist ELSE 'tu zona' END AS zone FROM (SELECT objectid, run_id, "
    "{sl} AS loc, {ss} AS sec, {sd} AS dist FROM outage_raw)"
).format(kl=sql_key("loc"), ks=sql_key("sec"), kd=sql_key("dist"),
         sl=sql_strip("coalesce(localidad, '')"), ss=sql_strip("coalesce(sector, '')"),
         sd=sql_strip("coalesce(distrito, '')"))


def current_outages_sql(as_of: str) -> str:
    """DuckDB: the current table at ``as_of`` (Lima), without geometry repair, as
    a sub-query with the clean column names used by status rules."""
    return (
        "(SELECT r.objectid, r.run_id, "
        + ", ".join(f"{sql_strip('r.' + src)} AS {dst}" for src, dst in RENAMES.items())
        + ", " + _LOCAL_SQL.format(c="r.fecha_de_inicio") + " AS start_at, "
        + _LOCAL_SQL.format(c="coalesce(r.fecha_estimada_de_restablecimie, "
                              "r.fecha_estimada_restablecimiento)") + " AS end_at, "
        + _PROVINCE_KEY_SQL.replace("provincia", "r.provincia") + " AS province_key, "
        + sql_key("r.distrito") + " AS district_key, "
        + sql_key("r.departamento") + " AS department_key "
        "FROM outage_raw r JOIN extract_runs t ON r.run_id = t.run_id "
        "WHERE t.status = 'ok' AND t.fetched_at <= TIMESTAMP '" + as_of + "' + INTERVAL 5 HOUR "
        "QUALIFY row_number() OVER (PARTITION BY r.objectid "
        "ORDER BY t.fetched_at DESC, r.run_id DESC) = 1)"
    )
