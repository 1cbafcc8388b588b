"""As-of status filters and city-wide summaries over the outage table.

All filters are plain predicates on one ``as_of`` literal, so Catalyst folds the
constant and pushes ``IsNotNull``/range tests down to the scan of a published
table. Summaries aggregate partially before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce import config
from cauce.operators.clean import province_key
from cauce.operators.merge import as_timestamp


def is_active(as_of, kind: str | None = None) -> Column:
    """Service interrupted at ``as_of``: exact state, start <= as_of <= end."""
    t = as_timestamp(as_of)
    cond = ((F.col("state") == config.STATE_INTERRUPTED)
            & (F.col("start_at") <= t) & (t <= F.col("end_at")))
    if kind is not None:
        cond = cond & (F.col("kind") == kind)
    return F.coalesce(cond, F.lit(False))


def is_unplanned_active(as_of) -> Column:
    return is_active(as_of, config.KIND_UNPLANNED)


def is_planned_in_progress(as_of) -> Column:
    return is_active(as_of, config.KIND_PLANNED)


def is_upcoming_in_month(as_of) -> Column:
    """Planned and starting from ``as_of`` to the end of its calendar month."""
    t = as_timestamp(as_of)
    month_end = F.to_timestamp_ntz(F.date_add(F.last_day(t), 1))
    cond = ((F.col("kind") == config.KIND_PLANNED)
            & (F.col("start_at") >= t) & (F.col("start_at") < month_end))
    return F.coalesce(cond, F.lit(False))


def active_at(df: DataFrame, as_of, kind: str | None = None) -> DataFrame:
    return df.filter(is_active(as_of, kind))


def unplanned_active(df: DataFrame, as_of) -> DataFrame:
    return df.filter(is_unplanned_active(as_of))


def planned_in_progress(df: DataFrame, as_of) -> DataFrame:
    return df.filter(is_planned_in_progress(as_of))


def upcoming_in_month(df: DataFrame, as_of) -> DataFrame:
    return df.filter(is_upcoming_in_month(as_of))


def with_geometry(df: DataFrame) -> DataFrame:
    return df.filter(F.col("geometry").isNotNull())


def region_flag(df: DataFrame) -> DataFrame:
    """One row: whether any row carries a department at all."""
    return df.agg(F.coalesce(F.max(F.col("department_key") != ""), F.lit(False))
                  .alias("_has_departments"))


def with_region_flag(df: DataFrame, departments=config.REGION_DEPARTMENTS) -> DataFrame:
    """Adds ``_in_region``. The table-wide flag is a one-row aggregate joined on a
    constant key; a single row is always broadcast."""
    flag = region_flag(df).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(flag), "_k").drop("_k")
    return joined.withColumn(
        "_in_region",
        ~F.col("_has_departments") | F.col("department_key").isin(list(departments)),
    ).drop("_has_departments")


def scope_to_region(df: DataFrame, departments=config.REGION_DEPARTMENTS) -> DataFrame:
    """Keep the Lima region, but only when the table carries departments at all."""
    return with_region_flag(df, departments).filter("_in_region").drop("_in_region")


def current_or_upcoming(df: DataFrame, as_of) -> DataFrame:
    """Active rows tagged branch 1 and upcoming planned rows tagged branch 2."""
    branches = F.array_compact(F.array(F.when(is_active(as_of), 1),
                                       F.when(is_upcoming_in_month(as_of), 2)))
    return df.withColumn("branch", F.explode(branches))


def next_planned(df: DataFrame, as_of, k: int = 3) -> DataFrame:
    """The k soonest upcoming planned outages of the region (a top-k report)."""
    rows = upcoming_in_month(scope_to_region(df), as_of)
    top = rows.orderBy("start_at", "objectid").limit(k)
    w = Window.orderBy("start_at", "objectid")
    return top.select(F.row_number().over(w).alias("rank"), "objectid", "district", "start_at")


BUCKETS = ("unplanned_active", "planned_in_progress", "upcoming_in_month")


def bucket_flags(as_of) -> list[Column]:
    return [is_unplanned_active(as_of), is_planned_in_progress(as_of),
            is_upcoming_in_month(as_of)]


def _which_buckets(which: str) -> tuple[str, ...]:
    import unicodedata
    t = unicodedata.normalize("NFKD", which or "")
    t = "".join(c for c in t if not unicodedata.combining(c)).strip().upper()
    if t == "ACTIVAS":
        return BUCKETS[:2]
    if t == "PROGRAMADAS":
        return BUCKETS[2:]
    return BUCKETS


def bucketed(df: DataFrame, as_of, which: str = "ambas") -> DataFrame:
    """One row per (row, bucket it falls in); a row may fall in two buckets."""
    wanted = _which_buckets(which)
    tags = [F.when(flag, F.lit(name)) for name, flag in zip(BUCKETS, bucket_flags(as_of))
            if name in wanted]
    return (df.select("*", F.explode(F.array_compact(F.array(*tags))).alias("bucket")))


def status_overview(df: DataFrame, as_of, which: str = "ambas") -> DataFrame:
    """Per bucket and district: rows, bucket total, district count and rank."""
    b = bucketed(scope_to_region(df).select("district_key", "kind", "state", "start_at",
                                            "end_at", "department_key"), as_of, which)
    counts = b.groupBy("bucket", "district_key").agg(F.count(F.lit(1)).alias("rows"))
    return with_bucket_ranks(counts, ["bucket"])


def with_bucket_ranks(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Totals, district counts and ranks over (keys) of a per-district count table.

    The window runs over the already aggregated table, one row per district.
    """
    w = Window.partitionBy(*keys)
    wr = Window.partitionBy(*keys).orderBy(F.col("rows").desc(), F.col("district_key"))
    return counts.select(
        *keys, "district_key", "rows",
        F.sum("rows").over(w).cast("bigint").alias("bucket_total"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("bucket_districts"),
        F.row_number().over(wr).alias("rank"),
    )


def diagnostics(df: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """One-row health report of the table at ``as_of``."""
    from cauce.operators.merge import eligible_runs

    flagged = with_region_flag(df)
    scope = F.col("_in_region")
    stats = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("geometry").isNotNull()).alias("with_geometry"),
        F.count_if(F.col("geometry").isNull()).alias("without_geometry"),
        F.count_distinct(F.when(F.col("province_key") != "", F.col("province_key")))
        .alias("provinces"),
        F.count_distinct(F.when(F.col("district_key") != "", F.col("district_key")))
        .alias("districts"),
        F.count_if(scope & is_active(as_of)).alias("active"),
        F.count_if(scope & is_unplanned_active(as_of)).alias("unplanned_active"),
        F.count_if(scope & is_planned_in_progress(as_of)).alias("planned_in_progress"),
        F.count_if(scope & is_upcoming_in_month(as_of)).alias("upcoming_in_month"),
    )
    latest = eligible_runs(runs, as_of).agg(
        F.max_by(F.struct("run_id", "fetched_at", "run_utc"),
                 F.struct("fetched_at", "run_id")).alias("r"))
    out = stats.withColumn("_k", F.lit(1)).join(
        F.broadcast(latest.withColumn("_k", F.lit(1))), "_k")
    return out.select(
        as_timestamp(as_of).alias("as_of"), "total_rows", "with_geometry",
        "without_geometry", "provinces", "districts", "active", "unplanned_active",
        "planned_in_progress", "upcoming_in_month",
        F.col("r.run_id").alias("latest_run_id"),
        F.col("r.fetched_at").alias("latest_fetched_at"),
        F.col("r.run_utc").alias("utc_flag"),
    )


def list_provinces(df: DataFrame, scoped: bool = False) -> DataFrame:
    src = scope_to_region(df) if scoped else df
    keys = src.select("province_key").filter(F.col("province_key") != "").distinct()
    return keys.select(F.row_number().over(Window.orderBy("province_key")).alias("pos"),
                       "province_key")


def list_districts(df: DataFrame, province: str | None = None) -> DataFrame:
    src = df
    if province is not None:
        key = province_key(F.lit(province))
        src = src.filter(F.col("province_key") == key)
    keys = src.select("district_key").filter(F.col("district_key") != "").distinct()
    return keys.select(F.row_number().over(Window.orderBy("district_key")).alias("pos"),
                       "district_key")



# ---------------------------------------------------------------- reference SQL (DuckDB)
def _scoped_sql(as_of: str) -> str:
    from cauce.operators.clean import current_outages_sql

    cur = current_outages_sql(as_of)
    return (f"(SELECT c.* FROM {cur} c WHERE NOT (SELECT coalesce(bool_or(department_key <> ''), "
            f"false) FROM {cur}) OR c.department_key IN ('LIMA', 'CALLAO'))")


def _flags_sql(as_of: str) -> dict[str, str]:
    t = f"TIMESTAMP '{as_of}'"
    active = (f"state = 'SERVICIO INTERRUMPIDO' AND start_at <= {t} AND {t} <= end_at")
    return {
        "unplanned_active": f"{active} AND kind = 'IMPREVISTA'",
        "planned_in_progress": f"{active} AND kind = 'PROGRAMADA'",
        "upcoming_in_month": (f"kind = 'PROGRAMADA' AND start_at >= {t} AND start_at < "
                              f"CAST(last_day({t}) AS TIMESTAMP) + INTERVAL 1 DAY"),
    }


def status_overview_sql(as_of: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{b}' AS bucket, district_key FROM {_scoped_sql(as_of)} WHERE {cond}"
        for b, cond in _flags_sql(as_of).items())
    return (
        "SELECT bucket, district_key, rows, sum(rows) OVER (PARTITION BY bucket) AS bucket_total, "
        "count(*) OVER (PARTITION BY bucket) AS bucket_districts, CAST(row_number() OVER "
        "(PARTITION BY bucket ORDER BY rows DESC, district_key) AS INTEGER) AS rank FROM "
        f"(SELECT bucket, district_key, count(*) AS rows FROM ({parts}) GROUP BY ALL)")


def next_planned_sql(as_of: str, k: int = 3) -> str:
    from cauce.operators.clean import current_outages_sql

    cond = _flags_sql(as_of)["upcoming_in_month"]
    return (
        "SELECT CAST(row_number() OVER (ORDER BY start_at, objectid) AS INTEGER) AS rank, "
        "objectid, district, start_at FROM (SELECT s.objectid, s.district, s.start_at FROM "
        f"{_scoped_sql(as_of)} s WHERE {cond} ORDER BY start_at, objectid LIMIT {k})")


def list_provinces_sql(as_of: str) -> str:
    from cauce.operators.clean import current_outages_sql

    return ("SELECT CAST(row_number() OVER (ORDER BY province_key) AS INTEGER) AS pos, "
            f"province_key FROM (SELECT DISTINCT province_key FROM {current_outages_sql(as_of)} "
            "WHERE province_key <> '')")


def list_districts_sql(as_of: str) -> str:
    from cauce.operators.clean import current_outages_sql

    return ("SELECT CAST(row_number() OVER (ORDER BY district_key) AS INTEGER) AS pos, "
            f"district_key FROM (SELECT DISTINCT district_key FROM {current_outages_sql(as_of)} "
            "WHERE district_key <> '')")


_REPORT_AS_OF = "2026-07-15 12:00:00"
# The packaged reports at their reporting instant.
STATUS_OVERVIEW_SQL = status_overview_sql(_REPORT_AS_OF)
NEXT_PLANNED_SQL = next_planned_sql(_REPORT_AS_OF)
LIST_PROVINCES_SQL = list_provinces_sql(_REPORT_AS_OF)
LIST_DISTRICTS_SQL = list_districts_sql(_REPORT_AS_OF)
