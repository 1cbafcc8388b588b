"""Export runs to the current outage table.

``merge_current_outages`` is an upsert expressed as one aggregation: for each
``objectid`` keep the row of the newest eligible run. ``max_by`` aggregates
partially before the shuffle, so a record that reappears in thousands of runs
sends one row per map task, not one per version. Cleaning (and the Python
geometry repair) then runs once per surviving record instead of once per raw row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce import config
from cauce.operators.clean import clean_columns, conform_schema, to_local

def _hours() -> Column:
    """The Lima offset from UTC as an interval."""
    return F.expr(f"INTERVAL {config.LOCAL_UTC_OFFSET_HOURS} HOURS")


def as_timestamp(as_of) -> Column:
    """A Lima wall-clock instant as a ``timestamp_ntz`` literal or column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def eligible_runs(runs: DataFrame, as_of=None) -> DataFrame:
    """Runs that prepared successfully and were fetched by ``as_of`` (Lima time)."""
    ok = runs.filter(F.col("status") == "ok")
    if as_of is not None:
        ok = ok.filter(F.col("fetched_at") <= as_timestamp(as_of) + _hours())
    return ok.select("run_id", "fetched_at", F.col("times_in_utc").alias("run_utc"))


def latest_versions(raw: DataFrame, runs: DataFrame, as_of=None,
                    columns: list[str] | None = None) -> DataFrame:
    """Conformed raw row of the newest eligible run per objectid, with ``run_utc``.

    ``columns`` limits the carried payload (clean names) so that a narrow question
    shuffles only what it needs.
    """
    conf = conform_schema(raw)
    if columns is not None:
        conf = conf.select("objectid", "run_id", *columns)
    joined = conf.join(eligible_runs(runs, as_of), "run_id")
    payload = [c for c in joined.columns if c != "objectid"]
    newest = joined.groupBy("objectid").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "run_id")).alias("r"))
    return newest.select("objectid", "r.*")


def merge_current_outages(raw: DataFrame, runs: DataFrame, as_of,
                          columns: list[str] | None = None, repair: bool = True) -> DataFrame:
    """Current outage table at ``as_of``: newest version of each record, cleaned.

    Runs add and update records, never delete them; failed and unknown runs
    never count. One row per objectid. With ``columns``, only those clean columns
    are computed, and only their sources travel through the merge shuffle.
    Without ``repair``, shapes stay as delivered.
    """
    from cauce.operators.clean import sources_of

    payload = None if columns is None else sources_of(columns)
    return clean_columns(latest_versions(raw, runs, as_of, payload), repair, columns)


def rolling_extract(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows each run's rolling window would export: still open at fetch time or
    started within ``window_days`` before it; compared in UTC."""
    conf = conform_schema(raw)
    r = runs.select("run_id", "fetched_at", "window_days",
                    F.col("times_in_utc").alias("run_utc"))
    joined = conf.join(r, "run_id")
    start_utc = to_local(F.col("start_raw"), F.col("run_utc")) + _hours()
    end_utc = to_local(F.col("end_raw"), F.col("run_utc")) + _hours()
    window_start = F.col("fetched_at") - F.make_dt_interval(F.col("window_days"))
    kept = joined.filter(
        F.coalesce(end_utc >= F.col("fetched_at"), F.lit(False))
        | F.coalesce(start_utc >= window_start, F.lit(False)))
    return clean_columns(kept)


def in_window(prepared: DataFrame, runs: DataFrame) -> DataFrame:
    """The prepared rows that each run's rolling window would export."""
    window = runs.select("run_id", "fetched_at", "window_days")
    fetched = F.col("fetched_at") - _hours()  # prepared times are Lima wall clock
    kept = F.coalesce(F.col("end_at") >= fetched, F.lit(False)) | F.coalesce(
        F.col("start_at") >= fetched - F.make_dt_interval(F.col("window_days")), F.lit(False))
    return prepared.join(window, "run_id").filter(kept).select(*prepared.columns)
