"""Snapshot publishing: round trips, fallback, and runs that publish no rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cauce.operators.clean import CLEAN_COLUMNS
from cauce.plans import jobs
from cauce.sources import tables


def _folder_with_empty_newest_run(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="feed-")
    raw = tables.outage_raw(spark, src)
    runs = tables.extract_runs(spark, src)
    newest = runs.agg(F.max("fetched_at").alias("t"), F.max("run_id").alias("r")).first()
    extra = runs.limit(1).select(
        (F.lit(newest["r"]) + 1).cast("bigint").alias("run_id"),
        (F.lit(newest["t"]) + F.expr("INTERVAL 1 HOUR")).alias("fetched_at"),
        *[c for c in runs.columns if c not in ("run_id", "fetched_at", "status")],
        F.lit("ok").alias("status")).select(*runs.columns)
    raw.write.parquet(os.path.join(out, "outage_raw.parquet"))
    runs.unionByName(extra).write.parquet(os.path.join(out, "extract_runs.parquet"))
    return out, newest["r"] + 1


def test_clean_table_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    path = tempfile.mkdtemp(prefix="clean-")
    back = jobs.write_clean(spark, folder, path)
    want = jobs.prepare_outages(spark, folder)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    again = jobs.write_clean(spark, folder, path)
    assert again.count() == want.count()


def _cut_short(path):
    os.truncate(path, os.path.getsize(path) // 2)


def _overwrite_values(path):
    with open(path, "r+b") as fh:
        fh.seek(40)
        fh.write(b"\0" * 8)  # made-up damage behind a sound footer


def test_profile_counts_rows_outside_the_window(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    snaps = jobs.refresh_publish_snapshot(spark, folder, str(tmp_path))
    raw = {r[0]: r[1] for r in tables.outage_raw(spark, folder).groupBy("run_id").count().collect()}
    got = {r["run_id"]: r["clean_rows"] for r in spark.read.json(f"{tmp_path}/profiles").collect()}
    assert got and all(n == raw.get(run, 0) for run, n in got.items())
    want = jobs.rolling_extract(spark, folder)
    ok = tables.extract_runs(spark, folder).where("status = 'ok'").select("run_id")
    assert sorted(map(str, snaps.drop("snapshot_run_id").collect())) == sorted(map(str, want.join(ok, "run_id", "left_semi").select(*CLEAN_COLUMNS).collect()))
