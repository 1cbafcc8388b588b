"""The record history reads back as the current table of any moment; counts add up."""

import os

from pyspark.sql import functions as F

from cauce.operators import merge
from cauce.operators.clean import CLEAN_COLUMNS
from cauce.plans import jobs
from cauce.session import materialize
from cauce.sources import tables


def test_history_at_a_moment_is_the_current_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    raw, runs = tables.outage_raw(spark, folder), tables.extract_runs(spark, folder)
    history = materialize(jobs.outage_history(spark, folder))
    fetched = sorted(r[0] for r in runs.filter("status = 'ok'").select("fetched_at").collect())
    columns = [c for c in CLEAN_COLUMNS if c != "run_id"]
    for moment in (fetched[len(fetched) // 2], fetched[-1]):
        at = F.lit(moment).cast("timestamp_ntz")
        valid = history.filter((F.col("valid_from") <= at)
                               & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        want = merge.merge_current_outages(raw, runs, at - F.expr("INTERVAL 5 HOURS"))
        assert sorted(valid.select(*columns).collect(), key=str) == sorted(
            want.select(*columns).collect(), key=str)


def test_readings_add_up_to_all_messages(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    messages = (tables.chat_messages(spark, folder).filter("role = 'user'")
                .select("message_id").distinct().count())
    rows = jobs.compare_extractions(spark, folder).collect()
    assert sum(r["messages"] for r in rows) == messages
    assert {r["reading"] for r in rows} <= {"valid", "unusable", "none"}
    assert all((r["same_district"] is None) == (r["reading"] != "valid") for r in rows)
