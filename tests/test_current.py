"""The stored current table equals one merge of all runs, however they arrive."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cauce.operators import merge
from cauce.plans import jobs
from cauce.sources import commits, current, tables


def rows(table):
    return sorted(map(str, table.select(*jobs.clean.CLEAN_COLUMNS).collect()))


def test_runs_merged_in_any_order_equal_one_merge(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "MOST_CHANGE_SETS", 3)
    folder = os.path.join(data_dir, "odd")
    raw, runs = tables.outage_raw(spark, folder), tables.extract_runs(spark, folder)
    ids = [r[0] for r in runs.select("run_id").collect()]
    random.Random(4).shuffle(ids)
    root = str(tmp_path)
    for k in range(5):
        current.merge_runs(raw, runs.where(F.col("run_id").isin(ids[k::5])), root, jobs.REPORT_AS_OF, 4)
    want = rows(merge.merge_current_outages(raw, runs, jobs.REPORT_AS_OF))
    assert rows(current.read_table(spark, root)) == want
    number, entry = commits.latest(spark, root)
    assert number == 6 and len(entry["changes"]) == 1  # written anew once on the way
    assert current.merge_runs(raw, runs, root, jobs.REPORT_AS_OF) == 0
    assert commits.latest(spark, root)[0] == number
    current.compact(spark, root)
    assert rows(current.read_table(spark, root)) == want


def test_a_failed_merge_leaves_the_table_as_it_was(spark, data_dir, tmp_path, monkeypatch):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    raw, runs = tables.outage_raw(spark, folder), tables.extract_runs(spark, folder)
    early = runs.where("fetched_at < '2026-06-20'")
    current.merge_runs(raw, early, root)
    before = rows(current.read_table(spark, root))
    monkeypatch.setattr(commits, "commit", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
    with pytest.raises(OSError):
        current.merge_runs(raw, runs, root)
    monkeypatch.undo()
    assert rows(current.read_table(spark, root)) == before
    assert current.merge_runs(raw, runs, root) > 0
    assert rows(current.read_table(spark, root)) == rows(merge.merge_current_outages(raw, runs, "2100-01-01 00:00:00"))


def test_only_one_writer_commits(spark, tmp_path):
    root = str(tmp_path)
    assert commits.latest(spark, root) == (0, {})
    assert commits.commit(spark, root, 0, {"a": [1, None]}) == 1
    with pytest.raises(commits.CommitConflict):
        commits.commit(spark, root, 0, {"a": []})
    assert commits.latest(spark, root) == (1, {"a": [1, None]})
