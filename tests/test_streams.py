"""Streams equal their batch jobs, including after a rerun on the same state."""

import collections
import os
import tempfile

from cauce.plans import jobs


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_refresh_stream_equals_batch_and_survives_rerun(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="refresh-stream-")
    streamed = _bag(jobs.refresh_stream(spark, folder, root))
    batch = _bag(jobs.run_snapshots(spark, folder))
    assert streamed == batch
    again = _bag(jobs.refresh_stream(spark, folder, root))
    assert again == batch


def test_status_stream_one_answer_per_request(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="status-stream-")
    rows = jobs.status_stream(spark, folder, root).collect()
    ids = [r["request_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["light"] for r in rows} <= {"alert", "ok", "warn"}
