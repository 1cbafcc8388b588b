"""Newest usable export per request, checked against a direct search."""

import os

from cauce.plans import jobs
from cauce.sources import tables


def test_request_freshness_matches_direct_search(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r["request_id"]: r["snapshot_run_id"]
           for r in jobs.request_freshness(spark, folder).collect()}
    runs = [r for r in tables.extract_runs(spark, folder).collect() if r["status"] == "ok"]
    reqs = {r["request_id"]: r["received_at"] for r in tables.place_requests(spark, folder)
            .filter("channel in ('gps', 'click', 'typed', 'dropdown')").collect()}
    assert set(got) == set(reqs)
    for rid, t in reqs.items():
        usable = [r for r in runs if r["recorded_at"] <= t]
        want = max(usable, key=lambda r: (r["fetched_at"], r["run_id"]))["run_id"] \
            if usable else None
        assert got[rid] == want, rid
