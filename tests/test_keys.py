"""Each job keeps its key unique on tables with nulls, repeated rows and keys."""

import os

import pytest

from cauce.plans import jobs

KEYS = {
    "merge_current_outages": ["objectid"],
    "current_or_upcoming": ["objectid", "branch"],
    "status_overview": ["bucket", "district_key"],
    "list_districts": ["district_key"],
    "locate_points": ["request_id", "objectid"],
    "resolve_names": ["district_text"],
    "locate_requests": ["request_id"],
    "traffic_light": ["request_id"],
    "current_details": ["request_id", "bucket", "rank"],
    "planned_details": ["request_id", "bucket", "rank"],
    "tanker_mentions": ["request_id"],
    "parse_requests": ["message_id"],
    "merge_extractions": ["message_id"],
    "attach_evidence": ["turn_id"],
    "review_replies": ["turn_id"],
    "review_report": ["turn_id", "pos"],
    "pair_tool_calls": ["message_id"],
    "location_changes": ["request_id"],
    "carry_location": ["turn_id"],
    "timezone_canary": ["run_id"],
    "ingest_profile": ["run_id"],
    "overview_per_snapshot": ["run_id", "bucket", "district_key"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    rows = df.select(*KEYS[name]).collect()
    assert len(rows) == len(set(tuple(r) for r in rows)), name
