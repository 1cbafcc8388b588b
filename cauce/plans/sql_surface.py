"""The lookup, detail, tanker and overview queries as named SQL table functions.

``register`` materialises the per-request results of one reporting instant as
temporary views and defines temporary SQL table functions over them, so analysts
can write ``SELECT * FROM request_status(30000000001)`` or
``SELECT * FROM city_overview('activas')``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.operators import lookup, status

FUNCTIONS = {
    "request_status": (
        "(req BIGINT) RETURNS TABLE (request_id BIGINT, outcome STRING, light STRING, "
        "without_water BIGINT, upcoming_in_month BIGINT) "
        "RETURN SELECT request_id, outcome, light, without_water, upcoming_in_month "
        "FROM cauce_traffic_light WHERE request_id = req"),
    "request_matches": (
        "(req BIGINT) RETURNS TABLE (request_id BIGINT, path STRING, outcome STRING, "
        "matches BIGINT, district STRING) RETURN SELECT request_id, path, outcome, matches, "
        "district FROM cauce_locations WHERE request_id = req"),
    "current_outages_for": (
        "(req BIGINT) RETURNS TABLE (bucket STRING, rank INT, objectid BIGINT, zone STRING, "
        "cause STRING, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, bucket_total BIGINT) "
        "RETURN SELECT bucket, rank, objectid, zone, cause, start_at, end_at, bucket_total "
        "FROM cauce_current_details WHERE request_id = req"),
    "planned_outages_for": (
        "(req BIGINT) RETURNS TABLE (bucket STRING, rank INT, objectid BIGINT, zone STRING, "
        "cause STRING, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, bucket_total BIGINT) "
        "RETURN SELECT bucket, rank, objectid, zone, cause, start_at, end_at, bucket_total "
        "FROM cauce_planned_details WHERE request_id = req"),
    "tankers_for": (
        "(req BIGINT) RETURNS TABLE (outcome STRING, mentions ARRAY<STRING>) "
        "RETURN SELECT outcome, mentions FROM cauce_tankers WHERE request_id = req"),
    "city_overview": (
        "(which STRING) RETURNS TABLE (bucket STRING, district_key STRING, rows BIGINT, "
        "bucket_total BIGINT, bucket_districts BIGINT, rank INT) "
        "RETURN SELECT bucket, district_key, rows, bucket_total, bucket_districts, rank "
        "FROM cauce_overview WHERE upper(which) = 'AMBAS' OR which IS NULL "
        "OR (upper(which) = 'ACTIVAS' AND bucket <> 'upcoming_in_month') "
        "OR (upper(which) = 'PROGRAMADAS' AND bucket = 'upcoming_in_month') "
        "OR upper(which) NOT IN ('ACTIVAS', 'PROGRAMADAS')"),
}


def register(spark: SparkSession, outages: DataFrame, requests: DataFrame, as_of) -> list[str]:
    """Register views of one reporting instant and the table functions over them."""
    locations, m = lookup.locate_at(requests, outages, as_of)
    counts = lookup.status_counts(locations, m, as_of)
    outages.createOrReplaceTempView("cauce_outages")
    locations.createOrReplaceTempView("cauce_locations")
    lookup.traffic_light(counts).createOrReplaceTempView("cauce_traffic_light")
    lookup.current_details(locations, m, as_of).createOrReplaceTempView("cauce_current_details")
    lookup.planned_details(locations, m, as_of).createOrReplaceTempView("cauce_planned_details")
    lookup.tanker_mentions(locations, m, as_of).createOrReplaceTempView("cauce_tankers")
    status.status_overview(outages, as_of).createOrReplaceTempView("cauce_overview")
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return sorted(FUNCTIONS)
