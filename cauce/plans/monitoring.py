"""Monitoring views over the audit and the refresh: what the guardrails caught each
day, and how fresh the outage data was when each request arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators import sessions


def alert_summary(report: DataFrame, turns: DataFrame) -> DataFrame:
    """Per message day (UTC) and guardrail: turns flagged, and their share of the
    day's turns. The all-clear row counts as guardrail 'todos'."""
    day = turns.select("turn_id", F.to_date("turn_sent_at").alias("day"))
    per_day = day.groupBy("day").agg(F.count(F.lit(1)).alias("turns"))
    flagged = (report.join(day, "turn_id")
               .groupBy("day", "guardrail").agg(F.count_distinct("turn_id").alias("flagged")))
    return flagged.join(per_day, "day").select(
        "day", "guardrail", "flagged", "turns",
        F.round(F.col("flagged") / F.col("turns"), 4).alias("share"))


def request_freshness(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per locating request: the newest 'ok' run recorded by its arrival, and how
    many minutes old that run's export was."""
    req = (requests.filter(F.col("channel").isin("gps", "click", "typed", "dropdown"))
           .dropDuplicates(["request_id"]))
    newest = sessions.newest_run_at(req.select("request_id", F.col("received_at").alias("t")),
                                    runs)
    fetched = runs.select(F.col("run_id").alias("snapshot_run_id"), "fetched_at")
    j = req.select("request_id", "channel", "received_at").join(newest, "request_id", "left")
    j = j.join(fetched, "snapshot_run_id", "left")
    lag = (F.unix_micros(F.to_timestamp("received_at"))
           - F.unix_micros(F.to_timestamp("fetched_at"))) / F.lit(60_000_000)
    return j.select("request_id", "channel", "received_at", "snapshot_run_id", "fetched_at",
                    F.round(lag, 1).alias("age_minutes"))
