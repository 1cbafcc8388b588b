"""Packaged jobs: each reads the feed tables from one folder and returns a DataFrame.

Every job has the signature ``(spark, folder, ...)``; extra keyword arguments
(the reporting instant ``as_of`` above all) default to the values the packaged
reports use. Jobs never collect data: they return lazy plans for the caller to
write or show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.operators import clean, merge, status
from cauce.session import materialize
from cauce.sources import tables

# Reporting instant of the packaged jobs, Lima wall clock. Pass ``as_of`` to override.
REPORT_AS_OF = "2026-07-15 12:00:00"


# Clean columns the status summaries read.
STATUS_COLUMNS = ["district", "kind", "state", "start_at", "end_at", "province_key",
                  "district_key", "department_key"]

# Clean columns that name resolution reads.
PLACE_COLUMNS = ["province_key", "district_key"]


def stored_outages(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, root: str | None = None) -> DataFrame:
    """The stored current table with all usable runs of ``folder`` merged into it.

    ``root`` names a table that outlives the application; runs that arrived since the last
    call are merged first. Without it, the jobs of one application share a table for each
    state of the folder and each ``as_of``."""
    import hashlib

    from cauce.session import work_dir
    from cauce.sources import current

    raw, runs = tables.outage_raw(spark, folder), tables.extract_runs(spark, folder)
    if root is None:
        state = [str(as_of), *tables.fingerprint(spark, folder, "outage_raw"), *tables.fingerprint(spark, folder, "extract_runs")]
        name = hashlib.sha256("|".join(state).encode()).hexdigest()[:24]
        root = work_dir(spark, f"current/{spark.sparkContext.applicationId}/{name}")
    current.merge_runs(raw, runs, root, as_of)
    return current.read_table(spark, root).select(*clean.CLEAN_COLUMNS)


def current_outages(spark: SparkSession, folder: str, as_of=REPORT_AS_OF,
                    columns: list[str] | None = None) -> DataFrame:
    """Current outages from the stored table; all columns, or ids and ``columns``."""
    table = stored_outages(spark, folder, as_of)
    return table if columns is None else table.select(
        "objectid", "run_id", *[c for c in columns if c not in ("objectid", "run_id")])


# ---------------------------------------------------------------- ingest
def prepare_outages(spark, folder):
    return clean.prepare_outages(tables.outage_raw(spark, folder),
                                 tables.extract_runs(spark, folder))


def conform_schema(spark, folder):
    return clean.conform_schema(tables.outage_raw(spark, folder)).drop(
        "geometry", "n_de_conexiones_afectadas")


def localize_timestamps(spark, folder):
    return clean.localize_timestamps(tables.outage_raw(spark, folder),
                                     tables.extract_runs(spark, folder))


def clean_text(spark, folder):
    return clean.clean_text(tables.outage_raw(spark, folder))


def place_keys(spark, folder):
    return clean.place_keys(tables.outage_raw(spark, folder))


def coerce_connections(spark, folder):
    return clean.coerce_connections(tables.outage_raw(spark, folder))


def zone_label(spark, folder):
    return clean.zone_label(tables.outage_raw(spark, folder))


def repair_geometry(spark, folder):
    return clean.repair_geometry(tables.outage_raw(spark, folder))


def merge_current_outages(spark, folder, as_of=REPORT_AS_OF):
    return current_outages(spark, folder, as_of)


def rolling_extract(spark, folder):
    return merge.rolling_extract(tables.outage_raw(spark, folder),
                                 tables.extract_runs(spark, folder))


# ---------------------------------------------------------------- status
def active_at(spark, folder, as_of=REPORT_AS_OF, kind=None):
    return status.active_at(current_outages(spark, folder, as_of), as_of, kind)


def unplanned_active(spark, folder, as_of=REPORT_AS_OF):
    return status.unplanned_active(current_outages(spark, folder, as_of), as_of)


def planned_in_progress(spark, folder, as_of=REPORT_AS_OF):
    return status.planned_in_progress(current_outages(spark, folder, as_of), as_of)


def upcoming_in_month(spark, folder, as_of=REPORT_AS_OF):
    return status.upcoming_in_month(current_outages(spark, folder, as_of), as_of)


def scope_to_region(spark, folder, as_of=REPORT_AS_OF):
    return status.scope_to_region(current_outages(spark, folder, as_of))


def with_geometry(spark, folder, as_of=REPORT_AS_OF):
    return status.with_geometry(current_outages(spark, folder, as_of))


def current_or_upcoming(spark, folder, as_of=REPORT_AS_OF):
    return status.current_or_upcoming(current_outages(spark, folder, as_of), as_of)


def next_planned(spark, folder, as_of=REPORT_AS_OF, k=3):
    cur = current_outages(spark, folder, as_of, STATUS_COLUMNS)
    return status.next_planned(cur, as_of, k)


def status_overview(spark, folder, as_of=REPORT_AS_OF, which="ambas"):
    cur = current_outages(spark, folder, as_of, STATUS_COLUMNS)
    return status.status_overview(cur, as_of, which)


def diagnostics(spark, folder, as_of=REPORT_AS_OF):
    cur = current_outages(spark, folder, as_of, STATUS_COLUMNS + ["geometry"])
    return status.diagnostics(cur, tables.extract_runs(spark, folder), as_of)


def list_provinces(spark, folder, as_of=REPORT_AS_OF, scoped=False):
    return status.list_provinces(current_outages(spark, folder, as_of, STATUS_COLUMNS), scoped)


def list_districts(spark, folder, as_of=REPORT_AS_OF, province=None):
    return status.list_districts(current_outages(spark, folder, as_of, STATUS_COLUMNS),
                                 province)


# ---------------------------------------------------------------- lookup
def _lookup_inputs(spark, folder, as_of):
    from cauce.operators import lookup

    outages = current_outages(spark, folder, as_of)
    return outages, *lookup.locate_at(tables.place_requests(spark, folder), outages, as_of)


def in_coverage(spark, folder):
    from cauce.operators import geo

    return geo.in_coverage(tables.place_requests(spark, folder))


def locate_points(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import geo

    return geo.locate_points(tables.place_requests(spark, folder),
                             current_outages(spark, folder, as_of))


def modal_district(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import geo

    return geo.modal_district(geo.point_requests(tables.place_requests(spark, folder)),
                              current_outages(spark, folder, as_of))


def district_anchor(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import geo

    return geo.district_anchor(current_outages(spark, folder, as_of))


def resolve_names(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import places

    return places.resolve_names(tables.place_requests(spark, folder),
                                current_outages(spark, folder, as_of, PLACE_COLUMNS))


def locate_districts(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import places

    return places.locate_districts(tables.place_requests(spark, folder),
                                   current_outages(spark, folder, as_of, PLACE_COLUMNS))


def locate_requests(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import lookup

    locations = lookup.locate_requests(tables.place_requests(spark, folder), current_outages(spark, folder, as_of))
    return locations.select("request_id", "path", "outcome", "matches", "district")


def status_counts(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import lookup

    _, locations, m = _lookup_inputs(spark, folder, as_of)
    return lookup.status_counts(locations, m, as_of).drop("outcome")


def _lights(requests, outages, as_of):
    """The status light of location requests, whichever batch or table they come from."""
    from cauce.operators import lookup

    locations, m = lookup.locate_at(requests, outages, as_of)
    return lookup.traffic_light(lookup.status_counts(locations, m, as_of))


def traffic_light(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import lookup

    _, locations, m = _lookup_inputs(spark, folder, as_of)
    return lookup.traffic_light(lookup.status_counts(locations, m, as_of))


def current_details(spark, folder, as_of=REPORT_AS_OF, k=5):
    from cauce.operators import lookup

    _, locations, m = _lookup_inputs(spark, folder, as_of)
    return lookup.current_details(locations, m, as_of, k)


def planned_details(spark, folder, as_of=REPORT_AS_OF, k=5):
    from cauce.operators import lookup

    _, locations, m = _lookup_inputs(spark, folder, as_of)
    return lookup.planned_details(locations, m, as_of, k)


def tanker_mentions(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import lookup

    _, locations, m = _lookup_inputs(spark, folder, as_of)
    return lookup.tanker_mentions(locations, m, as_of)


def map_layers(spark, folder, as_of=REPORT_AS_OF, k=50, path=None):
    """The features of every request's map, also written as one FeatureCollection per
    request to ``path`` (a job folder by default)."""
    from cauce.operators import geo, lookup
    from cauce.session import job_dir

    outages, locations, m = _lookup_inputs(spark, folder, as_of)
    layers = materialize(lookup.map_layers(locations, m, geo.district_anchor(outages), as_of, k))
    lookup.write_feature_collections(layers, path or job_dir(spark, "maps"))
    return layers


# ---------------------------------------------------------------- messages
def _districts(spark, folder, as_of):
    return materialize(current_outages(spark, folder, as_of).select("district_key").distinct())


def extract_coordinates(spark, folder):
    from cauce.operators import text

    return text.extract_coordinates(tables.chat_messages(spark, folder))


def extract_address(spark, folder):
    from cauce.operators import text

    return text.extract_address(tables.chat_messages(spark, folder))


def flag_vulnerable(spark, folder):
    from cauce.operators import text

    return text.flag_vulnerable(tables.chat_messages(spark, folder))


def route_overview(spark, folder):
    from cauce.operators import text

    return text.route_overview(tables.chat_messages(spark, folder))


def message_text(spark, folder):
    from cauce.operators import text

    return text.message_text(tables.chat_messages(spark, folder))


def find_place_mentions(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import text

    return text.find_place_mentions(tables.chat_messages(spark, folder),
                                    _districts(spark, folder, as_of))


def classify_intent(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import text

    return text.classify_intent(tables.chat_messages(spark, folder),
                                _districts(spark, folder, as_of))


def parse_requests(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import text

    return text.parse_requests(tables.chat_messages(spark, folder),
                               _districts(spark, folder, as_of))


def merge_extractions(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import text

    parsed = parse_requests(spark, folder, as_of)
    return text.merge_extractions(parsed, tables.model_extractions(spark, folder))


def locate_message_coordinates(spark, folder, as_of=REPORT_AS_OF):
    from pyspark.sql import functions as F

    from cauce.operators import geo, text

    coords = text.extract_coordinates(tables.chat_messages(spark, folder)).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return geo.locate_coordinates(coords, current_outages(spark, folder, as_of))


# ---------------------------------------------------------------- reply audit
def _turns(spark, folder):
    from cauce.operators import audit

    return audit.turns(tables.chat_messages(spark, folder))


def pair_tool_calls(spark, folder):
    from cauce.operators import audit

    return audit.pair_tool_calls(tables.chat_messages(spark, folder))


def attach_evidence(spark, folder):
    from cauce.operators import audit

    return audit.attach_evidence(tables.chat_messages(spark, folder))


def flag_empty(spark, folder):
    from cauce.operators import audit

    return audit.flag_empty(_turns(spark, folder))


def flag_unsupported(spark, folder):
    from cauce.operators import audit

    return audit.flag_unsupported(_turns(spark, folder))


def unverified_phones(spark, folder):
    from cauce.operators import audit

    return audit.unverified_phones(_turns(spark, folder))


def unverified_dates(spark, folder):
    from cauce.operators import audit

    return audit.unverified_dates(_turns(spark, folder))


def add_priority_notice(spark, folder):
    from cauce.operators import audit

    return audit.add_priority_notice(_turns(spark, folder))


def add_closing(spark, folder):
    from cauce.operators import audit

    return audit.add_closing(_turns(spark, folder))


def review_replies(spark, folder):
    from cauce.operators import audit

    return audit.review_replies(_turns(spark, folder))


def review_report(spark, folder):
    from cauce.operators import audit

    return audit.review_report(audit.review_replies(_turns(spark, folder)))


# ---------------------------------------------------------------- sessions
def location_changes(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import sessions

    return sessions.location_changes(tables.place_requests(spark, folder),
                                     traffic_light(spark, folder, as_of))


def carry_location(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import sessions

    requests = tables.place_requests(spark, folder)
    changes = sessions.location_changes(requests)
    return sessions.carry_location(requests, tables.chat_messages(spark, folder),
                                   _districts(spark, folder, as_of), changes)


def turn_location_status(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import sessions

    messages = tables.chat_messages(spark, folder)
    carried = carry_location(spark, folder, as_of)
    history = materialize(sessions.record_history(tables.outage_raw(spark, folder),
                                                  tables.extract_runs(spark, folder)))
    return sessions.turn_location_status(materialize(carried), messages, history)


# ---------------------------------------------------------------- profile and publishing
def timezone_canary(spark, folder):
    from cauce.operators import profile

    return profile.timezone_canary(prepare_outages(spark, folder),
                                   tables.extract_runs(spark, folder))


def ingest_profile(spark, folder):
    from cauce.operators import profile

    return profile.ingest_profile(prepare_outages(spark, folder),
                                  tables.extract_runs(spark, folder))


def write_clean(spark, folder, path=None):
    """Prepare, write table and profile to ``path`` (a job folder by default) and
    return the table as read back."""
    from cauce.operators import profile
    from cauce.session import job_dir
    from cauce.sources import store

    path = path or job_dir(spark, "clean")
    prepared = prepare_outages(spark, folder)
    prof = profile.ingest_profile(prepared, tables.extract_runs(spark, folder))
    store.write_clean(prepared, prof, path)
    return store.read_clean(spark, path)


def run_snapshots(spark, folder):
    """Rows of every 'ok' run's snapshot: windowed, cleaned, tagged with the run."""
    return _snapshots(prepare_outages(spark, folder), tables.extract_runs(spark, folder))


def _snapshots(prepared, runs):
    from pyspark.sql import functions as F

    rows = merge.in_window(prepared, runs.filter(F.col("status") == "ok"))
    return rows.select(F.col("run_id").alias("snapshot_run_id"), *clean.CLEAN_COLUMNS)


def refresh_publish_snapshot(spark, folder, root=None):
    """The refresh job: publish every 'ok' run's snapshot (newest 30 kept) with the profile
    of all its rows, and return the rows of all snapshots before retention."""
    from pyspark.sql import functions as F

    from cauce.operators import profile
    from cauce.session import job_dir
    from cauce.sources import store

    root = root or job_dir(spark, "store")
    runs = tables.extract_runs(spark, folder)
    prepared = materialize(prepare_outages(spark, folder))
    snaps = _snapshots(prepared, runs)
    prof = profile.ingest_profile(prepared, runs.filter(F.col("status") == "ok"))
    store.write_snapshots(snaps, prof, runs, root)
    return snaps


def publish_snapshot(spark, folder, root=None, keep=30):
    """Publish each 'ok' run's prepared rows as a dated version in fetch order and
    report the retained versions."""
    from pyspark.sql import functions as F

    from cauce.session import job_dir
    from cauce.sources import store

    root = root or job_dir(spark, "published")
    runs = tables.extract_runs(spark, folder)
    ok = runs.filter(F.col("status") == "ok")
    # Versions older than the newest ``keep`` would be published and then expire,
    # so only the newest ``keep`` are written, oldest first.
    newest = (ok.orderBy(F.col("fetched_at").desc(), F.col("run_id").desc()).limit(keep)
              .select("run_id", F.date_format("fetched_at", "yyMMdd_HHmm").alias("stamp"))
              .collect())
    prepared = materialize(prepare_outages(spark, folder))
    retained = []
    for run_id, stamp in reversed(newest):
        retained = store.publish_snapshot(prepared.filter(F.col("run_id") == run_id), None,
                                          root, stamp, run_id, keep)
    counts = prepared.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    manifest = store.read_manifest(spark, root)
    latest = retained[0] if retained else None
    listed = spark.createDataFrame(
        [(v["stamp"], v["run_id"], k == latest) for k, v in manifest.items()],
        "stamp string, run_id bigint, is_latest boolean")
    return listed.join(counts, "run_id", "left").select(
        "stamp", "run_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "is_latest")


def overview_per_snapshot(spark, folder):
    from cauce.operators import history

    return history.overview_per_run(tables.outage_raw(spark, folder),
                                    tables.extract_runs(spark, folder))


# ---------------------------------------------------------------- streams
def refresh_stream(spark, folder, root=None):
    """Run the refresh stream over every run available now, then return the rows
    of all published snapshots."""
    import os

    from cauce.session import job_dir
    from cauce.streaming import streams

    root = root or job_dir(spark, "refresh_stream")
    q = streams.refresh_stream(spark, os.path.join(folder, "extract_runs.parquet"),
                               lambda session: tables.outage_raw(session, folder), root)
    q.awaitTermination()
    return streams.published_rows(spark, root)


def status_stream(spark, folder, root=None):
    import os

    from cauce.operators import sessions
    from cauce.session import job_dir
    from cauce.streaming import streams

    root = root or job_dir(spark, "status_stream")

    def exports(session):
        runs = tables.extract_runs(session, folder)
        history = sessions.record_history(tables.outage_raw(session, folder), runs, "recorded_at")
        return materialize(history), runs

    q = streams.status_stream(spark, os.path.join(folder, "place_requests.parquet"), exports, root)
    q.awaitTermination()
    return streams.answers(spark, root).select(
        "request_id", "snapshot_run_id", "outcome", "light", "without_water",
        "upcoming_in_month")


def session_stream(spark, folder, root=None, as_of=REPORT_AS_OF):
    import os

    from cauce.session import job_dir
    from cauce.streaming import streams

    root = root or job_dir(spark, "session_stream")
    outages = current_outages(spark, folder, as_of)
    q = streams.session_stream(spark, os.path.join(folder, "place_requests.parquet"),
                               os.path.join(folder, "chat_messages.parquet"),
                               _districts(spark, folder, as_of),
                               lambda requests: _lights(requests, outages, as_of), root)
    q.awaitTermination()
    return streams.latest_by_key(spark, os.path.join(root, "turns"), "turn_id").select(
        "turn_id", "session_id", "loc_kind", "lat", "lon", "district", "province", "set_seq")


# ---------------------------------------------------------------- reports and SQL surface
def render_reports(spark, folder, as_of=REPORT_AS_OF):
    """Evidence sentences for every locating request, plus the city-wide overview."""
    from pyspark.sql import functions as F

    from cauce.operators import lookup
    from cauce.plans import reports

    outages, locations, m = _lookup_inputs(spark, folder, as_of)
    requests = tables.place_requests(spark, folder)
    counts = lookup.status_counts(locations, m, as_of)
    located = locations.filter(F.col("outcome") == "located")
    names = requests.select("request_id", "district_text").dropDuplicates(["request_id"])
    parts = [
        reports.location_reports(locations, counts, names),
        reports.current_reports(located, lookup.current_details(locations, m, as_of)),
        reports.planned_reports(located, lookup.planned_details(locations, m, as_of)),
        reports.tanker_reports(lookup.tanker_mentions(locations, m, as_of)),
        reports.overview_report(status.status_overview(outages, as_of),
                                status.next_planned(outages, as_of)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_sql(spark, folder, as_of=REPORT_AS_OF):
    """Register the SQL table functions and return the city overview through them."""
    from cauce.plans import sql_surface

    outages = current_outages(spark, folder, as_of)
    sql_surface.register(spark, outages, tables.place_requests(spark, folder), as_of)
    return spark.sql("SELECT * FROM city_overview('ambas')")


def answer_requests(spark, folder, as_of=REPORT_AS_OF):
    """Every chat turn answered without a model, with its audit result."""
    from cauce.operators import sessions
    from cauce.plans import answer, reports

    outages = current_outages(spark, folder, as_of)
    overview = reports.overview_report(status.status_overview(outages, as_of),
                                       status.next_planned(outages, as_of)).first()["text"]
    runs = tables.extract_runs(spark, folder)
    history = materialize(sessions.record_history(tables.outage_raw(spark, folder), runs))
    return answer.answer_turns(tables.chat_messages(spark, folder),
                               tables.place_requests(spark, folder), history,
                               _districts(spark, folder, as_of), overview)


# ---------------------------------------------------------------- monitoring
def outage_history(spark, folder):
    from cauce.operators import trends

    return trends.outage_history(tables.outage_raw(spark, folder),
                                 tables.extract_runs(spark, folder))


def lost_service_hours(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import trends

    columns = ["province_key", "district_key", "start_at", "end_at", "connections"]
    return trends.lost_service_hours(current_outages(spark, folder, as_of, columns), as_of)


def estimate_reliability(spark, folder):
    from cauce.operators import trends

    return trends.estimate_reliability(tables.outage_raw(spark, folder),
                                       tables.extract_runs(spark, folder))


def unreported_cuts(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import sessions, trends

    history = materialize(sessions.record_history(tables.outage_raw(spark, folder),
                                                  tables.extract_runs(spark, folder)))
    return trends.unreported_cuts(tables.chat_messages(spark, folder),
                                  materialize(carry_location(spark, folder, as_of)), history)


def compare_extractions(spark, folder, as_of=REPORT_AS_OF):
    from cauce.operators import text

    return text.compare_extractions(parse_requests(spark, folder, as_of),
                                    tables.model_extractions(spark, folder))


def alert_summary(spark, folder):
    """Guardrail alerts per day and their share of the day's turns."""
    from cauce.operators import audit
    from cauce.plans import monitoring

    turns = materialize(_turns(spark, folder))
    report = audit.review_report(audit.review_replies(turns))
    return monitoring.alert_summary(report, turns)


def request_freshness(spark, folder):
    """Age of the newest usable export when each request arrived."""
    from cauce.plans import monitoring

    return monitoring.request_freshness(tables.place_requests(spark, folder),
                                        tables.extract_runs(spark, folder))
