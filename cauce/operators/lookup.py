"""The lookup job: locate requests, then count, rank and describe their outages.

A located request gets a *match key*: its own id for coordinate requests (each
point has its own polygon set) and the resolved place for name requests (all
requests naming the same place share one match set). Counts, top-k details,
tanker mentions and map layers are computed once per match key and then joined
to the requests, so a popular district is never fanned out per request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce import config
from cauce.functions.text import strip_ws
from cauce.functions.udfs import geojson_geometry_udf
from cauce.operators import geo, places, status, tiles
from cauce.session import materialize, ship_package

LOCATED = "located"


def _name_key(resolved: Column, province_used: Column) -> Column:
    return F.concat(F.lit("n:"), F.coalesce(province_used, F.lit("")), F.lit("|"), resolved)


@dataclass(frozen=True)
class Matches:
    """The outages of each match key.

    ``listed`` has a row (mkey, outage columns) for each match of a named place. Points and
    the outages around them are kept apart, as their pairs grow with the product of both:
    only counts and the first outages of each point are ever written out."""

    listed: DataFrame
    points: DataFrame | None = None
    outages: DataFrame | None = None

    def counts(self, buckets: list[tuple[str, Column]]) -> DataFrame:
        """(mkey, bucket, n): how many outages each match key has in each bucket."""
        found = _in_buckets(self.listed, buckets).groupBy("mkey", "bucket").agg(F.count(F.lit(1)).alias("n"))
        if self.points is None:
            return found
        around = tiles.count_within(self.points, _in_buckets(self.outages, buckets), "request_id", "bucket")
        return found.unionByName(around.select(_point_key(), "bucket", "n"))

    def first(self, buckets: list[tuple[str, Column]], order: Column, k: int) -> DataFrame:
        """Matches with their ``bucket``, at least the ``k`` first of each match key and
        bucket by ``order`` (a whole number), then objectid."""
        found = _in_buckets(self.listed, buckets)
        if self.points is None:
            return found
        shapes = _in_buckets(self.outages, buckets).select("bucket", order.alias("_order"), "objectid", "geometry")
        around = tiles.first_within(self.points, shapes, "request_id", "bucket", ["_order", "objectid"], k)
        around = around.select(_point_key(), "bucket", "objectid").join(self.outages, "objectid")
        return found.unionByName(around.select(*found.columns))


def _point_key() -> Column:
    return F.concat(F.lit("p:"), F.col("request_id").cast("string")).alias("mkey")


def _in_buckets(outages: DataFrame, buckets: list[tuple[str, Column]]) -> DataFrame:
    """One row for each bucket that an outage is in."""
    return outages.withColumn("bucket", F.explode(F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in buckets]))))


def _grouped(matches: Matches | DataFrame) -> Matches:
    return Matches(matches) if isinstance(matches, DataFrame) else matches


def locate(requests: DataFrame, outages: DataFrame, cutoff: float = config.NAME_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The located requests, and a row (mkey, outage columns) for every match of each match
    key. Their number grows with requests times outages; :func:`locate_at` avoids that."""
    locations = locate_requests(requests, outages, cutoff)
    hits = geo.locate_points(requests, outages).select("request_id", "objectid").join(outages, "objectid")
    listed = place_outages(outages, locations)
    return locations, hits.withColumn("mkey", _point_key()).select(*listed.columns).unionByName(listed)


def locate_at(requests: DataFrame, outages: DataFrame, as_of,
              cutoff: float = config.NAME_CUTOFF) -> tuple[DataFrame, Matches]:
    """The located requests and the outages of each match key that are in force at ``as_of`` or
    to come that month, which are all that counts, details and maps read."""
    locations = locate_requests(requests, outages, cutoff)
    near = materialize(outages.filter(status.is_active(as_of) | status.is_upcoming_in_month(as_of)))
    return locations, Matches(place_outages(near, locations), geo.point_requests(requests), near)


def locate_requests(requests: DataFrame, outages: DataFrame, cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """:func:`request_locations` with the districts around each point, computed once."""
    modal = geo.modal_district(geo.point_requests(requests), outages)
    return materialize(request_locations(requests, outages, modal, cutoff))


def request_locations(requests: DataFrame, outages: DataFrame, modal: DataFrame,
                      cutoff: float = config.NAME_CUTOFF) -> DataFrame:
    """One row per distinct request of a locating channel: path, outcome, match
    count, district, match key and map anchor. ``modal`` comes from :func:`geo.modal_district`."""
    req = (requests.filter(F.col("channel").isin("gps", "click", "typed", "dropdown"))
           .select("request_id", "channel", "lat", "lon")
           .dropDuplicates(["request_id"]))
    pts = req.filter(F.col("lat").isNotNull()).join(modal, "request_id", "left")
    inside = F.coalesce(geo.coverage_flag(F.col("lat"), F.col("lon")), F.lit(False))
    p_outcome = (F.when(~inside, F.lit("outside_coverage"))
                 .when(F.col("hits") > 0, F.lit(LOCATED)).otherwise(F.lit("no_zone")))
    point_rows = pts.select(
        "request_id", F.lit("point").alias("path"), p_outcome.alias("outcome"),
        F.when(p_outcome == LOCATED, F.col("hits")).otherwise(F.lit(0)).cast("bigint")
        .alias("matches"),
        F.when(p_outcome == LOCATED, F.col("district")).alias("district"),
        F.when(p_outcome == LOCATED, F.concat(F.lit("p:"), F.col("request_id").cast("string")))
        .alias("mkey"),
        F.lit(None).cast("string").alias("resolved"),
        F.lit(None).cast("string").alias("province_used"),
        F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon"),
    )
    rr = places.resolved_requests(requests, outages, cutoff)
    counts = (places.place_matches(rr, outages)
              .groupBy("m_resolved", "m_province").agg(F.count(F.lit(1)).alias("n")))
    names = req.filter(F.col("lat").isNull()).select("request_id").join(rr, "request_id", "left")
    cond = ((F.col("resolved") == F.col("m_resolved"))
            & F.col("province_used").eqNullSafe(F.col("m_province")))
    names = names.join(counts, cond, "left")
    located = F.col("resolved").isNotNull()
    name_rows = names.select(
        "request_id", F.lit("name").alias("path"),
        F.when(located, F.lit(LOCATED)).otherwise(F.lit("unknown_district")).alias("outcome"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("matches"),
        F.col("resolved").alias("district"),
        F.when(located, _name_key(F.col("resolved"), F.col("province_used"))).alias("mkey"),
        F.col("resolved"),
        F.col("province_used"),
        F.lit(None).cast("double").alias("point_lat"),
        F.lit(None).cast("double").alias("point_lon"),
    )
    return point_rows.unionByName(name_rows)


def place_outages(outages: DataFrame, locations: DataFrame) -> DataFrame:
    """(mkey, outage columns) for every match of every named place."""
    rr = locations.filter((F.col("path") == "name") & F.col("mkey").isNotNull()).select(
        "resolved", "province_used")
    found = places.place_matches(rr, outages)
    return found.withColumn("mkey", _name_key(F.col("m_resolved"), F.col("m_province"))).drop("m_resolved", "m_province")


def _located(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("outcome") == LOCATED)


def status_counts(locations: DataFrame, matches: Matches | DataFrame, as_of) -> DataFrame:
    """Per request: unplanned active, planned in progress, upcoming, without water;
    all null when the request was not located."""
    buckets = list(zip(status.BUCKETS, status.bucket_flags(as_of)))
    per_key = _grouped(matches).counts(buckets).groupBy("mkey").agg(*[
        F.sum(F.when(F.col("bucket") == name, F.col("n"))).alias(name) for name in status.BUCKETS])
    # Requests without a place skip the join: their null keys would all meet in one task.
    placed = locations.filter(F.col("mkey").isNotNull()).join(per_key, "mkey", "left")
    j = placed.unionByName(locations.filter(F.col("mkey").isNull()), allowMissingColumns=True)
    located = F.col("outcome") == LOCATED

    def keep(c):
        return F.when(located, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    out = j.select("request_id", located.alias("located"), "outcome",
                   keep("unplanned_active"), keep("planned_in_progress"),
                   keep("upcoming_in_month"))
    return out.withColumn("without_water",
                          F.col("unplanned_active") + F.col("planned_in_progress"))


def traffic_light(counts: DataFrame) -> DataFrame:
    light = (F.when(F.col("without_water") > 0, F.lit("alert"))
             .when(F.col("located"), F.lit("ok")).otherwise(F.lit("warn")))
    return counts.select("request_id", "outcome", light.alias("light"), "without_water",
                         "upcoming_in_month")


def _cause(c1: Column, c2: Column) -> Column:
    return F.concat(F.coalesce(c1, F.lit("")), F.lit(" - "), F.coalesce(c2, F.lit("")))


def _top_k(matches: Matches | DataFrame, buckets: list[tuple[str, Column]], ascending: bool,
           k: int) -> DataFrame:
    matches = _grouped(matches)
    order = F.unix_micros(F.to_timestamp("start_at")) * (1 if ascending else -1)
    w = Window.partitionBy("mkey", "bucket").orderBy(order, F.col("objectid").asc())
    ranked = matches.first(buckets, order, k).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(matches.counts(buckets).withColumnRenamed("n", "bucket_total"), ["mkey", "bucket"])


def current_details(locations: DataFrame, matches: Matches | DataFrame, as_of, k: int = 5) -> DataFrame:
    buckets = [("unplanned_active", status.is_unplanned_active(as_of)),
               ("planned_in_progress", status.is_planned_in_progress(as_of))]
    top = _top_k(matches, buckets, ascending=False, k=k)
    j = _located(locations).select("request_id", "mkey").join(top, "mkey")
    return j.select("request_id", "bucket", "rank", "objectid", "zone", "provider", "kind",
                    _cause(F.col("cause_class"), F.col("cause")).alias("cause"),
                    "start_at", "end_at", "duration_text", "actions", "bucket_total")


def planned_details(locations: DataFrame, matches: Matches | DataFrame, as_of, k: int = 5) -> DataFrame:
    buckets = [("planned_in_progress", status.is_planned_in_progress(as_of)),
               ("upcoming_in_month", status.is_upcoming_in_month(as_of))]
    top = _top_k(matches, buckets, ascending=True, k=k)
    j = _located(locations).select("request_id", "mkey").join(top, "mkey")
    return j.select("request_id", "bucket", "rank", "objectid", "zone", "provider",
                    _cause(F.col("cause_class"), F.col("cause")).alias("cause"),
                    "start_at", "end_at", "duration_text", "bucket_total")


def tanker_mentions(locations: DataFrame, matches: Matches | DataFrame, as_of, k: int = 2) -> DataFrame:
    """First k distinct texts mentioning tanker trucks among current or upcoming
    matches (active first, then by objectid; actions before detail)."""
    matches = _grouped(matches)
    buckets = [("any", status.is_active(as_of) | status.is_upcoming_in_month(as_of))]
    n_cand = matches.counts(buckets).select("mkey", F.col("n").alias("n_cand"))

    def tanker_texts(outages: DataFrame, *keep: str) -> DataFrame:
        texts = status.current_or_upcoming(outages, as_of).select(
            *keep, "branch", "objectid",
            F.posexplode(F.array(strip_ws(F.coalesce(F.col("actions"), F.lit(""))),
                                 strip_ws(F.coalesce(F.col("detail"), F.lit(""))))))
        return texts.filter(F.lower(F.col("col")).contains("cistern"))

    hits = tanker_texts(matches.listed, "mkey")
    if matches.points is not None:
        shapes = tanker_texts(matches.outages, "geometry").withColumn("bucket", F.lit("any"))
        around = tiles.first_within(matches.points, shapes, "request_id", "bucket", ["branch", "objectid", "pos"], k, "col")
        hits = hits.unionByName(around.withColumn("mkey", _point_key()).select(*hits.columns))
    first = hits.groupBy("mkey", F.col("col").alias("text")).agg(
        F.min(F.struct("branch", "objectid", "pos")).alias("o"))
    w = Window.partitionBy("mkey").orderBy("o")
    top = first.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
    listed = top.groupBy("mkey").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("o", "text"))), lambda s: s["text"])
        .alias("mentions"))
    j = (_located(locations).select("request_id", "mkey")
         .join(n_cand, "mkey", "left").join(listed, "mkey", "left"))
    outcome = (F.when(F.coalesce(F.col("n_cand"), F.lit(0)) == 0, F.lit("nothing_current"))
               .when(F.col("mentions").isNull(), F.lit("no_mention"))
               .otherwise(F.lit("mentions")))
    return j.select("request_id", outcome.alias("outcome"),
                    F.coalesce(F.col("mentions"), F.array().cast("array<string>"))
                    .alias("mentions"))


def map_layers(locations: DataFrame, matches: Matches | DataFrame, anchors: DataFrame, as_of,
               k: int = 50, default_anchor=config.DEFAULT_ANCHOR) -> DataFrame:
    """Per request and status layer, the first k polygons by objectid as GeoJSON
    features, with the uncapped layer count and the request's map anchor."""
    ship_package(locations.sparkSession)
    matches, shaped = _grouped(matches), F.col("geometry").isNotNull()
    layers = [(name, shaped & flag) for name, flag in zip(status.BUCKETS, status.bucket_flags(as_of))]
    g = matches.first(layers, F.lit(0), k).withColumnRenamed("bucket", "layer")
    w = Window.partitionBy("mkey", "layer").orderBy("objectid")
    top = g.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    counts = matches.counts(layers).withColumnsRenamed({"bucket": "layer", "n": "layer_count"})
    colours = F.create_map(*[F.lit(x) for kv in config.LAYER_COLOURS.items() for x in kv])
    props = F.to_json(F.struct(
        "objectid", "layer", F.element_at(colours, F.col("layer")).alias("colour"), "zone",
        "cause_class", F.date_format("start_at", "dd/MM/yyyy HH:mm").alias("start_at"),
        F.date_format("end_at", "dd/MM/yyyy HH:mm").alias("end_at")))
    feature = F.concat(F.lit('{"type": "Feature", "geometry": '),
                       geojson_geometry_udf(F.col("geometry")),
                       F.lit(', "properties": '), props, F.lit("}"))
    top = top.join(counts, ["mkey", "layer"]).select(
        "mkey", "layer", "objectid", F.element_at(colours, F.col("layer")).alias("colour"),
        "zone", "cause_class", "start_at", "end_at", "layer_count",
        feature.alias("feature"))
    loc = _located(locations).join(
        anchors.select(F.col("district_key").alias("resolved"),
                       F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")),
        "resolved", "left")
    anchor_lat = F.coalesce(F.col("point_lat"), F.col("a_lat"), F.lit(default_anchor[0]))
    anchor_lon = F.coalesce(F.col("point_lon"), F.col("a_lon"), F.lit(default_anchor[1]))
    loc = loc.select("request_id", "mkey", anchor_lat.alias("anchor_lat"),
                     anchor_lon.alias("anchor_lon"))
    return loc.join(top, "mkey").select(
        "request_id", "layer", "objectid", "colour", "zone", "cause_class", "start_at",
        "end_at", "layer_count", "feature", "anchor_lat", "anchor_lon")


def write_feature_collections(layers: DataFrame, path: str) -> None:
    """One GeoJSON FeatureCollection per request, as JSON lines under ``path``."""
    fc = layers.groupBy("request_id").agg(
        F.concat(F.lit('{"type": "FeatureCollection", "features": ['),
                 F.array_join(F.transform(
                     F.array_sort(F.collect_list(F.struct("layer", "objectid", "feature"))),
                     lambda s: s["feature"]), ", "),
                 F.lit("]}")).alias("value"))
    fc.select(F.concat(F.col("request_id").cast("string"), F.lit("\t"), F.col("value"))
              .alias("value")).write.mode("overwrite").text(path)
