"""Rule-based reading of residents' messages: coordinates, address, intent,
vulnerability, place mentions and city-wide questions.

Patterns run in the JVM (``rlike``, ``regexp_extract``). Java needs ``(?U)`` for
Unicode-aware ``\\w``, ``\\b``, ``\\s`` and case folding, which the rules assume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.text import fold_lower, nullif_empty, place_key, sql_strip, strip_ws, word_count
from cauce.functions.udfs import extraction_udf
from cauce.functions.windows import name_windows
from cauce.session import materialize, ship_package, spread

# Labelled coordinates and a bare decimal pair, on the raw text, any case.
LAT_PATTERN = r"(?iU)lat(?:itud)?\s*[:=]?\s*(-?\d{1,2}\.\d+)"
LON_PATTERN = r"(?iU)(?:lon|lng|longitud)\s*[:=]?\s*(-?\d{1,3}\.\d+)"
PAIR_PATTERN = r"(?U)(-?\d{1,2}\.\d{3,})\s*[, ]\s*(-?\d{1,3}\.\d{3,})"

# Street, block or landmark cue followed by 3-60 characters up to , . or ;
ADDRESS_PATTERN = (
    r"(?iU)((?:av\.?|avenida|jr\.?|jiron|calle|urb\.?|urbanizacion|mz\.?|manzana|psje\.?|"
    r"pasaje|asentamiento|aa\.?hh\.?|cerca (?:de|al))[^,.;]{3,60})"
)

# Vulnerable people or sensitive places, whole words on folded text.
VULNERABLE_PATTERN = (
    r"(?U)\b(bebe|bebes|recien nacid[oa]|adult[oa]s? mayor(?:es)?|ancian[oa]s?|abuel[oa]s?|"
    r"enferm[oa]s?|hospital|clinica|posta|colegio|dialisis|discapacidad|gestante|embarazada|"
    r"tercera edad|oxigeno)\b"
)

# Intent rules on folded text, tried in this order.
TANKER_PATTERN = r"(?U)\b(cistern\w*|camion(?:es)?|reparto de agua|agua en tanque)\b"
PLANNED_PATTERN = (
    r"(?U)(programad\w*|proxim\w*|esta semana|este mes|resto del mes|va a haber|habra|"
    r"van a cortar|cortaran)"
)
CURRENT_PATTERN = (
    r"(?U)(ahora|hoy|actual\w*|no (?:tengo|tenemos|hay) agua|sin agua|se fue el agua|"
    r"me quede sin|cort[eo]s?\b|no llega el agua|baja presion)"
)

# City-wide questions, on the raw text, any case.
OVERVIEW_PATTERN = r"(?iU)toda\s+lima|toda\s+la\s+ciudad|en\s+qu[eé]\s+distritos?|\bpanorama\b"

INTENTS = ("corte_actual", "corte_programado", "cisternas", "ubicacion", "saludo", "otro")


def user_messages(messages: DataFrame) -> DataFrame:
    """Distinct user messages with ``text`` (content, null as '')."""
    return (messages.filter(F.col("role") == "user")
            .select("message_id", "session_id", "seq", "sent_at",
                    F.coalesce(F.col("content"), F.lit("")).alias("text"))
            .dropDuplicates(["message_id"]))


def coordinates(text: Column) -> tuple[Column, Column]:
    lat = F.regexp_extract(text, LAT_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract(text, LON_PATTERN, 1).try_cast("double")
    plat = F.regexp_extract(text, PAIR_PATTERN, 1).try_cast("double")
    plon = F.regexp_extract(text, PAIR_PATTERN, 2).try_cast("double")
    use_pair = (lat.isNull() | lon.isNull()) & plat.isNotNull() & plon.isNotNull()
    return (F.when(use_pair, plat).otherwise(lat), F.when(use_pair, plon).otherwise(lon))


def address(text: Column) -> Column:
    return nullif_empty(strip_ws(F.regexp_extract(text, ADDRESS_PATTERN, 1)))


def vulnerable(text: Column) -> Column:
    return fold_lower(text).rlike(VULNERABLE_PATTERN)


def overview(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(OVERVIEW_PATTERN)


def _names(districts: DataFrame) -> DataFrame:
    """The distinct ``district_key`` values in lower case, as ``name``."""
    return districts.select(F.lower("district_key").alias("name")).where("name <> ''").distinct()


def _longest_first() -> Column:
    """Orders the names in one text: the longest first, then by code point."""
    return F.struct((-F.length("name")).alias("neg_len"), "name")


def place_mentions(texts: DataFrame, districts: DataFrame) -> DataFrame:
    """(message_id, district): the longest district name inside the folded text, ties
    to the first by code point, upper-cased; texts without one have no row.

    ``districts`` holds the ``district_key`` values. Only windows of a text whose hash some
    name has travel to the join with the names.
    """
    names = materialize(_names(districts))
    held = texts.select("message_id", F.explode(name_windows(names)(fold_lower(F.col("text")))).alias("name"))
    best = held.join(names, "name").groupBy("message_id").agg(F.min(_longest_first()).alias("best"))
    return best.select("message_id", F.upper("best.name").alias("district"))


def worded_intent(folded: Column) -> Column:
    """The intent that a folded text's words give away, else null."""
    return (F.when(folded.rlike(TANKER_PATTERN), F.lit("cisternas"))
            .when(folded.rlike(PLANNED_PATTERN), F.lit("corte_programado"))
            .when(folded.rlike(CURRENT_PATTERN), F.lit("corte_actual")))


def extract_coordinates(messages: DataFrame) -> DataFrame:
    lat, lon = coordinates(F.col("text"))
    return user_messages(messages).select("message_id", lat.alias("lat"), lon.alias("lon"))


def extract_address(messages: DataFrame) -> DataFrame:
    return user_messages(messages).select("message_id", address(F.col("text")).alias("address"))


def flag_vulnerable(messages: DataFrame) -> DataFrame:
    return user_messages(messages).select(
        "message_id", vulnerable(F.col("text")).alias("vulnerable"))


def route_overview(messages: DataFrame) -> DataFrame:
    return user_messages(messages).select(
        "message_id", overview(F.col("text")).alias("overview"))


def find_place_mentions(messages: DataFrame, districts: DataFrame) -> DataFrame:
    users = user_messages(messages)
    return users.select("message_id").join(place_mentions(users, districts), "message_id", "left")


def user_texts(messages: DataFrame) -> DataFrame:
    """User messages with ``text``, not yet deduplicated, spread across cores.

    Copies of a message are identical, so per-row rules can run before the
    deduplicating shuffle, in parallel over the scan."""
    return (spread(messages).filter(F.col("role") == "user")
            .select("message_id", "session_id", "seq", "sent_at",
                    F.coalesce(F.col("content"), F.lit("")).alias("text")))


def parse_requests(messages: DataFrame, districts: DataFrame) -> DataFrame:
    """Structured request per user message, by rules (method 'fallback').

    Texts are read once, where they lie; what the rules find and the windows that may be
    district names travel on. The grouping by message also drops copies."""
    names = materialize(_names(districts))
    windows = name_windows(names)
    lat, lon = coordinates(F.col("text"))
    read = user_texts(messages).withColumn("folded", fold_lower(F.col("text"))).select(
        "message_id", windows("folded").alias("windows"), F.struct(
            lat.alias("lat"), lon.alias("lon"), address(F.col("text")).alias("address"),
            worded_intent(F.col("folded")).alias("worded"), (word_count(F.col("folded")) <= 4).alias("short"),
            F.col("folded").rlike(VULNERABLE_PATTERN).alias("vulnerable")).alias("r"))
    # Rows without a window get a key of their own: as nulls they would all meet in one task.
    alone = F.concat(F.lit("\0"), F.col("message_id").cast("string"))
    held = read.select("message_id", "r", F.explode_outer("windows").alias("name")).withColumn("name", F.coalesce("name", alone))
    known = held.join(names.withColumn("known", F.lit(True)), "name", "left")
    best = known.groupBy("message_id").agg(F.any_value("r").alias("r"), F.min(F.when(F.col("known"), _longest_first())).alias("best"))
    parsed = best.select("message_id", "r.*", F.upper("best.name").alias("district"))
    placed = F.col("lat").isNotNull() | F.col("district").isNotNull() | F.col("address").isNotNull()
    intent = F.coalesce("worded", F.when(placed, "ubicacion").when(F.col("short"), "saludo").otherwise("otro"))
    return parsed.select("message_id", intent.alias("intent"), "district", "address", "lat", "lon", "vulnerable",
                         F.lit("fallback").alias("method"))


def classify_intent(messages: DataFrame, districts: DataFrame) -> DataFrame:
    return parse_requests(messages, districts).select("message_id", "intent")


def model_readings(extractions: DataFrame) -> DataFrame:
    """(message_id, x): the latest schema-valid model reading of each message that has
    one, null for messages with unusable readings only."""
    ship_package(extractions.sparkSession)
    checked = extractions.select("message_id", "produced_at", "payload",
                                 extraction_udf(F.col("payload")).alias("x"))
    w = Window.partitionBy("message_id").orderBy(
        F.col("x.valid").desc(), F.col("produced_at").desc(), F.col("payload").asc())
    return (checked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("message_id", F.when(F.col("x.valid"), F.col("x")).alias("x")))


def compare_extractions(parsed: DataFrame, extractions: DataFrame) -> DataFrame:
    """How often model readings are usable and agree with the rules, per pair of intents."""
    j = parsed.join(model_readings(extractions).withColumn("_read", F.lit(True)),
                    "message_id", "left")
    valid = F.col("x").isNotNull()
    reading = (F.when(valid, "valid").when(F.col("_read"), "unusable").otherwise("none"))
    same_place = place_key(F.col("x.district")) == place_key(F.col("district"))
    j = j.select(reading.alias("reading"), F.col("intent").alias("rules_intent"),
                 F.col("x.intent").alias("model_intent"),
                 F.when(valid, same_place.cast("bigint")).alias("_d"),
                 F.when(valid, (F.col("x.vulnerable") == F.col("vulnerable")).cast("bigint"))
                 .alias("_v"))
    return j.groupBy("reading", "rules_intent", "model_intent").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_d").alias("same_district"),
        F.sum("_v").alias("same_vulnerable"))


def merge_extractions(parsed: DataFrame, extractions: DataFrame) -> DataFrame:
    """Prefer the latest schema-valid model reading of a message, else the rules."""
    best = model_readings(extractions)
    j = parsed.join(best, "message_id", "left")
    from_model = F.col("x").isNotNull()
    return j.select(
        "message_id",
        F.when(from_model, F.col("x.intent")).otherwise(F.col("intent")).alias("intent"),
        F.when(from_model, F.col("x.district")).otherwise(F.col("district")).alias("district"),
        F.when(from_model, F.col("x.address")).otherwise(F.col("address")).alias("address"),
        F.when(from_model, F.col("x.lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(from_model, F.col("x.lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(from_model, F.col("x.vulnerable") | F.col("vulnerable"))
        .otherwise(F.col("vulnerable")).alias("vulnerable"),
        F.when(from_model, F.lit("llm")).otherwise(F.col("method")).alias("method"),
    )


def plain_text(content: Column) -> Column:
    """Text of a message stored as a string or as a JSON list of content blocks."""
    # Inside brackets the whole text must parse, and as one value: the parser alone
    # would stop after the first one.
    whole = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<array<string>>")
    blocks = F.when((F.size(whole) == 1) & content.rlike(r"^\s*\["), F.get(whole, 0))

    def is_object(b: Column) -> Column:
        return b.isNotNull() & F.ltrim(b).startswith("{")

    parts = F.transform(F.filter(blocks, is_object),
                        lambda b: F.coalesce(F.get_json_object(b, "$.text"), F.lit("")))
    joined = F.when(blocks.isNotNull(), F.array_join(parts, "")).otherwise(content)
    return F.coalesce(strip_ws(joined), F.lit(""))


def message_text(messages: DataFrame) -> DataFrame:
    return (messages.dropDuplicates(["message_id"])
            .select("message_id", plain_text(F.col("content")).alias("text")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
_USERS_SQL = ("(SELECT DISTINCT message_id, coalesce(content, '') AS text FROM chat_messages "
              "WHERE role = 'user')")


def plain_text_sql(expr: str) -> str:
    """DuckDB: text of a message stored as a string or a JSON list of blocks."""
    blocks = (f"array_to_string(list_transform(list_filter(json_extract({expr}, '$[*]'), "
              "lambda b: json_type(b) = 'OBJECT'), lambda b: coalesce(json_extract_string(b, '$.text'), "
              "'')), '')")
    inner = (f"CASE WHEN json_valid({expr}) AND json_type({expr}) = 'ARRAY' THEN {blocks} "
             f"ELSE {expr} END")
    return f"coalesce({sql_strip(inner)}, '')"


# City-wide questions.
ROUTE_OVERVIEW_SQL = (
    "SELECT message_id, regexp_matches(text, '(?i)toda\\s+lima|toda\\s+la\\s+ciudad|"
    "en\\s+qu[eé]\\s+distritos?|\\bpanorama\\b') AS overview FROM " + _USERS_SQL)

# Plain text of every message.
MESSAGE_TEXT_SQL = ("SELECT DISTINCT message_id, " + plain_text_sql("content")
                    + " AS text FROM chat_messages")

# First street, block or landmark cue with what follows it.
EXTRACT_ADDRESS_SQL = (
    "SELECT message_id, nullif(" + sql_strip(
        "regexp_extract(text, '(?i)((?:av\\.?|avenida|jr\\.?|jiron|calle|urb\\.?|"
        "urbanizacion|mz\\.?|manzana|psje\\.?|pasaje|asentamiento|aa\\.?hh\\.?|"
        "cerca (?:de|al))[^,.;]{3,60})', 1)") + ", '') AS address FROM " + _USERS_SQL)

# Labelled coordinates, else a bare decimal pair.
EXTRACT_COORDINATES_SQL = (
    "SELECT message_id, CASE WHEN (lat IS NULL OR lon IS NULL) AND plat IS NOT NULL AND "
    "plon IS NOT NULL THEN plat ELSE lat END AS lat, CASE WHEN (lat IS NULL OR lon IS NULL) "
    "AND plat IS NOT NULL AND plon IS NOT NULL THEN plon ELSE lon END AS lon FROM ("
    "SELECT message_id, "
    "TRY_CAST(nullif(regexp_extract(text, '(?i)lat(?:itud)?\\s*[:=]?\\s*(-?\\d{1,2}\\.\\d+)', 1), '')"
    " AS DOUBLE) AS lat, "
    "TRY_CAST(nullif(regexp_extract(text, '(?i)(?:lon|lng|longitud)\\s*[:=]?\\s*(-?\\d{1,3}\\.\\d+)', 1),"
    " '') AS DOUBLE) AS lon, "
    "TRY_CAST(nullif(regexp_extract(text, '(-?\\d{1,2}\\.\\d{3,})\\s*[, ]\\s*(-?\\d{1,3}\\.\\d{3,})', 1),"
    " '') AS DOUBLE) AS plat, "
    "TRY_CAST(nullif(regexp_extract(text, '(-?\\d{1,2}\\.\\d{3,})\\s*[, ]\\s*(-?\\d{1,3}\\.\\d{3,})', 2),"
    " '') AS DOUBLE) AS plon FROM " + _USERS_SQL + ")")

# Vulnerable people or places, whole words on the folded text.
FLAG_VULNERABLE_SQL = (
    "SELECT message_id, regexp_matches(lower(strip_accents(text)), '\\b(bebe|bebes|recien "
    "nacid[oa]|adult[oa]s? mayor(?:es)?|ancian[oa]s?|abuel[oa]s?|enferm[oa]s?|hospital|clinica|"
    "posta|colegio|dialisis|discapacidad|gestante|embarazada|tercera edad|oxigeno)\\b') "
    "AS vulnerable FROM " + _USERS_SQL)


def _parse_sql(as_of: str) -> str:
    """DuckDB: rule-based reading of every user message at ``as_of`` (the district
    gazetteer is that of the current outages then)."""
    from cauce.operators.clean import current_outages_sql

    folded = "lower(strip_accents(text))"
    names = (f"(SELECT DISTINCT lower(district_key) AS n FROM {current_outages_sql(as_of)} "
             "WHERE district_key <> '')")
    mention = (f"upper((SELECT n FROM {names} WHERE contains({folded}, n) "
               "ORDER BY length(n) DESC, n LIMIT 1))")
    words = (f"CASE WHEN trim({folded}) = '' THEN 0 ELSE "
             f"len(string_split_regex(trim({folded}), '\\s+')) END")
    intent = (
        f"CASE WHEN regexp_matches({folded}, '\\b(cistern\\w*|camion(?:es)?|reparto de agua|"
        "agua en tanque)\\b') THEN 'cisternas' "
        f"WHEN regexp_matches({folded}, '(programad\\w*|proxim\\w*|esta semana|este mes|resto "
        "del mes|va a haber|habra|van a cortar|cortaran)') THEN 'corte_programado' "
        f"WHEN regexp_matches({folded}, '(ahora|hoy|actual\\w*|no (?:tengo|tenemos|hay) agua|sin "
        "agua|se fue el agua|me quede sin|cort[eo]s?\\b|no llega el agua|baja presion)') "
        "THEN 'corte_actual' "
        "WHEN lat IS NOT NULL OR district IS NOT NULL OR address IS NOT NULL THEN 'ubicacion' "
        f"WHEN {words} <= 4 THEN 'saludo' ELSE 'otro' END")
    base = (f"SELECT c.message_id, c.lat, c.lon, a.address, u.text, {mention} AS district FROM "
            f"({EXTRACT_COORDINATES_SQL}) c JOIN ({EXTRACT_ADDRESS_SQL}) a USING (message_id) "
            f"JOIN {_USERS_SQL} u USING (message_id)")
    return (f"SELECT message_id, {intent} AS intent, district, address, lat, lon, "
            f"regexp_matches({folded}, '\\b(bebe|bebes|recien nacid[oa]|adult[oa]s? "
            "mayor(?:es)?|ancian[oa]s?|abuel[oa]s?|enferm[oa]s?|hospital|clinica|posta|colegio|"
            "dialisis|discapacidad|gestante|embarazada|tercera edad|oxigeno)\\b') AS vulnerable, "
            f"'fallback' AS method FROM ({base})")


_PARSE_SQL = _parse_sql("2026-07-15 12:00:00")
# Structured request per user message, by rules.
PARSE_REQUESTS_SQL = _PARSE_SQL
# Intent of each user message.
CLASSIFY_INTENT_SQL = f"SELECT message_id, intent FROM ({_PARSE_SQL})"
# Longest known district written in each user message.
FIND_PLACE_MENTIONS_SQL = f"SELECT message_id, district FROM ({_PARSE_SQL})"
