"""Message rules and reply guardrails on small rows built here."""

import pytest
from pyspark.sql import functions as F

from cauce.operators import text

DISTRICTS = ["ATE", "CERRO AZUL", "LURIGANCHO", "MIRAFLORES", "SAN JUAN DE LURIGANCHO",
             "SAN JUAN DE MIRAFLORES", "SANTIAGO DE SURCO"]


def _messages(spark, texts):
    rows = [(i + 1, 1, i * 10, "user", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "message_id long, session_id long, seq int, role string, content string"
    ).withColumn("sent_at", F.lit("2026-07-15 12:00:00").cast("timestamp_ntz"))


def _districts(spark):
    return spark.createDataFrame([(d,) for d in DISTRICTS], "district_key string")


@pytest.mark.parametrize("message, expected", [
    ("Vivo en San Juan de Lurigancho, hay corte de agua ahora?", "corte_actual"),
    ("Habra cortes programados este mes en Miraflores?", "corte_programado"),
    ("Hay cisternas o reparto de agua?", "cisternas"),
    ("Mi lat -12.05 lon -77.04", "ubicacion"),
    ("hola", "saludo"),
    ("", "saludo"),
    (None, "saludo"),
    ("quisiera saber algo sobre el recibo del mes pasado", "otro"),
])
def test_intent(spark, message, expected):
    got = text.parse_requests(_messages(spark, [message]), _districts(spark)).collect()[0]
    assert got["intent"] == expected
    assert got["method"] == "fallback"


def test_vulnerable_ignores_case_and_accents(spark):
    rows = text.flag_vulnerable(_messages(spark, [
        "Mi abuela es adulta mayor y no hay agua en Surco",
        "MI BEBÉ necesita agua", "posta médica", "impostada", None])).orderBy("message_id").collect()
    assert [r["vulnerable"] for r in rows] == [True, True, True, False, False]


def test_place_mentions_longest_and_no_word_boundary(spark):
    rows = text.find_place_mentions(_messages(spark, [
        "Vivo en San Juan de Lurigancho", "comunicate conmigo", "en MIRAFLORES",
        "nada que ver"]), _districts(spark)).orderBy("message_id").collect()
    assert [r["district"] for r in rows] == ["SAN JUAN DE LURIGANCHO", "ATE", "MIRAFLORES", None]


def test_address_and_coordinates(spark):
    msgs = _messages(spark, ["por favor ayudame", "Av. Huáscar 6, SJL", "lat: -12.05, lng=-77.04",
                             "-12.0464, -77.0428", "lat -12.5 sin longitud"])
    addr = [r["address"] for r in text.extract_address(msgs).orderBy("message_id").collect()]
    assert addr[:2] == ["avor ayudame", "Av. Huáscar 6"]
    coords = text.extract_coordinates(msgs).orderBy("message_id").collect()
    assert (coords[2]["lat"], coords[2]["lon"]) == (-12.05, -77.04)
    assert (coords[3]["lat"], coords[3]["lon"]) == (-12.0464, -77.0428)
    assert (coords[4]["lat"], coords[4]["lon"]) == (-12.5, None)


def test_overview_route(spark):
    rows = text.route_overview(_messages(spark, [
        "como esta toda  lima?", "¿En qué distritos hay cortes?", "panoramas", None])
    ).orderBy("message_id").collect()
    assert [r["overview"] for r in rows] == [True, True, False, False]


def test_message_text_blocks(spark):
    df = spark.createDataFrame(
        [(1, '[{"type": "text", "text": "Hola "}, {"type": "x"}, 3, {"text": "mundo"}]'),
         (2, "  texto plano  "), (3, None)], "message_id long, content string")
    rows = text.message_text(df).orderBy("message_id").collect()
    assert [r["text"] for r in rows] == ["Hola mundo", "texto plano", ""]


@pytest.mark.parametrize("payload, valid", [
    ('{"tipo_consulta": "saludo", "lat": "-12.05", "lon": -77}', True),
    ('  {"tipo_consulta": "cisternas", "caso_vulnerable": true, "extra": 1}  ', True),
    ('{"tipo_consulta": "saludo", "lat": "doce sur"}', False),
    ('```json {"tipo_consulta": "saludo"}```', False),
    ('Claro, aqui esta: {"tipo_consulta": "saludo"}', False),
    ('{"tipo_consulta": "nuevo"}', False),
    ('{"tipo_consulta": "otro", "lat": NaN}', False),
    ('{"tipo_consulta": "otro", "distrito": 5}', False),
    ('{"tipo_consulta": "otro"', False),
    (None, False),
])
def test_model_reading_validation(payload, valid):
    from cauce.functions.udfs import check_extraction

    assert check_extraction(payload)[0] is valid
