"""Cases in which rows or text were once lost. All rows are made up for the tests."""

import itertools
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from cauce.functions.text import fold
from cauce.functions.udfs import check_extraction
from cauce.operators import clean, geo, lookup, text
from cauce.plans import jobs
from cauce.sources import tables


def test_coverage_is_null_without_both_coordinates(spark):
    rows = [(1, "gps", -12.0, -77.0), (2, "gps", 50.0, None), (3, "click", None, 10.0), (4, "click", 50.0, -77.0)]
    got = geo.in_coverage(spark.createDataFrame(rows, "request_id long, channel string, lat double, lon double")).collect()
    assert {r.request_id: r.in_coverage for r in got} == {1: True, 2: None, 3: None, 4: False}


@pytest.mark.parametrize("content, want", [
    ("[1] No hay cortes.", "[1] No hay cortes."), ('\n [{"type": "text", "text": "hola"}, 3]', "hola"),
    ('[{"text": "a"}], [{"text": "b"}]', '[{"text": "a"}], [{"text": "b"}]'), ("[]", ""), (None, ""), ('"[1]"', '"[1]"')])
def test_only_whole_json_arrays_are_blocks(spark, content, want):
    frame = spark.createDataFrame([(content,)], "content string")
    assert frame.select(text.plain_text(F.col("content"))).first()[0] == want


def test_numbers_beyond_range_are_no_numbers(spark):
    frame = spark.createDataFrame([("1e999",), ("-1e999",), (" 12 ",)], "n string")
    assert [r[0] for r in frame.select(clean.connections_value(F.col("n"))).collect()] == [None, None, 12.0]
    assert check_extraction('{"tipo_consulta": "otro", "lat": ' + "9" * 400 + "}")[0] is False
    assert check_extraction("[" * 100_000)[0] is False
    assert math.isclose(check_extraction('{"tipo_consulta": "otro", "lat": -12.5}')[4], -12.5)


def test_characters_that_fold_to_several(spark):
    frame = spark.createDataFrame([("ﬁn № ½ Ñandú",), (None,)], "t string")
    assert [r[0] for r in frame.select(fold(F.col("t"))).collect()] == ["fin No 1⁄2 Nandu", None]


def test_short_paths_of_folding_lose_nothing(spark):
    texts = ["".join(p) for p in itertools.product(["a", "Ñ", "ß", "½", "e\u0301", "ﬁ", "각", " "], repeat=3)]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fold(F.col("t"))).collect()]
    assert got == ["".join(c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c)) for t in texts]


def test_composed_and_decomposed_korean_names_are_alike(spark):
    names = ["서울 강남구", "값", "가힣 A", "Ñ서"]
    rows = [(unicodedata.normalize(form, n),) for n in names for form in ("NFC", "NFD")]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(fold(F.col("t"))).collect()]
    assert got[::2] == got[1::2] == ["".join(c for c in unicodedata.normalize("NFKD", n) if not unicodedata.combining(c)) for n in names]


def test_every_locating_request_gets_an_outcome(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    requests = tables.place_requests(spark, folder)
    outages = jobs.current_outages(spark, folder, jobs.REPORT_AS_OF)
    got = {r.request_id: r for r in lookup.locate(requests, outages)[0].collect()}
    asked = requests.where("channel in ('gps', 'click', 'typed', 'dropdown')")
    assert set(got) == {r[0] for r in asked.select("request_id").distinct().collect()}
    blind = {r[0] for r in asked.where("lat is null and channel in ('gps', 'click')").select("request_id").collect()}
    assert blind and {(got[i].path, got[i].outcome, got[i].matches) for i in blind} == {("name", "unknown_district", 0)}
