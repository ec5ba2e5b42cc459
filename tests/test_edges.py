"""Edge inputs: hour keys across years and time zones, formats, geometry text, extras."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from seismolake.functions.payloads import element_texts, is_well_formed_xml, payload_format
from seismolake.functions.timekeys import hour_key_columns, parse_utc_text, utc_text
from seismolake.operators.events import flatten_properties, geometry_text
from seismolake.streaming.loads import QUAKE_EVENTS_SCHEMA


def test_hour_keys_at_year_end_and_in_a_dst_gap(spark):
    df = spark.createDataFrame([(1767225599999,), (1767225600000,), (1772937000000,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [tuple(r) for r in df.select(*hour_key_columns("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [("2025", "12", "31", "23"), ("2026", "01", "01", "00"), ("2026", "03", "08", "02")]


def test_utc_text_truncates_to_the_second(spark):
    ms = parse_utc_text("2026-04-10T06:15:42.987")
    assert spark.range(1).select(utc_text(F.lit(ms))).first()[0] == "2026-04-10T06:15:42"


def test_payload_formats(spark):
    rows = [("application/json; charset=utf-8", "{}"), ("text/plain", "\n<a/>"),
            ("application/geo+json", "{}"), (None, None), ("text/xml", "x")]
    df = spark.createDataFrame(rows, "ct string, body string")
    got = [r[0] for r in df.select(payload_format(F.col("ct"), F.col("body"))).collect()]
    assert got == ["json", "xml", "unknown", "unknown", "xml"]


def test_catalog_elements_keep_text_before_first_child(spark):
    body = ("<Catalogs><Catalog>ak</Catalog><Catalog/><g><Catalog> us </Catalog></g>"
            "<Catalog>ak</Catalog><Catalog>a<b/>z</Catalog><Catalog>007</Catalog></Catalogs>")
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(element_texts(F.col("body"), "Catalog")).first()[0] == \
        ["ak", None, " us ", "ak", "a", "007"]


def test_malformed_xml_is_screened(spark):
    df = spark.createDataFrame([("<a><b>x</b></a>",), ("<a><b>x</a>",), ("<a/>junk",), ('{"a": 1}',)],
                               "body string")
    assert [r[0] for r in df.select(is_well_formed_xml(F.col("body"))).collect()] == \
        [True, False, False, False]


def test_flatten_promotes_extras_and_keeps_null_geometry(spark):
    # Made-up deliveries for the test.
    rows = [("a", {"type": "Point", "coordinates": [1.5, 2.0, 3.0]}, {"time": 1, "mag": 2.5},
             '{"k": 4, "note": "n", "id": "z"}', None),
            ("b", None, None, "{not json", None),
            ("c", None, {"time": 2}, '{"k": 4.5}', None)]
    df = spark.createDataFrame(rows, QUAKE_EVENTS_SCHEMA)
    got = {r.id: r for r in flatten_properties(df).collect()}
    assert set(got) == {"z", "b", "c"}
    assert json.loads(got["z"].geometry) == {"type": "Point", "coordinates": [1.5, 2.0, 3.0]}
    assert got["z"].k == 4.0 and got["z"].note == "n"
    assert got["b"].geometry is None and got["b"].k is None and got["b"].time is None
    assert got["c"].k == 4.5
    texts = [r[0] for r in df.select(geometry_text(F.col("geometry"))).collect()]
    assert texts[1] is None and texts[2] is None


def test_all_null_columns_are_reported_per_batch(spark):
    from seismolake.operators.profiles import null_columns_per_batch

    df = spark.createDataFrame([(1, None, 1.0), (1, None, float("nan")), (2, "x", float("nan"))],
                               "b int, s string, d double")
    got = sorted(tuple(r) for r in null_columns_per_batch(df, "b", ["s", "d"]).collect())
    assert got == [(1, "s"), (2, "d")]


def test_all_null_columns_are_dropped_from_a_batch(spark):
    from seismolake.operators.profiles import drop_all_null_columns

    df = spark.createDataFrame([(1, None, float("nan")), (2, None, None)], "a int, s string, d double")
    assert drop_all_null_columns(df).columns == ["a"]
    empty = spark.createDataFrame([], "a int, s string")
    assert drop_all_null_columns(empty).columns == ["a", "s"]
