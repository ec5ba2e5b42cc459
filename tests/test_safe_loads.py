"""Late answers, stops between writes, failing overwrites, and bodies of unusual form."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from seismolake.functions.payloads import is_json_object, is_well_formed_xml
from seismolake.operators.profiles import property_type_drift
from seismolake.plans import incremental
from seismolake.plans.entry_run import ingest_entry_run
from seismolake.plans.lake import Lake
from seismolake.plans.state import mark_value
from seismolake.session import fresh_dir
from seismolake.sinks.tables import overwrite_table, read_table

HOUR = 1_774_828_800_000  # 2026-03-30T00:00:00 UTC
ANSWER = ("request_id long, entity string, requested_at timestamp, window_start string, window_end string, "
          "min_magnitude double, order_by string, row_limit int, status int, content_type string, body string, "
          "error string, elapsed_ms int")


def answer(n: int, body: str | None, status: int | None = 200, content: str = "application/json", limit: int = 100) -> tuple:
    # Made-up answers of the event feed, one minute apart.
    at = datetime(2026, 3, 30) + timedelta(minutes=n)
    return (n, "events", at, "s", "e", 2.5, "time", limit, status, content, body, None, 1)


def features(*events: tuple[str, int | None]) -> str:
    items = (f'{{"id": "{i}", "geometry": null, "properties": {{"time": {"null" if t is None else t}}}}}' for i, t in events)
    return '{"features": [' + ",".join(items) + "]}"


@pytest.fixture
def lake(spark):
    return Lake(fresh_dir(spark, "safe-loads"))


def stored(spark, lake) -> list[str]:
    return sorted(r.id for r in incremental.read_events(spark, lake).select("id").collect())


def test_a_late_answer_is_loaded_but_replaces_nothing_newer(spark, lake):
    late = answer(1, features(("old", HOUR), ("only", HOUR + 3_600_000)))
    new = answer(2, features(("new", HOUR)))
    incremental.incremental_load(spark, spark.createDataFrame([new], ANSWER), lake)
    incremental.incremental_load(spark, spark.createDataFrame([late, new], ANSWER), lake)
    assert stored(spark, lake) == ["new", "only"]


@pytest.mark.parametrize("point", ["after_write", "before_commit"])
def test_a_stop_between_writes_loses_and_repeats_nothing(spark, lake, point):
    answers = spark.createDataFrame([answer(1, features(("a", HOUR), ("bad", None)))], ANSWER)

    def stop() -> None:
        raise incremental.LoadInterrupted(point)

    with pytest.raises(incremental.LoadInterrupted):
        incremental.incremental_load(spark, answers, lake, **{point: stop})
    incremental.incremental_load(spark, answers, lake)
    assert stored(spark, lake) == ["a"]
    assert mark_value(spark, lake.marks, "events") == HOUR
    assert spark.read.parquet(lake.rejects("events")).count() == 1


def test_an_ingest_run_is_judged_by_its_own_answers(spark, lake):
    lists = spark.createDataFrame([], "request_id long, entity string, requested_at timestamp, status int, content_type string, body string, error string")
    good, bad = answer(1, features(("a", HOUR))), answer(2, None, status=500)
    outcome = lambda rows: {r.entity: r.outcome for r in ingest_entry_run(spark, lists, spark.createDataFrame(rows, ANSWER), lake)[0].collect()}
    assert outcome([good])["events"] == "ok"
    assert outcome([good, bad])["events"] == "failed"
    assert outcome([good, bad, answer(3, features())])["events"] == "failed"


def test_an_ingest_run_keeps_a_list_whose_latest_answer_failed(spark, lake):
    # Made-up lists for the test.
    fields = "request_id long, entity string, requested_at timestamp, status int, content_type string, body string, error string"
    lists = lambda *answers: spark.createDataFrame([(i, "catalogs", datetime(2026, 1, i), status, "text/xml", f"<r><Catalog>{i}</Catalog></r>", None) for i, status in answers], fields)
    events = spark.createDataFrame([], ANSWER)
    for answers, outcome in ([(1, 200)], "ok"), ([(1, 200), (2, 200), (3, 500)], "failed"):
        found = {r.entity: r for r in ingest_entry_run(spark, lists(*answers), events, lake)[0].collect()}
        assert found["catalogs"].outcome == outcome
        assert [r.catalog_name for r in read_table(spark, lake.table("catalogs")).collect()] == ["1"]


def test_a_failing_overwrite_keeps_the_old_table(spark, lake):
    path = lake.table("t")
    overwrite_table(spark, spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(Exception, match="broken"):
        overwrite_table(spark, spark.range(3).select(F.raise_error(F.lit("broken")).cast("string").alias("b")), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1,)]
    overwrite_table(spark, spark.createDataFrame([("x",)], "b string"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("x",)]


def test_which_bodies_are_json_objects(spark):
    cases = {"{}": True, "\n {\"a\": 1} \n": True, '{"a": 1, "a": 2}': True, '{"a": 1} x': False, '{"a": 1}, {"b": 2}': False,
             "[1]": False, "": False, '{"a": ': False, "text": False, None: False}
    rows = spark.createDataFrame([(b,) for b in cases], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_json_object(F.col("body")).alias("ok")).collect()} == cases


def test_which_bodies_are_xml_documents(spark):
    cases = {"<a/>": True, '<?xml version="1.0"?>\n<a><b>x</b></a>\n': True, "<a/><b/>": False, "<a/>text": False, "<a>": False,
             "text": False, "": False, None: False, "</landed-body-envelope><a/>": False}
    rows = spark.createDataFrame([(b,) for b in cases], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_well_formed_xml(F.col("body")).alias("ok")).collect()} == cases
