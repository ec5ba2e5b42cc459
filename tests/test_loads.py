"""Incremental loads, backfill and catch-up: replay safety, restarts and the mark."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seismolake import jobs
from seismolake.plans import incremental as inc
from seismolake.plans.catch_up import catch_up_runs
from seismolake.plans.lake import Lake
from seismolake.plans.runs import read_runs
from seismolake.plans.state import mark_value
from seismolake.session import fresh_dir
from seismolake.sources.tables import feed_responses, quake_events
from seismolake.streaming.loads import FEED_RESPONSES_SCHEMA

from .compare import normalise, spark_rows


def _same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))


def _feature(fid, time, mag=3.0, **extra):
    # Made-up GeoJSON features for the test.
    props = {"time": time, "updated": None if time is None else time + 1, "mag": mag, "net": "xx", **extra}
    return {"type": "Feature", "id": fid, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]},
            "properties": props}


def _answers(spark, rows):
    # Made-up feed answers: (request_id, requested_at, status, content_type, body, row_limit).
    data = [(rid, "events", datetime.fromisoformat(at), "2026-03-30T00:00:00", "2026-03-30T12:00:00",
             2.5, "time", limit, status, ctype, body, None, 10)
            for rid, at, status, ctype, body, limit in rows]
    return spark.createDataFrame(data, FEED_RESPONSES_SCHEMA)


def _body(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


H = 1774833150840 - 1774833150840 % 3_600_000  # 2026-03-30 01:00 UTC


@pytest.fixture()
def lake(spark):
    return Lake(fresh_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))


def test_last_run_per_hour_wins_and_failed_runs_change_nothing(spark, lake):
    answers = _answers(spark, [
        (1, "2026-03-30 02:00:00", 200, "application/json", _body(_feature("a", H + 5), _feature("b", H + 3_600_000)), 100),
        (2, "2026-03-30 03:00:00", 200, "application/json", _body(_feature("c", H + 7)), 100),
        (3, "2026-03-30 04:00:00", 500, "text/html", "<html>busy</html>", 100),
        (4, "2026-03-30 05:00:00", 200, "application/json", '{"type": "FeatureCollection", "features": []}', 100),
        (5, "2026-03-30 06:00:00", 200, "application/geo+json", _body(_feature("d", H + 9)), 100),
        (6, "2026-03-30 07:00:00", 200, "application/json", _body(_feature("e", H + 8), _feature("f", H + 9)), 2),
        (7, "2026-03-30 08:00:00", 200, "application/json", _body(_feature("g", None)), 100),
    ])
    inc.incremental_load(spark, answers, lake)
    table = inc.read_events(spark, lake)
    assert sorted(r.id for r in table.collect()) == ["b", "c"]
    assert mark_value(spark, lake.marks, "events") == H + 3_600_000
    status = {r.request_id: r.status for r in read_runs(spark, lake.runs).collect()}
    assert status == {1: "ok", 2: "ok", 3: "failed", 4: "empty", 5: "failed", 6: "failed", 7: "ok"}
    rejects = spark.read.parquet(lake.rejects("events")).collect()
    assert [(r.request_id, r.reason) for r in rejects] == [(7, "no_time")]


def test_replaying_committed_answers_changes_nothing(spark, lake):
    answers = _answers(spark, [
        (1, "2026-03-30 02:00:00", 200, "application/json", _body(_feature("a", H + 5)), 100)])
    inc.incremental_load(spark, answers, lake)
    before = inc.read_events(spark, lake)
    before_rows = normalise(spark_rows(before))
    stats = inc.incremental_load(spark, answers, lake)
    assert stats["runs"] == 0
    assert normalise(spark_rows(inc.read_events(spark, lake))) == before_rows


def test_lower_mark_is_never_saved(spark, lake):
    high = _answers(spark, [(1, "2026-03-30 02:00:00", 200, "application/json",
                             _body(_feature("a", H + 3_600_000)), 100)])
    low = _answers(spark, [(2, "2026-03-30 03:00:00", 200, "application/json",
                            _body(_feature("b", H + 5)), 100)])
    inc.incremental_load(spark, high, lake)
    inc.incremental_load(spark, low, lake)
    assert mark_value(spark, lake.marks, "events") == H + 3_600_000


def test_crash_between_write_and_commit_is_repeated(spark, lake, sf_tiny):
    answers = feed_responses(spark, sf_tiny)

    def crash():
        raise inc.LoadInterrupted("test stop")

    with pytest.raises(inc.LoadInterrupted):
        inc.incremental_load(spark, answers, lake, after_write=crash)
    assert mark_value(spark, lake.marks, "events") is None
    inc.incremental_load(spark, answers, lake)
    _same(inc.read_events(spark, lake), jobs.incremental_event_load(spark, sf_tiny))


def test_stopped_load_resumes_to_the_uninterrupted_table(spark, sf_tiny):
    _same(jobs.event_load_restart(spark, sf_tiny, stop_after_runs=3),
          jobs.incremental_event_load(spark, sf_tiny))


def test_backfill_resumes_after_a_stop(spark, lake, sf_tiny):
    events = quake_events(spark, sf_tiny)
    inc.event_history_backfill(spark, events, lake, slices_per_write=200, stop_after_writes=2)
    resumed = inc.event_history_backfill(spark, events, lake, slices_per_write=200)
    _same(resumed, jobs.event_history_backfill(spark, sf_tiny))


def test_catch_up_takes_every_row_once_and_resumes(spark, lake, sf_small):
    events = quake_events(spark, sf_small)
    total = events.filter(F.col("properties.time").isNotNull()).count()
    catch_up_runs(spark, events, lake, cap=4000, stop_after_runs=1)
    runs = catch_up_runs(spark, events, lake, cap=4000).orderBy("seq").collect()
    assert [r.seq for r in runs] == list(range(1, len(runs) + 1))
    assert sum(r.rows for r in runs) == total
    assert all(r.rows >= 4000 for r in runs[:-1])
    assert all(a.last_time < b.first_time for a, b in zip(runs, runs[1:]))
