"""Extractions store what they report besides their rows."""

from __future__ import annotations

import datetime as dt
from seismolake.plans.lake import Lake
from seismolake.plans.state import read_marks
from seismolake.plans.incremental import event_history_backfill
from seismolake.operators.forecast import hourly_volume_forecast
from seismolake.session import fresh_dir
from seismolake.sinks.tables import read_table
from seismolake.sources.tables import quake_events
from seismolake.streaming.loads import FEED_RESPONSES_SCHEMA, QUAKE_EVENTS_SCHEMA

AT = dt.datetime(2026, 1, 2, 3)
# Made up for the test: one event with a time and one without, a cut body, and no answer at all.
GOOD = '{"features": [{"id": "a1", "geometry": null, "properties": {"time": 1767323000000}}, {"id": "a2", "properties": {"mag": 2}}]}'


def _answers(spark):
    rows = [(i, "events", AT, "2026-01-02T02:00:00", "2026-01-02T03:00:00", 2.5, "time", 100, status, "application/json", body, None, 5)
            for i, (status, body) in enumerate([(200, GOOD), (200, '{"features": ['), (None, None)])]
    return spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA)


def _ids(spark, path, column="request_id"):
    return sorted(r[column] for r in read_table(spark, path).collect())


def test_backfill_marks_every_slice(spark, sf_tiny):
    lake = Lake(fresh_dir(spark, "marks"))
    events = quake_events(spark, sf_tiny).where("properties.time < 1767312000000")
    event_history_backfill(spark, events, lake)
    marks = sorted(r.last_value for r in read_marks(spark, lake.marks).collect())
    assert len(marks) > 1 and all(b - a == 3_600_000 for a, b in zip(marks, marks[1:]))


def test_forecast_of_a_young_feed(spark):
    rows = [("a", None, None, None, dt.datetime(2026, 1, day, 5)) for day in (1, 1, 2, 2)]
    (row,) = hourly_volume_forecast(spark.createDataFrame(rows, QUAKE_EVENTS_SCHEMA)).collect()
    assert (row.expected_rows, row.history_days) == (2.0, 2)
