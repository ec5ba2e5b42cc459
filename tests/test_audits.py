"""Change feed, vanished events, delivery runs and duplicate quakes against plain searches."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from seismolake import jobs
from seismolake.operators import mainshocks
from seismolake.operators.components import stored
from seismolake.operators.coverage import vanished_events
from seismolake.operators.duplicates import duplicate_quakes, near_pairs
from seismolake.operators.mainshocks import mainshock_catalog
from seismolake.oracle import oracle_statements
from seismolake.plans.change_feed import  load_change_feed
from seismolake.sinks.tables import read_table

from .compare import assert_same, duck
from .test_safe_loads import ANSWER, HOUR


def test_vanished_events(spark):
    start = datetime(2026, 3, 30)

    def asked(n: int, hours: tuple[int, int], *events: tuple, least: float = 2.5, status: int = 200, entity: str = "events") -> tuple:
        # Made-up answers for the test, each with its window in hours from HOUR.
        text = lambda h: (start + timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%S")
        features = [{"id": i, "geometry": None, "properties": {"time": None if h is None else HOUR + h * 3_600_000, "mag": m}} for i, h, m in events]
        return (n, entity, start + timedelta(minutes=n), text(hours[0]), text(hours[1]), least, "time", 100, status, "application/json", json.dumps({"features": features}), None, 1)

    answers = [
        asked(1, (0, 40), ("gone", 30, 3.0), ("back", 2, 3.0), ("small", 2, 2.6), ("edge", 5, 3.0), ("timeless", None, 3.0), ("weak", 3, None), ("kept", 4, 3.0), ("other", 2, 5.0)),
        asked(2, (0, 5), ("kept", 4, 3.0), least=2.7), asked(3, (0, 40), status=500), asked(4, (29, 31)),
        asked(5, (0, 3), ("back", 2, 3.1), least=3.1), asked(6, (1, 3), entity="events_significant"), asked(7, (0, 40), ("kept", None, None), least=2.9),
    ]
    found = {r.id: (r.last_seen, r.first_missed, r.mag) for r in vanished_events(spark.createDataFrame(answers, ANSWER)).collect()}
    assert found == {"gone": (1, 4, 3.0), "edge": (1, 2, 3.0), "other": (1, 2, 5.0), "back": (5, 7, 3.1)}


def test_events_find_the_next_window_without_meeting_all(spark):
    rng = random.Random(6)
    start = datetime(2026, 3, 30)
    answers, asked = [], []
    for n in range(120):
        # Made-up answers for the test: windows of a second to ten days, events at full seconds and between.
        first = rng.randrange(1_000_000)
        last = first + int(10 ** rng.uniform(0, 6)) - 1
        edge = lambda: rng.choice([first, last, rng.randrange(first, last + 1)]) * 1000 + rng.choice([0, 0, 1, 999])
        events = [(f"e{rng.randrange(400)}", edge(), rng.choice([1.0, 2.0, 3.0, float("nan")])) for _ in range(8)]
        least = rng.choice([0.0, 2.0, 2.5])
        features = [{"id": i, "geometry": None, "properties": {"time": HOUR + t, "mag": str(m) if math.isnan(m) else m}} for i, t, m in events]
        text = lambda s: (datetime(1970, 1, 1) + timedelta(seconds=HOUR // 1000 + s)).strftime("%Y-%m-%dT%H:%M:%S")
        answers.append((n, "events", start + timedelta(minutes=n // 2), text(first), text(last), least, "time", 100, 200, "application/json", json.dumps({"features": features}), None, 1))
        asked.append((first * 1000, last * 1000, least, events))
    seen = {i: (n, t, m) for n, (*_, events) in enumerate(asked) for i, t, m in reversed(events)}
    due = lambda n, t, m: next((k for k, (a, b, least, _) in enumerate(asked) if k > n and a <= t <= b and (m >= least or math.isnan(m))), None)
    expected = {i: (n, due(n, t, m)) for i, (n, t, m) in seen.items() if due(n, t, m) is not None}
    found = vanished_events(spark.createDataFrame(answers, ANSWER))
    assert {r.id: (r.last_seen, r.first_missed) for r in found.collect()} == expected and len(expected) > 50
    # The only join adds the few least magnitudes to the events; windows are met in order.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and "Window [last(" in plan


@pytest.mark.parametrize("name", ["run_delivery_audit", "duplicate_quakes", "mainshock_catalog", "vanished_events"])
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), oracle_statements()[name], name)


def test_near_quakes_at_the_date_line_and_the_poles(spark):
    rng = random.Random(4)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    centres = [(180.0, 10.0), (-180.0, 10.0), (0.0, 89.9), (170.0, -89.8), (20.0, 45.0)]
    rows = []
    for i in range(400):
        lon, lat = rng.choice(centres)
        lon, lat = lon + rng.uniform(-1, 1) * (180 if abs(lat) > 80 else 1), max(-90.0, min(90.0, lat + rng.uniform(-0.6, 0.6)))
        rows.append((f"q{i:03}", base + timedelta(milliseconds=rng.randrange(0, 200_000, 500)), (lon + 180) % 360 - 180, lat, rng.choice(["aa", "bb", None])))
    events = spark.createDataFrame([*rows, ("x", base, 181.0, 0.0, "aa"), ("y", base, None, None, None)], "feature_id string, event_time timestamp, longitude double, latitude double, net string")

    def apart(a: tuple, b: tuple) -> float:
        x, y = (tuple(math.radians(v) for v in r[2:4]) for r in (a, b))
        point = lambda p: (math.cos(p[1]) * math.cos(p[0]), math.cos(p[1]) * math.sin(p[0]), math.sin(p[1]))
        return 2 * 6371 * math.asin(min(1, math.dist(point(x), point(y)) / 2))

    pairs = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and abs(a[1] - b[1]) <= timedelta(seconds=10) and apart(a, b) <= 50}
    found = [tuple(r) for r in near_pairs(events.where("abs(longitude) <= 180")).collect()]
    assert len(found) == len(set(found)) and set(found) == pairs and len(pairs) > 100
    quakes = {r.feature_id: r for r in duplicate_quakes(events).collect()}
    assert set(quakes) == {i for pair in pairs for i in pair} and all(quakes[a].quake_id == quakes[b].quake_id <= a for a, b in pairs)
    sizes = Counter(r.quake_id for r in quakes.values())
    assert all(r.events == sizes[r.quake_id] for r in quakes.values())


def test_aftershocks_belong_to_the_largest_quake_that_reaches_them(spark, monkeypatch):
    plans = {}

    def noted(table, name):
        plans[name] = table._jdf.queryExecution().executedPlan().toString()
        return stored(table, name)

    monkeypatch.setattr(mainshocks, "stored", noted, raising=False)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # Made-up earthquakes: id, day, degrees east of the date line, magnitude, type.
    quakes = [("main", 10, 0.0, 6.0, "earthquake"), ("before", 4, 0.3, 4.0, "earthquake"), ("after", 300, -0.3, 3.0, "earthquake"),
              ("of-after", 301, -0.75, 2.6, "earthquake"), ("twin", 10, 0.0, 6.0, "earthquake"), ("far", 11, 2.0, 5.0, "earthquake"), ("late", 600, 0.0, 3.0, "earthquake"),
              ("blast", 10, 0.0, 9.0, "explosion"), ("small", 10, 0.0, 2.4, "earthquake"), ("odd", 10, 0.0, float("nan"), "earthquake")]
    rows = [(i, base + timedelta(days=day), (360 + 180 + lon) % 360 if lon < 0 else lon - 180, 0.0, mag, kind) for i, day, lon, mag, kind in quakes]
    events = spark.createDataFrame(rows, "feature_id string, event_time timestamp, longitude double, latitude double, mag double, type string")
    assert {r.feature_id: tuple(r)[1:] for r in mainshock_catalog(events).collect()} == {
        "main": (None, "mainshock", 3), "twin": ("main", "aftershock", 0), "before": ("main", "foreshock", 0), "after": ("main", "aftershock", 0),
        "of-after": (None, "mainshock", 0), "far": (None, "mainshock", 0), "late": (None, "mainshock", 0)}
    # No task holds all cells that events reach into, nor sorts all pairs that meet in them.
    assert "SortMergeJoin" in plans["parents"] and "SortAggregate" not in plans["parents"]
