"""Chains of runs and requests against a plain walk from start to end."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from seismolake.operators.chains import first_at_least, follow_links
from seismolake.plans.catch_up import catch_up_runs, plan_history_requests
from seismolake.plans.lake import Lake
from seismolake.session import fresh_dir
from seismolake.streaming.loads import QUAKE_EVENTS_SCHEMA


def test_links_are_followed_across_slices(spark):
    rng = random.Random(5)
    nodes = sorted(rng.sample(range(1, 10**12), 900))
    links = {n: rng.choice(nodes[i + 1 : i + 9]) if i < 899 else None for i, n in enumerate(nodes)}
    rows = spark.createDataFrame(list(links.items()), "node long, after long").repartition(5)
    for start, size in ((nodes[0], 60), (nodes[0], 10**6), (nodes[7], 25), (nodes[-1], 60)):
        path = [start]
        while links[path[-1]] is not None:
            path.append(links[path[-1]])
        found = follow_links(rows, start, fresh_dir(spark, "chain"), size).collect()
        assert sorted((r.seq, r.node) for r in found) == list(enumerate(path))


def test_first_value_at_least(spark):
    rng = random.Random(6)
    values, rows = rng.sample(range(5000), 200), [(i, rng.choice([None, rng.randrange(6000)])) for i in range(800)]
    found = first_at_least(spark.createDataFrame(rows, "id int, reach long"), "reach", spark.createDataFrame([(v,) for v in values], "value long"), fresh_dir(spark, "reach"))
    expected = {(i, r, None if r is None else min((v for v in values if v >= r), default=None)) for i, r in rows}
    assert {tuple(r) for r in found.collect()} == expected


def plain_runs(times: list[int], cap: int) -> list[tuple]:
    runs, mark, left = [], None, sorted(times)
    while left:
        last = left[:cap][-1]
        taken = [t for t in left if t <= last]
        runs.append((len(runs) + 1, mark, taken[0], last, len(taken)))
        mark, left = last, left[len(taken) :]
    return runs


@pytest.mark.parametrize("cap", [1, 7, 1000])
def test_any_stop_gives_the_same_runs(spark, cap):
    rng = random.Random(cap)
    times = [rng.randrange(60) for _ in range(150)] + [30] * 40 + list(range(1000, 1030))
    # Made-up deliveries for the test.
    rows = [(str(i), None, {"time": t}, None, datetime(2026, 1, 1)) for i, t in enumerate([*times, None])]
    deliveries = spark.createDataFrame(rows, QUAKE_EVENTS_SCHEMA)
    expected = plain_runs(times, cap)
    for stops in ([], [1, 2]) if cap > 1 else ([3],):
        lake = Lake(fresh_dir(spark, "runs"))
        for n in stops:
            catch_up_runs(spark, deliveries, lake, cap, n)
        found = sorted(catch_up_runs(spark, deliveries, lake, cap).collect())
        assert [tuple(r)[:5] for r in found] == expected
        assert [r.seq for r in found if r.resumed] == [r[0] for r in expected if stops and r[0] > stops[0]]
        assert sorted(catch_up_runs(spark, deliveries, lake, cap).collect()) == found


def plain_requests(times: list[int], limit: int) -> list[tuple]:
    start, last, out = min(times) // 1000, max(times) // 1000 + 1, []
    held = lambda a, b: sum(a * 1000 <= t <= b * 1000 for t in times)
    while start < last:
        end = start + 1
        while end < last and held(start, end + 1) < limit:
            end += 1
        out.append((len(out), start, end, held(start, end), held(start, end) >= limit))
        start = end
    return out


@pytest.mark.parametrize("limit", [1, 3, 12, 500])
def test_requests_are_as_long_as_they_can_be(spark, limit):
    rng = random.Random(limit)
    times = [rng.choice([0, 250, 999]) + 1000 * rng.choice([*range(-5, 12), 40, 41, 90]) for _ in range(60)] + [7000] * 5
    base = datetime(1970, 1, 1, tzinfo=timezone.utc)
    events = spark.createDataFrame([(base + timedelta(milliseconds=t),) for t in times], "event_time timestamp")
    text = lambda s: (base + timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S")
    expected = [(seq, text(a), text(b), n, full) for seq, a, b, n, full in plain_requests(times, limit)]
    found = plan_history_requests(events, limit, fresh_dir(spark, "requests"))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert plan_history_requests(events.where("false"), limit, fresh_dir(spark, "requests")).isEmpty()
