"""Property tests: run collapsing equals applying runs one by one; marks never fall."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seismolake.functions.timekeys import KEYS
from seismolake.plans.incremental import HOUR_WRITERS, last_writers
from seismolake.plans.state import advance_state

HOURS = ["00", "01", "02", "03"]

# A run is a list of (event id, hour) rows; runs are applied in list order.
runs_strategy = st.lists(st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from(HOURS)),
                                  min_size=0, max_size=5), min_size=1, max_size=6)


def _apply_one_by_one(runs):
    table = {}
    for rows in runs:
        touched = {h for _, h in rows}
        for h in touched:
            table[h] = sorted((i, h) for i, hh in rows if hh == h)
    return sorted(r for rows in table.values() for r in rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=runs_strategy)
def test_collapsed_runs_equal_sequential_replacement(spark, runs):
    base = datetime(2026, 3, 30)
    data = [(n, base + timedelta(minutes=n), i, "2026", "03", "30", h)
            for n, rows in enumerate(runs) for i, h in rows]
    df = spark.createDataFrame(data, "request_id long, requested_at timestamp, id string, "
                                     "partition_year string, partition_month string, "
                                     "partition_day string, partition_hour string")
    got = sorted((r.id, r.partition_hour) for r in df.join(last_writers(df, spark.createDataFrame([], HOUR_WRITERS)),
                          [*KEYS, "request_id"], "left_semi").collect())
    assert got == _apply_one_by_one(runs)


offers_strategy = st.lists(st.tuples(st.sampled_from(["events", "other"]),
                                     st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offers=offers_strategy)
def test_current_mark_is_the_running_maximum(spark, offers):
    base = datetime(2026, 3, 1)
    data = [(e, "time", v, n, base + timedelta(hours=n)) for n, (e, v) in enumerate(offers)]
    marks = spark.createDataFrame(data, "entity string, incremental_column string, last_value long, "
                                        "run_id long, written_at timestamp")
    got = {r.entity: (r.last_value, r.updates) for r in advance_state(marks).collect()}
    for entity in {e for e, _ in offers}:
        held, raises = 0, 0
        for e, v in offers:
            if e == entity and v is not None and v > held:
                held, raises = v, raises + 1
        assert got[entity] == (held, raises)
