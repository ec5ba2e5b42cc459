"""Open-ended properties as columns, against a plain reading of the same answers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from seismolake.plans.lake import Lake
from seismolake.plans.open_properties import FIXED, TABLE, load_open_properties, property_values
from seismolake.session import fresh_dir
from seismolake.sinks.tables import read_table

from .test_safe_loads import ANSWER, HOUR, answer

INTEGERS, NUMBERS = {"time", "updated"}, {"mag"}


def plain_values(answers: list[tuple[int, str]]) -> tuple[set[tuple], int]:
    """((request_id, position, property, type, JSON text of the value), number of rejects)."""
    cells, rejects = {}, 0
    kind = lambda v: "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float)) else "string" if isinstance(v, str) else "json"
    for request_id, body in answers:
        for position, feature in enumerate(json.loads(body)["features"]):
            properties = feature.get("properties") if isinstance(feature, dict) else None
            properties = {k: v for k, v in properties.items() if v is not None and k not in ("id", "geometry")} if isinstance(properties, dict) else {}
            fits = lambda k, v: kind(v) == ("number" if k in INTEGERS | NUMBERS else "string") and (k not in INTEGERS or v == int(v))
            if "time" not in properties or not fits("time", properties["time"]):
                rejects += 1
                continue
            rejects += sum(k in FIXED and not fits(k, v) for k, v in properties.items())
            cells |= {(request_id, position, k): v for k, v in properties.items() if k not in FIXED or fits(k, v)}
    kinds: dict = {}
    for (_, _, k), v in cells.items():
        kinds.setdefault(k, set()).add(kind(v))
    types = {k: found.pop() if len(found) == 1 and found <= {"number", "boolean"} else "text" for k, found in kinds.items()}
    shown = lambda k, v: json.dumps(float(v) if types[k] == "number" else v, sort_keys=True)
    return {(*key, types[key[2]], shown(key[2], v)) for key, v in cells.items()}, rejects


def read_values(rows) -> set[tuple]:
    def shown(r) -> str:
        if r.text is None:
            return json.dumps(r.number if r.type == "number" else r.flag)
        try:
            value = json.loads(r.text)
        except ValueError:
            value = r.text
        return json.dumps(r.text if isinstance(value, str) else value, sort_keys=True)

    return {(r.request_id, r.position, r.property, r.type, shown(r)) for r in rows.collect()}


def test_the_table_widens_from_load_to_load(spark):
    # Made-up answers for the test: properties that come late, change type, or have odd names.
    bodies = [
        [{"time": HOUR, "mag": 3, "k": 1, "ok": True}, {"time": HOUR + 1, "mag": "3", "place": 7, "k": 2.5}, {"time": "soon", "k": 3}, {"k": 4}],
        [{"time": HOUR + 2, "Mag": 4, "k": None, "ok": False, "a.b c": [1, {"x": None}], "id": 5}],
        [{"time": HOUR, "k": "many", "ok": 1, "position": 9, "request_id": {"a": 1}, "": "none"}],
        [{"time": HOUR + 3_600_000, "k": 7, "ok": True, "new": True}],
    ]
    answers = [answer(i, json.dumps({"features": [{"id": "x", "geometry": None, "properties": p} for p in body]})) for i, body in enumerate(bodies)]
    expected, rejected = plain_values([(a[0], a[10]) for a in answers])
    for order in ([[0, 1, 2, 3]], [[0], [1], [2], [3]], [[3, 2], [0, 2, 1]]):
        lake = Lake(fresh_dir(spark, "open-test"))
        for load in order:
            load_open_properties(spark, spark.createDataFrame([answers[i] for i in load], ANSWER), lake)
        assert read_values(property_values(spark, lake)) == expected
        assert spark.read.parquet(lake.rejects(TABLE)).count() == rejected == 4
    assert [r.id for r in read_table(spark, lake.table(TABLE)).where(F.col("request_id") == 1).collect()] == ["5"]
