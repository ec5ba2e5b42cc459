"""Fetching round-trips stored answers; the volume forecast equals a plain pandas reckoning."""

from __future__ import annotations

import os

import pandas as pd

from seismolake import jobs
from seismolake.sources.fetch import HttpTransport, fetch_payloads


def test_replayed_fetch_returns_the_stored_answers(spark, sf_small):
    got = {r.request_id: r for r in jobs.fetch_payloads(spark, sf_small).collect()}
    stored = pd.read_parquet(os.path.join(sf_small, "feed_responses.parquet"))
    assert set(got) == set(stored.request_id)
    for r in stored.itertuples():
        g = got[r.request_id]
        assert (g.status, g.content_type, g.body, g.error) == tuple(
            None if pd.isna(v) else v for v in (r.status, r.content_type, r.body, r.error))
        assert g.url.endswith("/" + r.entity)


def test_unreachable_endpoint_becomes_an_error_row(spark):
    reqs = spark.createDataFrame([(1, "events", "http://127.0.0.1:9/events", {"limit": "1"})],
                                 "request_id long, entity string, url string, params map<string,string>")
    row = fetch_payloads(reqs, HttpTransport(timeout_s=2)).first()
    assert row.status is None and row.body is None and row.error


def test_forecast_is_the_seasonal_mean_of_recent_days(spark, sf_small):
    ev = pd.read_parquet(os.path.join(sf_small, "quake_events.parquet"))
    ev["net"] = ev.properties.map(lambda p: None if p is None else p["net"])
    ms = ev.fetched_at.astype("int64") // 1_000
    ev["h"] = ms - ms % 3_600_000
    last_day = (ev.h - ev.h % 86_400_000).max()
    recent = ev[ev.h >= last_day - 27 * 86_400_000]
    hod = (recent.h % 86_400_000) // 3_600_000
    want = recent.groupby([recent.net.fillna(""), hod]).size() / 28.0
    got = jobs.hourly_volume_forecast(spark, sf_small).toPandas()
    got["hod"] = (got.hour_start - last_day - 86_400_000) // 3_600_000
    got = got.set_index([got.net.fillna(""), "hod"]).expected_rows
    assert len(got) == len(want)
    for key, value in want.items():
        assert abs(got[key] - value) < 1e-9, key
