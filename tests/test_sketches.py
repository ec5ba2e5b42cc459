"""Approximate jobs stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

import bisect

from seismolake import jobs

from .compare import duck


def test_distinct_features_per_hour_within_error(spark, sf_small):
    exact = dict(duck(sf_small).execute(
        "SELECT properties.time - properties.time % 3600000, count(DISTINCT feature_id) "
        "FROM quake_events WHERE properties.time IS NOT NULL GROUP BY 1").fetchall())
    got = {r.hour_start: r.approx_features for r in jobs.approx_distinct_features_hourly(spark, sf_small).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[h] - n) / n for h, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _rank_ok(values: list, q: float, v) -> bool:
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    return min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_lag_quantiles_are_actual_values_near_their_rank(spark, sf_small):
    rows = duck(sf_small).execute(
        "SELECT properties.net, epoch_us(fetched_at) // 1000 - properties.time FROM quake_events "
        "WHERE properties.time IS NOT NULL AND properties.net IS NOT NULL").fetchall()
    by_net: dict = {}
    for net, lag in rows:
        by_net.setdefault(net, []).append(lag)
    got = jobs.ingest_lag_quantiles(spark, sf_small).collect()
    assert {r.net for r in got} == set(by_net)
    for r in got:
        assert r.rows == len(by_net[r.net])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_net[r.net], q, v), (r.net, q, v)


def test_magnitude_quantiles_of_current_events(spark, sf_small):
    rows = duck(sf_small).execute("""
        SELECT net, mag FROM (
          SELECT properties.net AS net, properties.mag AS mag,
                 row_number() OVER (PARTITION BY feature_id ORDER BY properties.updated DESC NULLS LAST,
                                    fetched_at DESC) AS rn FROM quake_events)
        WHERE rn = 1 AND net IS NOT NULL AND mag IS NOT NULL""").fetchall()
    by_net: dict = {}
    for net, mag in rows:
        by_net.setdefault(net, []).append(mag)
    for r in jobs.approx_magnitude_quantiles(spark, sf_small).collect():
        assert r.events == len(by_net[r.net])
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(by_net[r.net], q, v), (r.net, q, v)


def test_top_networks_rank_by_rows(spark, sf_small):
    con = duck(sf_small)
    total = con.execute("SELECT count(*) FROM quake_events").fetchone()[0]
    exact = dict(con.execute("SELECT properties.net, count(*) FROM quake_events "
                             "WHERE properties.net IS NOT NULL GROUP BY 1").fetchall())
    ranked = sorted(exact.values(), reverse=True)
    got = jobs.approx_top_networks(spark, sf_small).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert abs(r.approx_rows - exact[r.net]) <= 0.001 * total
        assert abs(exact[r.net] - ranked[r.rank - 1]) <= 0.002 * total


def test_large_hours_use_the_sketch_within_error(spark):
    from pyspark.sql import functions as F

    from seismolake.operators.sketches import approx_distinct_features_hourly

    # Made-up deliveries: three hours holding 30,000, 12,000 and 5 distinct ids, each twice.
    ids = (spark.range(0, 42_005).select(
        F.concat(F.lit("ev"), F.col("id").cast("string")).alias("feature_id"),
        F.when(F.col("id") < 30_000, 0).when(F.col("id") < 42_000, 1).otherwise(2).alias("hour")))
    rows = ids.unionByName(ids).select(
        "feature_id", F.lit(None).alias("geometry"),
        F.struct((F.col("hour") * 3_600_000 + 1_767_225_600_000).alias("time")).alias("properties"),
        F.lit(None).alias("extra"), F.current_timestamp().alias("fetched_at"))
    got = {r.hour_start: r.approx_features for r in approx_distinct_features_hourly(rows).collect()}
    exact = {1_767_225_600_000: 30_000, 1_767_229_200_000: 12_000, 1_767_232_800_000: 5}
    assert set(got) == set(exact)
    assert got[1_767_232_800_000] == 5
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_review_latency_quantiles_near_their_rank(spark, sf_small):
    rows = duck(sf_small).execute("""
        SELECT arg_min_null(properties.net, fetched_at), epoch_us(min(fetched_at)) // 1000
                 - arg_min_null(properties.time, fetched_at)
        FROM quake_events WHERE properties.status = 'reviewed' AND properties.time IS NOT NULL
        GROUP BY feature_id""").fetchall()
    by_net: dict = {}
    for net, delay in rows:
        if net is not None:
            by_net.setdefault(net, []).append(delay)
    got = jobs.review_latency(spark, sf_small).collect()
    assert {r.net for r in got} == set(by_net)
    for r in got:
        assert r.events == len(by_net[r.net])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(by_net[r.net], q, v), (r.net, q, v)
