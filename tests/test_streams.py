"""Streaming jobs: several micro-batches and a restart give the batch answer."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from seismolake import jobs
from seismolake.functions.timekeys import epoch_ms
from seismolake.plans.lake import Lake
from seismolake.session import fresh_dir
from seismolake.sources.tables import feed_responses, quake_events
from seismolake.streaming import bursts, loads

from .compare import normalise, spark_rows


def _same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))


def _land_in_order(df, order_col: str, folder: str, files: int) -> None:
    """Split a table into ``files`` Parquet files by ``order_col`` so a stream reads it in parts."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(folder)


@pytest.fixture()
def lake(spark):
    return Lake(fresh_dir(spark, f"stream-{uuid.uuid4().hex[:6]}"))


def test_latest_revision_over_many_batches_equals_batch_answer(spark, lake, sf_tiny):
    src = lake.table("landing")
    _land_in_order(quake_events(spark, sf_tiny), "fetched_at", src, 5)
    got = loads.stream_latest_revision(spark, src, lake, buckets=4, files_per_trigger=2)
    want = jobs.latest_revisions(spark, sf_tiny).select("feature_id", "time", "updated", "mag",
                                                       "status", "net")
    _same(got, want)


def test_alerts_over_many_batches_and_a_restart(spark, lake, sf_tiny):
    src = lake.table("landing")
    events = quake_events(spark, sf_tiny)
    _land_in_order(events, "fetched_at", src, 4)
    got = loads.stream_significant_alerts(spark, src, lake)
    want = jobs.stream_significant_alerts(spark, sf_tiny)
    assert not want.isEmpty()
    _same(got, want)
    # Everything lands once more: nothing is alerted twice, and first alerts stay.
    events.write.mode("append").parquet(src)
    _same(loads.stream_significant_alerts(spark, src, lake), want)


def test_bursts_over_many_batches_and_a_restart(spark, lake, sf_small):
    src = lake.table("landing")
    events = quake_events(spark, sf_small)
    cuts = events.select(F.percentile_approx(epoch_ms("fetched_at"), [0.25, 0.5, 0.75])).first()[0]

    def land(start: int, end: int) -> None:  # one file after another, as a feed would
        events.where(epoch_ms("fetched_at").between(start, end - 1)).coalesce(1).write.mode("append").parquet(src)

    land(0, cuts[0])
    land(cuts[0], cuts[1])
    bursts.stream_quake_bursts(spark, src, lake)
    written = spark.read.schema(bursts.BURSTS).parquet(lake.table("quake_bursts"))
    first = normalise(spark_rows(written.select("net", "start_time", "end_time", "events", "max_mag")))
    land(cuts[1], cuts[2])
    land(cuts[2], 2**62)
    got, late = bursts.stream_quake_bursts(spark, src, lake)
    want = normalise(spark_rows(jobs.stream_quake_bursts(spark, sf_small)))
    assert normalise(spark_rows(got)) == want
    assert first and set(first) <= set(want)
    assert late.where(epoch_ms("fetched_at") - F.col("time") <= 86_400_000).isEmpty() and not late.isEmpty()
    # Everything lands once more: no burst is written twice.
    events.coalesce(1).write.mode("append").parquet(src)
    assert normalise(spark_rows(bursts.stream_quake_bursts(spark, src, lake)[0])) == want


def test_event_stream_restart_and_replay_change_nothing(spark, lake, sf_tiny):
    src = lake.table("landing")
    answers = feed_responses(spark, sf_tiny)
    _land_in_order(answers, "requested_at", src, 4)
    first = loads.event_stream_load(spark, src, lake, files_per_trigger=1)
    first_rows = normalise(spark_rows(first))
    again = loads.event_stream_load(spark, src, lake, files_per_trigger=1)
    assert normalise(spark_rows(again)) == first_rows
    single = loads.event_stream_load(spark, sf_tiny, Lake(fresh_dir(spark, "one-batch")),
                                     glob="feed_responses.parquet")
    assert normalise(spark_rows(single)) == first_rows


def test_hourly_counts_split_late_rows(spark, lake, sf_tiny):
    src = lake.table("landing")
    _land_in_order(quake_events(spark, sf_tiny), "fetched_at", src, 3)
    counts, late = loads.stream_hourly_counts(spark, src, lake, files_per_trigger=1)
    ev = quake_events(spark, sf_tiny).filter(F.col("properties.time").isNotNull())
    total = ev.count()
    assert counts.agg(F.sum("rows")).first()[0] + late.count() == total
    hour_end = F.col("hour_start") + 3_600_000
    assert late.filter(epoch_ms("fetched_at") <= hour_end + 48 * 3_600_000).count() == 0


def test_status_counts_add_up(spark, lake, sf_tiny):
    got = loads.stream_response_status_counts(spark, sf_tiny, lake, glob="feed_responses.parquet")
    assert got.agg(F.sum("responses")).first()[0] == feed_responses(spark, sf_tiny).count()
    assert os.path.exists(lake.table("_checkpoints/response_status_counts").replace("file:", ""))


@pytest.mark.parametrize("job", ["stream_hourly_counts", "stream_late_events", "stream_quake_bursts", "stream_response_status_counts",
                                 "stream_significant_alerts", "stream_latest_revision", "event_stream_load"])
def test_a_table_of_several_files_streams_like_one_file(spark, tmp_path, sf_tiny, sf_small, job):
    root = sf_small if job == "stream_quake_bursts" else sf_tiny  # the smallest tables hold no burst
    for name, table in (("quake_events", quake_events), ("feed_responses", feed_responses)):
        rows = table(spark, root)
        rows.repartition(3, rows.columns[0]).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = getattr(jobs, job)(spark, root)
    assert not want.isEmpty()
    _same(getattr(jobs, job)(spark, str(tmp_path)), want)
