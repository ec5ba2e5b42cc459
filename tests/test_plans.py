"""Physical plans: filters reach the Parquet scan, columns are pruned, Python stays out."""

from __future__ import annotations

import pytest

from seismolake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["filter_time_window", "filter_min_magnitude", "events_since_mark",
                                  "late_arrivals", "touched_partitions"])
def test_time_and_magnitude_filters_are_pushed_into_the_scan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "PushedFilters: [" in plan and ("properties.time" in plan or "properties.mag" in plan)


def test_projection_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.filter_time_window(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "extra" not in scan and "geometry" not in scan


@pytest.mark.parametrize("name", ["latest_revisions", "network_share", "column_null_profile",
                                  "response_validation", "property_type_drift", "extract_catalogs",
                                  "ingest_run_report", "latest_events", "feed_gap_hours"])
def test_no_python_in_the_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fetch_is_a_python_step(spark, sf_small):
    assert "MapInArrow" in _plan(jobs.fetch_payloads(spark, sf_small))


def test_aggregations_combine_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.network_share(spark, sf_small))
    assert "partial_count" in plan


def test_partition_filters_prune_a_stored_table(spark):
    from pyspark.sql import functions as F

    from seismolake.session import fresh_dir
    from seismolake.sinks.tables import read_table, replace_partitions

    # Made-up rows in two hours.
    rows = spark.createDataFrame([("a", 1, "2026", "03", "30", "01"), ("b", 2, "2026", "03", "30", "02")],
                                 "id string, time long, partition_year string, partition_month string, "
                                 "partition_day string, partition_hour string")
    path = fresh_dir(spark, "pruning")
    replace_partitions(spark, rows, path)
    one_hour = read_table(spark, path).filter(F.col("partition_hour") == "02")
    plan = _plan(one_hour)
    assert "PartitionFilters: [" in plan and "partition_hour" in plan.split("PartitionFilters: [")[1]
    assert [r.id for r in one_hour.collect()] == ["b"]
