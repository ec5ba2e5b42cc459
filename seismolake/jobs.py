"""Ready-to-run jobs: each reads the input tables under ``root`` and returns its result.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs that write tables put
them in a new folder below the session's ``spark.checkpoint.dir`` and return what they read
back. Parameters a scheduled run would pass (clock, windows, thresholds) are keyword
arguments with the values of the standard report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.timekeys import MS_PER_HOUR, epoch_ms, parse_utc_text, timestamp_text
from .operators import contributors as contrib
from .operators import events as ev
from .operators import coverage, curated, duplicates, mainshocks, profiles, responses, revisions, sketches, topk
from .operators.forecast import hourly_volume_forecast as _forecast
from .plans import activity, attribution, catch_up, change_feed, entry_run, extracts, incremental, open_properties, purge, refresh, runlog, state
from .plans.lake import Lake
from .session import fresh_dir
from .sinks.fs import is_folder
from .sinks.tables import overwrite_table, read_table, replace_partitions, summarise_tables
from .sources import tables as src
from .sources.fetch import fetch_recorded


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(fresh_dir(spark, name))


# --- deliveries -------------------------------------------------------------------------

def flatten_properties(spark: SparkSession, root: str) -> DataFrame:
    return ev.flatten_properties(src.quake_events(spark, root))


def stringify_geometry(spark: SparkSession, root: str) -> DataFrame:
    return ev.stringify_geometry(src.quake_events(spark, root))


def filter_time_window(spark: SparkSession, root: str, start: str = "2026-02-10T00:00:00",
                       end: str = "2026-02-11T12:00:00") -> DataFrame:
    lo, hi = parse_utc_text(start), parse_utc_text(end)
    return ev.filter_time_window(src.quake_events(spark, root), lo, hi).select(
        "feature_id", ev.prop("time").alias("time"), "fetched_at")


def filter_min_magnitude(spark: SparkSession, root: str, threshold: float = 2.5) -> DataFrame:
    return ev.filter_min_magnitude(src.quake_events(spark, root), threshold).select(
        "feature_id", ev.prop("time").alias("time"), ev.prop("mag").alias("mag"), "fetched_at")


def add_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The hour keys of every delivery; those without a time go to a reject table."""
    keyed, rejects = ev.add_time_partitions(src.quake_events(spark, root))
    rejects.write.parquet(_lake(spark, "time-keys").rejects("quake_events"))
    return keyed


def stamp_extracted_at(spark: SparkSession, root: str,
                       now: str = "2026-04-10T06:15:42.987") -> DataFrame:
    rows = src.quake_events(spark, root).select("feature_id", "fetched_at")
    return ev.stamp_extracted_at(rows, parse_utc_text(now))


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    return ev.drop_null_rows(src.quake_events(spark, root))


def quarantine_events(spark: SparkSession, root: str) -> DataFrame:
    """Label every delivery and write the quarantined ones, with reasons, to a reject table."""
    lake = _lake(spark, "quarantine")
    labelled = ev.quarantine_reasons(src.quake_events(spark, root))
    labelled.filter("quarantined").write.parquet(lake.rejects("quake_events"))
    return labelled.select("feature_id", "fetched_at", "reason", "quarantined")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return ev.late_arrivals(src.quake_events(spark, root))


def slice_boundary_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return ev.slice_boundary_dedupe(src.quake_events(spark, root))


def touched_partitions(spark: SparkSession, root: str) -> DataFrame:
    return ev.touched_partitions(src.quake_events(spark, root))


def partition_freshness(spark: SparkSession, root: str) -> DataFrame:
    return ev.partition_freshness(src.quake_events(spark, root))


def feed_gap_hours(spark: SparkSession, root: str) -> DataFrame:
    return ev.feed_gap_hours(src.quake_events(spark, root))


def events_since_mark(spark: SparkSession, root: str, entity: str = "events") -> DataFrame:
    marks = src.ingest_marks(spark, root).filter(F.col("entity") == entity)
    mark = marks.agg(F.max(F.when(F.col("last_value") > 0, F.col("last_value")))).first()[0] or 0
    return ev.events_since_mark(src.quake_events(spark, root), mark)


def hourly_partition_counts(spark: SparkSession, root: str, end: str = "2026-02-15T12:30:00",
                            min_magnitude: float = 2.5) -> DataFrame:
    """The first-run slice written hour-partitioned, read back and counted per partition."""
    lake = _lake(spark, "first-run")
    rows = ev.first_run_slice(src.quake_events(spark, root), parse_utc_text(end),
                              min_magnitude=min_magnitude)
    replace_partitions(spark, rows, lake.table("events"))
    stored = read_table(spark, lake.table("events"))
    return stored.groupBy("partition_year", "partition_month", "partition_day",
                          "partition_hour").agg(F.count(F.lit(1)).alias("rows"))


def latest_events(spark: SparkSession, root: str, limit: int = 20_000) -> DataFrame:
    return topk.latest_events(src.quake_events(spark, root), limit)


# --- revisions --------------------------------------------------------------------------

def latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions.latest_revisions(src.quake_events(spark, root))


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_changes(src.quake_events(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return revisions.status_transitions(src.quake_events(spark, root))


def exact_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return revisions.exact_duplicate_deliveries(src.quake_events(spark, root))


def unknown_contributor_events(spark: SparkSession, root: str) -> DataFrame:
    return contrib.unknown_contributor_events(src.quake_events(spark, root),
                                              src.lookup_responses(spark, root))


def contributor_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return contrib.contributor_event_counts(src.quake_events(spark, root),
                                            src.lookup_responses(spark, root))


# --- profiles and sketches --------------------------------------------------------------

def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.column_null_profile(src.quake_events(spark, root))


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiles.drop_null_columns(src.quake_events(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return profiles.high_water_mark(src.quake_events(spark, root))


def network_share(spark: SparkSession, root: str) -> DataFrame:
    return profiles.network_share(src.quake_events(spark, root))


def property_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.property_key_profile(src.feed_responses(spark, root))


def property_type_drift(spark: SparkSession, root: str) -> DataFrame:
    return profiles.property_type_drift(src.feed_responses(spark, root))


def approx_distinct_features_hourly(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_features_hourly(src.quake_events(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.ingest_lag_quantiles(src.quake_events(spark, root))


def approx_top_networks(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_networks(src.quake_events(spark, root))


def approx_magnitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_magnitude_quantiles(src.quake_events(spark, root))


def hourly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(src.quake_events(spark, root))


# --- answers ----------------------------------------------------------------------------

def detect_payload_format(spark: SparkSession, root: str) -> DataFrame:
    return responses.detect_payload_format(src.feed_responses(spark, root),
                                           src.lookup_responses(spark, root))


def explode_features(spark: SparkSession, root: str) -> DataFrame:
    return extracts.store_features(spark, src.feed_responses(spark, root), _lake(spark, "features"))


def response_validation(spark: SparkSession, root: str) -> DataFrame:
    return extracts.store_validation(spark, src.feed_responses(spark, root), _lake(spark, "validation"))


def capped_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.capped_responses(src.feed_responses(spark, root))


def uncovered_windows(spark: SparkSession, root: str) -> DataFrame:
    return coverage.uncovered_windows(src.feed_responses(spark, root))


def vanished_events(spark: SparkSession, root: str) -> DataFrame:
    return coverage.vanished_events(src.feed_responses(spark, root))


def lookup_response_validation(spark: SparkSession, root: str) -> DataFrame:
    return responses.lookup_response_validation(src.lookup_responses(spark, root))


def extract_catalogs(spark: SparkSession, root: str) -> DataFrame:
    rows = extracts.store_list(spark, src.lookup_responses(spark, root), "catalogs", _lake(spark, "catalogs"))
    return rows.select("request_id", "position", F.col("name").alias("catalog_name"))


def extract_contributors(spark: SparkSession, root: str) -> DataFrame:
    rows = extracts.store_list(spark, src.lookup_responses(spark, root), "contributors", _lake(spark, "contributors"))
    return rows.select("request_id", "position", F.col("name").alias("contributor_name"),
                       timestamp_text("requested_at").alias("extracted_at"))


def extract_events(spark: SparkSession, root: str) -> DataFrame:
    rows = extracts.store_events(spark, src.feed_responses(spark, root), _lake(spark, "extract"))
    return rows.select("request_id", "position", "id", "geometry", "time", "mag", "net",
                       "partition_year", "partition_month", "partition_day", "partition_hour",
                       "extracted_at")


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    return fetch_recorded(src.feed_responses(spark, root))


def curated_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned table of live events, and those without a time to a reject table."""
    lake = _lake(spark, "curated")
    events, rejects = curated.curated_events(src.quake_events(spark, root))
    overwrite_table(spark, rejects, lake.rejects("curated_events"))
    overwrite_table(spark, events, lake.table("curated_events"))
    return read_table(spark, lake.table("curated_events"))


def duplicate_quakes(spark: SparkSession, root: str) -> DataFrame:
    """Current events that several ids stand for, as when several networks report one quake."""
    events, _ = curated.curated_events(src.quake_events(spark, root))
    return duplicates.duplicate_quakes(events)


def mainshock_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Main earthquakes, told apart from their foreshocks and aftershocks."""
    events, _ = curated.curated_events(src.quake_events(spark, root))
    return mainshocks.mainshock_catalog(events)


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all event versions, to query the catalog as of any past moment."""
    path = _lake(spark, "history").table("event_version_history")
    overwrite_table(spark, revisions.event_version_history(src.quake_events(spark, root)), path)
    return read_table(spark, path)


def activity_report_refresh(spark: SparkSession, root: str, split: str = "2026-02-15T00:00:00") -> DataFrame:
    """The daily activity report, built from the deliveries before ``split`` and refreshed with
    the others, which arrive twice."""
    lake = _lake(spark, "activity")
    deliveries, early = src.quake_events(spark, root), epoch_ms("fetched_at") < parse_utc_text(split)
    for batch in (deliveries.where(early), deliveries.where(~early), deliveries.where(~early)):
        activity.refresh_activity(spark, batch, lake)
    return activity.read_activity(spark, lake)


def purge_deleted_events(spark: SparkSession, root: str, split: str = "2026-02-15T00:00:00") -> DataFrame:
    """Hour partitions of the events known at ``split``, before and after events that were deleted
    at the source, then or later, are removed."""
    deliveries = src.quake_events(spark, root)
    early = deliveries.where(epoch_ms("fetched_at") < parse_utc_text(split))
    return purge.purge_report(spark, early, deliveries, _lake(spark, "purge"))


# --- marks and run log ------------------------------------------------------------------

def advance_state(spark: SparkSession, root: str) -> DataFrame:
    """Fold the offered marks, persist the current mark per entity, and read it back."""
    lake = _lake(spark, "marks")
    state.advance_state(src.ingest_marks(spark, root)).write.parquet(lake.table("current_marks"))
    return spark.read.parquet(lake.table("current_marks"))


def plan_window(spark: SparkSession, root: str, now: str = "2026-04-01T12:30:00.250",
                lookback_hours: int = 24) -> DataFrame:
    return state.window_text(state.plan_window(src.ingest_marks(spark, root), parse_utc_text(now),
                                               lookback_hours * MS_PER_HOUR))


def plan_hourly_slices(spark: SparkSession, root: str, now: str = "2026-04-01T12:30:00.250",
                       lookback_hours: int = 24) -> DataFrame:
    plan = state.plan_window(src.ingest_marks(spark, root), parse_utc_text(now),
                             lookback_hours * MS_PER_HOUR)
    return state.slice_text(state.plan_hourly_slices(plan))


def planned_requests(spark: SparkSession, root: str, now: str = "2026-04-01T12:30:00.250",
                     lookback_hours: int = 24) -> DataFrame:
    """Every request of the next run with its parameters: one per hourly slice of the event
    feeds, and one for each lookup list."""
    plan = state.plan_window(src.ingest_marks(spark, root), parse_utc_text(now),
                             lookback_hours * MS_PER_HOUR)
    return state.plan_requests(state.slice_text(state.plan_hourly_slices(plan)))


def mark_regressions(spark: SparkSession, root: str) -> DataFrame:
    return state.mark_regressions(src.ingest_marks(spark, root))


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    return runlog.ingest_run_report(src.load_runs(spark, root))


def run_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_failure_summary(src.load_runs(spark, root))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    return runlog.table_summary(src.load_runs(spark, root))


# --- loads --------------------------------------------------------------------------------

def incremental_event_load(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, "incremental")
    incremental.incremental_load(spark, src.feed_responses(spark, root), lake)
    return incremental.read_events(spark, lake)


def open_property_load(spark: SparkSession, root: str) -> DataFrame:
    """Every property value of the feed's events, from a table with a column for each property."""
    lake = _lake(spark, "open-properties")
    open_properties.load_open_properties(spark, src.feed_responses(spark, root), lake)
    return open_properties.property_values(spark, lake)


def load_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each run of the incremental load changed in the events table, by event."""
    return change_feed.load_change_feed(spark, src.feed_responses(spark, root), _lake(spark, "change-feed"))


def run_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each ingest run logged against the deliveries that arrived in its time."""
    return attribution.run_delivery_audit(spark, src.quake_events(spark, root), src.load_runs(spark, root), _lake(spark, "audit"))


def stored_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and partitions of each lake table after a load, from what is stored."""
    lake = _lake(spark, "summary")
    incremental.incremental_load(spark, src.feed_responses(spark, root), lake)
    refresh.lookup_full_refresh(spark, src.lookup_responses(spark, root), lake)
    return summarise_tables(spark, {n: lake.table(n) for n in ("events", "catalogs", "contributors")})


def event_load_restart(spark: SparkSession, root: str, stop_after_runs: int = 100) -> DataFrame:
    """Stop the load after some runs, crash the next load between write and commit, resume."""
    lake = _lake(spark, "restart")
    answers = src.feed_responses(spark, root)
    incremental.incremental_load(spark, answers, lake, max_runs=stop_after_runs)

    def crash() -> None:
        raise incremental.LoadInterrupted("stopped after the write, before the commit")

    try:
        incremental.incremental_load(spark, answers, lake, max_runs=stop_after_runs,
                                     after_write=crash)
    except incremental.LoadInterrupted:
        pass
    incremental.incremental_load(spark, answers, lake)
    return incremental.read_events(spark, lake)


def event_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, "backfill")
    return incremental.event_history_backfill(spark, src.quake_events(spark, root), lake)


def catch_up_runs(spark: SparkSession, root: str, cap: int = 20_000) -> DataFrame:
    runs = catch_up.catch_up_runs(spark, src.quake_events(spark, root), _lake(spark, "catch-up"), cap)
    return runs.select("seq", "first_time", "last_time", "rows")


def catch_up_runs_resumed(spark: SparkSession, root: str, cap: int = 20_000, stop_after_runs: int = 3) -> DataFrame:
    """The same runs when the catch-up stops after some of them and starts again."""
    lake, deliveries = _lake(spark, "catch-up"), src.quake_events(spark, root)
    catch_up.catch_up_runs(spark, deliveries, lake, cap, stop_after_runs)
    return catch_up.catch_up_runs(spark, deliveries, lake, cap)


def history_request_plan(spark: SparkSession, root: str, limit: int = 20_000) -> DataFrame:
    """The fewest requests that fetch all current events again below the feed's row limit."""
    events, _ = curated.curated_events(src.quake_events(spark, root))
    return catch_up.plan_history_requests(events, limit, _lake(spark, "history-requests").staging("plan"))


def resume_gap_loss(spark: SparkSession, root: str, run1_end: str = "2026-02-15T12:30:00") -> DataFrame:
    return incremental.resume_gap_loss(src.quake_events(spark, root), parse_utc_text(run1_end))


def lookup_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, "lookups")
    return refresh.lookup_full_refresh(spark, src.lookup_responses(spark, root), lake)


def catalog_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return refresh.snapshot_diff(src.lookup_responses(spark, root), "catalogs")


def contributor_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return refresh.snapshot_diff(src.lookup_responses(spark, root), "contributors")


def ingest_entry_run(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, "entry-run")
    result, _ok = entry_run.ingest_entry_run(spark, src.lookup_responses(spark, root),
                                             src.feed_responses(spark, root), lake)
    return result


# --- streams ------------------------------------------------------------------------------

def _landed(spark: SparkSession, root: str, table: str) -> dict:
    """Where a stream finds an input table, which is one file or a folder of files. All that has
    landed is one micro-batch, because the files of a folder are in no order."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    place = {"source": path} if is_folder(spark, path) else {"source": root, "glob": f"{table}.parquet"}
    return {**place, "files_per_trigger": None}


def event_stream_load(spark: SparkSession, root: str) -> DataFrame:
    from .streaming import loads

    return loads.event_stream_load(spark, lake=_lake(spark, "stream"), **_landed(spark, root, "feed_responses"))


def stream_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    from .streaming import loads

    return loads.stream_latest_revision(spark, lake=_lake(spark, "stream-revisions"), **_landed(spark, root, "quake_events"))


def stream_significant_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for significant events, raised on the stream of deliveries."""
    from .streaming import loads

    return loads.stream_significant_alerts(spark, lake=_lake(spark, "stream-alerts"), **_landed(spark, root, "quake_events"))


def stream_quake_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of earthquakes per network, from the stream of deliveries."""
    from .streaming import bursts

    found, _late = bursts.stream_quake_bursts(spark, lake=_lake(spark, "stream-bursts"), **_landed(spark, root, "quake_events"))
    return found


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    from .streaming import loads

    counts, _late = loads.stream_hourly_counts(spark, lake=_lake(spark, "stream-hourly"), **_landed(spark, root, "quake_events"))
    return counts


def stream_response_status_counts(spark: SparkSession, root: str) -> DataFrame:
    from .streaming import loads

    return loads.stream_response_status_counts(spark, lake=_lake(spark, "stream-status"), **_landed(spark, root, "feed_responses"))


def redundant_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return responses.redundant_deliveries(src.feed_responses(spark, root))


def review_latency(spark: SparkSession, root: str) -> DataFrame:
    return sketches.review_latency(src.quake_events(spark, root))


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries the hourly stream counts set aside as landing too late for their hour."""
    from .streaming import loads

    _counts, late = loads.stream_hourly_counts(spark, lake=_lake(spark, "stream-late"), **_landed(spark, root, "quake_events"))
    return late
