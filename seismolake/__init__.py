"""seismolake: land a seismic-event web feed and its lookup lists in an hour-partitioned lake.

Every job is expressed with Spark's DataFrame API so Catalyst plans it: payloads are parsed
with ``from_json`` / ``xpath``, events are keyed by UTC hour with integer arithmetic, tables
are partitioned Parquet written with dynamic partition overwrite, and incremental state
(high-water marks, run logs) lives in small append-only tables.
"""

__all__ = ["session", "functions", "sources", "operators", "sinks", "plans", "streaming"]
