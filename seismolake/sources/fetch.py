"""Fetch planned requests in parallel on the executors, one payload row per request.

Requests are rows (request_id, entity, url, params); ``mapInArrow`` hands each task an Arrow
batch, the task calls the transport once per request, and every answer or failure becomes
one payload row with ``error`` set on failure, so nothing is lost and nothing raises. The
transport is injectable: ``HttpTransport`` performs real GETs, ``RecordedTransport`` replays
answers that travel with the request rows (for re-processing landed answers and for tests).
Concurrency is bounded by the number of partitions the requests are spread over.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = ("request_id long, entity string, url string, status int, content_type string, "
                  "body string, error string, elapsed_ms int")


class HttpTransport:
    """GET with a timeout and no retry; HTTP errors keep their status and body."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def __call__(self, url: str, params: dict | None, recorded: dict | None = None):
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        try:
            with urllib.request.urlopen(full, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, resp.headers.get("Content-Type"), body, None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, exc.headers.get("Content-Type") if exc.headers else None, body, f"HTTP {exc.code}"
        except Exception as exc:  # timeouts, refused connections, DNS failures
            return None, None, None, f"{type(exc).__name__}: {exc}"[:500]


class RecordedTransport:
    """Answers each request with the recorded answer carried in its ``recorded`` column."""

    def __call__(self, url: str, params: dict | None, recorded: dict | None = None):
        if not recorded:
            return None, None, None, "no recorded answer"
        return (recorded.get("status"), recorded.get("content_type"), recorded.get("body"),
                recorded.get("error"))


def _fetcher(transport):
    out_schema = pa.schema([("request_id", pa.int64()), ("entity", pa.string()),
                            ("url", pa.string()), ("status", pa.int32()),
                            ("content_type", pa.string()), ("body", pa.string()),
                            ("error", pa.string()), ("elapsed_ms", pa.int32())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: [] for name in out_schema.names}
            for req in batch.to_pylist():
                params = dict(req["params"]) if req.get("params") else None
                started = time.monotonic()
                status, ctype, body, error = transport(req["url"], params, req.get("recorded"))
                cols["request_id"].append(req["request_id"])
                cols["entity"].append(req["entity"])
                cols["url"].append(req["url"])
                cols["status"].append(status)
                cols["content_type"].append(ctype)
                cols["body"].append(body)
                cols["error"].append(error)
                cols["elapsed_ms"].append(int((time.monotonic() - started) * 1000))
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)
    return fetch


def _ship_by_value() -> None:
    # Executors need not have this package installed: the fetch function and transports are
    # serialised with their code rather than as references to an importable module.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_payloads(requests: DataFrame, transport=None, parallelism: int | None = None) -> DataFrame:
    """Run every request through ``transport`` on the executors; one payload row each."""
    _ship_by_value()
    transport = transport or HttpTransport()
    spread = requests.repartition(parallelism) if parallelism else requests
    return spread.mapInArrow(_fetcher(transport), PAYLOAD_SCHEMA)


def feed_requests(windows: DataFrame, base_url: str = "") -> DataFrame:
    """Feed requests from planned windows: GeoJSON, time window, magnitude, order and limit."""
    params = F.create_map(
        F.lit("format"), F.lit("geojson"),
        F.lit("starttime"), F.col("window_start"), F.lit("endtime"), F.col("window_end"),
        F.lit("minmagnitude"), F.col("min_magnitude").cast("string"),
        F.lit("orderby"), F.col("order_by"), F.lit("limit"), F.col("row_limit").cast("string"))
    return windows.select("request_id", "entity",
                          F.concat_ws("/", F.lit(base_url), F.col("entity")).alias("url"),
                          params.alias("params"))


def fetch_recorded(responses: DataFrame) -> DataFrame:
    """Re-fetch landed feed answers through the replay transport (same code path as HTTP)."""
    reqs = feed_requests(responses).join(
        responses.select("request_id", F.struct("status", "content_type", "body", "error")
                         .alias("recorded")), "request_id")
    return fetch_payloads(reqs, RecordedTransport())
