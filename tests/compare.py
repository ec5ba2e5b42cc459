"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pandas as pd

TABLES = ("quake_events", "feed_responses", "lookup_responses", "load_runs", "ingest_marks")

# Columns holding JSON text, compared as JSON values rather than as text.
JSON_COLUMNS = {"geometry", "geometry_text", "properties"}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(col: str, v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(int(v)) if v.is_integer() and abs(v) < 2 ** 53 else round(v, 9)
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(str)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return str(ts.to_datetime64().astype("datetime64[us]"))
        except (ValueError, TypeError):
            return str(v)
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "asDict"):
        return _norm_value(col, v.asDict(recursive=True))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(col, x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(k, x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm_value(col, v.item())
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    cols = list(df.columns)
    rows = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(c, v) for c, v in zip(cols, rec)))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, con, sql: str, name: str = "") -> None:
    got = spark_rows(spark_df)
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (name, list(got.columns), list(want.columns))
    g, w = normalise(got), normalise(want)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{name}: {len(g)} rows vs {len(w)} expected; "
                             f"unexpected {extra}; missing {missing}")
