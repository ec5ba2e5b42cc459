"""Column and key profiles of deliveries and response bodies, each a single grouped pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.payloads import is_json_content, is_json_object, json_kind, parse_feed_body
from ..functions.timekeys import epoch_ms, utc_date
from .events import flatten_properties, prop


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    t = df.schema[name].dataType
    return (c.isNull() | F.isnan(c)) if isinstance(t, (DoubleType, FloatType)) else c.isNull()


def _unpivot(wide: DataFrame, ids: list[str], names: list[str], value: str) -> DataFrame:
    return wide.unpivot(ids, names, "column_name", value)


def column_null_profile(events: DataFrame) -> DataFrame:
    """Per flattened column: rows, nulls (NaN counts as null for doubles), null fraction."""
    flat = flatten_properties(events)
    names = [c for c in flat.columns if c != "fetched_at"]
    wide = flat.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.when(_is_missing(flat, n), 1)).alias(n) for n in names])
    long = _unpivot(wide, ["rows"], names, "nulls")
    return long.select("column_name", "rows", "nulls",
                       (F.col("nulls") / F.col("rows")).alias("null_fraction"))


def batch_date(ts_col: str = "fetched_at"):
    return utc_date(epoch_ms(F.col(ts_col))).alias("batch_date")


def drop_null_columns(events: DataFrame) -> DataFrame:
    """Per daily batch (UTC date of fetched_at) and flattened column: kept unless all null/NaN."""
    flat = flatten_properties(events)
    names = [c for c in flat.columns if c not in ("id", "fetched_at")]
    keyed = flat.select(batch_date(), *[(~_is_missing(flat, n)).alias(n) for n in names])
    wide = keyed.groupBy("batch_date").agg(*[F.max(n).alias(n) for n in names])
    return _unpivot(wide, ["batch_date"], names, "kept")


def null_columns_per_batch(rows: DataFrame, batch_col: str, columns: list[str]) -> DataFrame:
    """(batch, column_name) for every column that is null (or NaN) in every row of its batch.

    One grouped pass: per batch, whether each column has any value, then unpivoted.
    """
    wide = rows.groupBy(batch_col).agg(*[F.max((~_is_missing(rows, c)).cast("int")).alias(c)
                                         for c in columns])
    return (_unpivot(wide, [batch_col], columns, "has_value")
            .filter(F.col("has_value") == 0).select(batch_col, "column_name"))


def null_columns(batch: DataFrame) -> list[str]:
    """Columns of one batch that are null (or NaN) in every row, found with one aggregate."""
    if not batch.columns:
        return []
    row = batch.agg(*[F.max((~_is_missing(batch, n)).cast("int")).alias(n)
                      for n in batch.columns]).first()
    if row is None:
        return []
    return [n for n in batch.columns if not row[n]]


def drop_all_null_columns(batch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the columns that are null in every row; an empty batch is left unchanged."""
    dead = [c for c in null_columns(batch) if c not in keep]
    return batch.drop(*dead) if dead and not batch.isEmpty() else batch


def high_water_mark(events: DataFrame) -> DataFrame:
    """Per daily batch: the largest event time it holds and its row count."""
    return (events.select(batch_date(), prop("time").alias("time"))
            .groupBy("batch_date")
            .agg(F.max("time").alias("high_water_mark"), F.count(F.lit(1)).alias("rows")))


def network_share(events: DataFrame) -> DataFrame:
    """Rows per network (null net is its own group) and their share of all rows."""
    counts = events.groupBy(prop("net").alias("net")).agg(F.count(F.lit(1)).alias("rows"))
    total = events.select(F.count(F.lit(1))).scalar()
    return counts.select("net", "rows", (F.col("rows") / total).alias("share"))


def _feed_features(responses: DataFrame) -> DataFrame:
    """(request_id, properties as JSON text) for every feature of every parsed answer."""
    parsed = responses.filter((F.col("status") == 200) & is_json_content(F.col("content_type"))
                              & is_json_object(F.col("body")))
    feats = parsed.select("request_id", F.explode(parse_feed_body(F.col("body"))["features"]).alias("f"))
    return feats.select("request_id", F.col("f.properties").alias("properties"))


def property_key_profile(responses: DataFrame) -> DataFrame:
    """Per property key: features holding it, how many non-null, distinct responses with it.
    A key repeated inside one feature counts once, with its last value."""
    values = F.from_json("properties", "map<string,string>")
    keys = F.explode(F.array_distinct(F.map_keys(values))).alias("property")
    per_response = (_feed_features(responses).withColumn("values", values)
                    .select("request_id", "values", keys)
                    .groupBy("property", "request_id")
                    .agg(F.count(F.lit(1)).alias("f"),
                         F.count(F.col("values")[F.col("property")]).alias("nn")))
    return (per_response.groupBy("property")
            .agg(F.sum("f").alias("features"), F.sum("nn").alias("non_null"),
                 F.count(F.lit(1)).alias("responses")))


def property_type_drift(responses: DataFrame) -> DataFrame:
    """Per property key and JSON kind: distinct responses, and whether the key has several kinds.
    Each feature is read by itself, so one that cannot be read hides no other."""
    typed = F.try_variant_get(F.try_parse_json("properties"), "$", "map<string,variant>")
    props = (_feed_features(responses).withColumn("raw", F.from_json("properties", "map<string,string>"))
             .select("request_id", "raw", F.explode(typed).alias("property", "value")))
    kinds = (props.select("request_id", "property",
                          json_kind(F.col("value"), F.col("raw")[F.col("property")]).alias("kind"))
             .filter(F.col("kind").isNotNull())
             .distinct()
             .groupBy("property", "kind").agg(F.count(F.lit(1)).alias("responses")))
    w = Window.partitionBy("property")
    return kinds.withColumn("drifting", F.count(F.lit(1)).over(w) > 1)
