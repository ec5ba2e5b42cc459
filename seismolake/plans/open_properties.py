"""Load the feed's events with every property it sends as a typed column of its own.

The table widens as properties appear. Those that the feed has always sent have fixed types, and
values of another type go to the reject table. Any other column holds numbers or booleans as long
as all its values are such, and text otherwise: then its stored values are written again as text.
The result doesn't depend on the order or number of loads.

Column names differ in more than case, as Spark asks for. A property whose name is taken gets a
number behind it; the schema stored with the table keeps the property's own name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from ..functions.timekeys import KEYS, hour_key_columns
from ..sinks.tables import append_table, describe_table, named, overwrite_table, read_table
from ..sources.feed import explode_features, validate_responses
from .lake import Lake

TABLE = "open_events"

#: Properties with a fixed type, and the columns that aren't properties.
FIXED = {"time": LongType(), "updated": LongType(), "mag": DoubleType(),
         **{name: StringType() for name in ("mag_type", "place", "type", "status", "net")}}
OWN = ["request_id", "position", "id", "geometry"]

KINDS = {"number": DoubleType(), "boolean": BooleanType(), "text": StringType()}


@dataclass(frozen=True)
class Property:
    """A property and the column that holds it."""

    name: str
    column: str
    type: object

    @property
    def kind(self) -> str:
        return "text" if self.type == StringType() else "boolean" if self.type == BooleanType() else "number"

    @property
    def field(self) -> StructField:
        return StructField(self.column, self.type, True, {"property": self.name})


def _values(properties: Column) -> Column:
    """Each property that isn't null, with its kind and its text: strings as they are, all else
    as JSON."""
    parsed = F.try_variant_get(F.try_parse_json(properties), "$", "map<string,variant>")

    def read(_, v: Column) -> Column:
        t = F.schema_of_variant(v)
        kind = F.when(t == "VOID", None).when(t == "STRING", "text").when(t == "BOOLEAN", "boolean").when(t.rlike("^(OBJECT|ARRAY)"), "json").otherwise("number")
        return F.struct(kind.alias("kind"), F.when(t == "STRING", v.cast("string")).otherwise(F.to_json(v)).alias("text"))

    return F.map_filter(F.transform_values(parsed, read), lambda _, v: v["kind"].isNotNull())


def _fits(value: Column, type_) -> Column:
    if type_ == LongType():
        return (value["kind"] == "number") & (value["text"].try_cast("double") == value["text"].try_cast("double").try_cast("bigint"))
    return value["kind"] == ("text" if type_ == StringType() else "boolean" if type_ == BooleanType() else "number")


def _typed(value: Column, type_) -> Column:
    if type_ == LongType():  # also from 5.0
        return F.coalesce(value["text"].try_cast("bigint"), value["text"].try_cast("double").try_cast("bigint"))
    return value["text"] if type_ == StringType() else value["text"].try_cast(type_)


def stored_properties(spark: SparkSession, path: str) -> list[Property]:
    info = describe_table(spark, path)
    return [Property(f.metadata["property"], f.name, f.dataType) for f in info.schema.fields if "property" in f.metadata] if info else []


def merged_properties(stored: list[Property], kinds: dict[str, set[str]]) -> list[Property]:
    """The columns that hold the stored properties and those of ``kinds`` (name: kinds of value)."""
    known = {p.name: p for p in stored}
    taken = {c.lower() for c in [*OWN, *KEYS, *(p.column for p in stored)]}
    out = []
    for name in dict.fromkeys([*known, *FIXED, *sorted(kinds)]):
        held = {known[name].kind} if name in known else set()
        found = held | kinds.get(name, set())
        type_ = FIXED.get(name) or KINDS[found.pop() if len(found) == 1 and found <= {"number", "boolean"} else "text"]
        column, n = known[name].column if name in known else name or "unnamed", 1
        while name not in known and column.lower() in taken:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        out.append(Property(name, column, type_))
    return out


def load_open_properties(spark: SparkSession, responses: DataFrame, lake: Lake) -> list[Property]:
    """Add the features of all successful answers that the table doesn't hold yet; returns its
    property columns. Rejected values and features go to a reject table, one folder per answer, so
    that a repeated load replaces its own."""
    path, stage = lake.table(TABLE), lake.staging("open-properties")
    stored = stored_properties(spark, path)
    if stored:
        responses = responses.join(read_table(spark, path).select("request_id").distinct(), "request_id", "left_anti")
    good = validate_responses(responses).where("outcome = 'ok'").select(*responses.columns)
    features, _ = explode_features(good)
    features.withColumn("values", _values(F.col("properties"))).drop("properties").write.parquet(f"{stage}/features")
    features = spark.read.parquet(f"{stage}/features")
    value = lambda name: F.col("values")[name]

    timed = F.coalesce(_fits(value("time"), FIXED["time"]), F.lit(False))
    misfits = [F.when(~_fits(value(n), t), F.struct(F.lit(n).alias("property"), value(n)["text"].alias("value"))) for n, t in FIXED.items()]
    whole = F.array(F.struct(F.lit(None).cast("string").alias("property"), F.lit(None).cast("string").alias("value")))
    rejects = features.select("request_id", "position", (~timed).alias("whole_feature"), F.explode(F.when(timed, F.array_compact(F.array(*misfits))).otherwise(whole)).alias("r"))
    (rejects.select("position", "whole_feature", "r.*", F.col("request_id").alias("run")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(lake.rejects(TABLE)))

    features = features.where(timed)
    seen = features.select(F.explode("values").alias("name", "value")).groupBy("name").agg(F.collect_set("value.kind").alias("kinds"))
    kinds = {r["name"]: set(r["kinds"]) for r in seen.collect() if r["name"] not in ("id", "geometry")}  # as many as the table has columns
    properties = merged_properties(stored, kinds)
    rows = features.select(
        "request_id", "position", *[F.coalesce(value(c)["text"], c).alias(c) for c in ("id", "geometry")],
        *[F.when(_fits(value(p.name), p.type), _typed(value(p.name), p.type)).otherwise(_as_text(value(p.name), p)).alias(p.column) for p in properties])
    rows = _declared(rows.select("*", *hour_key_columns("time")), properties)
    if [p for p in stored if p not in properties]:
        table = read_table(spark, path)
        changed = {p.column: _json_text(named(p.column), p.type) for p in stored if p not in properties}
        rows = _declared(table.withColumns(changed), properties).unionByName(rows, allowMissingColumns=True)
        overwrite_table(spark, _declared(rows, properties), path, KEYS)
    else:
        append_table(spark, rows, path)
    return properties


def _json_text(stored: Column, type_) -> Column:
    """A stored number or truth value as JSON; 5, not 5.0, as the feed most likely wrote it."""
    if type_ != DoubleType():
        return stored.cast("string")
    whole = stored.try_cast("bigint")
    return F.when(stored == whole, whole.cast("string")).otherwise(stored.cast("string"))


def _as_text(value: Column, p: Property) -> Column:
    """A value of another kind: kept as text in an open text column, otherwise rejected."""
    return value["text"] if p.type == StringType() and p.name not in FIXED else F.lit(None).cast(p.type)


def _declared(rows: DataFrame, properties: Iterable[Property]) -> DataFrame:
    """``rows`` with the properties' own names in their schema."""
    names = {p.column: p.field.metadata for p in properties}
    return rows.select(*[named(c).alias(c, metadata=names[c]) if c in names else named(c) for c in rows.columns])


def property_values(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every stored property value as a row of its own, with the kind of its column."""
    cells = []
    for p in stored_properties(spark, lake.table(TABLE)):
        c = named(p.column)
        pick = lambda kind, type_: (c if p.kind == kind else F.lit(None)).cast(type_).alias("flag" if kind == "boolean" else kind)
        cells.append(F.when(c.isNotNull(), F.struct(F.lit(p.name).alias("property"), F.lit(p.kind).alias("type"), pick("number", "double"), pick("boolean", "boolean"), pick("text", "string"))))
    return read_table(spark, lake.table(TABLE)).select("request_id", "position", F.inline(F.array_compact(F.array(*cells))))
