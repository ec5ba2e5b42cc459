"""How a stored HTTP answer is read: its format, its GeoJSON features, its XML list elements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content types the loader accepts as JSON; 'application/geo+json' is deliberately not among them.
JSON_CONTENT_TYPES = ("application/json",)

# A feature with its geometry and properties kept as JSON text.
FEATURE_SCHEMA = "id string, geometry string, properties string"

# Properties the events table declares, with their types.
EVENT_PROPERTY_TYPES = [
    ("time", "bigint"), ("updated", "bigint"), ("mag", "double"), ("mag_type", "string"),
    ("place", "string"), ("type", "string"), ("status", "string"), ("net", "string"),
    ("k", "double"),
]


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_json_content(content_type: Column, json_types=JSON_CONTENT_TYPES) -> Column:
    ct = _text(content_type)
    return reduce(lambda a, b: a | b, [ct.contains(t) for t in json_types])


def starts_with_tag(body: Column) -> Column:
    """The body, after leading white space, starts with '<'."""
    return _text(body).rlike(r"^\s*<")


def payload_format(content_type: Column, body: Column, json_types=JSON_CONTENT_TYPES) -> Column:
    """'json', 'xml' or 'unknown', tested case-sensitively in that order."""
    ct = _text(content_type)
    return (F.when(is_json_content(content_type, json_types), F.lit("json"))
            .when(ct.contains("xml") | starts_with_tag(body), F.lit("xml"))
            .otherwise(F.lit("unknown")))


def is_json_object(body: Column) -> Column:
    """The whole text is one JSON object, white space around it aside.

    The text is read as the only element of an array and as the first of two; each reading
    alone would accept some text behind the object.
    """
    strict = {"allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    first = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", strict)
    return F.coalesce(body.rlike(r"^\s*\{") & (F.size(alone) == 1) & (F.size(first) == 2),
                      F.lit(False))


def parse_feed_body(body: Column) -> Column:
    """The features list of a feed body: id, geometry and properties as JSON text. Each entry is
    read by itself: one that is no feature has nulls and costs no other."""
    entries = F.from_json(body, "features array<string>")["features"]
    return F.struct(F.transform(entries, lambda e: F.from_json(e, FEATURE_SCHEMA)).alias("features"))


def with_property_maps(parsed: Column) -> Column:
    """The same list with each feature's properties as a map of raw value text. Properties that
    are not an object leave that feature's map null and no other."""
    return F.struct(F.transform(parsed["features"], lambda f: F.struct(
        f["id"].alias("id"), f["geometry"].alias("geometry"),
        F.from_json(f["properties"], "map<string,string>").alias("properties"))).alias("features"))


def feature_count(parsed: Column) -> Column:
    feats = parsed["features"]
    return F.when(feats.isNull(), F.lit(0)).otherwise(F.size(feats))


def typed_property(props: Column, name: str, type_name: str) -> Column:
    """A property value from the raw-text map, cast leniently (a bad value becomes null)."""
    value = props[name]
    if type_name == "bigint":  # also from a number written with a fraction, such as 5.0
        return F.coalesce(value.try_cast(type_name), value.try_cast("decimal(38,9)").try_cast(type_name))
    return value if type_name == "string" else value.try_cast(type_name)


def json_kind(v: Column, raw: Column) -> Column:
    """Kind of a JSON value: integer, fraction, string, boolean, object, array (null for null).

    ``v`` is the value as a variant, which tells numbers from strings but normalises 3.0 to 3;
    ``raw`` is the same value as text from a string-typed parse, where a fraction keeps its '.'.
    """
    t = F.schema_of_variant(v)
    number = t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(number & raw.rlike(r"^-?[0-9]+$"), F.lit("integer"))
            .when(number, F.lit("fraction"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(t)))


# --- XML lists -------------------------------------------------------------------------------

def _element_reader():
    """A function for tasks; being local, it travels with the job, without this package."""
    def read(bodies, tags):
        import pandas as pd
        from xml.etree import ElementTree

        def texts(body, tag):
            try:
                root = ElementTree.fromstring(body or "")
            except ElementTree.ParseError:
                return None
            return [e.text for e in root.iter(tag) if e is not root]

        return pd.Series([texts(*pair) for pair in zip(bodies, tags)], dtype=object)

    return read


def element_texts(body: Column, tag: str) -> Column:
    """Per element named ``tag`` without a namespace, at any depth below the root and in document
    order, its text before the first child element (null when there is none). Null for a body
    that isn't well-formed XML; Spark's own ``xpath`` would end the job there."""
    return F.pandas_udf(_element_reader(), "array<string>")(body, F.lit(tag))


def is_well_formed_xml(body: Column) -> Column:
    return element_texts(body, "").isNotNull()


def xml_format(content_type: Column, body: Column) -> Column:
    """Read as XML: not JSON by content type, and XML by content type or leading '<'."""
    return (~is_json_content(content_type)
            & (_text(content_type).contains("xml") | starts_with_tag(body)))
