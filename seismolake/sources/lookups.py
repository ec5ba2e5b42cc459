"""Stored answers of the two XML lookup lists (catalogs and contributors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import element_texts, is_json_content, starts_with_tag, xml_format

# The element each list entity holds.
LIST_TAGS = {"catalogs": "Catalog", "contributors": "Contributor"}


def _with_names(responses: DataFrame) -> DataFrame:
    """Add ``names``, the texts of each answer's list elements; null for malformed bodies."""
    names = [F.when(F.col("entity") == entity, F.col(f"_{entity}")) for entity in LIST_TAGS]
    read = responses.withColumns({f"_{entity}": element_texts(F.col("body"), tag) for entity, tag in LIST_TAGS.items()})
    # A body of another entity is read too, if only to see whether it's well-formed.
    other = F.when(F.col(f"_{next(iter(LIST_TAGS))}").isNotNull(), F.array().cast("array<string>"))
    return read.withColumn("names", F.coalesce(*names, other)).drop(*[f"_{entity}" for entity in LIST_TAGS])


def validate_lookups(responses: DataFrame) -> DataFrame:
    """Add outcome, reason and elements to every lookup response.

    First match wins: no status, non-200, JSON content type, neither XML content type nor a
    leading '<', malformed XML, no list element below the root ('empty'), else ok.
    """
    status, ct, body = F.col("status"), F.col("content_type"), F.col("body")
    well_formed = F.col("names").isNotNull()
    xml_ok = (status == 200) & xml_format(ct, body) & well_formed & F.col("entity").isin(*LIST_TAGS)
    df = _with_names(responses).withColumn("elements", F.when(xml_ok, F.size("names")))
    o = (F.when(status.isNull(), F.struct(F.lit("failed"), F.lit("no_response")))
         .when(status != 200, F.struct(F.lit("failed"), F.lit("http_error")))
         .when(is_json_content(ct), F.struct(F.lit("failed"), F.lit("json_body")))
         .when(~(F.coalesce(ct, F.lit("")).contains("xml") | starts_with_tag(body)),
               F.struct(F.lit("failed"), F.lit("unknown_format")))
         .when(~well_formed, F.struct(F.lit("failed"), F.lit("malformed")))
         .when(F.col("elements").isNull() | (F.col("elements") == 0),
               F.struct(F.lit("failed"), F.lit("empty")))
         .otherwise(F.struct(F.lit("ok"), F.lit(None).cast("string"))))
    return (df.withColumn("_o", o).withColumn("outcome", F.col("_o.col1"))
            .withColumn("reason", F.col("_o.col2")).drop("_o", "names"))


def extract_elements(responses: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """One row per list element of every successful XML response of ``entity``.

    Returns (elements: request_id, requested_at, position, name; rejected: request_id, reason).
    The name is the element text before its first child, untrimmed, null when absent.
    """
    mine = _with_names(responses.filter(F.col("entity") == entity))
    status, ct, body = F.col("status"), F.col("content_type"), F.col("body")
    qualifies = (status == 200) & xml_format(ct, body)
    good = F.coalesce(qualifies & F.col("names").isNotNull(), F.lit(False))
    elements = (mine.filter(good)
                .select("request_id", "requested_at",
                        F.posexplode("names").alias("position", "name"))
                .withColumn("position", F.col("position").cast("int")))
    rejected = mine.filter(~good).select(
        "request_id", F.when(~F.coalesce(qualifies, F.lit(False)), F.lit("not_xml"))
        .otherwise(F.lit("malformed")).alias("reason"))
    return elements, rejected


def successful_lists(responses: DataFrame, entity: str) -> DataFrame:
    """Elements of the responses that refresh a list: ok and holding at least one element."""
    elements, _ = extract_elements(responses, entity)
    return elements


def latest_list(responses: DataFrame, entity: str) -> DataFrame:
    """Elements of the latest successful response (greatest requested_at, then request_id)."""
    elements = successful_lists(responses, entity)
    latest = elements.agg(F.max(F.struct("requested_at", "request_id")).alias("k"))
    return (elements.join(latest.select(F.col("k.request_id").alias("request_id")), "request_id")
            .select("request_id", "requested_at", "position", "name"))
