"""A plain-Python reading of the XML lookup answers, used as the brute-force check."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd

TAGS = {"catalogs": "Catalog", "contributors": "Contributor"}


def is_xml(content_type, body) -> bool:
    ct = content_type or ""
    return "application/json" not in ct and ("xml" in ct or (body or "").lstrip().startswith("<"))


def parse(body):
    try:
        return ET.fromstring(body)
    except (ET.ParseError, TypeError, ValueError):
        return None


def elements(root, tag: str) -> list:
    # Descendants of the root named exactly ``tag`` with no namespace, in document order.
    return [e for e in root.iter() if e is not root and e.tag == tag]


def validate(row) -> tuple[str, str | None, int | None]:
    tag = TAGS.get(row["entity"])
    if pd.isna(row["status"]):
        return "failed", "no_response", None
    if int(row["status"]) != 200:
        return "failed", "http_error", None
    ct, body = row["content_type"], row["body"]
    if "application/json" in (ct or ""):
        return "failed", "json_body", None
    if not is_xml(ct, body):
        return "failed", "unknown_format", None
    root = parse(body)
    if root is None:
        return "failed", "malformed", None
    n = len(elements(root, tag))
    if n == 0:
        return "failed", "empty", n
    return "ok", None, n


def list_elements(lookups: pd.DataFrame, entity: str) -> pd.DataFrame:
    out = []
    tag = TAGS[entity]
    for row in lookups[lookups.entity == entity].to_dict("records"):
        if pd.isna(row["status"]) or int(row["status"]) != 200 or not is_xml(row["content_type"], row["body"]):
            continue
        root = parse(row["body"])
        if root is None:
            continue
        for i, e in enumerate(elements(root, tag)):
            out.append({"request_id": row["request_id"], "requested_at": row["requested_at"],
                        "position": i, "name": e.text})
    return pd.DataFrame(out, columns=["request_id", "requested_at", "position", "name"])
