"""XML lookup jobs against a plain ElementTree reading of the same answers."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
import pytest

from seismolake import jobs
from seismolake.sources.lookups import extract_elements, validate_lookups

from . import xml_plain as ref


def _lookups(root):
    return pd.read_parquet(os.path.join(root, "lookup_responses.parquet"))


def _rows(df):
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False))


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf_small):
    return os.path.join(os.path.dirname(sf_small), request.param)


def test_validation_matches_elementtree(spark, root):
    lk = _lookups(root)
    want = [(r["request_id"], r["entity"], *ref.validate(r)) for r in lk.to_dict("records")]
    got = [tuple(r) for r in jobs.lookup_response_validation(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("entity,job,col", [("catalogs", "extract_catalogs", "catalog_name"),
                                            ("contributors", "extract_contributors", "contributor_name")])
def test_elements_match_elementtree(spark, root, entity, job, col):
    want = ref.list_elements(_lookups(root), entity)[["request_id", "position", "name"]]
    got = getattr(jobs, job)(spark, root).select("request_id", "position", col).toPandas()
    assert _rows(got) == _rows(want)


def test_full_refresh_holds_latest_successful_lists(spark, root):
    lk = _lookups(root)
    want = []
    for entity in ("catalogs", "contributors"):
        els = ref.list_elements(lk, entity)
        if els.empty:
            continue
        latest = els.sort_values(["requested_at", "request_id"]).iloc[-1]
        sel = els[els.request_id == latest["request_id"]]
        stamp = pd.Timestamp(latest["requested_at"]).tz_convert("UTC").strftime("%Y-%m-%dT%H:%M:%S") \
            if entity == "contributors" else None
        want += [(entity, int(r.position), r.name, stamp) for r in sel.itertuples()]
    got = [tuple(r) for r in jobs.lookup_full_refresh(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_snapshot_diff_matches_set_difference(spark, root):
    els = ref.list_elements(_lookups(root), "catalogs")
    snaps = (els.groupby(["requested_at", "request_id"])["name"]
             .apply(lambda s: set(x for x in s if x is not None)).reset_index()
             .sort_values(["requested_at", "request_id"]))
    want, prev = [], None
    for r in snaps.itertuples():
        if prev is not None:
            want += [(r.request_id, prev.request_id, n, "added") for n in r.name - prev.name]
            want += [(r.request_id, prev.request_id, n, "removed") for n in prev.name - r.name]
        prev = r
    got = [tuple(r) for r in jobs.catalog_snapshot_diff(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_contributor_counts_flag_unlisted_networks(spark, sf_small):
    lk = _lookups(sf_small)
    els = ref.list_elements(lk, "contributors")
    latest = els.sort_values(["requested_at", "request_id"]).iloc[-1]["request_id"]
    listed = {n.strip() for n in els[els.request_id == latest]["name"] if n is not None}
    counts = {r.net: r for r in jobs.contributor_event_counts(spark, sf_small).collect()}
    assert counts and all(r.listed == (net in listed) for net, r in counts.items())
    unknown = jobs.unknown_contributor_events(spark, sf_small)
    assert unknown.filter(unknown.net.isin(list(listed))).count() == 0


# Made-up answers for the test: forms of XML that parsers are strict or lenient about.
FORMS = {
    "\n<?xml version='1.0'?><r><Catalog>a</Catalog></r>": None,
    "<r><Catalog>a</Catalog></r><!DOCTYPE r>": None,
    "<?xml version='1.0' bad?><r/>": None,
    "<r><Catalog>a</Catalog></r><s/>": None,
    "": None,
    None: None,
    "<Catalog><Catalog>a<![CDATA[<b>]]>c<x/>d</Catalog></Catalog>": ["a<b>c"],
    "<r><Catalog><!-- note -->a</Catalog><Catalog><x/>b</Catalog></r>": ["a", None],
    "<!DOCTYPE r [<!ENTITY who 'us'>]><r><g><Catalog>&who;</Catalog></g></r>": ["us"],
    "<r xmlns:p='q'><p:Catalog>a</p:Catalog><Catalog xmlns='q'>b</Catalog><catalog>c</catalog></r>": [],
    "<?xml version='1.0' encoding='ISO-8859-1'?>\n<r><Catalog> é </Catalog></r>\n": [" é "],
}


def test_no_form_of_xml_ends_the_job(spark):
    rows = [(i, "catalogs", datetime(2026, 1, 1 + i), 200, "text/xml", body, None) for i, body in enumerate(FORMS)]
    answers = spark.createDataFrame(rows, "request_id long, entity string, requested_at timestamp, status int, content_type string, body string, error string")
    elements, rejected = extract_elements(answers, "catalogs")
    names: dict = {}
    for r in elements.orderBy("request_id", "position").collect():
        names.setdefault(r.request_id, []).append(r.name)
    assert names == {i: found for i, found in enumerate(FORMS.values()) if found}
    assert {r.request_id for r in rejected.collect()} == {i for i, found in enumerate(FORMS.values()) if found is None}
    outcomes = {r.request_id: (r.reason, r.elements) for r in validate_lookups(answers).collect()}
    assert outcomes == {i: ("malformed", None) if found is None else (None if found else "empty", len(found)) for i, found in enumerate(FORMS.values())}
