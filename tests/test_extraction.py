"""Extraction rules on hand-built WAT records: host mode, page mode, whole records."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from arachne.operators.counters import crawl_counters
from arachne.operators.domain_links import domain_page_graph, isolate_bad_records, page_counters
from arachne.operators.host_links import host_counters, host_graph, link_counts
from arachne.operators.quality import validate_wat_records
from arachne.operators.wat import wat_pages

SCHEMA = (
    "record_id string, archive string, record_no long, warc_type string, content_type string, "
    "target_uri string, fetch_time timestamp, content_length long, payload string"
)
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def envelope(uri, links=None, html=True):
    """A made-up WAT envelope; ``links`` items are (path, url) or dicts."""
    env = {"WARC-Header-Metadata": {"WARC-Target-URI": uri}}
    if html:
        items = [x if isinstance(x, dict) else {"path": x[0], "url": x[1]} for x in (links or [])]
        env["Payload-Metadata"] = {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": items}}}
    return json.dumps({"Container": {"Filename": "x.warc.gz"}, "Envelope": env})


def records(spark, payloads, content_type="application/json"):
    rows = []
    for i, p in enumerate(payloads):
        ct = content_type if not isinstance(p, tuple) else p[1]
        body = p if not isinstance(p, tuple) else p[0]
        rows.append((f"<urn:uuid:{i}>", "arch-0.warc.wat.gz", i + 1, "metadata", ct, None, T0, len(body), body))
    return spark.createDataFrame(rows, SCHEMA)


HOST_PAGE = "http://www.a.com/d/p.html?x=1"

HOST_CASES = [
    ("https://b.org/x?y#z", "b.org"),
    ("http://b.org:8080/", "b.org:8080"),
    ("http://blog.a.com/", "blog.a.com"),
    ("http://a.com/", None),
    ("http://a.co/", None),
    ("//b.org/x", None),
    ("/x", None),
    ("../x", None),
    ("#top", None),
    ("javascript:f()", None),
    ("?q=1", None),
    ("mailto:u@b.org", "mailto:u@b.org"),
    ("next.html", "next.html"),
    ("img/x.png", "img"),
    ("HTTP://B.org/", "HTTP:"),
]


@pytest.mark.parametrize("href,dst", HOST_CASES)
def test_host_mode_case(spark, href, dst):
    got = [(r.src, r.dst) for r in host_graph(records(spark, [envelope(HOST_PAGE, [("A@/href", href)])])).collect()]
    assert got == ([("www.a.com", dst)] if dst else [])


def test_host_mode_stops_at_a_link_without_url(spark):
    payload = envelope(HOST_PAGE, [("A@/href", "http://b.org/"), {"path": "IMG@/src"}, ("A@/href", "http://c.org/")])
    got = {(r.src, r.dst) for r in host_graph(records(spark, [payload])).collect()}
    assert got == {("www.a.com", "b.org")}


def test_host_mode_counts_occurrences_and_copies(spark):
    payload = envelope(HOST_PAGE, [("A@/href", "http://b.org/1"), ("A@/href", "http://b.org/2"), ("IMG@/src", "http://c.org/")])
    df = records(spark, [payload, payload])
    assert {(r.src, r.dst, r.n_links) for r in link_counts(df).collect()} == {("www.a.com", "b.org", 4)}


def test_host_mode_short_uris_and_bad_json_count_as_exceptions(spark):
    df = records(
        spark,
        [
            envelope("http:/", [("A@/href", "http://b.org/")]),
            envelope("http://", [("A@/href", "http://b.org/")]),
            '{"Envelope": {"WARC-Header',
            envelope(None),
            (envelope(HOST_PAGE), "application/json; charset=UTF-8"),
        ],
    )
    row = host_counters(df).first()
    assert (row.records_in, row.exceptions) == (4, 2)
    assert host_graph(df).count() == 0


PAGE = "http://a.com/d/e/p.html?x=1"

PAGE_CASES = [
    ("https://a.com/x/?q#f", "a.com/x"),
    ("//a.com/y", "a.com/y"),
    ("http://b.org/", None),
    ("http://b.org/share?u=a.com", "b.org/share"),
    ("mailtools.html", None),
    ("/z", "a.com/z"),
    ("/", "a.com"),
    ("/a%20b", "a.com/a"),
    ("q.php", "a.com/d/e/q.php"),
    ("p.html", None),
    ("q.php?x=1", None),
    ("../u.html", "a.com/d/u.html"),
    ("../../u.html", "a.com/u.html"),
    ("../../../u.html", "error"),
    ("./v.html", None),
    ("sub/v.html", None),
    ("?u=a.com", "error"),
]


@pytest.mark.parametrize("href,dst", PAGE_CASES)
def test_page_mode_case(spark, href, dst):
    df = records(spark, [envelope(PAGE, [("A@/href", href)])])
    edges = {(r.domain, r.label, r.src, r.dst) for r in domain_page_graph(df, ["a.com"]).collect()}
    outcome = isolate_bad_records(df, ["a.com"]).first().outcome
    if dst == "error":
        assert edges == set() and outcome == "exception"
    else:
        assert edges == ({("a.com", "a", "a.com/d/e/p.html", dst)} if dst else set())
        assert outcome == "ok"


def _page_result(spark, payloads, domains=("a.com",), lenient=False, content_type="application/json"):
    df = records(spark, payloads, content_type=content_type)
    edges = {(r.domain, r.src, r.dst) for r in domain_page_graph(df, list(domains), lenient=lenient).collect()}
    c = page_counters(df, list(domains)).first()
    return edges, (c.records_in, c.exceptions)


def test_whole_record_warcinfo_is_not_read(spark):
    assert _page_result(spark, ["software: x\r\n"], content_type="application/warc-fields") == (set(), (0, 0))


def test_whole_record_bad_json_is_an_exception(spark):
    assert _page_result(spark, ["{bad"]) == (set(), (1, 1))


def test_whole_record_without_html_metadata(spark):
    assert _page_result(spark, [envelope("http://a.com/p", html=False)]) == (set(), (1, 0))


def test_whole_record_silent_stop_keeps_earlier_edges(spark):
    payload = envelope("http://a.com/p", [("A@/href", "/1"), {"path": "A@/href"}, ("A@/href", "/3")])
    assert _page_result(spark, [payload]) == ({("a.com", "a.com/p", "a.com/1")}, (1, 0))


def test_whole_record_home_page_root_link_is_an_exception(spark):
    payload = envelope("http://a.com/", [("A@/href", "http://a.com/1"), ("A@/href", "/2"), ("A@/href", "http://a.com/3")])
    assert _page_result(spark, [payload]) == ({("a.com", "a.com", "a.com/1")}, (1, 1))
    lenient, _ = _page_result(spark, [payload], lenient=True)
    assert lenient == {("a.com", "a.com", "a.com/1"), ("a.com", "a.com", "a.com/2"), ("a.com", "a.com", "a.com/3")}


def test_whole_record_parent_link_from_a_folder_page(spark):
    assert _page_result(spark, [envelope("http://a.com/d/e", [("A@/href", "../u.html")])]) == (set(), (1, 0))


def test_whole_record_tagged_by_query_but_routed_nowhere(spark):
    payload = envelope("http://b.org/r?u=a.com", [("A@/href", "http://a.com/x")])
    assert _page_result(spark, [payload]) == (set(), (1, 0))


def test_whole_record_routed_to_every_contained_domain(spark):
    payload = envelope("http://data.com/p", [("A@/href", "/q")])
    edges, counts = _page_result(spark, [payload], domains=("a.com", "data.com"))
    assert edges == {("a.com", "data.com/p", "data.com/q"), ("data.com", "data.com/p", "data.com/q")}
    assert counts == (1, 0)


def test_domain_without_dot_and_shared_labels(spark):
    payload = envelope("http://shop.kelvora.test/a", [("A@/href", "/b")])
    df = records(spark, [payload])
    rows = {(r.domain, r.label) for r in domain_page_graph(df, ["kelvora.test", "shop.kelvora.test", "localnet"]).collect()}
    assert rows == {("kelvora.test", "kelvora"), ("shop.kelvora.test", "shop")}


def test_isolate_reports_stop_positions(spark):
    payloads = [
        envelope("http://a.com/p", [("A@/href", "/1"), {"url": "/x"}, ("A@/href", "/3")]),
        envelope("http://a.com/", [("IMG@/src", "/i"), ("A@/href", "/2")]),
        envelope("http://?q=a.com", [("A@/href", "/1")]),
        envelope("http://a.com/q", []),
    ]
    got = sorted((r.record_id, r.n_links, r.stop_pos, r.outcome) for r in isolate_bad_records(records(spark, payloads), ["a.com"]).collect())
    assert got == [
        ("<urn:uuid:0>", 3, 1, "silent_stop"),
        ("<urn:uuid:1>", 2, 1, "exception"),
        ("<urn:uuid:2>", 1, None, "exception"),
        ("<urn:uuid:3>", 0, None, "ok"),
    ]


def test_crawl_counters_have_both_modes(spark):
    df = records(spark, [envelope("http://a.com/", [("A@/href", "/2")]), "{bad", envelope("http:/")])
    got = {r.mode: (r.records_in, r.exceptions) for r in crawl_counters(df, ["a.com"]).collect()}
    assert got == {"host": (3, 2), "page": (3, 2)}


def test_validation_statuses_and_quarantine(spark):
    df = records(
        spark,
        [
            envelope("http://a.com/", [("A@/href", "/1")]),
            ("x", "application/warc-fields"),
            "{bad",
            envelope(None, [("A@/href", "/1")]),
            envelope("http://a.com/", html=False),
            envelope("http://a.com/", [{"path": "A@/href", "url": None}]),
        ],
    )
    statuses, quarantine = validate_wat_records(df)
    got = [r.status for r in statuses.orderBy("record_no").collect()]
    assert got == ["ok", "not_json", "bad_json", "no_uri", "no_links", "bad_link"]
    assert sorted(r.status for r in quarantine.collect()) == ["bad_json", "bad_link", "no_uri"]
    assert set(quarantine.columns) >= {"payload", "status", "record_id"}


MISTYPED = [
    envelope(1234567890, [("A@/href", "http://b.org/")]),
    envelope(HOST_PAGE, [("A@/href", "http://b.org/"), ("A@/href", 5), ("A@/href", "http://c.org/")]),
    # A made-up link array with a bare number between two links.
    envelope(HOST_PAGE, [("A@/href", "http://b.org/")]).replace("}]}", '}, 7, {"path": "A@/href", "url": "http://c.org/"}]}'),
    '{"Envelope": "x"}',
    '{"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "http://a.com/"}, "Payload-Metadata": 3}}',
    "[1]",
    '{"Envelope": {',
]


def test_pages_read_values_of_another_type_as_missing(spark):
    got = {r.record_no: (r.url, r.links and [tuple(x) for x in r.links]) for r in wat_pages(records(spark, MISTYPED)).collect()}
    b, c = ("A@/href", "http://b.org/"), ("A@/href", "http://c.org/")
    assert got == {
        1: (None, [b]),
        2: (HOST_PAGE, [b, ("A@/href", None), c]),
        3: (HOST_PAGE, [b, (None, None), c]),
        4: (None, None),
        5: ("http://a.com/", None),
    }


def test_mistyped_values_keep_earlier_edges_and_are_reported(spark):
    recs = records(spark, MISTYPED)
    assert [tuple(r) for r in link_counts(recs).collect()] == [("www.a.com", "b.org", 2)]
    assert {r["mode"]: r["exceptions"] for r in crawl_counters(recs, ["a.com"]).collect()}["host"] == 2
    statuses, _ = validate_wat_records(recs)
    assert [r.status for r in statuses.orderBy("record_no").collect()] == [
        "no_uri", "bad_link", "bad_link", "no_uri", "no_links", "bad_json", "bad_json",
    ]


def test_extraction_plans_have_no_python_udf(spark):
    df = records(spark, [envelope(PAGE, [("A@/href", "/z")])])
    for plan_df in (host_graph(df), domain_page_graph(df, ["a.com"])):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
