"""Click depths, changed links and page ranks against plain Python.  All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict, deque

import pytest

from arachne.operators import depths as module
from arachne.operators.depths import depths, page_click_depths
from arachne.operators.domain_links import crawl_page_links
from arachne.operators.recrawls import recrawl_link_changes
from arachne.plans.ranking import rank_arc_files, rank_crawl_pages

RECORDS = "record_id string, archive string, record_no long, fetch_time timestamp, content_type string, payload string"
DAY = dt.datetime(2026, 9, 1)


def searched(edges, starts):
    """A plain breadth-first search."""
    ahead, found = defaultdict(list), {v: 0 for v in starts}
    for a, b in edges:
        ahead[a].append(b)
    queue = deque(starts)
    while queue:
        at = queue.popleft()
        for b in ahead[at]:
            if b not in found:
                found[b] = found[at] + 1
                queue.append(b)
    return {(v, found.get(v)) for edge in edges for v in edge}


@pytest.mark.parametrize("starts", [["0"], ["3", "40", "nowhere"], []])
def test_depths_equal_a_plain_search(spark, monkeypatch, starts):
    monkeypatch.setattr(module, "ROUNDS_APART", 4)
    random.seed(5)
    edges = [(str(i), str(i + 1)) for i in range(12)] + [("12", "0"), ("7", "7"), ("60", "61"), ("61", "60"), ("60", "3")]
    edges += [(str(random.randint(20, 50)), str(random.randint(20, 50))) for _ in range(60)] * 2 + [("5", "30")]
    got = depths(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(s,) for s in starts], "id string"))
    assert {tuple(r) for r in got.collect()} == searched(edges, [s for s in starts if s != "nowhere"])


def crawled(spark, rows):
    """``rows`` of ``(record_id, day, url, links)``; links may be null."""

    def payload(url, links):
        html = {} if links is None else {"HTML-Metadata": {"Links": [{"path": p, "url": u} for p, u in links]}}
        head = {} if url is None else {"WARC-Target-URI": url}
        return json.dumps({"Envelope": {"WARC-Header-Metadata": head, "Payload-Metadata": {"HTTP-Response-Metadata": html}}})

    made = [(i, "a", n, DAY + dt.timedelta(days=day), "application/json", payload(url, links)) for n, (i, day, url, links) in enumerate(rows)]
    return spark.createDataFrame(made, RECORDS)


def anchors(*urls):
    return [("A@/href", u) for u in urls]


def test_click_depths_of_watched_domains(spark):
    rows = [("1", 0, "http://x.test/", anchors("/a", "/b/")), ("2", 0, "http://x.test/a", anchors("/c", "http://y.test/")), ("3", 0, "http://x.test/z", anchors("/a"))]
    got = {tuple(r) for r in page_click_depths(crawled(spark, rows), ["x.test", "a", "none.test"]).collect()}
    assert {r for r in got if r[0] == "x.test"} == {("x.test", "x.test", 0), ("x.test", "x.test/a", 1), ("x.test", "x.test/b", 1), ("x.test", "x.test/c", 2), ("x.test", "x.test/z", None)}
    assert {r for r in got if r[0] == "a"} == {("a", "x.test/a", None), ("a", "x.test/c", None)}


def test_changed_links(spark):
    rows = [
        ("a", 3, "u", anchors("same", "new", "same") + [("IMG@/src", "old")]),
        ("a", 3, "u", anchors("same", "new", "same") + [("IMG@/src", "old")]),
        ("b", 2, "u", anchors("same", "old", "")),
        ("c", 1, "u", anchors("ancient")),
        ("d", 9, "u", None),
        ("e", 9, None, anchors("x")),
        ("é", 5, "tie", anchors("1")),
        ("z", 5, "tie", anchors("2")),
        ("once", 1, "v", anchors("1")),
        ("once", 1, "v", anchors("1")),
        ("f", 1, "emptied", anchors("1")),
        ("g", 2, "emptied", []),
    ]
    got = {(r.url, r.href, r.change, (r.previous_fetch - DAY).days, (r.last_fetch - DAY).days) for r in recrawl_link_changes(crawled(spark, rows)).collect()}
    assert got == {("u", "new", "added", 2, 3), ("u", "old", "removed", 2, 3), ("tie", "1", "added", 5, 5), ("tie", "2", "removed", 5, 5), ("emptied", "1", "removed", 1, 2)}


def test_page_links_of_a_whole_crawl(spark):
    links = ["/a", "b.html", "b.html?q", "//y.test/", "https://y.test", "c/d", "../up", "#f", "mailto:x", "?q", "", "/", "http://x.test"]
    rows = [("1", 0, "http://x.test", anchors(*links)), ("2", 0, "http://x.test/d/e.html", anchors("../up", "../../../up", "s.php", "/")), ("3", 0, "https://?q", anchors("/a"))]
    records = crawled(spark, rows + rows[:1])
    edges = {tuple(r) for r in crawl_page_links(records).collect()}
    assert edges == {
        ("x.test", "x.test/a"),
        ("x.test", "x.test/b.html"),
        ("x.test", "y.test"),
        ("x.test/d/e.html", "x.test/up"),
        ("x.test/d/e.html", "x.test/d/s.php"),
        ("x.test/d/e.html", "x.test"),
    }
    ranks = rank_crawl_pages(records).collect()
    assert {r.page for r in ranks} == {p for edge in edges for p in edge}
    assert [r.rank for r in ranks] == sorted((r.rank for r in ranks), reverse=True) and ranks[-1].rank == 0.15


def test_ranks_of_files_ignore_bad_lines(spark, scratch):
    for name, lines in (("arcs", ["# made up", "1 2", "2\t1", "3 1", "x 1", ""]), ("index", ["one\t1", "uno\t1", "three\t3", "nine\t9", "bad\tid"])):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    ranking = rank_arc_files(spark, os.path.join(scratch, "arcs"), os.path.join(scratch, "index"), os.path.join(scratch, "out"))
    rows = ranking.ranks.collect()
    assert [r.url for r in rows] == ["one", "uno", "three"] and rows[0].rank == rows[1].rank > rows[2].rank == 0.15
    assert sorted((os.path.basename(r.file), r.line) for r in ranking.quarantine.collect()) == [("arcs", "x 1"), ("index", "bad\tid")]
