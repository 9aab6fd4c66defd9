"""Estimates against exact answers, late-record detection, numbering and coverage checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from arachne.operators import approx, quality
from arachne.operators.graph import in_degrees
from arachne.operators.host_links import host_graph
from arachne.operators.pagerank import pagerank_converged
from arachne.plans.numbering import number_host_graph, write_numbered_graph
from arachne.sources.edge_lists import parse_edge_list
from arachne.tables import load


def _arcs(spark, folder):
    return load(spark, folder, "hyperlink_arcs").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def test_linking_host_estimates_within_five_percent(spark, sf01):
    records = load(spark, sf01, "wat_records")
    exact = {r.dst: r.n for r in host_graph(records).groupBy("dst").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r.dst: r.est_sources for r in approx.approx_linking_hosts(records).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_in_degree_quantiles_within_rank_error(spark, sf01):
    arcs = _arcs(spark, sf01)
    values = sorted(r.in_sources for r in in_degrees(arcs).collect())
    n = len(values)
    for r in approx.approx_in_degree_quantiles(arcs).collect():
        lo = max(1, math.ceil((r.q - 0.01) * n))
        hi = min(n, math.ceil((r.q + 0.01) * n))
        assert values[lo - 1] <= r.value <= values[hi - 1]


def test_top_targets_follow_the_share_rules(spark, sf01):
    edges = parse_edge_list(load(spark, sf01, "link_lines"))
    total = edges.count()
    exact = {r.dst: r.n for r in edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.dst: r.est_edges for r in approx.approx_top_targets(edges, k=20).collect()}
    assert len(got) <= 20
    assert all(d in got for d, c in exact.items() if c > 0.05 * total)
    assert all(exact[d] >= 0.01 * total for d in got)
    assert all(abs(got[d] - exact[d]) <= 0.001 * total for d in got)


def test_approximate_pagerank_within_ten_percent(spark, sf01):
    arcs = _arcs(spark, sf01)
    exact = {r.id: r.rank for r in pagerank_converged(arcs).collect()}
    est = {r.id: r.rank_est for r in approx.approx_pagerank(arcs).collect()}
    assert est.keys() == exact.keys()
    worst = max(abs(est[k] - v) / v for k, v in exact.items())
    assert worst <= 0.1


def _brute_late(rows):
    late = []
    for a, no, t in rows:
        earlier = [t2 for a2, no2, t2 in rows if a2 == a and no2 < no]
        late.append(bool(earlier) and t < max(earlier) - dt.timedelta(hours=1))
    return late


@pytest.mark.parametrize("block", [3, 4096])
def test_late_records_match_brute_force_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(quality, "LATE_BLOCK", block)
    rnd = random.Random(2)
    t0 = dt.datetime(2026, 9, 10)
    rows = []
    for a in ("a1", "a2"):
        for no in range(40):
            shift = -rnd.choice([0, 0, 0, 2, 30]) * 3600 + no * 60
            rows.append((a, no, t0 + dt.timedelta(seconds=shift)))
    rows.append(("a1", 7, rows[7][2]))
    df = spark.createDataFrame(rows, "archive string, record_no long, fetch_time timestamp")
    got = {(r.archive, r.record_no, r.fetch_time): r.late for r in quality.late_records(df).collect()}
    for row, want in zip(rows, _brute_late(rows)):
        assert got[row] == want


def test_latest_capture_breaks_ties_by_record_id(spark):
    t = dt.datetime(2026, 9, 3, 1, 0, 0)
    rows = [
        ("r2", "a", 1, "metadata", "application/json", "http://x.test/", t, 1, "{}"),
        ("r1", "b", 2, "metadata", "application/json", "http://x.test/", t, 1, "{}"),
        ("r0", "a", 3, "metadata", "application/json", "http://x.test/", t - dt.timedelta(hours=1), 1, "{}"),
        ("r1", "b", 2, "metadata", "application/json", "http://x.test/", t, 1, "{}"),
    ]
    df = spark.createDataFrame(rows, quality_schema())
    got = quality.latest_capture_per_uri(df).collect()
    assert [(r.target_uri, r.record_id, r.archive, r.captures) for r in got] == [("http://x.test/", "r1", "b", 3)]


def quality_schema():
    return (
        "record_id string, archive string, record_no long, warc_type string, content_type string, "
        "target_uri string, fetch_time timestamp, content_length long, payload string"
    )


def test_dedupe_is_idempotent(spark, sf001):
    records = load(spark, sf001, "wat_records")
    once = quality.dedupe_wat_records(records)
    twice = quality.dedupe_wat_records(once)
    assert once.count() == twice.count() == records.select("record_id").distinct().count()


def test_numbered_graph_maps_back_to_the_distinct_pairs(spark, sf001, scratch):
    edges = parse_edge_list(load(spark, sf001, "link_lines"))
    numbered = number_host_graph(edges)
    index = {r.vertex_id: r.host for r in numbered.index.collect()}
    assert sorted(index) == list(range(len(index)))
    out = os.path.join(scratch, "numbered")
    write_numbered_graph(numbered, out)
    arcs = [tuple(map(int, r.value.split("\t"))) for r in spark.read.text(os.path.join(out, "arcs")).collect()]
    assert sorted((index[a], index[b]) for a, b in arcs) == sorted({(r.src, r.dst) for r in edges.collect()})
    lines = {r.value for r in spark.read.text(os.path.join(out, "index")).collect()}
    assert lines == {f"{h}\t{i}" for i, h in index.items()}
