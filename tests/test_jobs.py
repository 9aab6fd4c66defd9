"""Extraction and ranking jobs: written files, reports and counters from a single pass."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arachne.operators.domain_links import domain_page_graph, page_counters, watched_domains
from arachne.operators.host_links import host_counters, host_graph
from arachne.plans.extraction import crawl_domain_links, crawl_host_links, missing_archive_paths
from arachne.plans.ranking import rank_crawl, rank_edge_lines
from arachne.sources.sinks import read_edges_by_domain
from arachne.tables import load
from tests.compare import same_rows


def test_host_job_writes_pairs_and_counts_in_one_pass(spark, sf001, scratch):
    records = load(spark, sf001, "wat_records")
    out = os.path.join(scratch, "hosts")
    result = crawl_host_links(records, out)
    ok, why = same_rows(result.edges.collect(), host_graph(records).collect())
    assert ok, why
    assert result.counters.first() == host_counters(records).first()
    written = {tuple(r.value.split("\t", 1)) for r in spark.read.text(out).collect()}
    rejected = {(r.src, r.dst) for r in result.rejected.collect()}
    assert written | rejected == {(r.src, r.dst) for r in result.edges.collect()}
    with pytest.raises(Exception):
        crawl_host_links(records, out)


def test_domain_job_reports_missing_archives_and_counters(spark, sf001, scratch):
    manifest = load(spark, sf001, "wat_manifest")
    records = load(spark, sf001, "wat_records")
    watchlist = load(spark, sf001, "domain_watchlist")
    out = os.path.join(scratch, "domains")
    result = crawl_domain_links(manifest, records, watchlist, out)
    listed = {r.path for r in manifest.collect()}
    present = {r.archive for r in records.select("archive").distinct().collect()}
    assert missing_archive_paths(result) == sorted(listed - present)
    chosen = records.where(F.col("archive").isin(sorted(listed)))
    domains = watched_domains(watchlist)
    ok, why = same_rows(result.edges.collect(), domain_page_graph(chosen, domains).collect())
    assert ok, why
    assert result.counters.first() == page_counters(chosen, domains).first()
    back = {(r.domain, r.line) for r in read_edges_by_domain(spark, out).collect()}
    assert back == {(r.domain, f"{r.src}\t{r.dst}") for r in result.edges.collect()}


def test_rank_jobs_write_rank_lines(spark, sf001, scratch):
    ranks = rank_edge_lines(load(spark, sf001, "link_lines"), os.path.join(scratch, "ranks"))
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "ranks")).collect()]
    assert len(lines) == ranks.count()
    parsed = {line[1:-1].rsplit(",", 1)[0]: float(line[1:-1].rsplit(",", 1)[1]) for line in lines}
    assert parsed == {r.url: r.rank for r in ranks.collect()}
    crawl = rank_crawl(load(spark, sf001, "wat_records"), os.path.join(scratch, "crawl"))
    positions = sorted(r.position for r in crawl.ranks.collect())
    assert positions == list(range(1, len(positions) + 1))
    assert [r.position for r in crawl.top.collect()] == list(range(1, min(10, len(positions)) + 1))
