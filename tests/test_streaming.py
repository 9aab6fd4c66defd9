"""Streaming jobs: batches arrive in pieces, copies repeat, the query restarts from its checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arachne.operators.domain_links import domain_page_graph, watched_domains
from arachne.operators.host_links import link_counts
from arachne.operators.pagerank import pagerank_converged
from arachne.operators.quality import dedupe_wat_records
from arachne.operators.host_links import host_graph
from arachne.streaming import jobs
from arachne.streaming import sinks
from arachne.streaming.incremental import rank_changes, stream_incremental_pagerank
from arachne.streaming.sinks import BatchLog
from arachne.tables import load
from tests.compare import same_rows


@pytest.fixture
def landing(spark, sf001, scratch):
    """A landing folder and a function that drops one more slice of records into it."""
    records = load(spark, sf001, "wat_records")
    archives = sorted(r.archive for r in records.select("archive").distinct().collect())
    folder = os.path.join(scratch, "landing")

    def drop(i, names):
        part = records.where(F.col("archive").isin(names))
        part.write.parquet(os.path.join(folder, f"part-{i}"))

    return records, archives, folder, drop


def test_host_links_survive_a_restart(spark, landing, scratch):
    records, archives, folder, drop = landing
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    drop(0, archives[:1])
    jobs.stream_host_links(spark, f"{folder}/*", ck, out)
    drop(1, archives)
    got = jobs.stream_host_links(spark, f"{folder}/*", ck, out)
    want = link_counts(dedupe_wat_records(records)).collect()
    ok, why = same_rows(got.collect(), want)
    assert ok, why
    unchanged = jobs.stream_host_links(spark, f"{folder}/*", ck, out)
    ok, why = same_rows(unchanged.collect(), want)
    assert ok, why


def test_domain_links_are_emitted_once(spark, sf001, landing, scratch):
    records, archives, folder, drop = landing
    domains = watched_domains(load(spark, sf001, "domain_watchlist"))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    drop(0, archives)
    jobs.stream_domain_page_links(spark, f"{folder}/*", domains, ck, out)
    drop(1, archives[:1])
    got = jobs.stream_domain_page_links(spark, f"{folder}/*", domains, ck, out)
    ok, why = same_rows(got.collect(), domain_page_graph(records, domains).collect())
    assert ok, why


def test_counters_and_hourly_links_count_copies_once(spark, landing, scratch):
    records, archives, folder, drop = landing
    drop(0, archives)
    drop(1, archives)
    counters = jobs.stream_crawl_counters(spark, f"{folder}/*", os.path.join(scratch, "ck1"), os.path.join(scratch, "o1"))
    distinct = dedupe_wat_records(records)
    want = distinct.groupBy("archive").agg(F.count_if(F.col("content_type") == "application/json").alias("n")).collect()
    assert {r.archive: r.records_in for r in counters.collect()} == {r.archive: r.n for r in want}
    hourly = jobs.stream_hourly_anchor_links(spark, f"{folder}/*", os.path.join(scratch, "ck2"), os.path.join(scratch, "o2"))
    total_pages = sum(r.pages for r in hourly.collect())
    usable = distinct.where((F.col("content_type") == "application/json") & F.col("target_uri").isNotNull())
    assert 0 < total_pages <= usable.count()


def test_incremental_ranks_track_the_converged_ranks(spark, landing, scratch):
    records, archives, folder, drop = landing
    ck, state = os.path.join(scratch, "ck"), os.path.join(scratch, "state")
    drop(0, archives[:1])
    stream_incremental_pagerank(spark, f"{folder}/*", ck, state, tol=1e-6)
    drop(1, archives[1:])
    got = {r.host: r.rank for r in stream_incremental_pagerank(spark, f"{folder}/*", ck, state, tol=1e-6).collect()}
    exact = {r.id: r.rank for r in pagerank_converged(host_graph(records), tol=1e-7).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == pytest.approx(v, rel=1e-3)


def test_reads_open_one_snapshot_and_the_batches_after_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 4)
    log = BatchLog(os.path.join(scratch, "log"), "k string, n long", keys=("k",))
    every = BatchLog(os.path.join(scratch, "every"), "k string")
    for i in range(10):
        batch = spark.createDataFrame([(f"k{i % 3}", i), (f"only{i}", i)], "k string, n long")
        log.write(batch, i)
        every.write(batch.select("k"), i)
    log.write(batch, 9)  # a batch that is replayed after a failure
    opened = [p.split("/")[-2] for p in log.sources(spark)]
    assert [o.split("=")[0] for o in opened] == ["snapshot", "batch", "batch"]
    want = {f"only{i}": i for i in range(10)} | {"k0": 9, "k1": 7, "k2": 8}
    assert {r.k: r.n for r in log.latest(spark).collect()} == want
    assert {r.k: r.n for r in log.latest(spark, upto=4).collect()} == {f"only{i}": i for i in range(5)} | {"k0": 3, "k1": 4, "k2": 2}
    assert every.latest(spark).count() == 20


def test_a_small_batch_touches_few_hosts(spark):
    chain = [(f"h{i}", f"h{i + 1}") for i in range(300)]
    none = spark.createDataFrame([], "host string, rank double, pending double")
    edges = spark.createDataFrame(chain, "src string, dst string").repartition(2)
    ranks = rank_changes(edges.limit(0), edges, none, tol=1e-3).checkpoint()
    assert ranks.count() == 301
    changed = rank_changes(edges, spark.createDataFrame([("h9", "new")], edges.schema), ranks, tol=1e-3)
    hosts = {r.host: r.rank for r in changed.where("abs(rank) > 0").collect()}
    assert hosts["new"] > 0.15 and hosts["h10"] < 0 and "h9" not in hosts and len(hosts) < 60
