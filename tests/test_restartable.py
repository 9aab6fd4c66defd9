"""Restartable jobs: stop after a step, start again, compare with one uninterrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arachne.operators.domain_links import domain_page_graph, page_counters, watched_domains
from arachne.operators.host_links import link_counts
from arachne.operators.pagerank import pagerank_fixed
from arachne.plans.restartable import (
    CommitLog,
    StopRequested,
    last_saved_round,
    merge_slice_edges,
    resume_domain_extraction,
    resume_pagerank_fixed,
)
from arachne.sources.sinks import read_edges_by_domain
from arachne.tables import load
from tests.compare import same_rows


def test_pagerank_resumes_from_the_last_saved_round(spark, sf001, scratch):
    arcs = load(spark, sf001, "hyperlink_arcs").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    state = os.path.join(scratch, "rounds")
    with pytest.raises(StopRequested):
        resume_pagerank_fixed(arcs, state, iterations=5, stop_after=2)
    assert last_saved_round(spark, state) == 2
    os.makedirs(os.path.join(state, "round=000003-broken", "_temporary"))  # left by a run that was killed while it saved
    with pytest.raises(StopRequested):
        resume_pagerank_fixed(arcs, state, iterations=5, stop_after=1)
    assert last_saved_round(spark, state) == 3
    resumed = resume_pagerank_fixed(arcs, state, iterations=5)
    assert last_saved_round(spark, state) == 5
    straight = pagerank_fixed(arcs, iterations=5)
    ok, why = same_rows(resumed.collect(), straight.collect())
    assert ok, why
    again = resume_pagerank_fixed(arcs, state, iterations=5)
    assert again.count() == straight.count()


def test_domain_extraction_resumes_without_loss_or_repeats(spark, sf001, scratch):
    manifest = load(spark, sf001, "wat_manifest")
    records = load(spark, sf001, "wat_records")
    watchlist = load(spark, sf001, "domain_watchlist")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    with pytest.raises(StopRequested):
        resume_domain_extraction(manifest, records, watchlist, state, out, stop_after=1)
    assert not os.path.exists(out) and len(CommitLog(spark, state).committed_archives()) == 1
    os.makedirs(os.path.join(out, "_temporary", "0"))  # left by a run that was killed while it wrote
    rows, counters = resume_domain_extraction(manifest, records, watchlist, state, out, archives_per_job=1)
    listed = [r.path for r in manifest.select("path").distinct().collect()]
    chosen = records.where(F.col("archive").isin(listed))
    domains = watched_domains(watchlist)
    ok, why = same_rows(rows.collect(), domain_page_graph(chosen, domains).collect())
    assert ok, why
    expected = page_counters(chosen, domains).first()
    assert counters == {"records_in": expected.records_in, "exceptions": expected.exceptions}
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    written = {(r.domain, r.line) for r in read_edges_by_domain(spark, out).collect()}
    # A run that was killed while it moved the folders leaves some of them, and no mark.
    os.remove(os.path.join(out, "_SUCCESS"))
    os.rename(os.path.join(out, next(n for n in sorted(os.listdir(out)) if n.startswith("domain="))), os.path.join(scratch, "away"))
    again, same = resume_domain_extraction(manifest, records, watchlist, state, out)
    assert same == counters and again.count() == rows.count()
    assert {(r.domain, r.line) for r in read_edges_by_domain(spark, out).collect()} == written
    assert len(CommitLog(spark, state).committed_archives()) == len(listed)
    other = os.path.join(scratch, "other")
    os.makedirs(os.path.join(other, "domain=x"))
    with pytest.raises(RuntimeError, match="another job"):
        resume_domain_extraction(manifest, records, watchlist, state, other)


def test_merging_slices_counts_each_archive_once(spark, sf001, scratch):
    manifest = load(spark, sf001, "wat_manifest")
    records = load(spark, sf001, "wat_records")
    table = os.path.join(scratch, "table")
    m = manifest.count() // 2
    merge_slice_edges(manifest, records, table, 0, m)
    merged = merge_slice_edges(manifest, records, table, m, None)
    again = merge_slice_edges(manifest, records, table, 0, None)
    listed = [r.path for r in manifest.select("path").distinct().collect()]
    want = link_counts(records.where(F.col("archive").isin(listed))).collect()
    for got in (merged, again):
        ok, why = same_rows(got.collect(), want)
        assert ok, why
