"""Table-level entry points: each function reads the crawl tables under one folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (see :mod:`arachne.tables`), runs one operator or job over
the whole tables and returns the result as a DataFrame with the documented
columns.  Jobs that write files put them in a fresh folder under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.functions.urls import host_key, page_key
from arachne.operators import approx, graph, pagerank, quality
from arachne.operators.counters import crawl_counters as _crawl_counters
from arachne.operators.domain_links import (
    domain_labels,
    domain_page_graph,
    drop_self_links,
    in_domain_links,
    isolate_bad_records,
    navigable_links,
    resolve_links,
    resolve_parent_links,
    route_edges_to_domains,
    select_domain_pages,
    selected_anchor_links,
    watched_domains,
)
from arachne.operators.depths import page_click_depths
from arachne.operators.host_links import (
    cross_site_links,
    host_graph,
    host_link_candidates,
    link_counts,
    sorted_edges,
)
from arachne.operators.recrawls import recrawl_link_changes
from arachne.operators.wat import anchor_links, json_records, page_links, wat_pages
from arachne.plans import extraction, numbering, ranking, restartable
from arachne.session import run_folder
from arachne.sources.edge_lists import drop_malformed_lines, parse_edge_list, read_lines
from arachne.sources.sinks import read_edges_by_domain, write_edges, write_edges_by_domain
from arachne.sources.wat_archives import damages, manifest_slice, records_in_slice, scan_stored_archives
from arachne.streaming import incremental, jobs
from arachne.tables import load


def _arcs(spark: SparkSession, folder: str) -> DataFrame:
    """``hyperlink_arcs`` as ``(src, dst)``."""
    return load(spark, folder, "hyperlink_arcs").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "wat_records")


def _domains(spark: SparkSession, folder: str) -> list[str]:
    return watched_domains(load(spark, folder, "domain_watchlist"))


def _edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edge_list(load(spark, folder, "link_lines"), keep=("line_no",))


# --------------------------------------------------------------------------- numeric host graph


def distinct_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(src_id, dst_id)`` arcs; self-loops stay."""
    return graph.distinct_edges(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id")


def arc_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(src_id, dsts)``: the sorted distinct targets of each source."""
    return graph.adjacency_lists(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id")


def arc_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(src_id, out_arcs, out_distinct)``."""
    return graph.out_degrees(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id")


def arc_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(dst_id, in_arcs, in_sources)``."""
    return graph.in_degrees(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id")


def arc_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """``(vertex_id)`` for every id at either end of an arc."""
    return graph.graph_vertices(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id", out="vertex_id")


def arc_dangling_and_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """``(vertex_id, kind)`` for vertices lacking out-arcs (dangling) or in-arcs (orphan)."""
    return graph.dangling_and_orphan_vertices(load(spark, folder, "hyperlink_arcs"), "src_id", "dst_id", out="vertex_id")


def arc_index_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """``(vertex_id, issue, n_names)`` problems between the index and the arcs."""
    return graph.index_coverage(load(spark, folder, "hyperlink_arcs"), load(spark, folder, "hyperlink_index"), "src_id", "dst_id", index_id="vertex_id")


def arc_initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Round-0 ranks ``(vertex_id, rank)``."""
    return pagerank.initial_ranks(_arcs(spark, folder), key="vertex_id")


def arc_round1_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Round-1 contributions ``(src_id, dst_id, contrib)`` from the round-0 ranks."""
    e = _arcs(spark, folder)
    contribs = pagerank.rank_contributions(e, pagerank.initial_ranks(e))
    return contribs.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "contrib")


def arc_round1_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Round-1 incoming contribution per target ``(vertex_id, total)``."""
    e = _arcs(spark, folder)
    return pagerank.sum_contributions(pagerank.rank_contributions(e, pagerank.initial_ranks(e)), key="vertex_id")


def _round1_ranks(spark: SparkSession, folder: str) -> DataFrame:
    e = _arcs(spark, folder)
    totals = pagerank.sum_contributions(pagerank.rank_contributions(e, pagerank.initial_ranks(e)))
    return pagerank.damped_ranks(totals)


def arc_round1_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Round-1 ranks ``(vertex_id, rank)``."""
    return _round1_ranks(spark, folder).withColumnRenamed("id", "vertex_id")


def arc_edges_with_round1_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct arcs joined to their source's round-1 rank: ``(src_id, dst_id, rank)``."""
    e = graph.distinct_edges(_arcs(spark, folder))
    joined = pagerank.join_edges_ranks(e, _round1_ranks(spark, folder))
    return joined.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "rank")


def arc_pagerank_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Five fixed PageRank rounds over the distinct arcs: ``(vertex_id, rank)``."""
    return pagerank.pagerank_fixed(_arcs(spark, folder), iterations=5, key="vertex_id")


def arc_pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged PageRank (tolerance 1e-4, all arcs): ``(vertex_id, rank)``."""
    return pagerank.pagerank_converged(_arcs(spark, folder), key="vertex_id")


def arc_pagerank_converged_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Converged PageRank rescaled to sum to the vertex count: ``(vertex_id, rank)``."""
    return pagerank.pagerank_converged(_arcs(spark, folder), normalize=True, key="vertex_id")


def arc_named_fixed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Five-round ranks named through the index: ``(url, rank)``."""
    ranks = pagerank.pagerank_fixed(_arcs(spark, folder), iterations=5)
    index = load(spark, folder, "hyperlink_index").select(F.col("vertex_id").alias("id"), F.col("host").alias("url"))
    return pagerank.name_ranks(index, ranks)


def arc_top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest converged ranks: ``(position, vertex_id, rank)``."""
    ranks = pagerank.pagerank_converged(_arcs(spark, folder), key="vertex_id")
    return pagerank.top_ranked(ranks, k=10, key="vertex_id")


def arc_ranks_named_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged ranks named through the index, listed highest first: ``(host, rank)``."""
    named = ranking.rank_indexed_graph(load(spark, folder, "hyperlink_arcs"), load(spark, folder, "hyperlink_index"))
    return ranking.ordered_by_rank(named, "host")


def arc_pagerank_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """Five fixed rounds saved round by round in a fresh state folder: ``(vertex_id, rank)``."""
    state = run_folder(spark, "pagerank-rounds")
    ranks = restartable.resume_pagerank_fixed(_arcs(spark, folder), state, iterations=5)
    return ranks.withColumnRenamed("id", "vertex_id")


def arc_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the distinct in-degree: ``(q, value)``."""
    return approx.approx_in_degree_quantiles(_arcs(spark, folder))


def arc_approx_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Early-stopped converged PageRank: ``(vertex_id, rank_est)``."""
    return approx.approx_pagerank(_arcs(spark, folder), key="vertex_id")


# --------------------------------------------------------------------------- text edge list


def edge_list_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_no, src, dst)`` of the edge-list lines with at least two tokens."""
    return _edge_list(spark, folder)


def edge_list_wellformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_no, line)`` of the lines with at least two tokens."""
    return drop_malformed_lines(load(spark, folder, "link_lines"))


def edge_list_ranked_and_written(spark: SparkSession, folder: str) -> DataFrame:
    """Five fixed rounds over the edge list, written as ``(url,rank)`` lines: ``(url, rank)``."""
    out = run_folder(spark, "edge-list-ranks")
    return ranking.rank_edge_lines(load(spark, folder, "link_lines"), out)


def edge_list_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edge-list pairs written as ``src<TAB>dst`` and read back: ``(line)``."""
    out = run_folder(spark, "edge-list-lines")
    pairs = _edge_list(spark, folder).select("src", "dst").distinct()
    write_edges(pairs, out).write.parquet(f"{out}-rejected")
    return read_lines(spark, out).select("line")


def edge_list_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 heavy-hitter targets of the edge list: ``(dst, est_edges)``."""
    return approx.approx_top_targets(_edge_list(spark, folder), k=20)


def edge_list_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Dense host ids of the edge list, with arcs and index written as text: ``(host, vertex_id)``."""
    numbered = numbering.number_host_graph(_edge_list(spark, folder))
    numbering.write_numbered_graph(numbered, run_folder(spark, "numbered-graph"))
    return numbered.index


# --------------------------------------------------------------------------- crawl records


def records_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON records: ``(record_id, archive, record_no, payload)``."""
    return json_records(_records(spark, folder)).select("record_id", "archive", "record_no", "payload")


def records_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(record_id, archive, record_no, url, links)`` of JSON-object records."""
    return wat_pages(_records(spark, folder))


def records_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """One row per link element: ``(record_id, archive, record_no, url, pos, path, href)``."""
    return page_links(wat_pages(_records(spark, folder)))


def records_anchor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Anchor links: ``(record_id, pos, url, href)``."""
    return anchor_links(page_links(wat_pages(_records(spark, folder)))).select("record_id", "pos", "url", "href")


def records_host_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors that can name another host: ``(record_id, pos, url, href)``."""
    anchors = anchor_links(page_links(wat_pages(_records(spark, folder))))
    return host_link_candidates(anchors).select("record_id", "pos", "url", "href")


def records_cross_site_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per-link cross-site host pairs: ``(record_id, pos, src, dst)``."""
    anchors = anchor_links(page_links(wat_pages(_records(spark, folder))))
    return cross_site_links(host_link_candidates(anchors))


def records_host_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct cross-site host graph ``(src, dst)``."""
    return host_graph(_records(spark, folder))


def records_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Host pairs with link occurrence counts ``(src, dst, n_links)``."""
    return link_counts(_records(spark, folder))


def records_sorted_host_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Host edges numbered in byte order of ``src<TAB>dst``: ``(seq, src, dst)``."""
    return sorted_edges(host_graph(_records(spark, folder)))


def records_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """``(target_uri, host)`` for each distinct target URI."""
    uris = _records(spark, folder).where(F.col("target_uri").isNotNull()).select("target_uri").distinct()
    return uris.select("target_uri", host_key(F.col("target_uri")).alias("host"))


def records_url_page_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(target_uri, page)`` for each distinct target URI."""
    uris = _records(spark, folder).where(F.col("target_uri").isNotNull()).select("target_uri").distinct()
    return uris.select("target_uri", page_key(F.col("target_uri")).alias("page"))


def records_counters(spark: SparkSession, folder: str) -> DataFrame:
    """``(mode, records_in, exceptions)`` for host and page mode."""
    return _crawl_counters(_records(spark, folder), _domains(spark, folder))


def records_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Usability status per record, with the unusable ones written to a quarantine table."""
    statuses, quarantine = quality.validate_wat_records(_records(spark, folder))
    quarantine.write.parquet(run_folder(spark, "quarantine"))
    return statuses


def records_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id, all columns unchanged."""
    return quality.dedupe_wat_records(_records(spark, folder))


def records_latest_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Latest capture per target URI: ``(target_uri, record_id, archive, fetch_time, captures)``."""
    return quality.latest_capture_per_uri(_records(spark, folder))


def records_archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-archive health report."""
    return quality.archive_summary(_records(spark, folder))


def records_linking_host_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct linking hosts per linked host: ``(dst, est_sources)``."""
    return approx.approx_linking_hosts(_records(spark, folder))


def records_host_ranks_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged PageRank of the crawl's host graph: ``(host, rank)``."""
    return ranking.rank_crawl_converged(_records(spark, folder))


def records_ranked_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl to ranks: host graph and ranks written, ``(host, rank, position)`` returned."""
    out = run_folder(spark, "crawl-ranks")
    result = ranking.rank_crawl(_records(spark, folder), out)
    result.top.write.parquet(f"{out}/top")
    return result.ranks


def records_host_links_written(spark: SparkSession, folder: str) -> DataFrame:
    """The host extraction job: pairs written as ``src<TAB>dst``, all pairs returned."""
    out = run_folder(spark, "host-links")
    result = extraction.crawl_host_links(_records(spark, folder), out)
    result.write_reports(f"{out}-reports")
    return result.edges


def records_page_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Converged PageRank of all pages of the crawl, highest first: ``(page, rank)``."""
    return ranking.rank_crawl_pages(_records(spark, folder))


def records_recrawl_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Links gained or lost since a page's previous capture: ``(url, href, change, previous_fetch, last_fetch)``."""
    return recrawl_link_changes(_records(spark, folder))


# --------------------------------------------------------------------------- archive files


def archive_files_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction job on the stored archive files: per-domain folders and reports written, rows returned."""
    out = run_folder(spark, "archive-domain-links")
    tables = (load(spark, folder, name) for name in ("wat_manifest", "wat_archive_files", "domain_watchlist"))
    result = extraction.crawl_archive_domain_links(*tables, out)
    result.write_reports(f"{out}-reports")
    return result.edges


def archive_files_damages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files that end early: ``(archive, records_read, error)``."""
    return damages(scan_stored_archives(load(spark, folder, "wat_archive_files")))


# --------------------------------------------------------------------------- manifest


def manifest_archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest paths against archives present: ``(path, n_lines, first_line_no, n_records, status)``."""
    return quality.manifest_coverage(load(spark, folder, "wat_manifest"), _records(spark, folder))


def manifest_range_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives on manifest lines 1..2: ``(line_no, record_id, archive, record_no)``."""
    selected = manifest_slice(load(spark, folder, "wat_manifest"), 1, 2)
    chosen, missing = records_in_slice(_records(spark, folder), selected)
    missing.write.parquet(run_folder(spark, "archives-without-records"))
    return chosen.select("line_no", "record_id", "archive", "record_no")


def manifest_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """The extraction job over the whole manifest: per-domain folders written, rows returned."""
    out = run_folder(spark, "domain-links")
    result = extraction.crawl_domain_links(
        load(spark, folder, "wat_manifest"),
        _records(spark, folder),
        load(spark, folder, "domain_watchlist"),
        out,
    )
    result.write_reports(f"{out}-reports")
    return result.edges


def manifest_domain_links_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """The restartable extraction job run in a fresh state folder: ``(domain, label, src, dst)``."""
    rows, _counters = restartable.resume_domain_extraction(
        load(spark, folder, "wat_manifest"),
        _records(spark, folder),
        load(spark, folder, "domain_watchlist"),
        state=run_folder(spark, "domain-extraction-state"),
        output=run_folder(spark, "domain-extraction-output"),
    )
    return rows


def manifest_merged_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Host link counts merged slice by slice (lines 0..m, then m..last) into an empty table."""
    manifest = load(spark, folder, "wat_manifest")
    records = _records(spark, folder)
    table = run_folder(spark, "edge-table")
    m = manifest.count() // 2
    restartable.merge_slice_edges(manifest, records, table, 0, m)
    return restartable.merge_slice_edges(manifest, records, table, m, None)


# --------------------------------------------------------------------------- watched domains


def watchlist_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(position, domain, label)`` of the watch list."""
    return domain_labels(load(spark, folder, "domain_watchlist"))


def domain_selected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages tagged with their first watched domain: ``(record_id, archive, record_no, url, domain)``."""
    pages = select_domain_pages(wat_pages(_records(spark, folder)), _domains(spark, folder))
    return pages.select("record_id", "archive", "record_no", "url", "domain")


def domain_navigable_links(spark: SparkSession, folder: str) -> DataFrame:
    """Navigable anchors of the selected pages: ``(record_id, pos, domain, href)``."""
    domains = _domains(spark, folder)
    pages = select_domain_pages(wat_pages(_records(spark, folder)), domains)
    anchors = anchor_links(page_links(pages, keep=("record_id", "domain")))
    return navigable_links(anchors).select("record_id", "pos", "domain", "href")


def domain_resolved_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved anchors: ``(record_id, pos, domain, src, href, link, status)``."""
    return resolve_links(selected_anchor_links(_records(spark, folder), _domains(spark, folder)))


def domain_parent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors climbing with ``../``: ``(record_id, pos, src, href, link, status)``."""
    return resolve_parent_links(selected_anchor_links(_records(spark, folder), _domains(spark, folder)))


def domain_in_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved links containing the tagged domain: ``(record_id, pos, domain, link)``."""
    resolved = resolve_links(selected_anchor_links(_records(spark, folder), _domains(spark, folder)))
    return in_domain_links(resolved).select("record_id", "pos", "domain", "link")


def domain_edges_without_self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Cut links without self-links: ``(record_id, pos, src, dst)``."""
    resolved = resolve_links(selected_anchor_links(_records(spark, folder), _domains(spark, folder)))
    return drop_self_links(in_domain_links(resolved))


def domain_routed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct page edges sent to every domain their source contains: ``(domain, src, dst)``."""
    domains = _domains(spark, folder)
    resolved = resolve_links(selected_anchor_links(_records(spark, folder), domains))
    return route_edges_to_domains(drop_self_links(in_domain_links(resolved)), domains)


def domain_walk_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Where each selected page's strict walk stops: ``(record_id, domain, n_links, stop_pos, outcome)``."""
    return isolate_bad_records(_records(spark, folder), _domains(spark, folder))


def domain_page_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Strict per-domain page graph: ``(domain, label, src, dst)``."""
    return domain_page_graph(_records(spark, folder), _domains(spark, folder))


def domain_page_edges_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient per-domain page graph: ``(domain, label, src, dst)``."""
    return domain_page_graph(_records(spark, folder), _domains(spark, folder), lenient=True)


def domain_page_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Five fixed rounds within each domain's page graph: ``(domain, page, rank)``."""
    return ranking.rank_domain_pages(_records(spark, folder), _domains(spark, folder))


def domain_page_ranks_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Converged PageRank within each domain's page graph: ``(domain, page, rank)``."""
    return ranking.rank_domain_pages_converged(_records(spark, folder), _domains(spark, folder))


def domain_click_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks from a home page to every page of each watched domain: ``(domain, page, depth)``."""
    return page_click_depths(_records(spark, folder), _domains(spark, folder))


def domain_edges_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per-domain page edges written as folders and read back: ``(domain, line)``."""
    out = run_folder(spark, "domain-edges")
    edges = domain_page_graph(_records(spark, folder), _domains(spark, folder)).checkpoint(eager=True)
    write_edges_by_domain(edges, out).write.parquet(f"{out}-rejected")
    return read_edges_by_domain(spark, out)


# --------------------------------------------------------------------------- streams


def _stream_source(folder: str) -> str:
    # A glob naming the one Parquet file of the table; a landing folder works the same.
    return f"{folder.rstrip('/')}/wat_records.parquet*"


def stream_host_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed host link counts over the records: ``(src, dst, n_links)``."""
    run = run_folder(spark, "stream-host-links")
    return jobs.stream_host_links(spark, _stream_source(folder), f"{run}/checkpoint", f"{run}/output")


def stream_archive_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed per-archive counters: ``(archive, records_in, exceptions)``."""
    run = run_folder(spark, "stream-counters")
    return jobs.stream_crawl_counters(spark, _stream_source(folder), f"{run}/checkpoint", f"{run}/output")


def stream_hourly_links(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed hourly link volume per host: ``(window_start, host, pages, anchors)``."""
    run = run_folder(spark, "stream-hourly")
    return jobs.stream_hourly_anchor_links(spark, _stream_source(folder), f"{run}/checkpoint", f"{run}/output")


def stream_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed per-domain page edges: ``(domain, label, src, dst)``."""
    run = run_folder(spark, "stream-domain-links")
    return jobs.stream_domain_page_links(
        spark, _stream_source(folder), _domains(spark, folder), f"{run}/checkpoint", f"{run}/output"
    )


def stream_host_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Host ranks kept current over the record stream: ``(host, rank)``."""
    run = run_folder(spark, "stream-ranks")
    return incremental.stream_incremental_pagerank(spark, _stream_source(folder), f"{run}/checkpoint", f"{run}/state")
