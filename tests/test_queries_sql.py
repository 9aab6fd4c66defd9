"""Every table-level query against its SQL statement, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from arachne import catalog
from arachne import catalog_sql as sql
from tests.compare import same_rows
from tests.conftest import data_root, duck

CASES = [
    (catalog.distinct_arcs, sql.DISTINCT_ARCS_SQL),
    (catalog.arc_adjacency_lists, sql.ADJACENCY_LISTS_SQL),
    (catalog.arc_out_degrees, sql.OUT_DEGREES_SQL),
    (catalog.arc_in_degrees, sql.IN_DEGREES_SQL),
    (catalog.arc_vertices, sql.VERTICES_SQL),
    (catalog.arc_initial_ranks, sql.INITIAL_RANKS_SQL),
    (catalog.arc_round1_contributions, sql.ROUND1_CONTRIBUTIONS_SQL),
    (catalog.arc_round1_totals, sql.ROUND1_TOTALS_SQL),
    (catalog.arc_round1_ranks, sql.ROUND1_RANKS_SQL),
    (catalog.arc_edges_with_round1_ranks, sql.EDGES_WITH_ROUND1_RANKS_SQL),
    (catalog.arc_pagerank_fixed, sql.FIXED_RANKS_SQL),
    (catalog.arc_pagerank_resumable, sql.FIXED_RANKS_SQL),
    (catalog.arc_pagerank_converged, sql.CONVERGED_RANKS_SQL),
    (catalog.arc_pagerank_converged_normalized, sql.CONVERGED_RANKS_NORMALIZED_SQL),
    (catalog.arc_named_fixed_ranks, sql.NAMED_FIXED_RANKS_SQL),
    (catalog.arc_top_ranked, sql.TOP_CONVERGED_SQL),
    (catalog.arc_ranks_named_converged, sql.NAMED_CONVERGED_RANKS_SQL),
    (catalog.arc_dangling_and_orphans, sql.DANGLING_AND_ORPHANS_SQL),
    (catalog.arc_index_coverage, sql.INDEX_COVERAGE_SQL),
    (catalog.edge_list_pairs, sql.EDGE_LIST_PAIRS_SQL),
    (catalog.edge_list_wellformed_lines, sql.WELLFORMED_LINES_SQL),
    (catalog.edge_list_ranked_and_written, sql.EDGE_LIST_FIXED_RANKS_SQL),
    (catalog.edge_list_written_lines, sql.EDGE_LIST_LINES_SQL),
    (catalog.records_json, sql.JSON_RECORDS_SQL),
    (catalog.records_page_links, sql.PAGE_LINKS_SQL),
    (catalog.records_anchor_links, sql.ANCHOR_LINKS_SQL),
    (catalog.records_host_candidates, sql.HOST_CANDIDATES_SQL),
    (catalog.records_cross_site_links, sql.CROSS_SITE_LINKS_SQL),
    (catalog.records_host_graph, sql.HOST_GRAPH_SQL),
    (catalog.records_host_links_written, sql.HOST_GRAPH_SQL),
    (catalog.records_link_counts, sql.LINK_COUNTS_SQL),
    (catalog.records_sorted_host_edges, sql.SORTED_HOST_EDGES_SQL),
    (catalog.records_url_hosts, sql.URL_HOSTS_SQL),
    (catalog.records_url_page_keys, sql.URL_PAGE_KEYS_SQL),
    (catalog.records_deduplicated, sql.DEDUPLICATED_RECORDS_SQL),
    (catalog.records_latest_capture, sql.LATEST_CAPTURE_SQL),
    (catalog.records_validation, sql.VALIDATION_SQL),
    (catalog.records_archive_summary, sql.ARCHIVE_SUMMARY_SQL),
    (catalog.records_counters, sql.COUNTERS_SQL),
    (catalog.records_ranked_crawl, sql.HOST_FIXED_RANKS_SQL),
    (catalog.records_host_ranks_converged, sql.HOST_CONVERGED_RANKS_SQL),
    (catalog.manifest_archive_coverage, sql.MANIFEST_COVERAGE_SQL),
    (catalog.manifest_range_records, sql.MANIFEST_RANGE_SQL),
    (catalog.manifest_merged_link_counts, sql.MERGED_LINK_COUNTS_SQL),
    (catalog.manifest_domain_links, sql.PAGE_GRAPH_SQL),
    (catalog.manifest_domain_links_resumable, sql.PAGE_GRAPH_SQL),
    (catalog.watchlist_labels, sql.WATCHLIST_LABELS_SQL),
    (catalog.domain_selected_pages, sql.SELECTED_PAGES_SQL),
    (catalog.domain_navigable_links, sql.NAVIGABLE_LINKS_SQL),
    (catalog.domain_resolved_links, sql.RESOLVED_LINKS_SQL),
    (catalog.domain_parent_links, sql.PARENT_LINKS_SQL),
    (catalog.domain_in_domain_links, sql.IN_DOMAIN_LINKS_SQL),
    (catalog.domain_edges_without_self_links, sql.EDGES_WITHOUT_SELF_LINKS_SQL),
    (catalog.domain_routed_edges, sql.ROUTED_EDGES_SQL),
    (catalog.domain_walk_outcomes, sql.WALK_OUTCOMES_SQL),
    (catalog.domain_page_edges, sql.PAGE_GRAPH_SQL),
    (catalog.domain_page_edges_lenient, sql.PAGE_GRAPH_LENIENT_SQL),
    (catalog.domain_edges_written, sql.PAGE_EDGE_LINES_SQL),
    (catalog.domain_page_ranks, sql.DOMAIN_PAGE_FIXED_RANKS_SQL),
    (catalog.domain_page_ranks_converged, sql.DOMAIN_PAGE_CONVERGED_RANKS_SQL),
    (catalog.stream_host_link_counts, sql.STREAM_HOST_LINKS_SQL),
    (catalog.stream_archive_counters, sql.STREAM_COUNTERS_SQL),
    (catalog.stream_hourly_links, sql.HOURLY_LINKS_SQL),
    (catalog.stream_domain_links, sql.PAGE_GRAPH_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, fn, statement, tables):
    folder = os.path.join(data_root(), tables)
    got = fn(spark, folder).collect()
    want = duck(folder).execute(statement).fetchall()
    ok, why = same_rows(got, want)
    assert ok, why


def test_domain_page_ranks_on_the_larger_tables(spark):
    """At sf0.1 some pages keep a fixed-round rank; compare those rows too."""
    folder = os.path.join(data_root(), "sf0.1")
    got = catalog.domain_page_ranks(spark, folder).collect()
    want = duck(folder).execute(sql.DOMAIN_PAGE_FIXED_RANKS_SQL).fetchall()
    assert len(want) > 0
    ok, why = same_rows(got, want)
    assert ok, why
