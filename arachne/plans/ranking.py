"""Ranking jobs: edge files and crawl records to written, named, ordered ranks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.operators.domain_links import crawl_page_links, domain_page_graph
from arachne.operators.host_links import host_graph
from arachne.operators.ordering import with_positions
from arachne.operators.pagerank import name_ranks, pagerank_converged, pagerank_fixed
from arachne.sources.edge_lists import parse_edge_list, read_numeric_edges, read_vertex_index
from arachne.sources.sinks import write_edges, write_ranks


def rank_edge_lines(lines: DataFrame, output: str, iterations: int = 5, line: str = "line") -> DataFrame:
    """Fixed-round PageRank of a whitespace-separated edge list, written as ``(url,rank)`` lines.

    Lines with fewer than two tokens are dropped, edges made distinct, and
    the ranks written into ``output``, which must not exist.  Returns
    ``(url, rank)``.
    """
    edges = parse_edge_list(lines, line=line).select("src", "dst")
    ranks = pagerank_fixed(edges, iterations=iterations, key="url")
    write_ranks(ranks, output, key="url")
    return ranks


def rank_indexed_graph(arcs: DataFrame, index: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Converged PageRank of a numeric graph, named through its index: ``(host, rank)``.

    Unnamed vertices and names of ids on no arc give no row; an id with two
    names gives two rows.  Use :func:`ordered_by_rank` to list them.
    """
    ranks = pagerank_converged(arcs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), tol=tol)
    return name_ranks(index, ranks, index_id="vertex_id", name="host")


@dataclass
class FileRanking:
    """Named ranks of a graph read from files, highest first, and the lines that did not parse."""

    ranks: DataFrame
    quarantine: DataFrame


def rank_arc_files(spark: SparkSession, arcs: str, index: str, output: str, tol: float = 1e-4) -> FileRanking:
    """Converged PageRank of a numeric arc file, named through a name-first index file.

    Both files are parsed once; the arcs are written to ``<output>/arcs``, which
    the ranking reads, and lines that do not parse to ``<output>/quarantine`` as
    ``(file, line)``.  They change no rank.  ``ranks`` is ``(url, rank)``: one row for each good index line whose
    id is on an arc.
    """
    good_arcs, bad_arcs = read_numeric_edges(spark, arcs)
    names, bad_names = read_vertex_index(spark, index)
    good_arcs.write.parquet(f"{output}/arcs")
    bad_arcs.unionByName(bad_names).write.parquet(f"{output}/quarantine")
    named = rank_indexed_graph(spark.read.schema(good_arcs.schema).parquet(f"{output}/arcs"), names.withColumnRenamed("url", "host"), tol)
    return FileRanking(
        ranks=ordered_by_rank(named.withColumnRenamed("host", "url"), "url"),
        quarantine=spark.read.schema("file string, line string").parquet(f"{output}/quarantine"),
    )


def rank_crawl_pages(records: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Converged PageRank over the page-to-page links of the whole crawl: ``(page, rank)``, highest first."""
    edges = crawl_page_links(records).checkpoint(eager=True)
    return ordered_by_rank(pagerank_converged(edges, tol=tol, key="page"), "page")


def ordered_by_rank(ranks: DataFrame, key: str) -> DataFrame:
    """Ranks in descending order, ties by ``key`` (a distributed sort)."""
    return ranks.orderBy(F.desc("rank"), F.asc(key))


@dataclass
class CrawlRanking:
    """Ranks of a crawl with their positions, and the top list."""

    ranks: DataFrame
    top: DataFrame


def rank_crawl(records: DataFrame, output: str, iterations: int = 5, top: int = 10) -> CrawlRanking:
    """From crawl records to ranked hosts in one job.

    Builds the host graph, writes it to ``<output>/edges``, runs fixed-round
    PageRank, writes ``(host,rank)`` lines to ``<output>/ranks`` and returns
    every ranked host with its 1-based ``position`` (descending rank, ties by
    host) plus the ``top`` first rows.
    """
    edges = host_graph(records).checkpoint(eager=True)
    write_edges(edges, f"{output}/edges")
    ranks = pagerank_fixed(edges, iterations=iterations, key="host")
    write_ranks(ranks, f"{output}/ranks", key="host")
    positioned = with_positions(ranks, [F.desc("rank"), F.asc("host")], out="position")
    listed = positioned.where(F.col("position") <= top).orderBy("position")
    return CrawlRanking(ranks=positioned.select("host", "rank", "position"), top=listed)


def rank_crawl_converged(records: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Converged PageRank over the crawl's distinct host graph: ``(host, rank)``."""
    return pagerank_converged(host_graph(records), tol=tol, key="host")


def rank_domain_pages(records: DataFrame, domains: list[str], iterations: int = 5) -> DataFrame:
    """Fixed-round PageRank of each watched domain's own page graph: ``(domain, page, rank)``.

    All domains are ranked in one run: the vertex key is the pair
    ``(domain, page)`` and no edge crosses domains, so each domain's ranks are
    independent while the rounds are shared.
    """
    edges = domain_page_graph(records, domains).select(
        F.struct("domain", F.col("src").alias("page")).alias("src"),
        F.struct("domain", F.col("dst").alias("page")).alias("dst"),
    )
    ranks = pagerank_fixed(edges, iterations=iterations, key="_v")
    return ranks.select(F.col("_v.domain").alias("domain"), F.col("_v.page").alias("page"), "rank")


def rank_domain_pages_converged(records: DataFrame, domains: list[str], tol: float = 1e-4) -> DataFrame:
    """Converged PageRank of each watched domain's own page graph: ``(domain, page, rank)``.

    As :func:`rank_domain_pages`, one run for all domains with ``(domain,
    page)`` vertex keys; every page at either end of a domain edge is ranked
    and pages without in-links keep exactly 0.15.
    """
    edges = domain_page_graph(records, domains).select(
        F.struct("domain", F.col("src").alias("page")).alias("src"),
        F.struct("domain", F.col("dst").alias("page")).alias("dst"),
    )
    ranks = pagerank_converged(edges, tol=tol, key="_v")
    return ranks.select(F.col("_v.domain").alias("domain"), F.col("_v.page").alias("page"), "rank")
