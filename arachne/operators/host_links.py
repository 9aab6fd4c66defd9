"""Host-mode extraction: cross-site host-to-host links of WAT pages.

Rules (all case-sensitive, nothing trimmed or decoded):

* ``src`` is the host key of the page's target URI; a missing URI, or one
  shorter than 8 characters other than ``http://``, gives nothing (and the
  short one counts as an error);
* links are read in array order and the walk stops at the first element
  without a string ``path`` or ``url``, keeping the earlier edges;
* an anchor with a non-empty target not starting with ``/``, ``.``, ``#`` or
  ``javascript`` gives ``dst``, the host key of the target;
* pairs where either host contains the other are dropped.

The stop rule is applied inside each record's link array with higher-order
functions (no shuffle), and the pairs then flow into one map-side-combined
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arachne.functions.urls import cross_site, host_key, is_host_candidate
from arachne.operators.ordering import with_positions
from arachne.operators.wat import (
    before,
    first_position,
    is_anchor,
    lacks_path_or_url,
    page_links,
    parsed_records,
    wat_pages,
)


def host_link_candidates(anchors: DataFrame, href: str = "href") -> DataFrame:
    """Anchors that can name another host: not starting with ``/``, ``.``, ``#``, ``javascript``."""
    return anchors.where(is_host_candidate(F.col(href)))


def cross_site_links(candidates: DataFrame) -> DataFrame:
    """Candidate links as host pairs, dropping pairs where one host contains the other.

    Works on each link row alone (no stop or short-URI rule):
    ``(record_id, pos, src, dst)``.
    """
    pairs = candidates.where(F.col("url").isNotNull()).select(
        "record_id", "pos", host_key(F.col("url")).alias("src"), host_key(F.col("href")).alias("dst")
    )
    return pairs.where(cross_site(F.col("src"), F.col("dst")))


def usable_source_uri(url: Column) -> Column:
    """A URI the host extractor can take a host from (present, not too short)."""
    return url.isNotNull() & ((F.length(url) >= 8) | (url == "http://"))


def short_source_uri(url: Column) -> Column:
    """A URI string too short for the host extractor, which counts it as an error."""
    return url.isNotNull() & (F.length(url) < 8) & (url != "http://")


def _occurrences_of_pages(pages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Host edges of JSON-object pages (``url``, ``links`` and ``keep`` columns)."""
    pages = pages.where(usable_source_uri(F.col("url")))
    stop = first_position(F.transform("links", lacks_path_or_url))
    walked = pages.select(*keep, "url", before(F.col("links"), stop).alias("links"))
    # explode_outer: an inner explode would let the optimizer copy the walk into an inferred filter.
    links = walked.select(*keep, host_key(F.col("url")).alias("src"), F.explode_outer("links").alias("_l"))
    href = F.col("_l.url")
    edges = links.where(is_anchor(F.col("_l.path"), href) & is_host_candidate(href)).select(
        *keep, "src", host_key(href).alias("dst")
    )
    return edges.where(cross_site(F.col("src"), F.col("dst")))


def host_link_occurrences(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every link occurrence that yields a host edge, by the full host-mode rules.

    Returns ``keep`` columns plus ``src`` and ``dst``, one row per producing
    link (copies of a record and repeated links each give a row).
    """
    pages = wat_pages(records, keep=tuple(dict.fromkeys(("record_id", *keep))))
    return _occurrences_of_pages(pages, keep)


def observed_host_link_occurrences(records: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, Observation]:
    """:func:`host_link_occurrences` plus the host-mode counters, gathered in the same pass.

    The counters (``records_in``, ``exceptions``) are read from the returned
    observation once an action has run on the occurrences, so the payloads
    are parsed a single time for both.
    """
    seen = Observation("host-mode counters")
    parsed = parsed_records(records, keep=tuple(dict.fromkeys(("record_id", *keep))))
    counted = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(~F.col("is_object") | short_source_uri(F.col("url"))).alias("exceptions"),
    )
    return _occurrences_of_pages(counted.where("is_object").drop("is_object"), keep), seen


def host_graph(records: DataFrame) -> DataFrame:
    """Distinct cross-site host pairs ``(src, dst)`` of the records."""
    return host_link_occurrences(records).distinct()


def link_counts(records: DataFrame) -> DataFrame:
    """Distinct host pairs with ``n_links``, the number of link occurrences producing each."""
    return host_link_occurrences(records).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))


def sorted_edges(edges: DataFrame) -> DataFrame:
    """Edges with ``seq``, their 1-based place in the byte order of ``src<TAB>dst``.

    Spark compares strings by their UTF-8 bytes, so ordering by the joined
    text gives the order of one byte-sorted edge file, computed with a
    distributed sort.
    """
    keyed = edges.withColumn("_text", F.concat(F.col("src"), F.lit("\t"), F.col("dst")))
    return with_positions(keyed, [F.col("_text")], out="seq").select("seq", "src", "dst")


def host_counters(records: DataFrame) -> DataFrame:
    """Host-mode counters: ``records_in`` (JSON records) and ``exceptions``.

    An exception is a payload that is not a JSON object, or a target URI too
    short to take a host from.  A missing URI or link array is not one.
    """
    parsed = parsed_records(records, keep=())
    bad = ~F.col("is_object") | short_source_uri(F.col("url"))
    return parsed.agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(bad).alias("exceptions"),
    )


__all__ = [
    "cross_site_links",
    "host_counters",
    "host_graph",
    "host_link_candidates",
    "host_link_occurrences",
    "observed_host_link_occurrences",
    "link_counts",
    "page_links",
    "sorted_edges",
]
