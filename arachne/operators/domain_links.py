"""Page-mode extraction: page-to-page links inside watched domains.

A page is selected when its raw target URI contains a watched domain
(verbatim, case-sensitive) and tagged with the first one in list order.  Its
key is the page key of the URI; each anchor is resolved against that key by
six rules (:func:`arachne.functions.urls.resolve_link`), kept when the link
contains the tagged domain, cut at ``?``/``#``/``%``, stripped of one
trailing ``/`` and dropped when equal to the key.  Each edge then goes to
every watched domain its source contains.

Strict mode applies the page extractor's error handling: the walk over a page's
links stops at the first element without a string path or url (silently)
and at the first failing anchor (counted as an exception); edges found before
the stop stand.  Lenient mode skips a bad element alone and resolves
root-relative links on home pages.

The watch list is a small dimension table (its size is checked); it is
inlined as a literal array and matched with higher-order functions, so pages
are tagged and edges routed without a join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arachne.functions.urls import (
    DROPPED,
    ERROR,
    OK,
    domain_label,
    is_navigable,
    link_key,
    page_key,
    page_uri_is_empty,
    resolve_link,
    resolve_parent,
)
from arachne.operators.wat import (
    before,
    first_position,
    is_anchor,
    lacks_path_or_url,
    page_links,
    parsed_records,
    wat_pages,
)

PAGE_KEEP = ("record_id", "archive", "record_no")


def watched_domains(watchlist: DataFrame, position: str = "position", domain: str = "domain") -> list[str]:
    """The watch list's domains in match order, verbatim."""
    rows = watchlist.where(F.col(domain).isNotNull()).orderBy(position).select(domain).collect()
    return [r[0] for r in rows]


def _domains_array(domains: list[str]) -> Column:
    return F.array(*[F.lit(d) for d in domains]).cast("array<string>")


def first_domain(url: Column, domains: list[str]) -> Column:
    """The first domain contained in ``url``, or null."""
    return F.get(F.filter(_domains_array(domains), lambda d: url.contains(d)), 0)


def all_domains(text: Column, domains: list[str]) -> Column:
    """Every domain contained in ``text``, in list order, without repeats."""
    return F.array_distinct(F.filter(_domains_array(domains), lambda d: text.contains(d)))


def domain_labels(watchlist: DataFrame) -> DataFrame:
    """``(position, domain, label)``: label is the text before the first dot, or all of it."""
    return watchlist.select("position", "domain", domain_label(F.col("domain")).alias("label"))


def select_domain_pages(pages: DataFrame, domains: list[str]) -> DataFrame:
    """Pages whose raw URI contains a watched domain, with ``domain``, the first match."""
    tagged = pages.where(F.col("url").isNotNull()).withColumn("domain", first_domain(F.col("url"), domains))
    return tagged.where(F.col("domain").isNotNull())


def selected_pages(records: DataFrame, domains: list[str]) -> DataFrame:
    """Selected pages with ``src``, their page key (possibly null)."""
    pages = select_domain_pages(wat_pages(records, keep=PAGE_KEEP), domains)
    return pages.withColumn("src", page_key(F.col("url")))


def navigable_links(anchors: DataFrame) -> DataFrame:
    """Anchors not starting with ``#``, ``mailto`` or ``javascript``."""
    return anchors.where(is_navigable(F.col("href")))


def selected_anchor_links(records: DataFrame, domains: list[str]) -> DataFrame:
    """Anchor rows of the selected pages: ``record_id, pos, domain, src, href``."""
    links = page_links(selected_pages(records, domains), keep=("record_id", "domain", "src"))
    return links.where(is_anchor(F.col("path"), F.col("href"))).select("record_id", "pos", "domain", "src", "href")


def resolve_links(anchors: DataFrame, lenient: bool = False) -> DataFrame:
    """Resolve each anchor against its page key: adds ``link`` and ``status``.

    Pages whose key is null are left out.  ``status`` is ``ok``, ``dropped``
    or ``error``; ``link`` is null unless ``ok``.
    """
    res = resolve_link(F.col("src"), F.col("href"), lenient=lenient)
    return anchors.where(F.col("src").isNotNull()).select(
        "record_id", "pos", "domain", "src", "href", res["link"].alias("link"), res["status"].alias("status")
    )


def resolve_parent_links(anchors: DataFrame) -> DataFrame:
    """Anchors with leading ``../`` steps, resolved by the parent rule."""
    res = resolve_parent(F.col("src"), F.col("href"))
    return anchors.where(F.col("src").isNotNull() & F.col("href").startswith("../")).select(
        "record_id", "pos", "src", "href", res["link"].alias("link"), res["status"].alias("status")
    )


def in_domain_links(resolved: DataFrame) -> DataFrame:
    """Resolved links containing the page's tagged domain (whole text, query included)."""
    return resolved.where((F.col("status") == OK) & F.col("link").contains(F.col("domain")))


def drop_self_links(in_domain: DataFrame) -> DataFrame:
    """Final edges ``(record_id, pos, src, dst)``: links cut to keys, self-links and empties dropped."""
    cut = in_domain.select("record_id", "pos", "src", link_key(F.col("link")).alias("dst"))
    return cut.where(
        (F.col("dst") != "") & F.col("src").isNotNull() & (F.col("src") != "") & (F.col("src") != F.col("dst"))
    )


def route_edges_to_domains(edges: DataFrame, domains: list[str]) -> DataFrame:
    """Each distinct edge once per watched domain its source contains: ``(domain, src, dst)``."""
    pairs = edges.select("src", "dst").distinct()
    return pairs.select(F.explode(all_domains(F.col("src"), domains)).alias("domain"), "src", "dst")


# --------------------------------------------------------------------------- whole pages


def _element_outcome(src: Column, domain: Column, element: Column, pos: Column, lenient: bool) -> Column:
    """Classify one link element of a page: stop flags, and the edge target if any."""
    path, href = element["path"], element["url"]
    silent = lacks_path_or_url(element)
    anchor = is_anchor(path, href)
    res = resolve_link(src, href, lenient=lenient)
    in_domain = (res["status"] == OK) & res["link"].contains(domain)
    dst = link_key(res["link"])
    error = anchor & ((res["status"] == ERROR) | (in_domain & (dst == "")))
    edge = anchor & ~silent & in_domain & (dst != "") & (dst != src)
    return F.struct(
        pos.alias("pos"),
        silent.alias("silent"),
        (~silent & error).alias("error"),
        F.when(edge, dst).alias("dst"),
    )


def _walked(pages: DataFrame, lenient: bool) -> DataFrame:
    """Per page: the classified elements ``_o`` and (strict) the stop position ``_stop``.

    The stop position is computed in a second projection over the ``_o``
    attribute, so the per-element classification runs once per page.
    """
    src, domain = F.col("src"), F.col("domain")
    outcomes = F.transform(
        F.coalesce(F.col("links"), F.array().cast("array<struct<path:string,url:string>>")),
        lambda x, i: _element_outcome(src, domain, x, i.cast("long"), lenient),
    )
    classified = pages.select("*", outcomes.alias("_o"))
    if lenient:
        return classified.withColumn("_stop", F.lit(None).cast("int"))
    stop = first_position(F.transform(F.col("_o"), lambda o: o["silent"] | o["error"]))
    return classified.withColumn("_stop", stop)


def isolate_bad_records(records: DataFrame, domains: list[str]) -> DataFrame:
    """Where each selected page's walk stops and why (strict mode).

    ``(record_id, domain, n_links, stop_pos, outcome)`` with outcome
    ``silent_stop`` (an element without a string path or url), ``exception``
    (a failing anchor, or a URI empty after the cuts) or ``ok``.  Pages whose
    key is empty only after the slash drop are skipped before their links are
    read and count as ``ok``.
    """
    pages = selected_pages(records, domains)
    walked = _walked(pages, lenient=False)
    uri_error = page_uri_is_empty(F.col("url"))
    stopped = F.get(F.col("_o"), F.col("_stop"))
    read = F.col("src").isNotNull()
    outcome = (
        F.when(uri_error, F.lit("exception"))
        .when(~read | F.col("_stop").isNull(), F.lit("ok"))
        .when(stopped["silent"], F.lit("silent_stop"))
        .otherwise(F.lit("exception"))
    )
    stop_pos = F.when(~uri_error & read, F.col("_stop").cast("long"))
    return walked.select(
        "record_id",
        "domain",
        F.when(F.col("links").isNull(), F.lit(0)).otherwise(F.size("links")).cast("long").alias("n_links"),
        stop_pos.alias("stop_pos"),
        outcome.alias("outcome"),
    )


def page_edges(records: DataFrame, domains: list[str], lenient: bool = False) -> DataFrame:
    """Edge occurrences ``(record_id, src, dst)`` of the selected pages, by strict or lenient rules."""
    pages = selected_pages(records, domains).where(F.col("src").isNotNull())
    return _edges_of_walk(_walked(pages, lenient=lenient), lenient)


def walked_records(
    records: DataFrame, domains: list[str], lenient: bool = False, keep: tuple[str, ...] = PAGE_KEEP, besides: Column | None = None
) -> DataFrame:
    """Every JSON record with its page-mode walk and outcome flags, from one parse.

    Columns: the record keys, ``is_object``, ``url``, ``domain`` (first
    match, or null), ``src``, ``_o``/``_stop`` (the walk, empty unless the
    page is selected and keyed), ``selected`` and ``exception`` (a
    non-object payload, a selected page whose URI is empty after the cuts,
    or, in strict mode, a walk ending at a failing anchor).  ``keep`` and
    ``besides`` are those of :func:`arachne.operators.wat.parsed_records`.
    """
    parsed = parsed_records(records, keep=keep, besides=besides)
    tagged = parsed.withColumn("domain", F.when(F.col("is_object") & F.col("url").isNotNull(), first_domain(F.col("url"), domains)))
    selected = F.col("is_object") & F.col("domain").isNotNull()
    keyed = tagged.withColumn("src", page_key(F.col("url"))).withColumn("selected", selected)
    # Only selected pages with a key are walked; the others keep no links.
    walkable = keyed.withColumn("links", F.when(F.col("selected") & F.col("src").isNotNull(), F.col("links")))
    walked = _walked(walkable, lenient=lenient)
    failed_walk = (
        F.col("src").isNotNull()
        & F.col("_stop").isNotNull()
        & ~F.coalesce(F.get(F.col("_o"), F.col("_stop"))["silent"], F.lit(True))
    )
    exception = ~F.col("is_object") | (
        F.col("selected") & (page_uri_is_empty(F.col("url")) | (F.lit(not lenient) & failed_walk))
    )
    return walked.withColumn("exception", exception)


def observed_page_edges(records: DataFrame, domains: list[str], lenient: bool = False) -> tuple[DataFrame, Observation]:
    """:func:`page_edges` plus the page-mode counters, gathered in the same pass.

    ``records_in`` counts JSON records before the domain test; ``exceptions``
    counts non-object payloads, selected pages whose URI is empty after the
    cuts, and strict walks that end in a failing anchor.  Read them from the
    observation once an action has run on the edges.
    """
    seen = Observation("page-mode counters")
    walked = walked_records(records, domains, lenient=lenient)
    counted = walked.observe(seen, F.count(F.lit(1)).alias("records_in"), F.count_if("exception").alias("exceptions"))
    usable = counted.where(F.col("selected") & F.col("src").isNotNull())
    return _edges_of_walk(usable, lenient), seen


def scanned_page_edges(scan: DataFrame, domains: list[str], lenient: bool = False) -> tuple[DataFrame, Observation]:
    """Distinct page edges and the damage of an archive scan, from one pass over it.

    ``scan`` is the result of an archive scan, whose rows with ``damaged`` set report
    damaged files.  Returns ``(src, dst, damage)``: ``damage`` is null for an edge, and
    ``(archive, records_read, error)`` in the rows that report a file.  The
    observation holds the counters of :func:`observed_page_edges`.
    """
    seen = Observation("page-mode counters")
    reports = F.col("damaged").isNotNull()
    walked = walked_records(scan, domains, lenient, keep=(*PAGE_KEEP, "damaged"), besides=reports)
    counted = walked.observe(seen, F.count_if(~reports).alias("records_in"), F.count_if(~reports & F.col("exception")).alias("exceptions"))
    kept = F.col("_o") if lenient else before(F.col("_o"), F.col("_stop"))
    targets = F.when(F.col("selected") & F.col("src").isNotNull(), kept)
    damage = F.when(reports, F.struct("archive", F.col("record_no").alias("records_read"), F.col("damaged").alias("error")))
    rows = counted.select("src", damage.alias("damage"), F.explode_outer(targets).alias("_e"))
    return rows.select("src", F.col("_e.dst").alias("dst"), "damage").where("dst is not null or damage is not null").distinct(), seen


def _edges_of_walk(walked: DataFrame, lenient: bool) -> DataFrame:
    kept = F.col("_o") if lenient else before(F.col("_o"), F.col("_stop"))
    # explode_outer: an inner explode would let the optimizer copy the walk into an inferred filter.
    edges = walked.select("record_id", "src", F.explode_outer(kept).alias("_e")).where(F.col("_e.dst").isNotNull())
    return edges.select("record_id", "src", F.col("_e.dst").alias("dst"))


def domain_page_graph(records: DataFrame, domains: list[str], lenient: bool = False) -> DataFrame:
    """Distinct ``(domain, label, src, dst)`` page edges of every watched domain.

    One map-side-combined ``distinct`` on the pairs, then routing by a
    literal-array filter; no join.
    """
    routed = route_edges_to_domains(page_edges(records, domains, lenient=lenient), domains)
    return routed.select("domain", domain_label(F.col("domain")).alias("label"), "src", "dst")


def crawl_page_links(records: DataFrame) -> DataFrame:
    """Distinct page-to-page edges ``(src, dst)`` of a whole crawl, across all sites.

    Every page with a key takes part.  Its anchors are resolved as inside watched domains,
    a page without a path standing for the folder below its host.  Links that are
    dropped, fail or do not name a host are skipped alone, as are links to the page itself.
    """
    pages = wat_pages(records, keep=()).where(F.col("url").isNotNull())
    keyed = pages.select(page_key(F.col("url")).alias("src"), "links").where(F.col("src").isNotNull())
    anchors = page_links(keyed, keep=("src",)).where(is_anchor(F.col("path"), F.col("href")))
    base = F.when(F.instr("src", "/") > 0, F.col("src")).otherwise(F.concat("src", F.lit("/")))
    resolved = anchors.select("src", resolve_link(base, F.col("href")).alias("_r")).where((F.col("_r.status") == OK) & ~F.col("_r.as_is"))
    edges = resolved.select("src", link_key(F.col("_r.link")).alias("dst"))
    return edges.where((F.col("dst") != "") & (F.col("dst") != F.col("src"))).distinct()


def page_counters(records: DataFrame, domains: list[str]) -> DataFrame:
    """Page-mode counters: ``records_in`` (JSON records, before the domain test) and ``exceptions``.

    Exceptions are non-object payloads plus selected pages whose walk ended in
    an exception.
    """
    parsed = parsed_records(records, keep=())
    base = parsed.select(F.lit(1).alias("_in"), F.when(~F.col("is_object"), 1).otherwise(0).alias("_exc"))
    failed = isolate_bad_records(records, domains).where(F.col("outcome") == "exception")
    both = base.union(failed.select(F.lit(0).alias("_in"), F.lit(1).alias("_exc")))
    return both.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("long").alias("records_in"),
        F.coalesce(F.sum("_exc"), F.lit(0)).cast("long").alias("exceptions"),
    )


__all__ = [
    "DROPPED",
    "crawl_page_links",
    "domain_labels",
    "domain_page_graph",
    "drop_self_links",
    "in_domain_links",
    "isolate_bad_records",
    "navigable_links",
    "page_counters",
    "observed_page_edges",
    "scanned_page_edges",
    "walked_records",
    "page_edges",
    "resolve_links",
    "resolve_parent_links",
    "route_edges_to_domains",
    "select_domain_pages",
    "selected_anchor_links",
    "watched_domains",
]
