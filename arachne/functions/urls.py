"""URL keys and link resolution as Spark column expressions.

The extraction jobs do not use RFC 3986 parsing.  They follow a small set of
string rules, all case-sensitive, which these functions express with built-in
expressions so that they run inside whole-stage code generation (or inside
higher-order functions over a page's link array) rather than in Python.

Every function takes and returns ``Column`` objects, so the same rule can be
applied to exploded link rows or to the elements of an array via
``F.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page file extensions after which a sibling or parent-relative link is
# resolved against the page's folder.
PAGE_EXTENSIONS = (".htm", ".html", ".php")

# Prefixes of anchors that host-mode extraction ignores: relative paths,
# fragments and script links cannot name another host.
HOST_MODE_SKIPPED_PREFIXES = ("/", ".", "#", "javascript")

# Prefixes of anchors that page-mode extraction drops before resolving.
PAGE_MODE_SKIPPED_PREFIXES = ("#", "mailto", "javascript")

OK = "ok"
DROPPED = "dropped"
ERROR = "error"


def _starts_with_any(c: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def _ends_with_page_extension(c: Column) -> Column:
    cond = F.lit(False)
    for ext in PAGE_EXTENSIONS:
        cond = cond | c.endswith(ext)
    return cond


def strip_scheme(c: Column) -> Column:
    """Remove one leading ``http://`` or ``https://`` (case-sensitive)."""
    return F.regexp_replace(c, r"^https?://", "")


def host_key(c: Column) -> Column:
    """Host key: scheme removed, then cut before the first ``?``, ``#`` or ``/``.

    Case, port, user info and percent-escapes are kept, so
    ``https://u@X.test:8080/a`` gives ``u@X.test:8080`` and
    ``ftp://x.test/p`` gives ``ftp:``.  Null stays null.
    """
    return F.regexp_extract(strip_scheme(c), r"^[^?#/]*", 0)


def cut_query(c: Column) -> Column:
    """Cut before the first ``?``, ``#`` or ``%``."""
    return F.regexp_extract(c, r"^[^?#%]*", 0)


def drop_trailing_slash(c: Column) -> Column:
    """Drop one trailing ``/``."""
    return F.regexp_replace(c, r"/\z", "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def page_key(c: Column) -> Column:
    """Page key: scheme removed, cut at ``?``/``#``/``%``, one trailing ``/`` dropped.

    Null when the text is empty before or after the slash drop:
    ``http://x.test/`` gives ``x.test``, ``https://?q`` gives null.
    """
    cut = cut_query(strip_scheme(c))
    return _empty_to_null(drop_trailing_slash(cut))


def page_uri_is_empty(c: Column) -> Column:
    """True when the URI is empty after the scheme strip and the cuts.

    The page extractor counts such a page as an error (before the slash drop);
    a URI that only becomes empty after the slash drop is skipped silently.
    """
    return cut_query(strip_scheme(c)) == ""


def link_key(c: Column) -> Column:
    """Final form of a resolved link: cut at ``?``/``#``/``%``, one ``/`` dropped.

    Returns the empty string (not null) when nothing is left, since an empty
    link is an error in strict mode.
    """
    return drop_trailing_slash(cut_query(c))


def parent_steps(href: Column) -> Column:
    """Number of leading ``../`` copies of ``href``."""
    return (F.length(F.regexp_extract(href, r"^(\.\./)+", 0)) / 3).cast("int")


def resolve_parent(src: Column, href: Column) -> Column:
    """Resolve a link with ``k`` leading ``../`` steps from a page ending in an extension.

    Returns ``struct(link, status)``: ``src`` minus its last ``k+1``
    ``/``-separated segments, then ``/``, then the rest of ``href``; an error
    when ``src`` has fewer than ``k+1`` slashes.  When ``src`` does not end in
    ``.htm``, ``.html`` or ``.php`` the link is ``href`` unchanged.
    """
    k = parent_steps(href)
    parts = F.split(src, "/", -1)
    n = F.size(parts)
    kept = F.array_join(F.slice(parts, F.lit(1), F.greatest(n - k - 1, F.lit(0))), "/")
    rest = F.regexp_replace(href, r"^(\.\./)+", "")
    climbed = F.concat(kept, F.lit("/"), rest)
    on_page = _ends_with_page_extension(src)
    enough = (n - 1) >= (k + 1)
    link = F.when(~on_page, href).when(enough, climbed)
    status = F.when(~on_page | enough, F.lit(OK)).otherwise(F.lit(ERROR))
    return F.struct(link.alias("link"), status.alias("status"))


def resolve_link(src: Column, href: Column, lenient: bool = False) -> Column:
    """Resolve an anchor ``href`` found on the page with key ``src``.

    The first matching rule wins:

    1. starts with ``http://``, ``https://`` or ``//``: that prefix removed;
    2. starts with ``#``, ``mailto`` or ``javascript``: status ``dropped``;
    3. starts with ``/``: ``src`` before its first ``/``, then ``href``; an
       error when ``src`` has no ``/`` (with ``lenient``, ``src`` itself is the
       prefix, so a home page ``x.test`` resolves ``/a`` to ``x.test/a``);
    4. has no ``/`` and ends in a page extension: ``src`` through its last
       ``/`` (nothing if none), then ``href``;
    5. starts with ``../`` and ``src`` ends in a page extension: see
       :func:`resolve_parent`;
    6. otherwise ``href`` unchanged.

    Returns ``struct(link string, status string, as_is boolean)``; ``link`` is
    null unless ``status`` is ``ok``, and ``as_is`` tells that no rule but the
    last one applied, so the link may not name a host.
    """
    absolute = href.rlike(r"^(https?:)?//")
    stripped = F.regexp_replace(href, r"^(https?:)?//", "")
    skipped = _starts_with_any(href, PAGE_MODE_SKIPPED_PREFIXES)
    root_relative = href.startswith("/")
    src_has_slash = F.instr(src, "/") > 0
    host_prefix = F.substring_index(src, "/", 1)
    sibling = (F.instr(href, "/") == 0) & _ends_with_page_extension(href)
    last = F.substring_index(src, "/", -1)
    folder = F.left(src, F.length(src) - F.length(last))
    parent = href.startswith("../")
    climbed = resolve_parent(src, href)

    if lenient:
        root_link = F.when(src_has_slash, F.concat(host_prefix, href)).otherwise(F.concat(src, href))
        root_status = F.lit(OK)
    else:
        root_link = F.when(src_has_slash, F.concat(host_prefix, href))
        root_status = F.when(src_has_slash, F.lit(OK)).otherwise(F.lit(ERROR))

    link = (
        F.when(absolute, stripped)
        .when(skipped, F.lit(None).cast("string"))
        .when(root_relative, root_link)
        .when(sibling, F.concat(folder, href))
        .when(parent, climbed["link"])
        .otherwise(href)
    )
    status = (
        F.when(absolute, F.lit(OK))
        .when(skipped, F.lit(DROPPED))
        .when(root_relative, root_status)
        .when(sibling, F.lit(OK))
        .when(parent, climbed["status"])
        .otherwise(F.lit(OK))
    )
    as_is = ~(absolute | skipped | root_relative | sibling | (parent & _ends_with_page_extension(src)))
    return F.struct(link.alias("link"), status.alias("status"), as_is.alias("as_is"))


def is_host_candidate(href: Column) -> Column:
    """Host mode: True unless ``href`` starts with ``/``, ``.``, ``#`` or ``javascript``."""
    return ~_starts_with_any(href, HOST_MODE_SKIPPED_PREFIXES)


def is_navigable(href: Column) -> Column:
    """Page mode: True unless ``href`` starts with ``#``, ``mailto`` or ``javascript``."""
    return ~_starts_with_any(href, PAGE_MODE_SKIPPED_PREFIXES)


def cross_site(src: Column, dst: Column) -> Column:
    """True when neither host contains the other (substring test, case-sensitive)."""
    return ~dst.contains(src) & ~src.contains(dst)


def domain_label(domain: Column) -> Column:
    """Text before the first ``.``, or the whole domain when it has none."""
    return F.substring_index(domain, ".", 1)
