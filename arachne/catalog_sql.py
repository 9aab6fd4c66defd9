"""SQL statements stating what the catalog queries return, for DuckDB.

Each constant is a query over the crawl tables registered as views under
their names (``wat_records``, ``hyperlink_arcs``, ...).  They are written
independently of the Spark code, row by row in plain SQL, so that tests can
compare the two.  Statements are composed from the URL rules below; each
rule is written once as a SQL expression template.
"""

from __future__ import annotations

# --------------------------------------------------------------------------- URL rules as SQL

# The six ASCII whitespace characters of an edge-list line (RE2 escapes).
_WS = r"[ \t\n\x0B\f\r]"


def _strip_scheme(x: str) -> str:
    return f"regexp_replace({x}, '^https?://', '')"


def _host(x: str) -> str:
    return f"regexp_extract({_strip_scheme(x)}, '^[^?#/]*')"


def _cut(x: str) -> str:
    return f"regexp_extract({x}, '^[^?#%]*')"


def _page_key(x: str) -> str:
    return f"nullif(regexp_replace({_cut(_strip_scheme(x))}, '/$', ''), '')"


def _link_key(x: str) -> str:
    return f"regexp_replace({_cut(x)}, '/$', '')"


def _ends_page(x: str) -> str:
    return f"(ends_with({x}, '.htm') OR ends_with({x}, '.html') OR ends_with({x}, '.php'))"


def _resolve(s: str, h: str, lenient: bool = False) -> tuple[str, str]:
    """(link, status) SQL expressions for href ``h`` on the page with key ``s``."""
    k = f"(length(regexp_extract({h}, '^(\\.\\./)+')) // 3)"
    n = f"len(string_split({s}, '/'))"
    climbed = f"array_to_string(list_slice(string_split({s}, '/'), 1, {n} - {k} - 1), '/') || '/' || regexp_replace({h}, '^(\\.\\./)+', '')"
    folder = f"left({s}, length({s}) - length(string_split({s}, '/')[-1]))"
    absolute = f"regexp_matches({h}, '^(https?:)?//')"
    skipped = f"(starts_with({h}, '#') OR starts_with({h}, 'mailto') OR starts_with({h}, 'javascript'))"
    sibling = f"(NOT contains({h}, '/') AND {_ends_page(h)})"
    if lenient:
        root_link = f"CASE WHEN contains({s}, '/') THEN split_part({s}, '/', 1) || {h} ELSE {s} || {h} END"
        root_status = "'ok'"
    else:
        root_link = f"CASE WHEN contains({s}, '/') THEN split_part({s}, '/', 1) || {h} END"
        root_status = f"CASE WHEN contains({s}, '/') THEN 'ok' ELSE 'error' END"
    link = f"""CASE
        WHEN {absolute} THEN regexp_replace({h}, '^(https?:)?//', '')
        WHEN {skipped} THEN NULL
        WHEN starts_with({h}, '/') THEN {root_link}
        WHEN {sibling} THEN {folder} || {h}
        WHEN starts_with({h}, '../') THEN CASE WHEN NOT {_ends_page(s)} THEN {h} WHEN {n} - 1 >= {k} + 1 THEN {climbed} END
        ELSE {h} END"""
    status = f"""CASE
        WHEN {absolute} THEN 'ok'
        WHEN {skipped} THEN 'dropped'
        WHEN starts_with({h}, '/') THEN {root_status}
        WHEN {sibling} THEN 'ok'
        WHEN starts_with({h}, '../') THEN CASE WHEN NOT {_ends_page(s)} OR {n} - 1 >= {k} + 1 THEN 'ok' ELSE 'error' END
        ELSE 'ok' END"""
    return link, status


# --------------------------------------------------------------------------- shared CTEs

_PAGES = """pages AS (
  SELECT record_id, archive, record_no, fetch_time,
    json_extract_string(p, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') AS url,
    json_transform(json_extract(p, '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Links'),
                   '[{"path":"VARCHAR","url":"VARCHAR"}]') AS links
  FROM (SELECT *, CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS p
        FROM wat_records WHERE content_type = 'application/json')
  WHERE p IS NOT NULL)"""

_LINKS = """links AS (
  SELECT record_id, archive, record_no, url, generate_subscripts(links, 1) - 1 AS pos, unnest(links) AS l FROM pages)"""

_HOST_OCCURRENCES = f"""{_PAGES},
usable AS (
  SELECT record_id, archive, url, links,
         list_position(list_transform(links, lambda x: x.path IS NULL OR x.url IS NULL), true) AS stop
  FROM pages WHERE url IS NOT NULL AND (length(url) >= 8 OR url = 'http://')),
walked AS (
  SELECT record_id, archive, {_host('url')} AS src,
         unnest(CASE WHEN stop IS NULL THEN links ELSE list_slice(links, 1, stop - 1) END) AS l
  FROM usable),
occ AS (
  SELECT record_id, archive, src, {_host('l.url')} AS dst FROM walked
  WHERE l.path = 'A@/href' AND l.url <> ''
    AND NOT (starts_with(l.url, '/') OR starts_with(l.url, '.') OR starts_with(l.url, '#') OR starts_with(l.url, 'javascript'))),
host_occ AS (SELECT * FROM occ WHERE NOT (contains(dst, src) OR contains(src, dst)))"""

_DOMAINS = """doms AS (SELECT list(domain ORDER BY position) AS ds FROM domain_watchlist WHERE domain IS NOT NULL)"""

_SELECTED = f"""{_PAGES},
{_DOMAINS},
sel AS (
  SELECT record_id, archive, record_no, url, links, tagged AS domain, {_page_key('url')} AS src,
         {_cut(_strip_scheme('url'))} = '' AS uri_error
  FROM (SELECT p.*, list_filter(ds, lambda d: contains(p.url, d))[1] AS tagged FROM pages p, doms WHERE p.url IS NOT NULL)
  WHERE tagged IS NOT NULL)"""


def _walk(lenient: bool) -> str:
    link, status = _resolve("src", "href", lenient=lenient)
    return f"""{_SELECTED},
el AS (
  SELECT record_id, domain, src, generate_subscripts(links, 1) - 1 AS pos, unnest(links) AS x
  FROM (SELECT DISTINCT record_id, domain, src, links FROM sel WHERE src IS NOT NULL)),
cls AS (
  SELECT record_id, domain, src, pos, x.path AS path, x.url AS href,
         (x.path IS NULL OR x.url IS NULL) AS silent,
         coalesce(x.path = 'A@/href' AND x.url <> '', false) AS anchor
  FROM el),
res AS (SELECT *, {link} AS link, {status} AS status FROM cls),
cut AS (SELECT *, coalesce(anchor AND status = 'ok' AND contains(link, domain), false) AS indom, {_link_key('link')} AS dst FROM res),
flags AS (SELECT *, silent OR (anchor AND (status = 'error' OR (indom AND dst = ''))) AS stopflag FROM cut),
stops AS (SELECT record_id, min(pos) FILTER (WHERE stopflag) AS stop, arg_min(silent, pos) FILTER (WHERE stopflag) AS stop_silent
          FROM flags GROUP BY record_id)"""


def _page_graph(lenient: bool) -> str:
    keep = "TRUE" if lenient else "(s.stop IS NULL OR f.pos < s.stop)"
    return f"""WITH {_walk(lenient)},
edges AS (
  SELECT DISTINCT f.src, f.dst FROM flags f JOIN stops s USING (record_id)
  WHERE {keep} AND NOT f.silent AND f.anchor AND f.indom AND f.dst <> '' AND f.dst <> f.src)
SELECT DISTINCT w.domain, split_part(w.domain, '.', 1) AS label, e.src, e.dst
FROM edges e JOIN domain_watchlist w ON contains(e.src, w.domain)"""


def _fixed_pagerank(edges: str, rounds: int = 5) -> str:
    """Recursive CTE of fixed-round PageRank over a distinct edge relation ``e(src, dst)``."""
    return f"""WITH RECURSIVE e AS ({edges}),
  w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e),
  r(i, id, rank) AS (
    SELECT DISTINCT 0, src, 1.0::DOUBLE FROM w
    UNION ALL
    SELECT i + 1, dst, 0.15 + sum(rank / deg) * 0.85
    FROM r JOIN w ON id = src WHERE i < {rounds} GROUP BY i, dst)
  SELECT id, rank FROM r WHERE i = {rounds}"""


def _converged_pagerank(edges: str) -> str:
    """Recursive CTE of delta PageRank (tolerance 1e-4) over an edge relation ``a(src, dst)``."""
    return f"""WITH RECURSIVE a AS ({edges}),
  w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM a),
  d(id, delta) AS (
    SELECT id, 0.15::DOUBLE FROM (SELECT src AS id FROM a UNION SELECT dst FROM a)
    UNION ALL
    SELECT dst, 0.85 * sum(delta / deg)
    FROM d JOIN w ON id = src WHERE delta > 1e-4 GROUP BY dst)
  SELECT id, sum(delta) AS rank FROM d GROUP BY id"""


_ARCS = "SELECT src_id AS src, dst_id AS dst FROM hyperlink_arcs"
_DISTINCT_ARCS = "SELECT DISTINCT src_id AS src, dst_id AS dst FROM hyperlink_arcs"
_EDGE_TOKENS = f"""tok AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') AS t FROM link_lines)"""
_EDGE_PAIRS = f"SELECT line_no, t[1] AS src, t[2] AS dst FROM tok WHERE len(t) >= 2"

# --------------------------------------------------------------------------- numeric host graph

DISTINCT_ARCS_SQL = "SELECT DISTINCT src_id, dst_id FROM hyperlink_arcs"

ADJACENCY_LISTS_SQL = "SELECT src_id, list_sort(list_distinct(list(dst_id))) AS dsts FROM hyperlink_arcs GROUP BY src_id"

OUT_DEGREES_SQL = "SELECT src_id, count(*) AS out_arcs, count(DISTINCT dst_id) AS out_distinct FROM hyperlink_arcs GROUP BY src_id"

IN_DEGREES_SQL = "SELECT dst_id, count(*) AS in_arcs, count(DISTINCT src_id) AS in_sources FROM hyperlink_arcs GROUP BY dst_id"

VERTICES_SQL = "SELECT src_id AS vertex_id FROM hyperlink_arcs UNION SELECT dst_id FROM hyperlink_arcs"

INITIAL_RANKS_SQL = "SELECT DISTINCT src_id AS vertex_id, 1.0::DOUBLE AS rank FROM hyperlink_arcs"

ROUND1_CONTRIBUTIONS_SQL = """WITH e AS (SELECT DISTINCT src_id, dst_id FROM hyperlink_arcs)
SELECT src_id, dst_id, 1.0 / count(*) OVER (PARTITION BY src_id) AS contrib FROM e"""

ROUND1_TOTALS_SQL = f"""WITH c AS ({ROUND1_CONTRIBUTIONS_SQL})
SELECT dst_id AS vertex_id, sum(contrib) AS total FROM c GROUP BY dst_id"""

ROUND1_RANKS_SQL = f"""WITH t AS ({ROUND1_TOTALS_SQL}) SELECT vertex_id, 0.15 + 0.85 * total AS rank FROM t"""

EDGES_WITH_ROUND1_RANKS_SQL = f"""WITH r AS ({ROUND1_RANKS_SQL}), e AS (SELECT DISTINCT src_id, dst_id FROM hyperlink_arcs)
SELECT e.src_id, e.dst_id, r.rank FROM e JOIN r ON e.src_id = r.vertex_id"""

FIXED_RANKS_SQL = f"SELECT id AS vertex_id, rank FROM ({_fixed_pagerank(_DISTINCT_ARCS)})"

CONVERGED_RANKS_SQL = f"SELECT id AS vertex_id, rank FROM ({_converged_pagerank(_ARCS)})"

CONVERGED_RANKS_NORMALIZED_SQL = f"""WITH r AS ({CONVERGED_RANKS_SQL})
SELECT vertex_id, rank * (SELECT count(*) FROM r) / (SELECT sum(rank) FROM r) AS rank FROM r"""

NAMED_FIXED_RANKS_SQL = f"""WITH r AS ({FIXED_RANKS_SQL})
SELECT i.host AS url, r.rank FROM hyperlink_index i JOIN r ON i.vertex_id = r.vertex_id"""

TOP_CONVERGED_SQL = f"""WITH r AS ({CONVERGED_RANKS_SQL})
SELECT row_number() OVER (ORDER BY rank DESC, vertex_id) AS position, vertex_id, rank
FROM r ORDER BY rank DESC, vertex_id LIMIT 10"""

NAMED_CONVERGED_RANKS_SQL = f"""WITH r AS ({CONVERGED_RANKS_SQL})
SELECT i.host, r.rank FROM hyperlink_index i JOIN r ON i.vertex_id = r.vertex_id"""

DANGLING_AND_ORPHANS_SQL = """WITH o AS (SELECT DISTINCT src_id AS v FROM hyperlink_arcs),
  i AS (SELECT DISTINCT dst_id AS v FROM hyperlink_arcs)
SELECT v AS vertex_id, 'dangling' AS kind FROM i WHERE v NOT IN (SELECT v FROM o)
UNION ALL
SELECT v, 'orphan' FROM o WHERE v NOT IN (SELECT v FROM i)"""

INDEX_COVERAGE_SQL = """WITH used AS (SELECT src_id AS v FROM hyperlink_arcs UNION SELECT dst_id FROM hyperlink_arcs),
  names AS (SELECT vertex_id AS v, count(*) AS n FROM hyperlink_index GROUP BY vertex_id)
SELECT v AS vertex_id, 'unnamed' AS issue, 0::BIGINT AS n_names FROM used WHERE v NOT IN (SELECT v FROM names)
UNION ALL SELECT v, 'many_names', n FROM names WHERE n >= 2
UNION ALL SELECT v, 'unused', n FROM names WHERE v NOT IN (SELECT v FROM used)"""

# --------------------------------------------------------------------------- text edge list

EDGE_LIST_PAIRS_SQL = f"WITH {_EDGE_TOKENS} {_EDGE_PAIRS}"

WELLFORMED_LINES_SQL = f"""WITH {_EDGE_TOKENS}
SELECT l.line_no, l.line FROM link_lines l JOIN tok USING (line_no) WHERE len(tok.t) >= 2"""

EDGE_LIST_FIXED_RANKS_SQL = f"""SELECT id AS url, rank FROM (
  {_fixed_pagerank(f"WITH {_EDGE_TOKENS} SELECT DISTINCT src, dst FROM ({_EDGE_PAIRS})")})"""

EDGE_LIST_LINES_SQL = f"""WITH {_EDGE_TOKENS}, p AS (SELECT DISTINCT src, dst FROM ({_EDGE_PAIRS}))
SELECT src || chr(9) || dst AS line FROM p
WHERE NOT regexp_matches(src, '[\\t\\r\\n]') AND NOT regexp_matches(dst, '[\\t\\r\\n]')"""

# --------------------------------------------------------------------------- crawl records

JSON_RECORDS_SQL = "SELECT record_id, archive, record_no, payload FROM wat_records WHERE content_type = 'application/json'"

PAGE_LINKS_SQL = f"""WITH {_PAGES}, {_LINKS}
SELECT record_id, archive, record_no, url, pos, l.path AS path, l.url AS href FROM links"""

ANCHOR_LINKS_SQL = f"""WITH {_PAGES}, {_LINKS}
SELECT record_id, pos, url, l.url AS href FROM links WHERE l.path = 'A@/href' AND l.url <> ''"""

HOST_CANDIDATES_SQL = f"""WITH {_PAGES}, {_LINKS}
SELECT record_id, pos, url, l.url AS href FROM links WHERE l.path = 'A@/href' AND l.url <> ''
  AND NOT (starts_with(l.url, '/') OR starts_with(l.url, '.') OR starts_with(l.url, '#') OR starts_with(l.url, 'javascript'))"""

CROSS_SITE_LINKS_SQL = f"""WITH c AS ({HOST_CANDIDATES_SQL}),
  h AS (SELECT record_id, pos, {_host('url')} AS src, {_host('href')} AS dst FROM c WHERE url IS NOT NULL)
SELECT * FROM h WHERE NOT (contains(dst, src) OR contains(src, dst))"""

HOST_GRAPH_SQL = f"WITH {_HOST_OCCURRENCES} SELECT DISTINCT src, dst FROM host_occ"

LINK_COUNTS_SQL = f"WITH {_HOST_OCCURRENCES} SELECT src, dst, count(*) AS n_links FROM host_occ GROUP BY src, dst"

SORTED_HOST_EDGES_SQL = f"""WITH g AS ({HOST_GRAPH_SQL})
SELECT row_number() OVER (ORDER BY encode(src || chr(9) || dst)) AS seq, src, dst FROM g"""

URL_HOSTS_SQL = f"SELECT DISTINCT target_uri, {_host('target_uri')} AS host FROM wat_records WHERE target_uri IS NOT NULL"

URL_PAGE_KEYS_SQL = f"SELECT DISTINCT target_uri, {_page_key('target_uri')} AS page FROM wat_records WHERE target_uri IS NOT NULL"

DEDUPLICATED_RECORDS_SQL = "SELECT DISTINCT * FROM wat_records"

LATEST_CAPTURE_SQL = """WITH r AS (SELECT DISTINCT record_id, archive, target_uri, fetch_time FROM wat_records
                WHERE content_type = 'application/json' AND target_uri IS NOT NULL)
SELECT target_uri,
       arg_min(record_id, (-epoch_us(fetch_time), record_id)) AS record_id,
       arg_min(archive, (-epoch_us(fetch_time), record_id)) AS archive,
       max(fetch_time) AS fetch_time,
       count(DISTINCT record_id) AS captures
FROM r GROUP BY target_uri"""

VALIDATION_SQL = """WITH v AS (
  SELECT record_id, archive, record_no, content_type,
         CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS p
  FROM wat_records),
  f AS (
  SELECT *, json_extract(p, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') AS uri,
         json_extract(p, '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Links') AS links
  FROM v)
SELECT record_id, archive, record_no, CASE
  WHEN content_type IS DISTINCT FROM 'application/json' THEN 'not_json'
  WHEN p IS NULL THEN 'bad_json'
  WHEN uri IS NULL OR json_type(uri) <> 'VARCHAR' THEN 'no_uri'
  WHEN links IS NULL OR json_type(links) <> 'ARRAY' THEN 'no_links'
  WHEN list_bool_or(list_transform(json_transform(links, '[{"path":"VARCHAR","url":"VARCHAR"}]'),
                                   lambda x: x.path IS NULL OR x.url IS NULL)) THEN 'bad_link'
  ELSE 'ok' END AS status
FROM f"""

ARCHIVE_SUMMARY_SQL = f"""WITH {_HOST_OCCURRENCES},
base AS (
  SELECT archive, count(*) AS records,
         count_if(content_type = 'application/json') AS json_records,
         count_if(content_type = 'application/json' AND json_type(CASE WHEN json_valid(payload) THEN payload END) IS DISTINCT FROM 'OBJECT') AS bad_json,
         min(fetch_time) AS first_fetch, max(fetch_time) AS last_fetch
  FROM wat_records GROUP BY archive),
wl AS (SELECT archive, count_if(links IS NOT NULL) AS with_links,
              coalesce(sum(len(list_filter(links, lambda x: x.path = 'A@/href' AND x.url <> ''))), 0) AS anchors
       FROM pages GROUP BY archive),
he AS (SELECT archive, count(*) AS host_edges FROM (SELECT DISTINCT archive, src, dst FROM host_occ) GROUP BY archive),
prev AS (SELECT archive, record_no, fetch_time,
                max(fetch_time) OVER (PARTITION BY archive ORDER BY record_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax
         FROM wat_records),
late AS (SELECT archive, count_if(fetch_time < pmax - INTERVAL 1 HOUR) AS late_records FROM prev GROUP BY archive)
SELECT b.archive, b.records, b.json_records, b.bad_json, coalesce(wl.with_links, 0) AS with_links,
       coalesce(wl.anchors, 0)::BIGINT AS anchors, coalesce(he.host_edges, 0) AS host_edges,
       b.first_fetch, b.last_fetch, coalesce(late.late_records, 0) AS late_records
FROM base b LEFT JOIN wl USING (archive) LEFT JOIN he USING (archive) LEFT JOIN late USING (archive)"""

# --------------------------------------------------------------------------- manifest

MANIFEST_COVERAGE_SQL = """WITH l AS (SELECT path, count(*) AS n_lines, min(line_no) AS first_line_no FROM wat_manifest GROUP BY path),
  r AS (SELECT archive AS path, count(*) AS n_records FROM wat_records GROUP BY archive)
SELECT coalesce(l.path, r.path) AS path, coalesce(n_lines, 0) AS n_lines, first_line_no, coalesce(n_records, 0) AS n_records,
  CASE WHEN coalesce(n_records, 0) = 0 THEN 'missing' WHEN coalesce(n_lines, 0) = 0 THEN 'unlisted'
       WHEN n_lines > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN r ON l.path = r.path"""

MANIFEST_RANGE_SQL = """WITH m AS (SELECT line_no, path, row_number() OVER (ORDER BY line_no) - 1 AS rk FROM wat_manifest),
  s AS (SELECT path, min(line_no) AS line_no FROM m WHERE rk BETWEEN 1 AND 2 GROUP BY path)
SELECT s.line_no, w.record_id, w.archive, w.record_no FROM wat_records w JOIN s ON w.archive = s.path"""

MERGED_LINK_COUNTS_SQL = f"""WITH {_HOST_OCCURRENCES}
SELECT src, dst, count(*) AS n_links FROM host_occ WHERE archive IN (SELECT path FROM wat_manifest) GROUP BY src, dst"""

# --------------------------------------------------------------------------- watched domains

WATCHLIST_LABELS_SQL = "SELECT position, domain, split_part(domain, '.', 1) AS label FROM domain_watchlist"

SELECTED_PAGES_SQL = f"WITH {_SELECTED} SELECT record_id, archive, record_no, url, domain FROM sel"

_SEL_ANCHORS = f"""{_SELECTED},
sa AS (SELECT record_id, domain, src, generate_subscripts(links, 1) - 1 AS pos, unnest(links) AS l FROM sel),
anchors AS (SELECT record_id, pos, domain, src, l.url AS href FROM sa WHERE l.path = 'A@/href' AND l.url <> '')"""

NAVIGABLE_LINKS_SQL = f"""WITH {_SEL_ANCHORS}
SELECT record_id, pos, domain, href FROM anchors
WHERE NOT (starts_with(href, '#') OR starts_with(href, 'mailto') OR starts_with(href, 'javascript'))"""

_RES_LINK, _RES_STATUS = _resolve("src", "href")

RESOLVED_LINKS_SQL = f"""WITH {_SEL_ANCHORS}
SELECT record_id, pos, domain, src, href, {_RES_LINK} AS link, {_RES_STATUS} AS status FROM anchors WHERE src IS NOT NULL"""

PARENT_LINKS_SQL = f"""WITH r AS ({RESOLVED_LINKS_SQL})
SELECT record_id, pos, src, href, link, status FROM r WHERE starts_with(href, '../')"""

IN_DOMAIN_LINKS_SQL = f"""WITH r AS ({RESOLVED_LINKS_SQL})
SELECT record_id, pos, domain, link FROM r WHERE status = 'ok' AND contains(link, domain)"""

EDGES_WITHOUT_SELF_LINKS_SQL = f"""WITH r AS ({RESOLVED_LINKS_SQL}),
  c AS (SELECT record_id, pos, src, {_link_key('link')} AS dst FROM r WHERE status = 'ok' AND contains(link, domain))
SELECT * FROM c WHERE dst <> '' AND src IS NOT NULL AND src <> '' AND src <> dst"""

ROUTED_EDGES_SQL = f"""WITH e AS (SELECT DISTINCT src, dst FROM ({EDGES_WITHOUT_SELF_LINKS_SQL}))
SELECT DISTINCT w.domain, e.src, e.dst FROM e JOIN domain_watchlist w ON contains(e.src, w.domain)"""

WALK_OUTCOMES_SQL = f"""WITH {_walk(False)}
SELECT p.record_id, p.domain, coalesce(len(p.links), 0)::BIGINT AS n_links,
  CASE WHEN p.uri_error OR p.src IS NULL THEN NULL ELSE s.stop END AS stop_pos,
  CASE WHEN p.uri_error THEN 'exception'
       WHEN p.src IS NULL OR s.stop IS NULL THEN 'ok'
       WHEN s.stop_silent THEN 'silent_stop' ELSE 'exception' END AS outcome
FROM sel p LEFT JOIN stops s USING (record_id)"""

PAGE_GRAPH_SQL = _page_graph(lenient=False)

PAGE_GRAPH_LENIENT_SQL = _page_graph(lenient=True)

COUNTERS_SQL = f"""WITH {_PAGES},
  j AS (SELECT payload, content_type,
               json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' AS obj
        FROM wat_records WHERE content_type = 'application/json'),
  h AS (SELECT count(*) AS records_in,
               count_if(NOT coalesce(obj, false)) + (SELECT count(*) FROM pages WHERE url IS NOT NULL AND length(url) < 8 AND url <> 'http://') AS exceptions
        FROM j),
  w AS ({WALK_OUTCOMES_SQL})
SELECT 'host' AS mode, records_in, exceptions FROM h
UNION ALL
SELECT 'page', records_in, records_in - (SELECT count(*) FROM pages) + (SELECT count(*) FROM w WHERE outcome = 'exception') FROM h"""

DOMAIN_PAGE_FIXED_RANKS_SQL = f"""WITH r AS ({_fixed_pagerank(f"SELECT domain || chr(1) || src AS src, domain || chr(1) || dst AS dst FROM ({PAGE_GRAPH_SQL})")})
SELECT split_part(id, chr(1), 1) AS domain, split_part(id, chr(1), 2) AS page, rank FROM r"""

DOMAIN_PAGE_CONVERGED_RANKS_SQL = f"""WITH r AS ({_converged_pagerank(f"SELECT domain || chr(1) || src AS src, domain || chr(1) || dst AS dst FROM ({PAGE_GRAPH_SQL})")})
SELECT split_part(id, chr(1), 1) AS domain, split_part(id, chr(1), 2) AS page, rank FROM r"""

PAGE_EDGE_LINES_SQL = f"""WITH g AS ({PAGE_GRAPH_SQL})
SELECT domain, src || chr(9) || dst AS line FROM g
WHERE NOT regexp_matches(src, '[\\t\\r\\n]') AND NOT regexp_matches(dst, '[\\t\\r\\n]')"""

# --------------------------------------------------------------------------- crawl rankings

HOST_FIXED_RANKS_SQL = f"""WITH r AS ({_fixed_pagerank(HOST_GRAPH_SQL)})
SELECT id AS host, rank, row_number() OVER (ORDER BY rank DESC, id) AS position FROM r"""

HOST_CONVERGED_RANKS_SQL = f"SELECT id AS host, rank FROM ({_converged_pagerank(HOST_GRAPH_SQL)})"

STREAM_COUNTERS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM wat_records),
  j AS (SELECT archive, content_type = 'application/json' AS is_json,
               CASE WHEN content_type = 'application/json' THEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' END AS obj,
               CASE WHEN content_type = 'application/json' AND json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                    THEN json_extract_string(payload, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') END AS uri
        FROM d)
SELECT archive, count_if(coalesce(is_json, false)) AS records_in,
       count_if(coalesce(is_json, false) AND (NOT coalesce(obj, false) OR (uri IS NOT NULL AND length(uri) < 8 AND uri <> 'http://'))) AS exceptions
FROM j GROUP BY archive"""

STREAM_HOST_LINKS_SQL = LINK_COUNTS_SQL.replace("FROM wat_records WHERE", "FROM (SELECT DISTINCT * FROM wat_records) WHERE")

HOURLY_LINKS_SQL = f"""WITH {_PAGES.replace('FROM wat_records WHERE', 'FROM (SELECT DISTINCT * FROM wat_records) WHERE')},
  t AS (SELECT p.record_id, w.target_uri, p.fetch_time, p.links FROM pages p
        JOIN (SELECT DISTINCT record_id, target_uri FROM wat_records) w USING (record_id)
        WHERE w.target_uri IS NOT NULL AND p.links IS NOT NULL)
SELECT date_trunc('hour', fetch_time) AS window_start, {_host('target_uri')} AS host, count(*) AS pages,
       sum(len(list_filter(links, lambda x: x.path = 'A@/href' AND x.url <> '')))::BIGINT AS anchors
FROM t GROUP BY 1, 2"""
