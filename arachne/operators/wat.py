"""WAT records to pages and link rows.

A WAT metadata record carries a JSON envelope; link extraction reads two
fields of it: the target URI and the ordered array of HTML links.  The
payload is parsed once with ``from_json`` and a schema naming only those
fields, so Jackson skips everything else (headers, titles, link texts) and
no Python touches the rows.

Malformed payloads (truncated JSON, or a top-level value that is not an
object) are recognised through the parser's corrupt-record column.  A value
of another type than expected reads as missing and leaves its neighbours alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_MIME = "application/json"
ANCHOR_PATH = "A@/href"
CORRUPT = "_corrupt_record"

# The link array and its elements are read as variants: one element of another
# type then costs only itself, and a number is not taken for text.
WAT_SCHEMA = """struct<
  Envelope: struct<
    `WARC-Header-Metadata`: struct<`WARC-Target-URI`: variant>,
    `Payload-Metadata`: struct<`HTTP-Response-Metadata`: struct<`HTML-Metadata`: struct<Links: array<variant>>>>
  >,
  _corrupt_record: string
>"""

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _string(value: Column) -> Column:
    """The text of a variant that holds a string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _page(parsed: Column) -> Column:
    """``(is_object, url, links)`` of a parsed payload.

    The parser flags a payload that it cannot read as the schema says.  One
    without an envelope is either damaged or an object whose envelope has
    another type; only those are parsed again to tell.
    """
    envelope = parsed["Envelope"]
    links = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["HTML-Metadata"]["Links"]
    unread = parsed[CORRUPT].isNotNull() & envelope.isNull()
    mistyped = F.coalesce(F.schema_of_variant(F.try_parse_json(parsed[CORRUPT])).startswith("OBJECT"), F.lit(False))

    def link(element: Column) -> Column:
        return F.struct(*[_string(F.try_variant_get(element, f"$.{name}", "variant")).alias(name) for name in ("path", "url")])

    return F.struct(
        F.when(parsed.isNull(), False).when(unread, mistyped).otherwise(True).alias("is_object"),
        _string(envelope["WARC-Header-Metadata"]["WARC-Target-URI"]).alias("url"),
        F.transform(links, link).alias("links"),
    )


def is_json_object(page: Column) -> Column:
    """True when the payload is a JSON object, whatever the types of its fields."""
    return page["is_object"]


def target_uri(page: Column) -> Column:
    """The target URI; null when missing or not a string."""
    return page["url"]


def links_of(page: Column) -> Column:
    """The links as ``(path, url)`` in order; a field that is not a string is null."""
    return page["links"]


def json_records(records: DataFrame) -> DataFrame:
    """Records whose MIME type is exactly ``application/json`` (no parameters, case-sensitive)."""
    return records.where(F.col("content_type") == JSON_MIME)


def parse_once(payload: Column, when: Column | None = None) -> Column:
    """``(is_object, url, links)`` of a payload as a generator, so it is parsed exactly once.

    Used as ``select(parse_once(...).alias("_j"))``.  A plain projection of
    ``from_json`` lets the optimizer substitute the expression into every
    filter pushed below it, parsing the same payload many times; the output
    of a generator is an attribute that filters cannot be pushed through.
    With ``when``, rows failing the condition stay unparsed and count as no object.
    """
    parsed = F.from_json(payload, WAT_SCHEMA, _PARSE_OPTIONS)
    return F.explode(F.transform(F.array(parsed if when is None else F.when(when, parsed)), _page))


def parsed_records(records: DataFrame, keep: tuple[str, ...] = ("record_id", "archive", "record_no"), besides: Column | None = None) -> DataFrame:
    """JSON records with ``is_object``, ``url`` and ``links`` parsed from the payload.

    Non-object payloads are kept (``is_object`` false) so that counters can
    see them; :func:`wat_pages` drops them.  Rows for which ``besides`` is true
    are kept too, unparsed, whatever they are.
    """
    if besides is None:
        rows, when = json_records(records), None
    else:
        rows, when = records.where(besides | (F.col("content_type") == JSON_MIME)), ~besides
    parsed = rows.select(*keep, parse_once(F.col("payload"), when=when).alias("_j"))
    return parsed.select(
        *keep,
        is_json_object(F.col("_j")).alias("is_object"),
        target_uri(F.col("_j")).alias("url"),
        links_of(F.col("_j")).alias("links"),
    )


def wat_pages(records: DataFrame, keep: tuple[str, ...] = ("record_id", "archive", "record_no")) -> DataFrame:
    """One row per JSON-object record: ``keep`` columns, ``url`` and ordered ``links``.

    ``url`` is null when the target URI is missing; ``links`` is null when any
    object on its path is missing; a link field is null when missing or JSON
    null.  Copies of a record stay.
    """
    return parsed_records(records, keep).where("is_object").drop("is_object")


def page_links(pages: DataFrame, keep: tuple[str, ...] = ("record_id", "archive", "record_no", "url")) -> DataFrame:
    """One row per element of ``links``, in array order: ``keep``, ``pos``, ``path``, ``href``."""
    exploded = pages.select(*keep, F.posexplode_outer("links").alias("pos", "_l"))
    return exploded.where(F.col("pos").isNotNull()).select(
        *keep,
        F.col("pos").cast("long").alias("pos"),
        F.col("_l.path").alias("path"),
        F.col("_l.url").alias("href"),
    )


def is_anchor(path: Column, href: Column) -> Column:
    """A hyperlink anchor with a non-empty target (``path`` exactly ``A@/href``)."""
    return (path == ANCHOR_PATH) & href.isNotNull() & (href != "")


def anchor_links(links: DataFrame) -> DataFrame:
    """Link rows that are anchors with a non-empty, untrimmed target."""
    return links.where(is_anchor(F.col("path"), F.col("href")))


def lacks_path_or_url(element: Column) -> Column:
    """True for a link element without a string ``path`` or ``url``.

    Reading such an element stops the walk over the page's links.
    """
    return element["path"].isNull() | element["url"].isNull()


def first_position(flags: Column) -> Column:
    """0-based index of the first true flag in a boolean array, or null."""
    pos = F.array_position(flags, True)
    return F.when(pos > 0, pos - 1)


def before(arr: Column, stop: Column) -> Column:
    """The elements before index ``stop`` (all of them when ``stop`` is null)."""
    return F.when(stop.isNull(), arr).otherwise(F.slice(arr, F.lit(1), stop))
