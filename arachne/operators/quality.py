"""Data-quality operators over crawl records, manifests and vertex indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arachne.functions.urls import cross_site, host_key, is_host_candidate
from arachne.operators.host_links import short_source_uri, usable_source_uri
from arachne.operators.wat import (
    JSON_MIME,
    before,
    first_position,
    is_anchor,
    is_json_object,
    lacks_path_or_url,
    links_of,
    parse_once,
    target_uri,
)

QUARANTINED = ("bad_json", "no_uri", "bad_link")


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with ``status``: the first reason link extraction cannot use it.

    ``not_json`` (MIME type not exactly JSON), ``bad_json`` (payload not a JSON
    object), ``no_uri``, ``no_links``, ``bad_link`` (an element without a
    string path or url) or ``ok``.  The payload is parsed only for JSON rows.
    """
    is_json = F.col("content_type") == JSON_MIME
    withp = records.select("*", parse_once(F.col("payload"), when=is_json).alias("_j"))
    j = F.col("_j")
    links = links_of(j)
    status = (
        F.when(~is_json | F.col("content_type").isNull(), F.lit("not_json"))
        .when(~is_json_object(j), F.lit("bad_json"))
        .when(target_uri(j).isNull(), F.lit("no_uri"))
        .when(links.isNull(), F.lit("no_links"))
        .when(F.exists(links, lacks_path_or_url), F.lit("bad_link"))
        .otherwise(F.lit("ok"))
    )
    return withp.withColumn("status", status).drop("_j")


def validate_wat_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(statuses(record_id, archive, record_no, status), quarantine)``.

    The quarantine holds the rows with status ``bad_json``, ``no_uri`` or
    ``bad_link`` with all their columns.  Both come from one parse: the
    statuses are checkpointed together with the full rows of the quarantined
    records only, so the checkpoint stays small while neither output parses
    the payloads again.
    """
    classified = classify_records(records)
    held = F.when(F.col("status").isin(*QUARANTINED), F.struct(*[F.col(c) for c in records.columns]))
    kept = classified.select("record_id", "archive", "record_no", "status", held.alias("_row")).checkpoint(eager=True)
    statuses = kept.select("record_id", "archive", "record_no", "status")
    quarantine = kept.where(F.col("_row").isNotNull()).select("_row.*", "status")
    return statuses, quarantine


def dedupe_wat_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; rows sharing an id are exact copies.

    Idempotent: applied to its own output it returns the same rows.
    """
    return records.dropDuplicates(["record_id"])


def latest_capture_per_uri(records: DataFrame) -> DataFrame:
    """Latest capture of each target URI among JSON records.

    ``(target_uri, record_id, archive, fetch_time, captures)``: the capture
    with the greatest ``fetch_time`` (ties: smallest ``record_id``) and the
    number of distinct record ids.  Copies are removed first by grouping on
    ``(target_uri, record_id)``; both aggregations combine map-side, so a
    heavily re-crawled URI does not concentrate rows in one task.
    """
    rows = records.where((F.col("content_type") == JSON_MIME) & F.col("target_uri").isNotNull())
    per_record = rows.groupBy("target_uri", "record_id").agg(
        F.first("archive").alias("archive"), F.max("fetch_time").alias("fetch_time")
    )
    order = F.struct((-F.unix_micros("fetch_time")).alias("t"), F.col("record_id").alias("r"))
    pick = F.min_by(F.struct("record_id", "archive", "fetch_time"), order)
    out = per_record.groupBy("target_uri").agg(pick.alias("_p"), F.count(F.lit(1)).alias("captures"))
    return out.select("target_uri", "_p.record_id", "_p.archive", "_p.fetch_time", "captures")


def manifest_coverage(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Manifest paths against archives present.

    ``(path, n_lines, first_line_no, n_records, status)`` with status
    ``missing`` (listed, no records), ``unlisted`` (records, no line),
    ``repeated`` (listed more than once, with records) or ``ok``.
    """
    listed = manifest.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
    present = records.groupBy(F.col("archive").alias("path")).agg(F.count(F.lit(1)).alias("n_records"))
    both = listed.join(present, "path", "full_outer")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    n_records = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    status = (
        F.when(n_records == 0, F.lit("missing"))
        .when(n_lines == 0, F.lit("unlisted"))
        .when(n_lines > 1, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "path", n_lines.alias("n_lines"), F.col("first_line_no"), n_records.alias("n_records"), status.alias("status")
    )


# Records per block when finding late arrivals.  The running maximum of
# fetch times is computed per block and across block maxima, so no window
# holds more than one block of an archive's rows.
LATE_BLOCK = 4096


def late_records(records: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Records whose fetch time lies more than ``lateness_seconds`` before the
    greatest fetch time among earlier records (smaller ``record_no``) of the
    same archive.  Returns ``(archive, record_no, fetch_time, late)`` per row.
    """
    rows = records.select("archive", "record_no", "fetch_time").withColumn(
        "_block", F.floor(F.col("record_no") / LATE_BLOCK)
    )
    block_max = rows.groupBy("archive", "_block").agg(F.max("fetch_time").alias("_bmax"))
    prior_blocks = Window.partitionBy("archive").orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select("archive", "_block", F.max("_bmax").over(prior_blocks).alias("_pmax"))
    in_block = Window.partitionBy("archive", "_block").orderBy("record_no").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_wmax", F.max("fetch_time").over(in_block))
    joined = within.join(before_block, ["archive", "_block"], "left")
    prev = F.greatest(F.col("_wmax"), F.col("_pmax"))
    late = F.coalesce(F.col("fetch_time") < prev - F.make_dt_interval(secs=F.lit(lateness_seconds)), F.lit(False))
    return joined.select("archive", "record_no", "fetch_time", late.alias("late"))


def _record_host_pairs(url: F.Column, links: F.Column) -> F.Column:
    """The distinct host pairs one record yields by the host-mode rules, as an array."""
    src = host_key(url)
    walked = before(links, first_position(F.transform(links, lacks_path_or_url)))
    pairs = F.transform(
        walked,
        lambda link: F.struct(
            src.alias("src"),
            host_key(link["url"]).alias("dst"),
            (is_anchor(link["path"], link["url"]) & is_host_candidate(link["url"])).alias("_anchor"),
        ),
    )
    kept = F.filter(pairs, lambda p: p["_anchor"] & cross_site(p["src"], p["dst"]))
    return F.array_distinct(F.transform(kept, lambda p: F.struct(p["src"].alias("src"), p["dst"].alias("dst"))))


def archive_summary(records: DataFrame) -> DataFrame:
    """Per-archive health report.

    ``records`` (copies included), ``json_records``, ``bad_json``,
    ``with_links``, ``anchors`` (anchor link rows), ``host_edges`` (distinct
    host pairs from the archive's rows alone), ``first_fetch``,
    ``last_fetch`` and ``late_records``.

    Each payload is parsed once: a record carries its distinct host pairs as
    an array and its counts on the first of its exploded rows, so one
    aggregation on ``(archive, src, dst)`` (deduplicating pairs) and one on
    ``archive`` give every column.  Late records come from a separate pass
    over record numbers and fetch times only.
    """
    is_json = F.col("content_type") == JSON_MIME
    parsed = records.select(
        "archive", "fetch_time", is_json.alias("_json"), parse_once(F.col("payload"), when=is_json).alias("_j")
    )
    j = F.col("_j")
    links = links_of(j)
    ok_json = F.col("_json") & is_json_object(j)
    has_links = ok_json & links.isNotNull()
    n_anchors = F.when(has_links, F.size(F.filter(links, lambda x: is_anchor(x["path"], x["url"])))).otherwise(0)
    pairs = F.when(ok_json & usable_source_uri(target_uri(j)) & links.isNotNull(), _record_host_pairs(target_uri(j), links))
    per_record = parsed.select(
        "archive",
        "fetch_time",
        F.col("_json").cast("long").alias("_json"),
        (F.col("_json") & ~is_json_object(j)).cast("long").alias("_bad"),
        has_links.cast("long").alias("_links"),
        n_anchors.cast("long").alias("_anchors"),
        pairs.alias("_pairs"),
    )
    exploded = per_record.select(
        "archive", "fetch_time", "_json", "_bad", "_links", "_anchors", F.posexplode_outer("_pairs").alias("_pos", "_p")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)

    def once(c: str) -> F.Column:
        return F.sum(F.when(first, F.col(c)).otherwise(0))

    by_pair = exploded.groupBy("archive", F.col("_p.src").alias("_src"), F.col("_p.dst").alias("_dst")).agg(
        F.sum(first.cast("long")).alias("records"),
        once("_json").alias("json_records"),
        once("_bad").alias("bad_json"),
        once("_links").alias("with_links"),
        once("_anchors").alias("anchors"),
        F.min("fetch_time").alias("first_fetch"),
        F.max("fetch_time").alias("last_fetch"),
    )
    base = by_pair.groupBy("archive").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("records", "json_records", "bad_json", "with_links", "anchors")],
        F.count("_src").alias("host_edges"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
    late = late_records(records).groupBy("archive").agg(F.count_if("late").alias("late_records"))
    out = base.join(late, "archive", "left")
    return out.select(
        "archive",
        "records",
        "json_records",
        "bad_json",
        "with_links",
        "anchors",
        F.col("host_edges").cast("long").alias("host_edges"),
        "first_fetch",
        "last_fetch",
        F.coalesce(F.col("late_records"), F.lit(0)).cast("long").alias("late_records"),
    )


__all__ = [
    "archive_summary",
    "classify_records",
    "dedupe_wat_records",
    "late_records",
    "latest_capture_per_uri",
    "manifest_coverage",
    "short_source_uri",
    "validate_wat_records",
]
