"""Structured Streaming versions of the extraction and counting jobs.

Records arrive as Parquet files in a landing folder (any order, any split
into files).  Every job:

* removes repeated records with streaming deduplication on ``record_id``;
  records may arrive arbitrarily late and still count, so this state has no
  watermark and grows with the number of distinct records (use the RocksDB
  state store provider for large crawls);
* keeps its progress and state in a checkpoint folder, so a stopped query
  restarted with the same folder neither loses nor double-counts a record;
* writes through an exactly-once sink: the file sink for append-only output,
  :class:`arachne.streaming.sinks.BatchLog` for updated aggregates.

The functions start the query, wait for it when ``trigger`` is
``availableNow`` (process what is there, then stop) and return the result
table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.functions.urls import domain_label, host_key
from arachne.operators.domain_links import page_edges
from arachne.operators.host_links import host_link_occurrences, short_source_uri
from arachne.operators.wat import JSON_MIME, is_anchor, is_json_object, links_of, parse_once, target_uri
from arachne.streaming.sinks import BatchLog

RECORD_SCHEMA = (
    "record_id string, archive string, record_no long, warc_type string, content_type string, "
    "target_uri string, fetch_time timestamp, content_length long, payload string"
)


def record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of crawl records from the Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_records(stream: DataFrame) -> DataFrame:
    """Each ``record_id`` once, however many copies arrive.

    Every record counts however late it arrives, so the state keeps every
    record id seen.
    """
    return stream.dropDuplicates(["record_id"])


def _run(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def _run_updates(frame: DataFrame, checkpoint: str, log: BatchLog, trigger: dict | None) -> DataFrame:
    """Run an aggregating query whose changed rows go to ``log``; returns the log's current rows."""
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    )
    _run(writer, trigger)
    return log.latest(frame.sparkSession)


def stream_host_links(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Running host link counts ``(src, dst, n_links)`` over the distinct records.

    Pairs follow the host-mode rules of the batch extractor; counts combine
    in the state store as batches arrive.
    """
    occ = host_link_occurrences(distinct_records(record_stream(spark, source)))
    counts = occ.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    return _run_updates(counts, checkpoint, BatchLog(output, "src string, dst string, n_links long", ("src", "dst")), trigger)


def stream_crawl_counters(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Running host-mode counters per archive: ``(archive, records_in, exceptions)``.

    Archives whose records are all non-JSON report zeros.
    """
    recs = distinct_records(record_stream(spark, source))
    is_json = F.col("content_type") == JSON_MIME
    parsed = recs.select("archive", is_json.alias("_json"), parse_once(F.col("payload"), when=is_json).alias("_j"))
    j = F.col("_j")
    uri = target_uri(j)
    bad = F.col("_json") & (~is_json_object(j) | short_source_uri(uri))
    counts = parsed.groupBy("archive").agg(
        F.count_if(F.col("_json")).alias("records_in"), F.count_if(F.coalesce(bad, F.lit(False))).alias("exceptions")
    )
    return _run_updates(counts, checkpoint, BatchLog(output, "archive string, records_in long, exceptions long", ("archive",)), trigger)


def stream_hourly_anchor_links(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Hourly link volume per crawled host: ``(window_start, host, pages, anchors)``.

    A record takes part when it is JSON with a target URI and its payload is a
    JSON object with a link array; it lands in the UTC hour of its fetch time,
    however late it arrives (so window state is kept without a watermark).
    """
    recs = distinct_records(record_stream(spark, source)).where(
        (F.col("content_type") == JSON_MIME) & F.col("target_uri").isNotNull()
    )
    parsed = recs.select("fetch_time", "target_uri", parse_once(F.col("payload")).alias("_j"))
    links = links_of(F.col("_j"))
    usable = parsed.where(is_json_object(F.col("_j")) & links.isNotNull())
    per_page = usable.select(
        F.date_trunc("hour", "fetch_time").alias("window_start"),
        host_key(F.col("target_uri")).alias("host"),
        F.size(F.filter(links, lambda x: is_anchor(x["path"], x["url"]))).alias("_anchors"),
    )
    hourly = per_page.groupBy("window_start", "host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("_anchors").cast("long").alias("anchors")
    )
    schema = "window_start timestamp, host string, pages long, anchors long"
    return _run_updates(hourly, checkpoint, BatchLog(output, schema, ("window_start", "host")), trigger)


def stream_domain_page_links(
    spark: SparkSession,
    source: str,
    domains: list[str],
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Per-domain page edges ``(domain, label, src, dst)``, each emitted once.

    Edges are routed to every watched domain their source contains and
    deduplicated in the state store; the append-only file sink records each
    batch's files in its commit log, so a replayed batch is not written twice.
    """
    edges = page_edges(distinct_records(record_stream(spark, source)), domains)
    arr = F.array(*[F.lit(d) for d in domains]).cast("array<string>")
    routed = edges.select(
        F.explode(F.array_distinct(F.filter(arr, lambda d: F.col("src").contains(d)))).alias("domain"), "src", "dst"
    ).dropDuplicates(["domain", "src", "dst"])
    out = routed.select("domain", domain_label(F.col("domain")).alias("label"), "src", "dst")
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, trigger)
    return spark.read.schema("domain string, label string, src string, dst string").parquet(output)
