"""What changed in pages that were crawled again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arachne.operators.wat import is_anchor, parsed_records, wat_pages
from arachne.session import run_folder


def recrawl_link_changes(records: DataFrame) -> DataFrame:
    """Links that a page gained or lost between its last two captures.

    ``(url, href, change, previous_fetch, last_fetch)``, where ``change`` is ``added`` or
    ``removed`` and ``href`` the raw text of an anchor.  A capture is a JSON record with a
    target URI and a link array, which may be empty; copies of a record are one capture.  Captures are ordered by
    fetch time, then by record id.

    The two captures are picked from ids and times alone; no links are shuffled for pages
    that were captured once, and Spark drops a page's older captures before the first shuffle.
    """
    spark = records.sparkSession
    pages = wat_pages(records, keep=("record_id", "fetch_time")).where("url is not null and links is not null")
    latest = Window.partitionBy("url").orderBy(F.desc("fetch_time"), F.desc("record_id"))
    # Copies of a record share their rank.
    ranked = pages.select("url", "fetch_time", "record_id", F.dense_rank().over(latest).alias("back")).where("back <= 2")
    capture = F.struct("back", "fetch_time", "record_id")
    both = ranked.groupBy("url").agg(F.min(capture).alias("last"), F.max(capture).alias("previous")).where("last.back < previous.back")
    fetches = (F.col("previous.fetch_time").alias("previous_fetch"), F.col("last.fetch_time").alias("last_fetch"))
    sides = F.array(F.struct(F.col("last.record_id").alias("record_id"), F.lit(True).alias("last")), F.struct(F.col("previous.record_id").alias("record_id"), F.lit(False).alias("last")))
    chosen = both.select("url", *fetches, F.inline(sides))
    # Written first, so that Spark knows how few they are before it looks for their records.
    out = run_folder(spark, "recrawls")
    chosen.write.parquet(out)
    chosen = spark.read.schema(chosen.schema).parquet(out)
    compared = parsed_records(records.join(chosen.select("record_id"), "record_id", "left_semi"), keep=("record_id",))
    anchors = F.filter("links", lambda link: is_anchor(link["path"], link["url"]))
    links = compared.select("record_id", F.explode(F.array_distinct(F.transform(anchors, lambda link: link["url"]))).alias("href"))
    found = links.join(chosen, "record_id").groupBy("url", "href").agg(
        F.bool_and("last").alias("_new"), F.bool_or("last").alias("_kept"), F.min("previous_fetch").alias("previous_fetch"), F.min("last_fetch").alias("last_fetch")
    )
    change = F.when(F.col("_new"), "added").otherwise("removed")
    return found.where(F.col("_new") | ~F.col("_kept")).select("url", "href", change.alias("change"), "previous_fetch", "last_fetch")
