"""Extraction counters for host and page mode, as one table from one parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.operators.domain_links import walked_records
from arachne.operators.host_links import short_source_uri


def crawl_counters(records: DataFrame, domains: list[str]) -> DataFrame:
    """``(mode, records_in, exceptions)`` rows for ``host`` and ``page`` mode.

    Both modes are counted in one aggregation over the page-mode walk of the
    JSON records: host mode counts non-object payloads and target URIs too
    short to take a host from; page mode counts non-object payloads and
    selected pages whose walk ends in an exception.
    """
    walked = walked_records(records, domains)
    host_exc = ~F.col("is_object") | short_source_uri(F.col("url"))
    totals = walked.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(host_exc).alias("host"),
        F.count_if("exception").alias("page"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("host").alias("mode"), F.col("n").alias("records_in"), F.col("host").alias("exceptions")),
                F.struct(F.lit("page").alias("mode"), F.col("n").alias("records_in"), F.col("page").alias("exceptions")),
            )
        ).alias("_r")
    ).select("_r.mode", "_r.records_in", "_r.exceptions")
