"""Load the crawl tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "wat_records",
    "wat_manifest",
    "domain_watchlist",
    "link_lines",
    "hyperlink_arcs",
    "hyperlink_index",
    "wat_archive_files",
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
