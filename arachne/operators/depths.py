"""How many steps lie between start vertices and every other vertex of a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.operators.domain_links import domain_page_graph
from arachne.session import run_folder

#: Rounds whose vertices are kept in tables of their own before they are put together.
ROUNDS_APART = 16


def depths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``(id, depth)`` for every vertex of ``edges(src, dst)``: the fewest edges from any of ``starts(id)``, or null.

    A breadth-first search, one round for each depth that occurs.  A round follows the edges of
    the vertices that the last one reached, and drops those reached before.  Its vertices are written to
    the shared folder: a lost executor costs one round at most, and Spark knows their
    number, so that few of them are sent to the edges rather than the edges to them.
    """
    spark = edges.sparkSession
    out = run_folder(spark, "depths")
    edges.select("src", "dst").distinct().write.parquet(f"{out}/edges")
    edges = spark.read.schema(edges.select("src", "dst").schema).parquet(f"{out}/edges")
    vertices = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{out}/{name}")
        return spark.read.schema(found.schema).parquet(f"{out}/{name}")

    def at(depth: int) -> Column:
        return F.lit(depth).cast("long").alias("depth")

    latest = stored(vertices.join(starts.select("id"), "id", "left_semi").select("id", at(0)), "round-0")
    reached, apart, depth = latest, 1, 0
    while not latest.isEmpty():
        depth += 1
        ahead = edges.join(latest.select(F.col("id").alias("src")), "src", "left_semi").select(F.col("dst").alias("id")).distinct()
        latest = stored(ahead.join(reached.select("id"), "id", "left_anti").select("id", at(depth)), f"round-{depth}")
        reached, apart = reached.union(latest), apart + 1
        if apart == ROUNDS_APART:
            reached, apart = stored(reached, f"reached-{depth}"), 1
    return vertices.join(reached, "id", "left").select("id", "depth")


def page_click_depths(records: DataFrame, domains: list[str]) -> DataFrame:
    """``(domain, page, depth)``: clicks from a home page to every page of each watched domain's page graph.

    A home page is one whose key has no ``/``.  ``depth`` is null for a page that no home page
    leads to.  A page under two domains is measured in each on its own.
    """
    edges = domain_page_graph(records, domains, lenient=True).select(
        F.struct("domain", F.col("src").alias("page")).alias("src"), F.struct("domain", F.col("dst").alias("page")).alias("dst")
    )
    edges = edges.checkpoint(eager=True)
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    found = depths(edges, ends.where(~F.col("id.page").contains("/")).distinct())
    return found.select("id.domain", "id.page", "depth")
