"""Turn a string edge list into numeric arcs plus a name index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.operators.ordering import with_positions


@dataclass
class NumberedGraph:
    """``index(host, vertex_id)`` and ``arcs(src_id, dst_id)`` of a numbered graph."""

    index: DataFrame
    arcs: DataFrame


def number_host_graph(edges: DataFrame, src: str = "src", dst: str = "dst") -> NumberedGraph:
    """Give every host a dense id ``0..H-1`` and rewrite the distinct edges with them.

    Ids follow the byte order of the host names (a distributed sort with
    gap-free positions).  The two joins that rewrite the edges are
    sort-merge joins on the host; a hub target is split by adaptive skew
    handling.
    """
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().checkpoint(eager=True)
    hosts = pairs.select(F.col("src").alias("host")).union(pairs.select(F.col("dst").alias("host"))).distinct()
    index = with_positions(hosts, [F.col("host")], out="_pos").select(
        "host", (F.col("_pos") - 1).alias("vertex_id")
    )
    by_src = index.select(F.col("host").alias("src"), F.col("vertex_id").alias("src_id"))
    by_dst = index.select(F.col("host").alias("dst"), F.col("vertex_id").alias("dst_id"))
    arcs = pairs.join(by_src, "src").join(by_dst, "dst").select("src_id", "dst_id")
    return NumberedGraph(index=index, arcs=arcs)


def write_numbered_graph(graph: NumberedGraph, output: str) -> None:
    """Write ``<output>/arcs`` as ``src_id<TAB>dst_id`` and ``<output>/index`` as ``host<TAB>vertex_id``."""
    graph.arcs.select(F.concat_ws("\t", F.col("src_id").cast("string"), F.col("dst_id").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(f"{output}/arcs")
    graph.index.select(F.concat(F.col("host"), F.lit("\t"), F.col("vertex_id").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(f"{output}/index")
