"""Edge-list graph operators: distinct arcs, degrees, vertex sets, index checks.

Edges are DataFrames with a source and a target column of any type (string
hosts, long ids).  Operators take the column names as parameters, defaulting
to ``src`` and ``dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per distinct ``(src, dst)`` pair; self-loops stay."""
    return edges.select(src, dst).distinct()


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "dsts") -> DataFrame:
    """Distinct targets of each source, in ascending order.

    The list of a hub source is as long as its distinct out-degree; there is
    no cap.  Partial aggregation (``collect_set`` is combined map-side) keeps
    the shuffle at one row per (source, target) pair.
    """
    return edges.groupBy(src).agg(F.sort_array(F.collect_set(dst)).alias(out))


def out_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per source: ``out_arcs`` (parallel arcs counted) and ``out_distinct`` (distinct targets).

    Counting distinct targets first groups by the pair, then by source, so
    a source with many parallel arcs is pre-aggregated before the second
    shuffle.
    """
    pairs = edges.groupBy(src, dst).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(src).agg(
        F.sum("_n").alias("out_arcs"),
        F.count(F.lit(1)).alias("out_distinct"),
    )


def in_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per target: ``in_arcs`` (parallel arcs counted) and ``in_sources`` (distinct sources)."""
    pairs = edges.groupBy(src, dst).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(dst).agg(
        F.sum("_n").alias("in_arcs"),
        F.count(F.lit(1)).alias("in_sources"),
    )


def graph_vertices(edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "id") -> DataFrame:
    """Every id at either end of an edge, once."""
    return (
        edges.select(F.col(src).alias(out))
        .union(edges.select(F.col(dst).alias(out)))
        .distinct()
    )


def dangling_and_orphan_vertices(
    edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "id"
) -> DataFrame:
    """Vertices with in-arcs but no out-arc (``dangling``) or the reverse (``orphan``).

    One aggregation over the tagged union of both ends; a self-loop gives its
    vertex both an out-arc and an in-arc.
    """
    ends = edges.select(F.col(src).alias(out), F.lit(1).alias("_out"), F.lit(0).alias("_in")).union(
        edges.select(F.col(dst).alias(out), F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    )
    flags = ends.groupBy(out).agg(F.max("_out").alias("_has_out"), F.max("_in").alias("_has_in"))
    kind = (
        F.when((F.col("_has_in") == 1) & (F.col("_has_out") == 0), F.lit("dangling"))
        .when((F.col("_has_out") == 1) & (F.col("_has_in") == 0), F.lit("orphan"))
    )
    return flags.select(out, kind.alias("kind")).where(F.col("kind").isNotNull())


def index_coverage(
    edges: DataFrame,
    index: DataFrame,
    src: str = "src",
    dst: str = "dst",
    index_id: str = "id",
) -> DataFrame:
    """Problems between a vertex index and the arcs it names.

    Rows ``(vertex_id, issue, n_names)`` with issue ``unnamed`` (an arc id with
    no index row), ``many_names`` (an id with two or more index rows) or
    ``unused`` (an index id on no arc).  An id can be both ``many_names`` and
    ``unused``.
    """
    used = graph_vertices(edges, src, dst, out="vertex_id").withColumn("_used", F.lit(True))
    names = index.groupBy(F.col(index_id).alias("vertex_id")).agg(F.count(F.lit(1)).alias("n_names"))
    both = used.join(names, "vertex_id", "full_outer")
    n_names = F.coalesce(F.col("n_names"), F.lit(0)).cast("long")
    issues = F.array_compact(
        F.array(
            F.when(F.col("n_names").isNull(), F.lit("unnamed")),
            F.when(F.col("n_names") >= 2, F.lit("many_names")),
            F.when(F.col("_used").isNull(), F.lit("unused")),
        )
    )
    return both.select("vertex_id", F.explode(issues).alias("issue"), n_names.alias("n_names"))
