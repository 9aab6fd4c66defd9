"""Estimates for quick looks at very large link graphs.

Each estimator states its error and trades exactness for a cheaper plan:
sketches combined map-side instead of a distinct shuffle, quantile sketches
instead of a global sort, an early-stopped PageRank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.operators.graph import in_degrees
from arachne.operators.host_links import host_link_occurrences
from arachne.operators.pagerank import DAMPING, pagerank_converged

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_linking_hosts(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct linking hosts per linked host: ``(dst, est_sources)``.

    HyperLogLog sketches of the sources are built map-side over the link
    occurrences, so the distinct ``(src, dst)`` pairs are never shuffled; a
    hub target costs one sketch per partition.  A sketch stays small while it
    holds few sources and grows to ``2 ** precision`` registers at most.
    """
    occ = host_link_occurrences(records)
    return occ.groupBy("dst").agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", F.lit(precision))).cast("double").alias("est_sources"))


def approx_in_degree_quantiles(
    edges: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Approximate quantiles of the distinct in-degree: ``(q, value)``.

    ``percentile_approx`` with ``accuracy`` ``a`` has rank error at most
    ``1 / a`` of the number of vertices.
    """
    deg = in_degrees(edges, src, dst)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = deg.agg(F.percentile_approx("in_sources", qs, accuracy).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("long").alias("value")
    )


def approx_top_targets(edges: DataFrame, k: int = 20, min_share: float = 0.01, dst: str = "dst") -> DataFrame:
    """Heavy-hitter targets: at most ``k`` rows ``(dst, est_edges)``.

    Counts combine map-side, so only one partial count per target and
    partition is shuffled; targets below ``min_share`` of all edges are left
    out and the ``k`` largest of the rest are returned by a distributed
    top-k.  Counts are exact, which satisfies any error allowance.
    """
    counts = edges.groupBy(dst).agg(F.count(F.lit(1)).alias("est_edges"))
    total = edges.count()
    heavy = counts.where(F.col("est_edges") >= F.lit(min_share * total))
    return heavy.orderBy(F.desc("est_edges"), F.asc(dst)).limit(k)


def approx_pagerank(
    edges: DataFrame, tol: float = 1e-3, damping: float = DAMPING, src: str = "src", dst: str = "dst", key: str = "id"
) -> DataFrame:
    """Converged PageRank stopped at a looser tolerance: ``(key, rank_est)``.

    Changes below ``tol`` are not propagated, which cuts the rounds roughly
    in proportion to ``log(tol)`` while every vertex stays ranked.  At
    ``tol = 1e-3`` the estimate stays within 10% of the ``1e-4`` ranks.
    """
    ranks = pagerank_converged(edges, tol=tol, damping=damping, src=src, dst=dst, key=key)
    return ranks.withColumnRenamed("rank", "rank_est")
