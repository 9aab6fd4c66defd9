"""PageRank on edge DataFrames: fixed rounds and delta propagation to convergence.

Two rankings with different rules are provided.

``pagerank_fixed`` (distinct edges, ``n`` rounds)::

    r0(u)   = 1.0                                   for each u with an out-edge
    rk+1(v) = (1 - d) + d * sum rk(u) / outdeg(u)   over edges u->v where rk(u) exists

A vertex nothing contributes to has no row in the next round.

``pagerank_converged`` (all edges, parallel ones each counting)::

    d0(v)   = 1 - d                                 for every vertex
    dk+1(v) = d * sum dk(u) / outdeg(u)             over edges u->v where dk(u) > tol
    rank(v) = sum over k of dk(v)                   stop when no edge qualifies

Execution plan
--------------
The loop runs on the driver; each round is one distributed job.  Edges are
laid out once: weighted by ``1 / outdeg`` (``multiplicity / outdeg`` when
parallel edges are merged), hash-partitioned by source and persisted.  Each
round then shuffles only the vertex-sized rank (or frontier) table into that
layout and the map-side-combined contributions by target.  Ranks are
checkpointed every round into the session's checkpoint folder, which cuts the
lineage so that a lost executor re-reads the last round instead of replaying
every earlier one.

Skewed sources: a source whose out-degree exceeds one partition's share of the
edges is split into several sub-buckets by a hash of the target, and its rank
row is replicated to each sub-bucket, so no single task joins a hub's edges
alone.  The table of such sources is bounded by the partition count (each
holds more than ``edges / partitions`` rows), which makes it safe to broadcast.
Skewed targets are absorbed by partial aggregation of the contributions.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from arachne.session import checkpoint_root, observed, shuffle_partitions

DAMPING = 0.85
TOLERANCE = 1e-4


def _reset(damping: float) -> float:
    # (1 - 0.85) is 0.15000000000000002 in binary; keep the decimal value.
    return float(f"{1.0 - damping:.12g}")


def initial_ranks(edges: DataFrame, src: str = "src", key: str = "id") -> DataFrame:
    """Round-0 ranks: 1.0 for each vertex with an out-edge."""
    return edges.select(F.col(src).alias(key)).distinct().withColumn("rank", F.lit(1.0))


def with_out_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct edges with ``deg``, the number of distinct targets of their source."""
    pairs = edges.select(src, dst).distinct()
    deg = pairs.groupBy(src).agg(F.count(F.lit(1)).alias("deg"))
    return pairs.join(deg, src)


def rank_contributions(
    edges: DataFrame, ranks: DataFrame, src: str = "src", dst: str = "dst", key: str = "id"
) -> DataFrame:
    """``rank / outdeg`` sent along each distinct edge whose source has a rank."""
    e = with_out_degree(edges, src, dst)
    joined = join_edges_ranks(e, ranks, src, key)
    return joined.select(src, dst, (F.col("rank") / F.col("deg")).alias("contrib"))


def join_edges_ranks(edges: DataFrame, ranks: DataFrame, src: str = "src", key: str = "id") -> DataFrame:
    """Inner join of edges to their source's current rank; unranked sources send nothing."""
    r = ranks.select(F.col(key).alias(src), "rank")
    return edges.join(r, src, "inner")


def sum_contributions(contribs: DataFrame, dst: str = "dst", key: str = "id") -> DataFrame:
    """Total incoming contribution per target (partial, then final aggregation)."""
    return contribs.groupBy(F.col(dst).alias(key)).agg(F.sum("contrib").alias("total"))


def damped_ranks(totals: DataFrame, damping: float = DAMPING, key: str = "id") -> DataFrame:
    """``rank = (1 - d) + d * total``."""
    return totals.select(key, (F.lit(_reset(damping)) + F.lit(damping) * F.col("total")).alias("rank"))


# --------------------------------------------------------------------------- layout


class _Layout:
    """Edges ``(src, bucket, dst, w)`` partitioned by ``(src, bucket)`` and persisted, plus the hub map.

    ``hubs`` maps the hash of each source with more than ``edges /
    partitions`` edges to its number of buckets; it has at most
    ``partitions`` entries, so it is inlined into the plan as a literal map.
    Keying by hash works for any vertex type (ids, host names, structs); a
    source whose hash collides with a hub's is split the same way, which
    changes nothing in the result.  Every other source has bucket 0.  Without
    hubs the edges are partitioned by source alone and rounds join on the
    source (a constant bucket would be folded away by the optimizer and
    force a shuffle of the edges every round).
    """

    def __init__(self, edges: DataFrame, hubs: dict, held: tuple[DataFrame, ...] = ()):
        self.edges = edges
        self.hubs = hubs
        self.keys = ["src", "bucket"] if hubs else ["src"]
        self.held = held

    def _buckets(self) -> Column:
        if not self.hubs:
            return F.lit(1)
        table = F.create_map(*[x for k, b in self.hubs.items() for x in (F.lit(k), F.lit(b))])
        return F.coalesce(table[F.xxhash64("src")], F.lit(1))

    def spread(self, values: DataFrame, value: str) -> DataFrame:
        """``(src, bucket, value)``: hub rows replicated once per bucket."""
        if not self.hubs:
            return values.select("src", value)
        return values.select("src", F.explode(F.sequence(F.lit(0), self._buckets() - 1)).alias("bucket"), value)

    def send(self, values: DataFrame, value: str) -> DataFrame:
        """``sum(value * w)`` per target over the edges of the sources in ``values``."""
        sent = self.spread(values, value).join(self.edges, self.keys)
        return sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col(value) * F.col("w")).alias("total"))

    def release(self) -> None:
        self.edges.unpersist()
        for df in self.held:
            df.unpersist()


def _layout(edges: DataFrame, n_parts: int, merge_parallel: bool) -> _Layout:
    """Lay out ``(src, dst)`` edges for the rounds.

    With ``merge_parallel`` parallel edges become one edge of weight
    ``multiplicity / out_arcs``; otherwise duplicates are dropped and each
    distinct edge weighs ``1 / distinct_targets``.

    Every step is balanced even when one source holds a large share of the
    edges: pairs are pre-aggregated on ``(src, dst)`` (map-side combined),
    degrees on ``src`` (one partial row per source and partition), and the
    degree join either broadcasts the degree table (Spark's size check) or
    lets adaptive execution split a hub's oversized partition.  The final
    layout hashes ``(src, bucket)``, with hubs spread over several buckets,
    and is kept sorted on its join keys so that a sort-merge join in the rounds
    sorts only the (vertex-sized) rank side.
    """
    pairs = edges.select("src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    total = pairs.count()
    degrees = pairs.groupBy("src").agg(F.sum("mult").alias("_arcs"), F.count(F.lit(1)).alias("_rows"))
    share = max(1, math.ceil(total / n_parts))
    # At most n_parts sources can each hold more than total / n_parts edges.
    heavy = degrees.where(F.col("_rows") > share).select(F.xxhash64("src").alias("h"), "_rows").collect()
    hubs = {}
    for r in heavy:
        hubs[r["h"]] = max(hubs.get(r["h"], 1), min(n_parts, math.ceil(r["_rows"] / share)))
    weight = F.col("mult") / F.col("_arcs") if merge_parallel else F.lit(1.0) / F.col("_rows")
    layout = _Layout(None, hubs)
    n = layout._buckets()
    bucket = F.when(n <= 1, F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), n)).cast("int")
    laid = (
        pairs.join(degrees, "src")
        .select("src", bucket.alias("bucket"), "dst", weight.alias("w"))
        .repartition(n_parts, *layout.keys)
        .sortWithinPartitions(*layout.keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The first round materializes the layout; the pairs stay cached until then.
    layout.edges = laid
    layout.held = (pairs,)
    return layout


# --------------------------------------------------------------------------- fixed rounds


def pagerank_fixed(
    edges: DataFrame,
    iterations: int = 5,
    damping: float = DAMPING,
    src: str = "src",
    dst: str = "dst",
    key: str = "id",
    start: DataFrame | None = None,
    on_round=None,
) -> DataFrame:
    """Fixed-iteration PageRank over the distinct edges; returns ``(key, rank)``.

    ``iterations <= 0`` returns the round-0 ranks.  ``start`` optionally gives
    the ranks to begin from (``id``, ``rank``), and ``on_round(k, ranks)`` is
    called with each checkpointed round; the restartable job uses both.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    ranks = initial_ranks(e) if start is None else start.select("id", "rank")
    if iterations <= 0:
        return ranks.withColumnRenamed("id", key)
    n_parts = shuffle_partitions(spark)
    layout = _layout(e, n_parts, merge_parallel=False)
    reset = _reset(damping)
    try:
        ranks = ranks.checkpoint(eager=True)
        for k in range(iterations):
            totals = layout.send(ranks.withColumnRenamed("id", "src"), "rank")
            ranks = totals.select("id", (F.lit(reset) + F.lit(damping) * F.col("total")).alias("rank"))
            ranks = ranks.checkpoint(eager=True)
            if on_round is not None:
                on_round(k + 1, ranks)
    finally:
        layout.release()
    return ranks.withColumnRenamed("id", key)


# --------------------------------------------------------------------------- convergence


class ConvergenceError(RuntimeError):
    """Raised when delta propagation does not settle within ``max_iterations``."""


def pagerank_converged(
    edges: DataFrame,
    tol: float = TOLERANCE,
    damping: float = DAMPING,
    normalize: bool = False,
    src: str = "src",
    dst: str = "dst",
    key: str = "id",
    max_iterations: int | None = None,
) -> DataFrame:
    """PageRank by delta propagation until no change exceeds ``tol``; ``(key, rank)``.

    Every vertex at either end of an edge is ranked; parallel edges each count
    (they are merged into one weighted edge, ``multiplicity / outdeg``).
    Vertices without in-edges keep exactly ``1 - d``.  With ``normalize`` the
    ranks are rescaled to sum to the vertex count.

    Each round propagates only the frontier (vertices whose last change exceeds
    ``tol``), which shrinks geometrically; the per-round changes are
    checkpointed and summed per vertex once at the end.  All changes together shrink by
    ``damping`` in each round, so below 1 every graph settles; ``max_iterations`` stops earlier, with an error.
    """
    if max_iterations is None and not damping < 1:
        raise ValueError(f"ranks need not settle at damping {damping}; give max_iterations")
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_parts = shuffle_partitions(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    layout = _layout(e, n_parts, merge_parallel=True)

    reset = _reset(damping)
    vertices = (
        e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    )

    def settle(frame: DataFrame, k: int) -> tuple[DataFrame, int]:
        # One job per round: the checkpoint also counts the next frontier.
        seen = Observation(f"frontier-{k}")
        kept = frame.observe(seen, F.count_if(F.col("delta") > tol).alias("n")).checkpoint(eager=True)
        return kept, observed(seen, ("n",))["n"]

    try:
        delta, active = settle(vertices.select("id", F.lit(reset).alias("delta")), 0)
        changes = [delta]
        k = 0
        while active:
            if k == max_iterations:
                raise ConvergenceError(f"no convergence within {max_iterations} rounds at tolerance {tol}")
            k += 1
            frontier = delta.where(F.col("delta") > tol)
            totals = layout.send(frontier.withColumnRenamed("id", "src"), "delta")
            delta, active = settle(totals.select("id", (F.lit(damping) * F.col("total")).alias("delta")), k)
            changes.append(delta)
        union = changes[0]
        for c in changes[1:]:
            union = union.union(c)
        ranks = union.groupBy("id").agg(F.sum("delta").alias("rank")).checkpoint(eager=True)
    finally:
        layout.release()
    if normalize:
        ranks = normalize_ranks(ranks)
    return ranks.withColumnRenamed("id", key)


def normalize_ranks(ranks: DataFrame, key: str = "id") -> DataFrame:
    """Rescale ranks so that they sum to the number of ranked vertices."""
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    if not n:
        return ranks.select(key, "rank")
    return ranks.select(key, (F.col("rank") * F.lit(float(n)) / F.lit(float(total))).alias("rank"))


# --------------------------------------------------------------------------- naming and ordering


def name_ranks(index: DataFrame, ranks: DataFrame, index_id: str = "id", name: str = "url", key: str = "id") -> DataFrame:
    """Inner join of a vertex index to ranks: ``(name, rank)``.

    Unnamed vertices and unranked names drop out; an id with two names gives
    two rows with the same rank.
    """
    r = ranks.select(F.col(key).alias("_id"), "rank")
    return index.join(r, index[index_id] == r["_id"]).select(name, "rank")


def top_ranked(ranks: DataFrame, k: int = 10, key: str = "id") -> DataFrame:
    """The ``k`` highest ranks, ties by key ascending: ``(position, key, rank)``.

    ``orderBy().limit(k)`` runs as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition reach the final merge.
    """
    best = ranks.orderBy(F.desc("rank"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc(key))
    return best.select(F.row_number().over(order).cast("long").alias("position"), key, "rank")


# --------------------------------------------------------------------------- warm start


def pagerank_warm(
    edges: DataFrame,
    start: DataFrame | None = None,
    tol: float = TOLERANCE,
    damping: float = DAMPING,
    src: str = "src",
    dst: str = "dst",
    key: str = "id",
    max_iterations: int = 1000,
) -> DataFrame:
    """Power iteration ``r = (1 - d) + d * sum r(u) / outdeg(u)`` from given ranks.

    Every vertex at either end of the distinct edges is ranked.  Vertices in
    ``start`` (``id``, ``rank``) begin from their previous rank, new ones from
    ``1 - d``; iteration stops when no rank moves by more than ``tol``.  When
    the graph grows a little, starting from the previous ranks needs far fewer
    rounds than starting over.  Returns ``(key, rank)``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_parts = shuffle_partitions(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    layout = _layout(e, n_parts, merge_parallel=False)
    reset = _reset(damping)
    vertices = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    if start is None:
        ranks = vertices.withColumn("rank", F.lit(reset))
    else:
        prev = start.select("id", F.col("rank").alias("_prev"))
        ranks = vertices.join(prev, "id", "left").select("id", F.coalesce("_prev", F.lit(reset)).alias("rank"))
    ranks = ranks.checkpoint(eager=True)
    try:
        for _ in range(max_iterations):
            totals = layout.send(ranks.withColumnRenamed("id", "src"), "rank")
            nxt = (
                ranks.select("id", F.col("rank").alias("_old"))
                .join(totals, "id", "left")
                .select("id", "_old", (F.lit(reset) + F.lit(damping) * F.coalesce("total", F.lit(0.0))).alias("rank"))
                .checkpoint(eager=True)
            )
            moved = nxt.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            ranks = nxt.select("id", "rank")
            if moved is None or moved <= tol:
                break
        else:
            raise ConvergenceError(f"no convergence within {max_iterations} rounds at tolerance {tol}")
    finally:
        layout.release()
    return ranks.withColumnRenamed("id", key)
