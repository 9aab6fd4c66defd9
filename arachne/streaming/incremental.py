"""Host ranks kept current while archive records stream in.

Each micro-batch brings host pairs that were not seen before (deduplicated in
the state store).  Only what they change is worked out: a host with new
links splits its rank among more targets, so its old targets lose and its new
ones gain a little.  These changes are passed on along the links until none exceeds the
tolerance.  A host keeps the part of its rank that it has not passed on yet as ``pending``,
so that small changes add up over many batches instead of getting lost.

Edges and ranks are :class:`~arachne.streaming.sinks.BatchLog` stores.  A batch adds its
edges and the hosts it touched; a replayed batch changes nothing, and a restart
continues from the last stored ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.operators.host_links import host_link_occurrences
from arachne.operators.pagerank import DAMPING
from arachne.session import checkpoint_root
from arachne.streaming.jobs import _run, distinct_records, record_stream
from arachne.streaming.sinks import BatchLog


def _edges_log(state: str) -> BatchLog:
    return BatchLog(f"{state}/edges", "src string, dst string")


def _ranks_log(state: str) -> BatchLog:
    return BatchLog(f"{state}/ranks", "host string, rank double, pending double", keys=("host",))


def current_ranks(spark: SparkSession, state: str) -> DataFrame:
    """The ranks after the latest completed batch: ``(host, rank)``."""
    return _ranks_log(state).latest(spark).select("host", "rank")


def rank_changes(edges: DataFrame, new: DataFrame, ranks: DataFrame, tol: float, damping: float = DAMPING) -> DataFrame:
    """What new edges change in the ranks of a graph: ``(host, rank, pending)``, to be added to the old values.

    ``edges(src, dst)`` are the distinct edges so far, ``new`` further ones, and ``ranks(host, rank,
    pending)`` the state before them.  Hosts that nothing reaches have no row.
    """
    checkpoint_root(edges.sparkSession)
    reset = round(1 - damping, 12)
    new = new.checkpoint()
    every = edges.unionByName(new).groupBy("src").agg(F.count("*").alias("degree")).checkpoint()
    ends = new.select(F.col("src").alias("host")).union(new.select("dst")).distinct()
    added = ends.join(ranks.select("host"), "host", "left_anti").select("host", F.lit(reset).alias("rank"), F.lit(reset).alias("pending"))
    # What a host has passed on so far was split among its old targets, and is now among all of them.
    split = new.groupBy("src").agg(F.count("*").alias("more")).join(every, "src").join(ranks.withColumnRenamed("host", "src"), "src")
    split = split.select("src", ((F.col("rank") - F.col("pending")) * damping).alias("sent"), "degree", "more").checkpoint()
    lost = edges.join(split.where("degree > more"), "src").select(F.col("dst").alias("host"), (F.col("sent") / F.col("degree") - F.col("sent") / (F.col("degree") - F.col("more"))).alias("rank"))
    gained = new.join(split, "src").select(F.col("dst").alias("host"), (F.col("sent") / F.col("degree")).alias("rank"))
    moved = lost.unionByName(gained).select("host", "rank", F.col("rank").alias("pending"))
    waiting = ranks.where(F.abs("pending") > tol).select("host", F.lit(0.0).alias("rank"), "pending", F.col("pending").alias("back"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("rank", "pending", "back"))).checkpoint()

    # ``back`` is what must be taken off the stored pending values, since it was taken over here.
    changes = summed(added.unionByName(moved).withColumn("back", F.lit(0.0)).unionByName(waiting))
    links = edges.unionByName(new)
    while not (active := changes.where(F.abs("pending") > tol)).isEmpty():
        passed = active.select(F.col("host").alias("src"), "pending").join(every, "src").select("src", (F.col("pending") * damping / F.col("degree")).alias("share"))
        received = links.join(passed, "src").select(F.col("dst").alias("host"), F.col("share").alias("rank"), F.col("share").alias("pending"), F.lit(0.0).alias("back"))
        emptied = active.select("host", F.lit(0.0).alias("rank"), (-F.col("pending")).alias("pending"), F.lit(0.0).alias("back"))
        changes = summed(changes.unionByName(received).unionByName(emptied))
    return changes.select("host", "rank", (F.col("pending") - F.col("back")).alias("pending"))


def stream_incremental_pagerank(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    state: str,
    tol: float = 1e-4,
    damping: float = DAMPING,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``(host, rank)`` current over the crawl's distinct host graph as records arrive."""
    edges_log, ranks_log = _edges_log(state), _ranks_log(state)
    recs = distinct_records(record_stream(spark, source, max_files_per_trigger))
    new_pairs = host_link_occurrences(recs).dropDuplicates(["src", "dst"])

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("src", "dst").checkpoint()
        ranks = ranks_log.latest(spark, upto=batch_id - 1)
        changes = rank_changes(edges_log.latest(spark, upto=batch_id - 1), new, ranks, tol, damping)
        before = ranks.select("host", F.col("rank").alias("_rank"), F.col("pending").alias("_pending"))
        none = F.lit(0.0)
        touched = changes.join(before, "host", "left").select(
            "host", (F.col("rank") + F.coalesce("_rank", none)).alias("rank"), (F.col("pending") + F.coalesce("_pending", none)).alias("pending")
        )
        ranks_log.write(touched, batch_id)
        edges_log.write(new, batch_id)

    writer = new_pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(update)
    _run(writer, trigger)
    return current_ranks(spark, state)
