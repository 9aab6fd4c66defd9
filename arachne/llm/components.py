"""Connected components of an edge table, by alternating star steps.

Edges point from the larger to the smaller vertex.  Each round first points
every vertex at the smallest that its lower neighbours point at, then all lower
neighbours of one vertex at the smallest of them.  No edge is stored or sent in both
directions.  Every round is checkpointed to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from arachne.session import checkpoint_root, observed


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(a, b)``; the component is its smallest vertex.

    Loops, nulls and repeated edges change nothing; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where(F.col("a") != F.col("b")).select(a.alias("a"), b.alias("b")).distinct().checkpoint()
    lower = F.col("b") != F.col("low")
    changed = True
    while changed:
        lows = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "b")
        large = edges.join(lows, "b", "left").select("a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("moved"))
        # Dealt out by vertex first, the rows need no other shuffle for the distinct edges and their minimum.
        small = large.repartition("a").distinct().withColumn("low", F.min("b").over(Window.partitionBy("a")))
        seen = Observation()
        small = small.observe(seen, F.count_if(F.col("moved") | lower).alias("changed"))
        edges = small.select(F.when(lower, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b")).checkpoint()
        changed = observed(seen, ("changed",))["changed"]
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
