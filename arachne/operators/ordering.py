"""Gap-free global positions for a sorted DataFrame, without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted (a distributed sort),
checkpointed so the partition contents stay fixed, and each row's position is
its partition's offset plus its index inside the partition.  Only one count
per partition travels to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.session import checkpoint_root, shuffle_partitions


def with_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``, 1..count without gaps."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = shuffle_partitions(spark)
    ranked = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = dict(ranked.groupBy("_part").count().collect())
    if not counts:
        return ranked.drop("_part", "_row").withColumn(out, F.lit(None).cast("long"))
    parts = range(max(counts) + 1)
    offsets = [0] + list(accumulate(counts.get(p, 0) for p in parts))[:-1]
    offset_map = F.create_map(*[x for p in parts for x in (F.lit(p), F.lit(offsets[p]))])
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranked.select(
        *[c for c in ranked.columns if c not in ("_part", "_row")],
        (offset_map[F.col("_part")] + local + 1).cast("long").alias(out),
    )
