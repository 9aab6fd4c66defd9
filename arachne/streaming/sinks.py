"""Exactly-once results of stateful streaming queries, without deleting anything.

Aggregating queries run in update mode and emit, per micro-batch, the new
value of every key that changed.  :class:`BatchLog` stores each batch's rows
under ``<folder>/batch=<id>/a-<attempt>``.  A batch replayed after a failure
carries the same rows, so readers take one complete attempt per batch and,
per key, the row of the latest batch.  Nothing is overwritten or removed.

After every ``SNAPSHOT_EVERY`` batches the current rows are also written as a snapshot.  A
reader opens the newest snapshot and the batches after it, however long the query has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.plans.restartable import list_children, path_exists

BATCH_COLUMN = "_batch"

#: Batches between two snapshots.
SNAPSHOT_EVERY = 50


class BatchLog:
    """Append-only store of micro-batch outputs under one folder.

    ``keys`` name the columns whose latest row counts; without them every row counts.
    """

    def __init__(self, folder: str, schema: str, keys: tuple[str, ...] = ()):
        self.folder = folder.rstrip("/")
        self.schema = f"{schema}, {BATCH_COLUMN} long"
        self.keys = keys

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch, and a snapshot of all batches up to it when one is due."""
        self._write(df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), "batch", batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            self._write(self._newest(self._rows(df.sparkSession, batch_id)), "snapshot", batch_id)

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df.write.parquet(f"{self.folder}/{kind}={batch_id:012d}/a-{uuid.uuid4().hex[:12]}")

    def _complete(self, spark: SparkSession, name: str) -> str | None:
        """One complete attempt of a batch or snapshot."""
        folder = f"{self.folder}/{name}"
        done = (a for a in sorted(list_children(spark, folder)) if a.startswith("a-") and path_exists(spark, f"{folder}/{a}/_SUCCESS"))
        return next((f"{folder}/{a}" for a in done), None)

    def sources(self, spark: SparkSession, upto: int | None = None) -> list[str]:
        """The newest snapshot and the batches after it, none later than ``upto``."""
        names = sorted((int(n.split("=")[1]), n) for n in list_children(spark, self.folder) if n.startswith(("batch=", "snapshot=")))
        names = [(i, n) for i, n in names if upto is None or i <= upto]
        snapshots = ((i, self._complete(spark, n)) for i, n in reversed(names) if n.startswith("snapshot="))
        start, snapshot = next((s for s in snapshots if s[1]), (-1, None))
        batches = [self._complete(spark, n) for i, n in names if i > start and n.startswith("batch=")]
        return [path for path in (snapshot, *batches) if path]

    def _rows(self, spark: SparkSession, upto: int | None) -> DataFrame:
        paths = self.sources(spark, upto)
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        values = [c for c in rows.columns if c not in self.keys]
        picked = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return picked.select(*[c if c in self.keys else F.col(f"_v.{c}").alias(c) for c in rows.columns])

    def latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current rows, or those after batch ``upto``."""
        return self._newest(self._rows(spark, upto)).drop(BATCH_COLUMN)
