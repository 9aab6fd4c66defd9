"""Session helpers: shared checkpoint folder, partition counts, run folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes to this folder, so it must live on storage every executor sees
    (HDFS, S3, a shared mount).  The folder comes from the session
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``); it is
    never invented for a cluster: only a local-mode session (all executors on
    this machine) without a setting gets a fresh local folder.
    """
    jsc = spark.sparkContext._jsc.sc()
    opt = jsc.getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="arachne-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no checkpoint folder is set: configure spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) with a folder on shared storage"
    )


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def observed(seen, names: tuple[str, ...]) -> dict:
    """Values of an ``Observation`` after its action, with zeros when nothing was observed.

    Spark leaves the metrics row empty when the observed plan read no input
    (for example an archive listed without records); counts are then zero.
    """
    if seen._jo.get().size() == 0:
        return {n: 0 for n in names}
    got = seen.get
    return {n: int(got.get(n) or 0) for n in names}
