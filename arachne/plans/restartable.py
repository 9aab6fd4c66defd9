"""Restartable and incremental jobs built on a commit log in shared storage.

A job that processes archives in steps records each finished step as a
commit: the step's output is written first, then a small commit record
naming the archives it covered and where its output lies.  A restarted job
reads the commit records, skips the archives they name, and ignores any
output folder without a commit (the remains of an interrupted step).  The
final result is assembled only from committed outputs, so it equals an
uninterrupted run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.operators.domain_links import route_edges_to_domains, walked_records, watched_domains
from arachne.operators.host_links import link_counts
from arachne.operators.pagerank import initial_ranks, pagerank_fixed
from arachne.operators.wat import before
from arachne.functions.urls import domain_label
from arachne.sources.sinks import write_edges_by_domain
from arachne.sources.wat_archives import manifest_slice


PART_SCHEMA = "archive string, src string, dst string, records_in long, exceptions long"


class StopRequested(RuntimeError):
    """Raised by a job asked to stop after a number of steps (used to exercise restarts)."""


def _fs(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, folder)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it does not exist)."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


class CommitLog:
    """Commit records of a step-wise job, stored as JSON files under ``<folder>/commits``.

    Records made together are written by one Spark write, whose output committer
    makes them appear whole or not at all.  The records list steps, so their
    number is bounded by the job's archive count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def commits_folder(self) -> str:
        return f"{self.folder}/commits"

    def entries(self) -> list[dict]:
        """Complete commit records in commit order, read in one job."""
        names = sorted(n for n in list_children(self.spark, self.commits_folder) if n.startswith("c-"))
        done = [f"{self.commits_folder}/{n}" for n in names if path_exists(self.spark, f"{self.commits_folder}/{n}/_SUCCESS")]
        if not done:
            return []
        rows = self.spark.read.text(done).select(F.col("value"), F.col("_metadata.file_path").alias("f")).collect()
        order = {name: i for i, name in enumerate(names)}

        def rank(path: str) -> int:
            return next((order[p] for p in path.split("/") if p in order), len(order))

        return [json.loads(r["value"]) for r in sorted(rows, key=lambda r: rank(r["f"]))]

    def append(self, *entries: dict) -> None:
        seq = len(list_children(self.spark, self.commits_folder))
        name = f"c-{seq:08d}-{uuid.uuid4().hex[:8]}"
        lines = [(json.dumps(entry, sort_keys=True),) for entry in entries]
        self.spark.createDataFrame(lines, "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.commits_folder}/{name}"
        )

    def committed_archives(self) -> set[str]:
        return {a for e in self.entries() for a in e.get("archives", [])}

    def new_part(self) -> str:
        return f"{self.folder}/parts/p-{uuid.uuid4().hex}"


def manifest_paths(manifest: DataFrame, start: int = 0, end: int | None = None) -> list[str]:
    """Distinct archive paths of manifest lines ``start..end`` in line order.

    The list is bounded by the number of archives the manifest names.
    """
    rows = manifest_slice(manifest, start, end).orderBy("line_no").collect()
    return [r["path"] for r in rows]


def _chunks(items: list[str], size: int) -> list[list[str]]:
    return [items[i : i + size] for i in range(0, len(items), size)]


# --------------------------------------------------------------------------- domain extraction


def _archive_edges(records: DataFrame, domains: list[str]) -> DataFrame:
    """Distinct page edges of each archive with its counters: ``(archive, src, dst, records_in, exceptions)``.

    The counters are spread over an archive's rows, some of which may have no edge; summed
    per archive, they are those of the page extractor.
    """
    walked = walked_records(records, domains)
    targets = F.when(F.col("selected") & F.col("src").isNotNull(), before(F.col("_o"), F.col("_stop")))
    rows = walked.select("archive", "src", "exception", F.posexplode_outer(targets).alias("_pos", "_e"))
    once = F.coalesce(F.col("_pos") == 0, F.lit(True))
    dst = F.col("_e.dst")
    edges = rows.select("archive", F.when(dst.isNotNull(), F.col("src")).alias("src"), dst.alias("dst"), once.alias("_in"), (once & F.col("exception")).alias("_exc"))
    return edges.groupBy("archive", "src", "dst").agg(F.count_if("_in").alias("records_in"), F.count_if("_exc").alias("exceptions"))


def resume_domain_extraction(
    manifest: DataFrame,
    records: DataFrame,
    watchlist: DataFrame,
    state: str,
    output: str,
    archives_per_job: int = 200,
    stop_after: int | None = None,
) -> tuple[DataFrame, dict]:
    """Restartable per-domain page-graph extraction over the whole manifest.

    Archives are processed in manifest order, ``archives_per_job`` in one Spark job;
    then each is committed with its counters.  Started again with the same arguments,
    the job skips committed archives.  When every archive is committed the
    per-domain folders are made from the committed parts and moved to
    ``output`` one by one; a run that was killed meanwhile is completed by the next.
    ``stop_after`` stops the run after that many new commits (raising :class:`StopRequested`).

    Returns the ``(domain, label, src, dst)`` rows and the counters summed
    over all commits.
    """
    spark = records.sparkSession
    domains = watched_domains(watchlist)
    log = CommitLog(spark, state)
    done = log.committed_archives()
    pending = [p for p in manifest_paths(manifest) if p not in done]
    left = len(pending) if stop_after is None else stop_after
    for batch in _chunks(pending, archives_per_job):
        part = log.new_part()
        _archive_edges(records.where(F.col("archive").isin(batch)), domains).write.parquet(part)
        sums = spark.read.schema(PART_SCHEMA).parquet(part).groupBy("archive").agg(F.sum("records_in"), F.sum("exceptions"))
        counts = {archive: (n, bad) for archive, n, bad in sums.collect()}
        finished = batch[:left]
        log.append(*({"archives": [a], "part": part, **dict(zip(("records_in", "exceptions"), counts.get(a, (0, 0))))} for a in finished))
        left -= len(finished)
        if stop_after is not None and left == 0:
            raise StopRequested(f"stopped after {stop_after} commits")
    entries = [e for e in log.entries() if "part" in e]
    parts = sorted({e["part"] for e in entries})
    edges = spark.read.schema(PART_SCHEMA).parquet(*parts).where("dst is not null") if parts else spark.createDataFrame([], PART_SCHEMA)
    routed = route_edges_to_domains(edges, domains)
    result = routed.select("domain", domain_label(F.col("domain")).alias("label"), "src", "dst").checkpoint(eager=True)
    _deliver(log, result, output.rstrip("/"))
    return result, {name: sum(e[name] for e in entries) for name in ("records_in", "exceptions")}


def _deliver(log: CommitLog, result: DataFrame, output: str) -> None:
    """Move the result's per-domain folders to ``output``, unless they are all there.

    The log says that this job fills ``output`` before anything is moved.  Each folder is moved
    whole, so after a kill the next run moves only those that are missing.
    """
    spark = log.spark
    if path_exists(spark, f"{output}/_SUCCESS"):
        return
    if not any(e.get("output") == output for e in log.entries()):
        if set(list_children(spark, output)) - {"_temporary"}:
            raise RuntimeError(f"{output} holds files of another job; give another output folder")
        log.append({"output": output})
    attempt = f"{output}-attempt-{uuid.uuid4().hex[:12]}"
    write_edges_by_domain(result, attempt)
    fs, target = _fs(spark, output)
    fs.mkdirs(target)
    folder = spark._jvm.org.apache.hadoop.fs.Path
    for name in list_children(spark, attempt):
        if name.startswith("domain=") and not path_exists(spark, f"{output}/{name}"):
            fs.rename(folder(f"{attempt}/{name}"), folder(f"{output}/{name}"))
    fs.create(folder(f"{output}/_SUCCESS")).close()


# --------------------------------------------------------------------------- fixed-round PageRank


def _new_round_folder(state: str, k: int) -> str:
    """A folder of its own for each attempt to save a round, so that a broken attempt is in nobody's way."""
    return f"{state.rstrip('/')}/round={k:06d}-{uuid.uuid4().hex[:8]}"


def _saved_rounds(spark: SparkSession, state: str) -> dict[int, str]:
    """The folder of each round that was saved completely."""
    folders = {}
    for name in sorted(list_children(spark, state)):
        if name.startswith("round=") and path_exists(spark, f"{state.rstrip('/')}/{name}/_SUCCESS"):
            folders[int(name.split("=", 1)[1].split("-")[0])] = f"{state.rstrip('/')}/{name}"
    return folders


def last_saved_round(spark: SparkSession, state: str) -> int | None:
    """The highest round whose ranks were saved completely, or ``None``."""
    return max(_saved_rounds(spark, state), default=None)


def resume_pagerank_fixed(
    edges: DataFrame,
    state: str,
    iterations: int = 5,
    stop_after: int | None = None,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Fixed-round PageRank that saves the ranks after every round and resumes.

    Round ``k``'s ranks are written to a folder of their own under ``state``; a restarted run
    continues from the last complete round, so the result equals an
    uninterrupted run.  ``stop_after`` stops after that many rounds of this
    run (raising :class:`StopRequested`).  Returns ``(id, rank)``.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    last = last_saved_round(spark, state)
    if last is None:
        initial_ranks(e).write.parquet(_new_round_folder(state, 0))
        last = 0
    start = spark.read.parquet(_saved_rounds(spark, state)[last])
    if last >= iterations:
        return start
    done_here = [0]

    def save(k: int, ranks: DataFrame) -> None:
        ranks.write.parquet(_new_round_folder(state, last + k))
        done_here[0] += 1
        if stop_after is not None and done_here[0] >= stop_after and last + k < iterations:
            raise StopRequested(f"stopped after round {last + k}")

    pagerank_fixed(e, iterations=iterations - last, start=start, on_round=save)
    return spark.read.parquet(_saved_rounds(spark, state)[iterations])


# --------------------------------------------------------------------------- incremental edge table


def merge_slice_edges(
    manifest: DataFrame,
    records: DataFrame,
    table: str,
    start: int = 0,
    end: int | None = None,
) -> DataFrame:
    """Upsert host link counts of a manifest slice into the edge table at ``table``.

    The table is a set of committed count parts plus the list of archives
    merged into them.  Archives already merged, or listed twice, are skipped,
    so merging a slice again changes nothing.  Returns the table's current
    ``(src, dst, n_links)``.
    """
    spark = records.sparkSession
    log = CommitLog(spark, table)
    done = log.committed_archives()
    pending = [p for p in manifest_paths(manifest, start, end) if p not in done]
    if pending:
        part = log.new_part()
        link_counts(records.where(F.col("archive").isin(pending))).write.parquet(part)
        log.append({"archives": pending, "part": part})
    return read_edge_table(spark, table)


def read_edge_table(spark: SparkSession, table: str) -> DataFrame:
    """Current ``(src, dst, n_links)`` of an edge table: committed parts summed per pair."""
    parts = [e["part"] for e in CommitLog(spark, table).entries()]
    if not parts:
        return spark.createDataFrame([], "src string, dst string, n_links long")
    counts = spark.read.schema("src string, dst string, n_links long").parquet(*parts)
    return counts.groupBy("src", "dst").agg(F.sum("n_links").cast("long").alias("n_links"))


__all__ = [
    "CommitLog",
    "StopRequested",
    "last_saved_round",
    "merge_slice_edges",
    "read_edge_table",
    "resume_domain_extraction",
    "resume_pagerank_fixed",
]
