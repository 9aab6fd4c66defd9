"""Link-extraction jobs: crawl records in, edge files and counters out.

``crawl_host_links`` builds the distinct cross-site host graph of a set of
records and writes it as a tab-separated edge file.  ``crawl_domain_links``
reads the archives of a manifest slice, builds each watched domain's page
graph and writes one folder per domain.  Both report what they could not
write and the extraction counters.

Outputs are written by all tasks in parallel (no single writer) and never
overwrite an existing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arachne.functions.urls import domain_label
from arachne.operators.domain_links import observed_page_edges, route_edges_to_domains, scanned_page_edges, watched_domains
from arachne.operators.host_links import observed_host_link_occurrences
from arachne.session import observed, run_folder
from arachne.sources.sinks import write_edges, write_edges_by_domain
from arachne.sources.wat_archives import manifest_slice, read_manifest_range, records_in_slice, scan_stored_archives


@dataclass
class ExtractionResult:
    """What an extraction job produced.

    ``edges`` are all extracted rows (also those left out of the files),
    ``rejected`` the rows that could not be written as one line,
    ``counters`` one row ``(records_in, exceptions)``, ``missing`` the
    listed archives that had no records (``None`` when no manifest is used)
    and ``damaged`` the archive files that ended in a damaged member (when
    archives were read from files).
    """

    edges: DataFrame
    rejected: DataFrame
    counters: DataFrame
    missing: DataFrame | None = None
    damaged: DataFrame | None = None

    def write_reports(self, folder: str) -> None:
        """Write every report that the job has, as ``<folder>/rejected``, ``counters``, ``missing`` and ``damaged``."""
        for name in ("rejected", "counters", "missing", "damaged"):
            report = getattr(self, name)
            if report is not None:
                report.write.parquet(f"{folder.rstrip('/')}/{name}")


def counters_frame(spark: SparkSession, seen: Observation) -> DataFrame:
    """The observed ``(records_in, exceptions)`` as a one-row DataFrame."""
    got = observed(seen, ("records_in", "exceptions"))
    return spark.createDataFrame([(got["records_in"], got["exceptions"])], "records_in long, exceptions long")


def crawl_host_links(records: DataFrame, output: str) -> ExtractionResult:
    """Distinct host pairs of ``records`` written as ``src<TAB>dst`` lines into ``output``.

    One pass over the records: the pairs are checkpointed while the counters
    are observed on the way, then written and returned from the checkpoint.
    """
    occurrences, seen = observed_host_link_occurrences(records)
    edges = occurrences.distinct().checkpoint(eager=True)
    rejected = write_edges(edges, output)
    return ExtractionResult(edges=edges, rejected=rejected, counters=counters_frame(records.sparkSession, seen))


def crawl_archive_host_links(
    spark: SparkSession,
    manifest: DataFrame,
    base_uri: str,
    output: str,
    start: int = 0,
    end: int | None = None,
) -> ExtractionResult:
    """The host extraction job over archive files: manifest lines ``start..end`` to an edge file.

    The archives named by the slice are scanned once (one task per file) and
    the host pairs and counters come out of that single pass; ``damaged``
    lists files that ended in a damaged member (reading it scans again).
    """
    records, damaged = read_manifest_range(spark, manifest, start, end, base_uri)
    result = crawl_host_links(records, output)
    result.damaged = damaged
    return result


def slice_records(manifest: DataFrame, records: DataFrame, start: int = 0, end: int | None = None):
    """Records of the archives listed on manifest lines ``start..end``, and the missing paths."""
    selected = manifest_slice(manifest, start, end)
    return records_in_slice(records, selected)


def crawl_domain_links(
    manifest: DataFrame,
    records: DataFrame,
    watchlist: DataFrame,
    output: str,
    start: int = 0,
    end: int | None = None,
    lenient: bool = False,
) -> ExtractionResult:
    """Per-domain page graphs of the archives on manifest lines ``start..end``.

    Writes ``<output>/domain=<domain>/`` folders of ``src<TAB>dst`` lines and
    returns the ``(domain, label, src, dst)`` rows, the rows left out of the
    files, the page-mode counters over the selected records and the listed
    archives without records.
    """
    domains = watched_domains(watchlist)
    chosen, missing = slice_records(manifest, records, start, end)
    found, seen = observed_page_edges(chosen.drop("line_no"), domains, lenient=lenient)
    routed = route_edges_to_domains(found, domains)
    edges = routed.select("domain", domain_label(F.col("domain")).alias("label"), "src", "dst").checkpoint(eager=True)
    rejected = write_edges_by_domain(edges, output)
    return ExtractionResult(
        edges=edges,
        rejected=rejected,
        counters=counters_frame(records.sparkSession, seen),
        missing=missing,
    )


def crawl_archive_domain_links(
    manifest: DataFrame,
    files: DataFrame,
    watchlist: DataFrame,
    output: str,
    start: int = 0,
    end: int | None = None,
    lenient: bool = False,
) -> ExtractionResult:
    """:func:`crawl_domain_links` on the archive files themselves, ``files(path, content)``.

    Each file that manifest lines ``start..end`` name is read once.  Its records
    count up to its first damage; the same pass gives the edges, the counters and ``damaged``:
    ``(archive, records_read, error)`` for each file that ended early.
    ``missing`` are the listed paths without a file.
    """
    spark = files.sparkSession
    domains = watched_domains(watchlist)
    # Written first, so that Spark knows the list's size before it decides how to find the files.
    listed = run_folder(spark, "listed-archives")
    manifest_slice(manifest, start, end).write.parquet(listed)
    selected = spark.read.schema("path string, line_no long").parquet(listed)
    found, seen = scanned_page_edges(scan_stored_archives(files.join(selected, "path", "left_semi")), domains, lenient)
    found = found.checkpoint(eager=True)
    routed = route_edges_to_domains(found.where(F.col("damage").isNull()), domains)
    edges = routed.select("domain", domain_label(F.col("domain")).alias("label"), "src", "dst")
    return ExtractionResult(
        edges=edges,
        rejected=write_edges_by_domain(edges, output),
        counters=counters_frame(spark, seen),
        missing=selected.join(files.select("path"), "path", "left_anti"),
        damaged=found.where(F.col("damage").isNotNull()).select("damage.*"),
    )


def missing_archive_paths(result: ExtractionResult) -> list[str]:
    """The missing archive paths of a result, for logging (bounded by the manifest slice)."""
    if result.missing is None:
        return []
    return [r["path"] for r in result.missing.select("path").orderBy("path").collect()]


__all__ = ["ExtractionResult", "counters_frame", "crawl_archive_domain_links", "crawl_archive_host_links", "crawl_domain_links", "crawl_host_links", "missing_archive_paths", "slice_records"]
