"""Gzipped WAT archives and the manifest that lists them.

An archive is a sequence of gzip members of one or more WARC records each::

    WARC/1.0\\r\\n
    <Header>: <value>\\r\\n ...
    \\r\\n
    <payload>\\r\\n\\r\\n

Gzip is not splittable, so each file is read by one task and the number of
files bounds the parallelism.  The scan is a custom reader (``mapInArrow``
over the files): it frames records by their ``Content-Length``, numbers
them within their file, and turns a damaged member into a report row instead
of a failed job, none of which the line-oriented text source can do.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.operators.ordering import with_positions

RECORD_SCHEMA = (
    "archive string, record_no long, warc_type string, record_id string, content_type string, "
    "content_length long, payload string, damaged string"
)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().toString()


def list_archive_files(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """Files under ``paths`` (files, folders or globs), as qualified URIs, on the driver.

    This is the file listing any file source does before planning; it is
    bounded by the number of archives, not their size.
    """
    out = []
    for given in [paths] if isinstance(paths, str) else paths:
        p = spark._jvm.org.apache.hadoop.fs.Path(given)
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        for st in fs.globStatus(p) or []:
            if st.isDirectory():
                it = fs.listFiles(st.getPath(), True)
                while it.hasNext():
                    f = it.next().getPath()
                    if not f.getName().startswith(("_", ".")):
                        out.append(f.toUri().toString())
            else:
                out.append(st.getPath().toUri().toString())
    return sorted(dict.fromkeys(out))


def _archive_reader():
    """``read(source)`` and ``open_file(uri)`` for the tasks.

    Defined inside a factory so that executors need only the standard
    library and pyarrow.
    """
    import zlib

    import pyarrow as pa
    from pyarrow import fs as pafs

    schema = pa.schema(
        [("archive", pa.string()), ("record_no", pa.int64()), ("warc_type", pa.string()), ("record_id", pa.string()),
         ("content_type", pa.string()), ("content_length", pa.int64()), ("payload", pa.string()), ("damaged", pa.string())]
    )
    step, batch_rows, batch_bytes = 1 << 18, 512, 1 << 24

    def open_file(uri):
        if uri.startswith("file:"):
            return pafs.LocalFileSystem().open_input_stream("/" + uri[len("file:"):].lstrip("/"), compression=None)
        filesystem, path = pafs.FileSystem.from_uri(uri)
        return filesystem.open_input_stream(path, compression=None)

    def inflated(source):
        """What the gzip members hold, up to the first damaged byte; raises there."""
        member, inside = zlib.decompressobj(31), False
        while data := source.read(step):
            while data:
                before, inside = member.copy(), True
                try:
                    out = member.decompress(data)
                except zlib.error:
                    # The step's output is lost with the error: repeat it byte by byte.
                    for at in range(len(data)):
                        yield before.decompress(data[at : at + 1])
                    raise
                yield out
                data = member.unused_data
                if member.eof:
                    member, inside = zlib.decompressobj(31), False
        if inside:
            raise EOFError("the last gzip member is cut short")

    def framed(chunks):
        """``(headers, payload)`` of each record as soon as it is complete; raises at the first damage."""
        held, at = bytearray(), 0
        for chunk in chunks:
            held += chunk
            while True:
                if not b"WARC/1.0\r\n".startswith(held[at : at + 10]):
                    raise ValueError("a record does not start with a WARC/1.0 line")
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                head = held[at:end].decode("utf-8", "replace").split("\r\n")
                headers = dict(line.partition(": ")[::2] for line in head[1:])
                length = headers.get("Content-Length", "")
                if not length.isdecimal():
                    raise ValueError("a record has no Content-Length")
                body = end + 4
                if len(held) < body + int(length) + 4:
                    break
                yield headers, bytes(held[body : body + int(length)])
                at = body + int(length) + 4
            del held[:at]
            at = 0
        if held:
            raise EOFError("the archive ends inside a record")

    def rows(name, source):
        """A row per record; last, if the archive is damaged, one that says so."""
        number = 0
        try:
            for headers, body in framed(inflated(source)):
                yield (name, number, headers.get("WARC-Type"), headers.get("WARC-Record-ID"), headers.get("Content-Type"),
                       len(body), body.decode("utf-8", "replace"), None)
                number += 1
        except (EOFError, OSError, ValueError, zlib.error) as damage:
            yield (name, number, None, None, None, None, None, f"{type(damage).__name__}: {damage}")

    def read(name, source):
        """Batches of rows of one archive."""
        made, size = [], 0
        for row in rows(name, source):
            made.append(row)
            size += row[5] or 0
            if len(made) >= batch_rows or size >= batch_bytes:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    return read, open_file


def _listed_files_reader():
    read, open_file = _archive_reader()

    def run(batches):
        for batch in batches:
            for uri, name in zip(batch.column("uri").to_pylist(), batch.column("archive").to_pylist()):
                with open_file(uri) as source:
                    yield from read(name, source)

    return run


def _stored_files_reader():
    import io

    read, _ = _archive_reader()

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                yield from read(name.as_py(), io.BytesIO(content.as_buffer()))

    return run


def scan_stored_archives(files: DataFrame) -> DataFrame:
    """:func:`scan_wat_archives` for archives held in a table ``files(path, content)``; ``archive`` is the path."""
    return files.select("path", "content").mapInArrow(_stored_files_reader(), RECORD_SCHEMA)


def scan_wat_archives(spark: SparkSession, paths: str | list[str], base_uri: str | None = None) -> DataFrame:
    """One row per record of every archive file, plus one report row per damaged file.

    Each file is read by its own task (gzip is not splittable), streaming
    record by record: the ``Content-Length`` header frames each payload, so
    the payload text may contain anything.  A file ends at its first damage: a
    member that is not gzip, a record without its ``WARC/1.0`` line, or one cut
    short.  All records complete before it are kept, also those in the same
    member, and a row with ``damaged`` set (and ``record_no`` = records read) reports it.
    """
    files = list_archive_files(spark, paths)
    prefix = None
    if base_uri is not None:
        prefix = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", qualified(spark, base_uri)).rstrip("/") + "/"

    def name_of(uri: str) -> str:
        bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri)
        return bare[len(prefix):] if prefix and bare.startswith(prefix) else uri

    listing = spark.createDataFrame([(u, name_of(u)) for u in files], "uri string, archive string")
    listing = listing.repartition(max(1, len(files)))
    return listing.mapInArrow(_listed_files_reader(), RECORD_SCHEMA)


def damages(scan: DataFrame) -> DataFrame:
    """``(archive, records_read, error)`` for each file of an archive scan that ended early."""
    return scan.where(F.col("damaged").isNotNull()).select("archive", F.col("record_no").alias("records_read"), F.col("damaged").alias("error"))


def read_wat_archives(
    spark: SparkSession, paths: str | list[str], base_uri: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Archive files as ``(records, damaged)``.

    ``records``: ``archive`` (the file path, relative to ``base_uri`` when
    given), ``record_no`` (0-based position in the file), ``warc_type``,
    ``record_id``, ``content_type`` (null without the header),
    ``content_length`` and ``payload`` (UTF-8 text).  ``damaged``:
    ``(archive, records_read, error)`` for files that ended in a damaged
    member or a truncated record.  Both come from one lazy scan; persist or
    checkpoint it with :func:`scan_wat_archives` when both are needed at scale.
    """
    scan = scan_wat_archives(spark, paths, base_uri)
    return scan.where(F.col("damaged").isNull()).drop("damaged"), damages(scan)


def manifest_slice(manifest: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Manifest lines ``start..end`` (0-based ranks in ``line_no`` order, inclusive).

    Returns ``(path, line_no)`` with each path once, at the smallest selected
    ``line_no``.  A slice past the last line ends at the last line.
    """
    ranked = with_positions(manifest.select("line_no", "path"), [F.col("line_no")], out="_rank")
    sel = ranked.where(F.col("_rank") >= start + 1)
    if end is not None:
        sel = sel.where(F.col("_rank") <= end + 1)
    return sel.groupBy("path").agg(F.min("line_no").alias("line_no"))


def records_in_slice(records: DataFrame, selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the selected archives with their ``line_no``, and the paths without records.

    ``records`` is a record table with an ``archive`` column (the archive
    path).  Spark broadcasts the slice's path list if its size allows, and else
    adaptive execution splits skewed archives of the shuffle join.
    """
    paths = selected.withColumnRenamed("path", "archive")
    chosen = records.join(paths, "archive")
    present = records.select(F.col("archive").alias("path")).distinct()
    missing = selected.join(present, "path", "left_anti")
    return chosen, missing


def read_manifest_range(
    spark: SparkSession, manifest: DataFrame, start: int, end: int | None, base_uri: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives that manifest lines ``start..end`` name, as one input.

    Paths are resolved under ``base_uri``.  Returns ``(records, damaged)`` as
    :func:`read_wat_archives`; the path list (bounded by the slice) is the
    only thing gathered on the driver, as for any file listing.
    """
    selected = manifest_slice(manifest, start, end).orderBy("line_no").collect()
    paths = [f"{base_uri.rstrip('/')}/{r['path']}" for r in selected]
    if not paths:
        raise ValueError("the manifest slice selects no archive")
    return read_wat_archives(spark, paths, base_uri=base_uri)
