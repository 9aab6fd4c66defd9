"""Readers for text edge lists, numeric arc files and name-first vertex indexes.

Paths are Hadoop URIs (local, HDFS, S3), read with ``spark.read.text`` so the
files split across tasks.  Every reader that can meet a bad line returns the
good rows and a quarantine of the bad ones instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.functions.tokens import edge_tokens, field_tokens, parse_long


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of ``path`` as ``(file, line)``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def drop_malformed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep lines holding at least two whitespace-separated tokens.

    Tokens follow Java's ``split("\\s+")``: ASCII whitespace only, trailing
    empty tokens dropped, a leading run giving an empty first token.  ``#``
    starts no comment.
    """
    return lines.where(F.size(edge_tokens(F.col(line))) >= 2)


def parse_edge_list(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst)`` string pairs from edge-list lines: tokens 1 and 2, rest ignored.

    Lines with fewer than two tokens give nothing; case and Unicode are kept
    as they are.  Columns named in ``keep`` are carried along.
    """
    tokens = edge_tokens(F.col(line))
    return (
        lines.select(*keep, tokens.alias("_t"))
        .where(F.size("_t") >= 2)
        .select(*keep, F.col("_t")[0].alias("src"), F.col("_t")[1].alias("dst"))
    )


def read_edge_list(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Edge-list files as ``(src, dst)`` string pairs."""
    return parse_edge_list(read_lines(spark, path))


def _source_of(lines: DataFrame) -> list[str]:
    """The column that names the lines' file, if there is one."""
    return [c for c in lines.columns if c == "file"]


def parse_numeric_edges(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Numeric arcs from text lines: ``(arcs(src_id, dst_id), quarantine)``.

    Empty lines and lines starting with ``#`` are skipped.  Other lines are
    split at whitespace runs and the first two tokens read as 64-bit integers;
    a line that does not give two integers goes to the quarantine with its
    text, and its ``file`` if ``lines`` name one.  Parallel arcs and self-loops are kept.
    """
    body = lines.where((F.col(line) != "") & ~F.col(line).startswith("#"))
    tokens = edge_tokens(F.col(line))
    source = _source_of(lines)
    parsed = body.select(
        *source,
        F.col(line).alias("line"),
        parse_long(F.get(tokens, 0)).alias("src_id"),
        parse_long(F.get(tokens, 1)).alias("dst_id"),
    )
    good = F.col("src_id").isNotNull() & F.col("dst_id").isNotNull()
    return parsed.where(good).select("src_id", "dst_id"), parsed.where(~good).select(*source, "line")


def read_numeric_edges(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Numeric arc files as ``(arcs, quarantine)``; see :func:`parse_numeric_edges`."""
    return parse_numeric_edges(read_lines(spark, path))


def parse_vertex_index(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Name-first index lines ``name<ws>id`` as ``(index(vertex_id, url), quarantine)``.

    Each line is split at every single whitespace character; field 1 is the
    name, field 2 must be a decimal 64-bit id, further fields are ignored.  A
    line whose id is missing or not an integer goes to the quarantine, with its
    ``file`` if ``lines`` name one.
    """
    fields = field_tokens(F.col(line))
    source = _source_of(lines)
    parsed = lines.select(
        *source,
        F.col(line).alias("line"),
        F.get(fields, 0).alias("url"),
        parse_long(F.get(fields, 1)).alias("vertex_id"),
    )
    good = F.col("vertex_id").isNotNull()
    return parsed.where(good).select("vertex_id", "url"), parsed.where(~good).select(*source, "line")


def read_vertex_index(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Vertex index files as ``(index, quarantine)``; see :func:`parse_vertex_index`."""
    return parse_vertex_index(read_lines(spark, path))
