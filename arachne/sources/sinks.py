"""Text sinks: ``(url,rank)`` lines, ``src<TAB>dst`` edge files, per-domain folders.

All writers fail when the output folder already exists (``errorifexists``),
write in parallel (one file per task, never a single reducer), and return the
rows they could not write so callers can report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line_breaking(c: Column) -> Column:
    """True when the text holds a tab, CR or LF, which would corrupt a line."""
    return c.rlike("[\\t\\r\\n]")


def _shortest_text_udf():
    """Formatter for whole Arrow arrays: shortest round-trip decimal of a double, no exponent.

    Java's ``Double.toString`` (behind ``cast(double as string)``) is not
    always the shortest round-trip form before JDK 19; Arrow's cast is.  Defined inside
    a factory so the executors need nothing but pyarrow to run it.
    """
    from decimal import Decimal

    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark.sql.functions import arrow_udf

    def shortest_text(values):
        text = pc.if_else(pc.is_nan(values), None, pc.cast(values, pa.string()))
        exponent = pc.fill_null(pc.match_substring(text, "e"), False)
        if pc.any(exponent).as_py():  # very large or small values only
            written = [f"{Decimal(t):f}" for t in text.filter(exponent).to_pylist()]
            text = pc.replace_with_mask(text, exponent, pa.array(written, pa.string()))
        whole = pc.invert(pc.match_substring_regex(text, r"[.n]"))
        return pc.if_else(whole, pc.binary_join_element_wise(text, ".0", ""), text)

    # Real types, not the postponed strings of this module, so Spark can read the hints.
    shortest_text.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return arrow_udf(shortest_text, "string")


def rank_text(rank: Column) -> Column:
    """Shortest decimal text of a double that parses back to it, without exponent.

    At least one digit follows the point: ``0.15``, ``1.0``, ``12.345``,
    ``10000000.0``, ``0.00015``.
    """
    return _shortest_text_udf()(rank)


def rank_lines(ranks: DataFrame, key: str = "url", rank: str = "rank") -> DataFrame:
    """``(key,rank)`` text lines, the key written unescaped."""
    return ranks.select(F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","), rank_text(F.col(rank)), F.lit(")")).alias("value"))


def write_ranks(ranks: DataFrame, folder: str, key: str = "url", rank: str = "rank") -> DataFrame:
    """Write ``(key,rank)`` lines into a new folder; returns the rows left out, whose key has a line break.

    Fails if the folder exists.
    """
    broken = F.coalesce(F.col(key).cast("string").rlike("[\\r\\n]"), F.lit(False))
    rank_lines(ranks.where(~broken), key, rank).write.mode("errorifexists").text(folder)
    return ranks.where(broken)


def unwritable_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges whose ends contain a tab, CR or LF and cannot be written as one line."""
    return edges.where(_line_breaking(F.col(src)) | _line_breaking(F.col(dst)))


def edge_lines(edges: DataFrame, src: str = "src", dst: str = "dst", keep: tuple[str, ...] = ()) -> DataFrame:
    """``src<TAB>dst`` lines of the writable edges; no quoting or escaping."""
    ok = ~(_line_breaking(F.col(src)) | _line_breaking(F.col(dst)))
    return edges.where(ok).select(*keep, F.concat(F.col(src).cast("string"), F.lit("\t"), F.col(dst).cast("string")).alias("value"))


def write_edges(edges: DataFrame, folder: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Write ``src<TAB>dst`` lines into a new folder; returns the edges left out.

    The files read back with the edge-list reader, including pairs with an
    empty source (line ``<TAB>dst``).
    """
    edge_lines(edges, src, dst).write.mode("errorifexists").text(folder)
    return unwritable_edges(edges, src, dst)


def write_edges_by_domain(
    edges: DataFrame, folder: str, domain: str = "domain", src: str = "src", dst: str = "dst", mode: str = "errorifexists"
) -> DataFrame:
    """Write one folder of ``src<TAB>dst`` lines per domain; returns the rows left out.

    Folders are ``<folder>/domain=<full domain text>`` (Hive-style partition
    folders, so domains sharing a label stay apart and a domain without a dot
    is fine).  Each task writes the domains it holds, so one large domain does
    not funnel through one writer.
    """
    edge_lines(edges, src, dst, keep=(domain,)).write.mode(mode).partitionBy(domain).text(folder)
    return unwritable_edges(edges, src, dst)


def read_edges_by_domain(spark, folder: str, domain: str = "domain") -> DataFrame:
    """Read back :func:`write_edges_by_domain` output as ``(domain, line)``."""
    df = (
        spark.read.schema(f"value string, {domain} string")
        .option("basePath", folder)
        .text(folder)
    )
    return df.select(domain, F.col("value").alias("line"))
