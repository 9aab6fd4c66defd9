"""A Merkle manifest of a document table: one hash for all of it, and a proof for each document.

Every document is a leaf; its hash covers its columns.  The leaves of a source stand in the
order of ``doc_id``, and runs of ``FANOUT`` neighbours are hashed into one node, level by level,
until one node is left.  The sources' last nodes form one more tree, whose last node is the root.

A node's place in its level, read in digits of base ``FANOUT``, says where it belongs, so a
level is built by grouping the last digit away.  Each group keeps its nodes as nested structs.
Blocks of a fixed number of digits are nested, never a whole source: the roots of
the blocks are the nodes that the next blocks are made of.  At the end
the nested structs are taken apart again, which gives each leaf the hashes beside its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arachne.session import run_folder

#: Nodes hashed into one.
FANOUT = 16
#: Levels nested in one block, which thus holds up to ``FANOUT ** LEVELS`` leaves.
LEVELS = 3

_DIGIT = FANOUT.bit_length() - 1
_BLOCK = FANOUT**LEVELS

#: The columns that a leaf covers, in order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 of a document's columns: each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    parts = []
    for name in COVERED:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor repeats nothing before it."""
    out = run_folder(df.sparkSession, purpose)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, their position from 0 in their ``tree``.

    Rows are sorted by range, so a large tree lies in many parts; a part's rows are
    numbered from where the parts before it end.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    sorted_nodes = nodes.repartitionByRange(*by).sortWithinPartitions(*by)
    laid = _stored(sorted_nodes.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), "manifest-order")
    parts = laid.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("tree").orderBy("_part")) - F.col("_n")
    starts = parts.select(F.col("tree").alias("_tree"), F.col("_part").alias("_of"), (before - F.col("_first")).alias("_shift"))
    same = (F.col("_part") == F.col("_of")) & F.col("tree").eqNullSafe(F.col("_tree"))
    return laid.join(starts, same).withColumn("place", F.col("_row") + F.col("_shift")).select(*nodes.columns, "place")


def _nested(nodes: DataFrame) -> DataFrame:
    """One level up: ``nodes(tree, block, place, hash, held)`` with the last digit of ``place`` grouped away.

    A run of one node at place 0 is all that is left of its tree, and stays as it is.
    """
    node = F.struct(F.pmod("place", F.lit(FANOUT)).alias("digit"), "hash", "held")
    runs = nodes.groupBy("tree", "block", F.shiftright("place", _DIGIT).alias("place")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    last = (F.col("place") == 0) & (F.size("nodes") == 1)
    above = F.when(last, F.col("nodes")[0]["hash"]).otherwise(F.sha2(F.array_join("nodes.hash", ""), 256))
    return runs.select("tree", "block", "place", above.alias("hash"), F.struct(last.alias("last"), "nodes").alias("held"))


def _opened(nodes: DataFrame) -> DataFrame:
    """One level down: a row for each nested node, with the hashes to its left and right put before ``path``."""
    hashes = F.col("held.nodes.hash")
    beside = F.transform(
        "held.nodes",
        lambda node, i: F.struct(
            node["hash"].alias("hash"),
            node["held"].alias("held"),
            F.struct(F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"), F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), "").alias("right")).alias("step"),
        ),
    )
    path = F.when(F.col("held.last"), F.col("path")).otherwise(F.concat(F.array("_node.step"), "path"))
    return nodes.select("*", F.explode(beside).alias("_node")).select("tree", F.col("_node.hash").alias("hash"), F.col("_node.held").alias("held"), path.alias("path"), "subroot", "root")


def _proved(nodes: DataFrame, one_tree: bool) -> DataFrame:
    """``(tree, hash, held, path, subroot, root)`` for every one of ``nodes(tree, place, hash, held)``.

    ``path`` has the hashes to the left and right of the way up to the root, lowest level
    first; ``subroot`` is the last node of the tree, ``root`` that of the tree of all trees.
    """
    level = nodes.select("tree", F.shiftright("place", _DIGIT * LEVELS).alias("block"), "place", "hash", "held").repartition("tree", "block")
    for _ in range(LEVELS):
        level = _nested(level)
    blocks = _stored(level.drop("place"), "manifest-blocks")
    if (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        above = _proved(blocks.select("tree", F.col("block").alias("place"), "hash", F.col("block").alias("held")), one_tree)
        above = above.select("tree", F.col("held").alias("block"), "path", "subroot", "root")
    elif one_tree:
        above = None
    else:
        trees = _placed(blocks.select(F.lit(0).alias("tree"), "hash", F.col("tree").alias("held")), ["held"])
        above = _proved(trees, True).select(F.col("held").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("hash").alias("subroot"), "root")
    if above is None:
        none = F.array().cast("array<struct<left:string,right:string>>")
        level = blocks.select("tree", "held", none.alias("path"), F.col("hash").alias("subroot"), F.col("hash").alias("root"))
    else:
        # A block meets the path above it in a group of two rows, one of either kind.
        both = blocks.drop("hash").unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
        level = both.agg(*(F.any_value(c, F.lit(True)).alias(c) for c in ("held", "path", "subroot", "root")))
    for _ in range(LEVELS):
        level = _opened(level)
    return level


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its path give."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """``(doc_id, source, leaf, presented, path, subroot, root)`` for each row of ``docs``.

    ``docs`` has the columns in ``COVERED``; others are ignored, and any covered one may be null.
    ``path`` is the proof: an array of ``(left, right)``, the joined hashes on either side of
    the way from the leaf over ``subroot``, its source's last node, to ``root``.
    ``presented`` may give another leaf hash for a document, such as that of a received copy;
    ``folded(presented, path)`` equals ``root`` only if the copy is unchanged.

    Leaves stand in the order of ``doc_id``, null first, then of their hash, so repeated rows and
    repeated ids give the same root at every run.  An empty table has no rows and no root.
    """
    leaf = leaf_hash()
    held = F.struct("doc_id", (leaf if presented is None else presented).alias("presented"))
    leaves = docs.select(F.col("source").alias("tree"), leaf.alias("hash"), held.alias("held"))
    found = _proved(_placed(leaves, ["held.doc_id", "hash"]), False)
    return found.select("held.doc_id", F.col("tree").alias("source"), F.col("hash").alias("leaf"), "held.presented", "path", "subroot", "root")


#: A-Z to a-z, and nothing else.
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def audited_manifest(docs: DataFrame, every: int = 5) -> DataFrame:
    """The manifest with a trial of its proofs: ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``.

    For the documents whose CRC-32 of ``doc_id`` is divisible by ``every``, the proof is tried on a
    copy whose capitals A-Z are lower-cased.  It must fail (``verified`` is false) wherever that changes
    the text.  ``proof_sha256`` is the hash of all hashes of the path, joined from left to right.
    """
    tried = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0, F.lit(False))
    changed = leaf_hash(text=F.translate("text", _CAPITALS, _CAPITALS.lower()))
    proofs = manifest(docs, F.when(tried, changed).otherwise(leaf_hash()))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    rows = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded(F.col("presented"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
