"""Near-duplicate documents: sketches, banding, and exact comparison of the candidates.

A document's set is its distinct five-word shingles.  Equal sets are merged at
once, so exact copies cost one row each.  The sketch throws the set's elements
into bins in rounds; later rounds fill only what earlier ones left empty, and
the last rounds reach each bin in turn, so every coordinate is filled even
for the shortest text.  Sets that agree on a whole band of coordinates become
candidates.  Candidates are grouped, their texts fetched once and compressed, and each group's
sets are compared in full: no link rests on a sketch.

Groups stay bounded.  A cluster of candidates of up to ``GROUP`` sets is one
group.  In a larger cluster each set is first compared with the lowest set that it shares
a bucket with, in blocks that each get a copy of that set.  This alone joins most near copies
of one text.  After that only buckets whose sets are not yet all joined are compared,
in pairs of blocks, and blocks of sets that are already joined don't meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.llm.components import components
from arachne.llm.repeats import packing, unpacked
from arachne.llm.words import hashed, lists, map_slices, mixed, texts, type_of, window_hashes
from arachne.session import checkpoint_root

SHINGLE = 5
#: Share of two sets' union, in percent, that they must have in common.
ALIKE = 75
BINS = 128
#: Coordinates per band; at the limit of ``ALIKE``, all bands miss a pair about once in 200,000.
BAND = 4
#: Sets compared at once.
GROUP = 500

_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Hashes of a text's distinct shingles; of its whole word sequence if it is shorter than one."""
    words = hashed(text.lower().split())
    return np.unique(window_hashes(words, min(SHINGLE, max(1, len(words)))))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """``BINS`` coordinates for each set; an empty set has none filled."""
    out = np.full((len(sets), BINS), _EMPTY)
    flat = out.reshape(-1)
    items = np.concatenate([np.empty(0, np.uint64), *sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * BINS):
        if not len(items):
            break
        drawn = mixed((items ^ np.uint64(turn + 1)) * _STEP)
        at = (drawn % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, row * BINS + at, (np.uint64(turn) << np.uint64(55)) | (drawn >> np.uint64(9)))
        open_rows = (out == _EMPTY).any(axis=1)[row]
        items, row = items[open_rows], row[open_rows]
    return out


def _sketched():
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(t) for t in texts(batch)]
        coordinates = sketches(sets).reshape(len(sets), BINS // BAND, BAND)
        bands = np.broadcast_to(np.arange(BINS // BAND, dtype=np.uint64), coordinates.shape[:2])
        for k in range(BAND):
            bands = mixed(bands * _STEP + coordinates[:, :, k])
        keys = [[int(mixed(s * _STEP + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for k in (1, 2)]
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(k, pa.int64()) for k in keys)]
        columns.append(lists(bands.reshape(-1).view(np.int64), [BINS // BAND] * len(sets)))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return rows


def linked(ids: list[int], sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest index of a set that it is linked with, directly or through others; equal ids are linked."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    row = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    shared = times[item] > 1
    row, column = row[shared], column[item[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    alike = 100.0 * common >= ALIKE * (sizes[:, None] + sizes[None, :] - common)
    alike |= np.equal.outer(ids, ids)
    label = np.arange(n)
    while True:
        lower = np.where(alike, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group and document in; an edge from each document to the first that it is linked with in its group out."""

    def edges(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        first = linked(ids, sets) if len(sets) > 1 else np.zeros(len(sets), np.int64)
        pairs = sorted({(ids[i], ids[j]) for i, j in enumerate(first) if ids[i] != ids[j]})
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    group, ids, sets = None, [], []
    for batch in batches:
        for key, doc, text in zip(batch.column("group").to_pylist(), batch.column("rep").to_pylist(), unpacked(batch), strict=True):
            if key != group:
                yield edges(ids, sets)
                group, ids, sets = key, [], []
            ids.append(doc)
            sets.append(shingles(text))
    yield edges(ids, sets)


def _links(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(a, b)``: for each group of ``groups(rep, group)``, edges from what is linked in it to the lowest that it is linked with."""
    found = groups.join(candidates, "rep").select("group", "rep", "packed")
    return found.repartition("group").sortWithinPartitions("group", "rep").mapInArrow(_compared, "a long, b long")


def starred(buckets: DataFrame) -> DataFrame:
    """``(rep, group)``: each set with the lowest set it shares a bucket with, ``GROUP`` of them at a time."""
    near = buckets.groupBy("rep").agg(F.min("low").alias("low"))
    blocks = near.groupBy("low").agg(F.ceil(F.count("*") / GROUP).alias("blocks")).checkpoint()
    block = F.xxhash64(F.lit("star"), "low", "block").alias("group")
    # A set that is lowest in its own buckets goes to all blocks, any other to one.
    each = near.where(F.col("rep") != F.col("low")).join(blocks, "low").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    lowest = blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return each.select("rep", block).unionByName(lowest.select(F.col("low").alias("rep"), block))


def unsettled(buckets: DataFrame, joined: DataFrame) -> DataFrame:
    """``(rep, group)``: blocks of each bucket that together meet every two sets not in one component of ``joined``."""
    named = buckets.join(joined.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    parts = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where(F.col("most") < F.col("n")).checkpoint()
    half = GROUP // 2
    inside, outside = F.ceil(F.col("most") / half), F.ceil((F.col("n") - F.col("most")) / half)
    open_rows = named.join(main.select("band", "main", inside.alias("inside"), outside.alias("outside")), "band")
    # Blocks below ``outside`` hold the sets beside the largest component, the others that component.
    settled = F.col("component") == F.col("main")
    own = F.when(settled, F.col("outside") + F.pmod(F.xxhash64("rep"), "inside")).otherwise(F.pmod(F.xxhash64("rep"), "outside"))
    last = F.when(settled, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    met = open_rows.select("rep", "band", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    return met.select("rep", F.xxhash64(F.lit("bucket"), "band", F.least("own", "other"), F.greatest("own", "other")).alias("group"))


def _joined(members: DataFrame, buckets: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, component)``: the candidates that are linked with others, and the lowest that each is linked with, directly or through others."""
    # Later steps read only the candidates' texts, so that all documents are shuffled once.
    texts_of = map_slices(docs, packing, "doc_id long, packed binary").withColumnRenamed("doc_id", "rep")
    candidates = texts_of.join(members.select("rep"), "rep", "left_semi").checkpoint()
    # The counts are written first here and above: the join with them can then split a frequent key.
    sizes = members.groupBy("component").agg(F.count("*").alias("n")).checkpoint()
    sized = members.join(sizes, "component").checkpoint()
    # A small cluster is one group, so the edges found in it are already its components.
    small = _links(sized.where(F.col("n") <= GROUP).select("rep", F.xxhash64(F.lit("cluster"), "component").alias("group")), candidates)
    small = small.checkpoint().select(F.col("a").alias("id"), F.col("b").alias("component"))
    if not sizes.where(F.col("n") > GROUP).head(1):
        return small
    large = buckets.join(sized.where(F.col("n") > GROUP).select("rep"), "rep").checkpoint()
    joined = components(_links(starred(large), candidates))
    more = _links(unsettled(large, joined), candidates).checkpoint()
    if more.head(1):
        joined = components(more.unionByName(joined.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    return small.unionByName(joined)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Words are lower-cased (A-Z) runs without ASCII white space.  Documents link
    if their sets share at least ``ALIKE`` percent of their union;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` says whether it is the row's own.  A null or wordless text has an
    empty set and no links.  A row without ``doc_id`` is never linked, has no
    component and is kept.  Repeated rows get equal results.  Other columns are
    ignored; ``doc_id`` must be an integer type.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = map_slices(docs, _sketched, f"doc_id {type_of(docs, 'doc_id')}, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    sets = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    first = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    distinct = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")).select("rep", F.explode("bands").alias("band"))
    lowest = distinct.groupBy("band").agg(F.min("rep").alias("low"), F.count("*").alias("n")).where("n > 1").select("band", "low")
    buckets = distinct.join(lowest, "band").checkpoint()
    members = components(buckets.select(F.col("rep").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "rep").checkpoint()
    joined = _joined(members, buckets, docs).withColumnRenamed("id", "rep")
    named = first.join(joined, "rep", "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("_component"))
    out = rows.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("_component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
