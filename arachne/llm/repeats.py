"""Passages that occur more than once in a corpus, found without comparing documents with each other.

A window is a fixed number of consecutive items (bytes or words).  Each window
names an anchor, its short run of items with the smallest hash, so equal
windows name equal anchors, and neighbouring windows mostly share one.  Only anchors that
occur more than once are followed up: the stretch of text whose windows name
such an anchor is sent to where that anchor is compared: as a hash where the
anchor's stretches are all equal, and as text where they differ.  There, equal stretches
are settled at once, and the others are searched for windows in common, by a method
that the kind of window names.

Work is spread by anchor.  Equal stretches are merged before they are sent, so a
passage copied into very many documents sends its different surroundings, not its copies.
An anchor with very many stretches that differ, such as a short footer's, is not compared in one place: each
of its windows is sent as a hash to a place of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from arachne.llm.words import map_slices, mixed, texts, type_of

#: Items compared at once, unless a single anchor has more.
TOGETHER = 1_000_000
#: Anchors with more stretches than this, not all equal, are compared window by window.
MANY = 10_000

#: Bits left out of the hashes of anchors and stretches, which are most of what is shuffled; 48 are left.
_CUT = np.uint64(16)

_PLACE = np.uint64(30)
_PLACES = np.uint64((1 << 30) - 1)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Windows:
    """What a window is made of.

    ``grams`` gives a hash for each run of ``gram`` items of a text, ``cut`` the bytes of
    items ``a`` to ``b``, and ``codes`` one number per item of such bytes.  ``repeats``
    takes the codes of several stretches and the size, and gives for each
    where windows start that repeat.
    """

    size: int
    gram: int
    split: Callable[[bytes], object]
    grams: Callable[[object], np.ndarray]
    cut: Callable[[object, int, int], bytes]
    codes: Callable[[bytes], np.ndarray]
    repeats: Callable[[list[np.ndarray], int], list[np.ndarray]]
    #: Whether a first occurrence counts as repeated too.
    first_too: bool


def stretches(kind: Windows, items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window, end (exclusive) and content hash of each run of windows that share an anchor; last, each window's hash."""
    grams = kind.grams(items)
    width = kind.size - kind.gram + 1
    least = ((grams >> _PLACE) << _PLACE) | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    if not len(least):
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    place = (least & _PLACES).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    end = np.append(first[1:], len(place))
    # All windows of a stretch hold the anchor, so its first and last one cover it.
    windows, have = grams, kind.gram
    while have < kind.size:
        step = min(have, kind.size - have)
        windows = mixed(windows[:-step] * _ODD + windows[step:])
        have += step
    content = mixed(mixed(windows[first] * _ODD + windows[end - 1]) + (end - first).astype(np.uint64))
    return (grams[place[first]] >> _CUT).view(np.int64), first, end, (content >> _CUT).view(np.int64), windows.view(np.int64)


def _runs(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal stretches covered by windows from sorted ``starts``."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + size).tolist(), strict=True))


def _compare(kind: Windows):
    """Stretches sorted by anchor, document and place in; repeated runs ``(doc_id, copy, from, to)`` out."""
    names = ["doc_id", "copy", "start", "end"]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: list[tuple] = []  # of anchors with several surroundings
        size, anchor = 0, None
        seen: dict[bytes, list] = {}  # of the current anchor: where each surrounding came first, and whether again
        found: list[tuple] = []

        def close() -> None:
            nonlocal size
            if kind.first_too:
                found.extend((*first[:3], first[2] + first[3]) for first in seen.values() if first[4])
            if len(seen) > 1:
                open_parts.extend((first, part) for part, first in seen.items())
                size += sum(first[3] for first in seen.values())

        def settle() -> None:
            nonlocal size
            if open_parts:
                for (first, _), starts in zip(open_parts, kind.repeats([kind.codes(p) for _, p in open_parts], kind.size), strict=True):
                    found.extend((first[0], first[1], first[2] + a, first[2] + b) for a, b in _runs(starts, kind.size))
            open_parts.clear()
            size = 0

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "doc_id", "copy", "start", "length", "part", "again")]
            for key, doc, copy, start, length, part, again in zip(*columns, strict=True):
                if part is None:  # its sender saw equal stretches before it
                    found.append((doc, copy, start, start + length))
                    continue
                if key != anchor:
                    close()
                    anchor, seen = key, {}
                    if size >= TOGETHER:
                        settle()
                first = seen.setdefault(part, [doc, copy, start, length, None])
                if first[4] is None:
                    first[4] = again
                elif kind.first_too or (doc, start) != (first[0], first[2]):
                    first[4] = True
                    found.append((doc, copy, start, start + length))
            yield out(found)
            found.clear()
        close()
        settle()
        yield out(found)

    return compare


def packing():
    """Texts compressed for the shuffle; null stays null."""
    packer = ZstdCompressor(level=1)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [None if t is None else packer.compress(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return rows


def unpacked(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch with a ``packed`` column; null becomes empty."""
    reader = ZstdDecompressor()
    return [b"" if t is None else reader.decompress(t) for t in batch.column("packed").to_pylist()]


def repeated_runs(docs: DataFrame, kind: Windows) -> DataFrame:
    """For each row of ``docs(doc_id, text)``, ``runs``: where windows of its text repeat, as ``(copy, start, end)``.

    The text comes back as ``packed``, for :func:`unpacked`.  Runs may touch or overlap.  ``copy`` is the hash of the text they belong to,
    for the case that several rows share a ``doc_id``.  Null if there are none.
    """
    doc_id = type_of(docs, "doc_id")
    names = ["anchor", "doc_id", "copy", "start", "length", "part", "again"]

    def anchors():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            each = [stretches(kind, kind.split(t)) for t in texts(batch)]
            owner = pa.array(np.repeat(np.arange(len(each)), [len(x[0]) for x in each]))
            hashes, starts, contents = (np.concatenate([np.empty(0, np.int64), *(x[k] for x in each)]) for k in (0, 1, 3))
            columns = [pa.array(hashes), batch.column("doc_id").take(owner), pa.array(starts, pa.int32()), pa.array(contents)]
            return pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "content"])

        return rows

    def parts():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            made: list[list] = []
            heads: dict[tuple, list] = {}  # the first of equal stretches; it alone is sent with its content
            docs = zip(unpacked(batch), *(batch.column(c).to_pylist() for c in ("doc_id", "equal", "unequal", "many")), strict=True)
            for text, doc, equal, unequal, many in sorted(docs, key=lambda row: (row[1] is not None, row[1] or 0)):
                items, copy = kind.split(text), np.uint64(xxh3_64_intdigest(text)).view(np.int64)
                hashes, first, end, content, windows = stretches(kind, items)
                differ = np.isin(first, unequal)
                if many:
                    # Each window is a stretch of its own, whose copies are all equal.
                    alone = np.flatnonzero(np.repeat(np.isin(first, many), end - first))
                    used = differ | np.isin(first, equal)
                    order = np.argsort(np.concatenate([first[used], alone]))
                    hashes, content = (np.concatenate([x[used], windows[alone]])[order] for x in (hashes, content))
                    differ = np.concatenate([differ[used], np.zeros(len(alone), bool)])[order]
                    first, end = np.concatenate([first[used], alone])[order], np.concatenate([end[used], alone + 1])[order]
                    equal = first
                settled = None  # the latest run of stretches known to repeat
                for i in np.flatnonzero(differ | np.isin(first, equal)).tolist():
                    a, b = int(first[i]), int(end[i]) + kind.size - 1
                    row = [int(hashes[i]), doc, int(copy), a, b - a, None, False]
                    head = heads.setdefault((row[0], int(content[i])), row)
                    if head is row or (head[1], head[3]) == (doc, a):
                        row[5] = kind.cut(items, a, b) if differ[i] else content[i].tobytes()
                    else:
                        head[6] = True
                        if settled and a <= settled[3] + settled[4]:
                            settled[4] = b - settled[3]
                            continue
                        settled = row
                    made.append(row)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array([m[k] for m in made], t) for k, t in enumerate(types)], names)

        return rows

    every = map_slices(docs, anchors, f"anchor long, doc_id {doc_id}, start int, content long")
    counted = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike"))
    path = F.when(F.col("alike"), "equal").when(F.col("n") > MANY, "many").otherwise("unequal").alias("path")
    # Joined by a key of its own: both sides are then shuffled for the join, and adaptive execution can split a frequent anchor.
    key = F.bitwise_not("anchor").alias("key")
    again = counted.where("n > 1").select(key, path)
    marks = every.select(key, "doc_id", "start").join(again, "key").groupBy(F.col("doc_id").alias("_doc")).agg(
        *(F.collect_set(F.when(F.col("path") == name, F.col("start"))).alias(name) for name in ("equal", "unequal", "many"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc"))
    packed = map_slices(docs, packing, f"doc_id {doc_id}, packed binary")
    followed = packed.join(marks, same).select("doc_id", "packed", "equal", "unequal", "many")
    sent = map_slices(followed, parts, "anchor long, doc_id long, copy long, start long, length long, part binary, again boolean")
    place = F.when(F.col("part").isNull(), F.hash("doc_id", "copy").cast("long")).otherwise(F.col("anchor"))
    found = sent.repartition(place).sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_compare(kind), "doc_id long, copy long, start long, end long")
    runs = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("copy", "start", "end")).alias("runs"))
    return packed.join(runs, same, "left").select("doc_id", "packed", "runs")


def merged(runs: list[dict] | None, text: bytes) -> list[tuple[int, int]]:
    """The maximal runs that belong to this text, in order."""
    copy = int(np.uint64(xxh3_64_intdigest(text)).view(np.int64))
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in runs or () if r["copy"] == copy):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
