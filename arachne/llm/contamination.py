"""Benchmark items inside training documents, copied or edited.

An item counts as found when its best alignment with a document (Smith-Waterman
over words) reaches a share of a full match.  Aligning everything with
everything is avoided without losing a match: an alignment that good keeps many
neighbouring matched words with at most one edit between them, so item and
document share that many word pairs at distance one or two, close together.
Only documents that share enough of an item's pairs are aligned with it.
Items of one or two words are looked up as they are.

The items' pairs are sent to every task, so each document is read once and
nothing but the finds is shuffled.  A large benchmark is searched in parts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.llm.licenses import license_words
from arachne.llm.words import hashed, map_slices, mixed, texts, type_of, window_hashes

#: Items of fewer words must stand in a document whole: half of them is any common word.
ALIGNED = 3
#: Characters of benchmark text searched for in one pass over the documents; their pairs take about 10 bytes for each.
TOGETHER = 10_000_000

MATCH, MISS, GAP = 2.0, -1.0, -1.0

_ODD = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation, so that shouting or new punctuation hides no copy."""
    return license_words(text.decode("utf-8", "replace").lower().encode())


def aligned(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its share of a full match, and where it ends in ``text``."""
    if not len(item) or not len(text):
        return 0.0, 0
    slope = GAP * np.arange(len(text))
    above, best, end = np.zeros(len(text)), 0.0, 0
    for word in item:
        straight = np.concatenate([[0.0], above[:-1]]) + np.where(text == word, MATCH, MISS)
        row = np.maximum(np.maximum(straight, above + GAP), 0.0)
        above = np.maximum.accumulate(row - slope) + slope
        if above.max() > best:
            best, end = float(above.max()), int(above.argmax())
    return best / (MATCH * len(item)), end


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word pairs at distance one and two, and the place of each pair's first word."""
    near, far = (mixed(words[:-d] * _ODD + words[d:]) for d in (1, 2))
    return np.concatenate([near, far]), np.concatenate([np.arange(len(near)), np.arange(len(far))])


@dataclass(frozen=True)
class Items:
    """Benchmark items, and an index of the word pairs that give them away.

    With ``m`` matched words and ``e`` edits, an alignment of an ``n``-word item
    reaches ``least`` if ``2m - e >= 2 * least * n``.  Of its ``m - 1`` steps from one
    matched word to the next, those with two edits or more use up ``e``, so at least
    ``least * n - 1`` have one or none, and each is a shared pair.  It covers
    at most ``(3 - 2 * least) * n`` words of the document.

    Half of these pairs are asked for, which allows to leave out as many of the item's
    most frequent pairs and still meet every alignment.
    """

    words: list[np.ndarray]
    #: Sorted pair hashes with the item and place each belongs to, and a table of the hashes' first bits.
    pairs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray
    #: Per item: shared pairs asked for, and the words of a document they lie within.
    needed: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, words: list[np.ndarray], least: float) -> Items:
        sizes = np.array([len(w) for w in words], np.int64)
        sure = np.array([max(0, math.ceil(least * n - 1e-9) - 1) for n in sizes.tolist()], np.int64)
        needed = (sure + 1) // 2
        none = (np.empty(0, np.uint64), np.empty(0, np.int64))
        each = [_pairs(w) for w in words] or [none]
        pairs, place = (np.concatenate([x[k] for x in each]) for k in (0, 1))
        item = np.repeat(np.arange(len(words)), [len(x[0]) for x in each][: len(words)])
        _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
        starts = np.cumsum(sizes - 1) - (sizes - 1)
        common = np.bincount(starts[item] + place, times[which], int((sizes - 1).sum()))
        owner = np.repeat(np.arange(len(words)), sizes - 1)
        order = np.lexsort((common, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - starts[owner]
        kept = rank[starts[item] + place] < (sizes - 1 - sure + needed)[item]
        pairs, item, place = pairs[kept], item[kept], place[kept]
        order = np.argsort(pairs, kind="stable")
        present = np.zeros(1 << (len(pairs).bit_length() + 4), bool)
        present[cls._first_bits(pairs, present)] = True
        reach = np.ceil((3 - 2 * least) * sizes).astype(np.int64) + 1
        return cls(words, pairs[order], item[order], place[order], present, needed, reach)

    @staticmethod
    def _first_bits(pairs: np.ndarray, present: np.ndarray) -> np.ndarray:
        return pairs >> np.uint64(65 - len(present).bit_length())

    def near(self, text: np.ndarray) -> np.ndarray:
        """The items that may align with a text: all that do, and few others."""
        always = np.flatnonzero(self.needed == 0)
        pairs, at = _pairs(text)
        maybe = self.present[self._first_bits(pairs, self.present)]
        pairs, at = pairs[maybe], at[maybe]
        first = np.searchsorted(self.pairs, pairs)
        times = np.searchsorted(self.pairs, pairs, "right") - first
        if not times.any():
            return always
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place, at = self.item[hit], self.place[hit], np.repeat(at, times)
        enough = (np.bincount(item, minlength=len(self.words)) >= self.needed)[item]
        if not enough.any():
            return always
        item, place, at = item[enough], place[enough], at[enough]
        # Stretches of twice the reach that overlap by half: each alignment lies within one of them.
        stretch = at // self.reach[item]
        item, stretch, place = np.tile(item, 2), np.concatenate([stretch, stretch + 1]), np.tile(place, 2)
        order = np.lexsort((place, stretch, item))
        item, stretch, place = item[order], stretch[order], place[order]
        new = np.append(True, (item[1:] != item[:-1]) | (stretch[1:] != stretch[:-1]))
        distinct = new | np.append(True, place[1:] != place[:-1])
        first = np.flatnonzero(new)
        shared = np.add.reduceat(distinct.astype(np.int64), first)
        return np.union1d(item[first][shared >= self.needed[item[first]]], always)


@dataclass(frozen=True)
class ShortItems:
    """Benchmark items of one or two words, by the hash of the whole item."""

    #: For one and for two words: the items' sorted hashes, and the number of each item.
    known: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, words: list[np.ndarray]) -> ShortItems:
        known = []
        for size in range(1, ALIGNED):
            number = np.array([i for i, w in enumerate(words) if len(w) == size], np.int64)
            whole = np.concatenate([np.empty(0, np.uint64), *(window_hashes(words[i], size) for i in number)])
            order = np.argsort(whole, kind="stable")
            known.append((whole[order], number[order]))
        return cls(known)

    def within(self, text: np.ndarray) -> list[tuple[int, int]]:
        """``(item, last word)`` of the first place of each item in a text."""
        found = []
        for size, (whole, number) in enumerate(self.known, 1):
            if len(whole) and len(text) >= size:
                here, first = np.unique(window_hashes(text, size), return_index=True)
                at = np.minimum(np.searchsorted(here, whole), len(here) - 1)
                hit = here[at] == whole
                found += zip(number[hit].tolist(), (first[at[hit]] + size - 1).tolist(), strict=True)
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, score, last_word)``: each benchmark item found in a document.

    ``score`` is the alignment's share of a full match, at least ``least``;
    ``last_word`` is where it ends in the document.  Words are lower-cased runs of letters and digits.
    An item of one or two words is found where it stands whole, with a score of 1.
    Items without words, null texts and rows without an id match nothing.
    Repeated rows give one row.  Other columns are ignored; no match gives an empty table.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", F.col("text").alias("item"))
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    names = ["doc_id", "item", "score", "last_word"]

    def search(part: DataFrame) -> DataFrame:
        bodies = sorted(((row.item, hashed(plain_words(row.item.encode()))) for row in part.collect()), key=lambda b: len(b[1]), reverse=True)
        long = [words for _, words in bodies if len(words) >= ALIGNED]
        sent = spark.sparkContext.broadcast(([body for body, _ in bodies], Items.of(long, least), ShortItems.of([words for _, words in bodies])))

        def start():
            known_as, index, short = sent.value

            def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
                owner, found = [], []
                for i, text in enumerate(texts(batch)):
                    words = hashed(plain_words(text))
                    for k in index.near(words).tolist():
                        score, end = aligned(index.words[k], words)
                        if score >= least:
                            owner.append(i)
                            found.append((known_as[k], score, end))
                    for k, end in short.within(words):
                        owner.append(i)
                        found.append((known_as[k], 1.0, end))
                made = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.int64()))]
                return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), *made], names)

            return rows

        return map_slices(known, start, f"doc_id {type_of(docs, 'doc_id')}, item string, score double, last_word long")

    bodies = items.select("item").distinct()
    parts = math.ceil((bodies.agg(F.sum(F.length("item"))).first()[0] or 1) / TOGETHER)
    found = reduce(DataFrame.unionAll, [search(bodies.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == k)) for k in range(parts)])
    return found.join(items, "item").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("last_word", "score").alias("last_word"))
