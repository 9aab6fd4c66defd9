"""Removal of word passages that occur more than once anywhere in the corpus.

Stretches of text that may repeat each other are brought together by Spark and compared
there by level-wise doubling: runs of words that repeat at one length are extended to
twice that length, until the window's length is reached or none is left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arachne.llm.repeats import Windows, merged, repeated_runs, unpacked
from arachne.llm.words import hashed, map_slices, type_of, window_hashes


def doubled(stretches: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each stretch of word codes, where runs of ``size`` words start that occur twice or more in all of them."""
    codes = np.concatenate(stretches)
    lengths = [len(s) for s in stretches]
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(len(codes))
    at = np.arange(len(codes))
    label = np.unique(codes, return_inverse=True)[1]
    have = 1
    while have < size and len(at):
        step = min(have, size - have)
        at = at[room[at] >= have + step]
        at = at[label[at + step] >= 0]
        _, number, times = np.unique((label[at] << 32) | label[at + step], return_inverse=True, return_counts=True)
        again = times[number] > 1
        at, number = at[again], number[again]
        label = np.full(len(codes), -1)
        label[at] = number
        have += step
    bounds = np.searchsorted(at, np.append(0, ends))
    return [at[a:b] - (end - length) for a, b, end, length in zip(bounds[:-1], bounds[1:], ends, lengths, strict=True)]


def word_windows(size: int) -> Windows:
    """Windows of ``size`` consecutive words; all their occurrences count as repeated."""
    gram = max(1, size // 4 + 1)
    return Windows(
        size=size,
        gram=gram,
        split=bytes.split,
        grams=lambda words: window_hashes(hashed(words), gram),
        cut=lambda words, a, b: b" ".join(words[a:b]),
        codes=lambda part: hashed(part.split(b" ")),
        repeats=doubled,
        first_too=True,
    )


def without_repeated_words(docs: DataFrame, size: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    A word is removed if a window of ``size`` words that covers it also starts
    elsewhere, in the same text or another; windows are judged on the input.
    ``kept`` is the remaining words joined by a space.  A null or empty text has
    no words.  Repeated rows repeat each other, so they lose what their windows
    cover.  Other columns are ignored; ``doc_id`` may be null.
    """

    def start():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            n, removed, kept = [], [], []
            for text, runs in zip(unpacked(batch), batch.column("runs").to_pylist(), strict=True):
                words = text.split()
                keep = np.ones(len(words), bool)
                for a, b in merged(runs, text):
                    keep[a:b] = False
                n.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(words[i] for i in np.flatnonzero(keep)))
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.array([sha256(k).hexdigest() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

        return rows

    found = repeated_runs(docs.select("doc_id", "text"), word_windows(size))
    return map_slices(found, start, f"doc_id {type_of(docs, 'doc_id')}, n_words long, n_removed long, kept string, kept_sha256 string")
