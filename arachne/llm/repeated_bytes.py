"""Removal of byte passages that already occurred earlier in the corpus.

Stretches of text that may repeat each other are brought together by Spark and indexed
there by the runs of their Burrows-Wheeler transform, which stays small for text that
mostly repeats.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arachne.llm.repeats import Windows, merged, repeated_runs, unpacked
from arachne.llm.run_index import later_places
from arachne.llm.words import map_slices, mixed, type_of

#: Bytes in an anchor.
GRAM = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _grams(text: bytes) -> np.ndarray:
    """A hash of each run of ``GRAM`` bytes: eight bytes fit a number, then runs are joined in pairs."""
    runs = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(runs) < GRAM:
        return runs[:0]
    for step in (1, 2, 4):
        runs = runs[:-step] | (runs[step:] << np.uint64(8 * step))
    for step in (8, 16):
        runs = mixed(runs[:-step] * _STEP + runs[step:])
    return runs


def byte_windows(size: int) -> Windows:
    """Windows of ``size`` consecutive bytes; the first occurrence of each is not counted as repeated."""
    return Windows(
        size=size,
        gram=GRAM,
        split=bytes,
        grams=_grams,
        cut=lambda text, a, b: text[a:b],
        codes=lambda part: np.frombuffer(part, np.uint8),
        repeats=later_places,
        first_too=False,
    )


def without_repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    A byte of the UTF-8 text is removed if a string of ``size`` bytes that covers it also
    starts earlier: in a document with a smaller ``doc_id`` (null first), or
    further ahead in the same one.  Strings are judged on the input and never
    cross documents.  ``n_spans`` counts the maximal removed runs and ``kept`` is
    what remains, in bytes, since a cut may fall inside a character.  A null text
    is empty.  Equal rows with one ``doc_id`` are the same document: neither is
    earlier than the other.  Other columns are ignored.
    """

    def start():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            n, removed, spans, kept = [], [], [], []
            for text, runs in zip(unpacked(batch), batch.column("runs").to_pylist(), strict=True):
                cuts = merged(runs, text)
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                n.append(len(text))
                removed.append(sum(b - a for a, b in cuts))
                spans.append(len(cuts))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())]
            return pa.RecordBatch.from_arrays([*columns, pa.array([sha256(k).hexdigest() for k in kept], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

        return rows

    found = repeated_runs(docs.select("doc_id", "text"), byte_windows(size))
    return map_slices(found, start, f"doc_id {type_of(docs, 'doc_id')}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
