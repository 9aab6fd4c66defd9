"""Words, bytes and their rolling hashes, shared by the text operators.

Texts travel as UTF-8 bytes.  A word is a run without ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` returns.  A window's hash is built by doubling: two
neighbouring (or overlapping) window hashes combine into one of their joint
length, so windows of ``k`` items cost about ``log2(k)`` vector operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

#: Rows handled at a time, so that a batch of long texts stays small in memory.
ROWS = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def hashed(items: list[bytes]) -> np.ndarray:
    """One 64-bit hash per item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive items; empty when there are fewer."""
    out, have = items, 1
    while have < size and len(out):
        step = min(have, size - have)
        out = mixed(out[:-step] * _ODD + out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def map_slices(df: DataFrame, of: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to slices of ``ROWS`` rows; ``of`` runs once per task and returns that function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = of()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield step(batch.slice(at, ROWS))

    return df.mapInArrow(run, schema)


def type_of(df: DataFrame, column: str) -> str:
    """The column's type, as a schema string."""
    return df.schema[column].dataType.simpleString()


def lists(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    """One list per row out of the rows' values laid end to end."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values))
