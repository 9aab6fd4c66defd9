"""A quality classifier on random-indexing word vectors.

Every token has a fixed random index vector.  A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike
point alike.  A document is the mean and spread of its words' vectors, and a
small two-layer network turns that into a probability, calibrated by a
temperature.  Tokens share ``ROWS`` table rows by hash, so the table has the same
size for any corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.llm.words import hashed, map_slices, texts, type_of

ROWS, WIDTH, NEAR = 8192, 32, 2
#: Table rows that are summed together.
BLOCK = 64
#: At most this many labelled documents fit the network; the ones with the smallest hash are taken.
SAMPLE = 20_000

_TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\s]+")


def _tokens(text: bytes) -> np.ndarray:
    return (hashed(_TOKEN.findall(text)) % np.uint64(ROWS)).astype(np.int64)


def _index_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 0, 1], np.float32), (ROWS, WIDTH))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial table per task, as blocks of rows."""
    index, table = _index_vectors(), np.zeros((ROWS, WIDTH), np.float64)
    for batch in batches:
        for text in texts(batch):
            every = _tokens(text)
            for at in range(0, len(every), 1 << 16):
                tokens = every[at : at + (1 << 16)]
                vectors, near = index[tokens], np.zeros((len(tokens), WIDTH), np.float32)
                for k in range(1, min(NEAR, len(tokens) - 1) + 1):
                    near[k:] += vectors[:-k]
                    near[:-k] += vectors[k:]
                order = np.argsort(tokens, kind="stable")
                present, first = np.unique(tokens[order], return_index=True)
                table[present] += np.add.reduceat(near[order], first)
    blocks = table.reshape(-1, BLOCK * WIDTH)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "sums"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist(), strict=True):
            total[block] = total.get(block, 0.0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, of unit length, learned from all texts."""
    kind = "block int, sums binary"
    blocks = docs.select("text").mapInArrow(_neighbour_sums, kind).repartition("block").mapInArrow(_summed, kind).collect()
    table = np.zeros((ROWS, WIDTH))
    for block, sums in blocks:
        table[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(sums).reshape(BLOCK, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors; zeros for a text without tokens."""
    tokens = _tokens(text)
    if not len(tokens):
        return np.zeros(2 * WIDTH)
    used, times = np.unique(tokens, return_counts=True)
    share = (times / len(tokens)) @ np.column_stack([vectors[used], vectors[used] ** 2])
    return np.concatenate([share[:WIDTH], np.sqrt(np.maximum(share[WIDTH:] - share[:WIDTH] ** 2, 0))])


@dataclass(frozen=True)
class Network:
    """Two layers over standardised features, with a temperature on the output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, rate: float = 3e-3) -> Network:
    """Train on four fifths of the rows by Adam; the rest sets the temperature."""
    if len(x) < 10 or len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = (np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), flat)
    random = np.random.default_rng(3)
    order = random.permutation(len(x))
    x, y = x[order], y[order].astype(float)
    part = len(x) * 4 // 5
    centre, scale = x[:part].mean(0), x[:part].std(0) + 1e-6
    z = (x[:part] - centre) / scale
    w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(())]
    first, second, turn = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(part), max(1, part // 64)):
            turn += 1
            h = np.tanh(z[rows] @ w[0] + w[1])
            error = (1 / (1 + np.exp(-(h @ w[2] + w[3]))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (1 - h**2)
            for k, g in enumerate((z[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ error, error.sum())):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
    network = Network(centre, scale, tuple(w))
    logits, truth = network.logits(x[part:]), y[part:]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean()
    return Network(centre, scale, tuple(w), float(min(np.geomspace(0.25, 8, 41), key=loss)))


def quality_scores(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` teaches the network, but for documents whose
    ``crc32(doc_id) mod 5`` is 0: those are ``held_out``.  ``score`` is the probability of label 1, from the
    text alone; ``predicted`` is 1 from ``cut`` on.  Null and empty texts are scored as texts without words.
    Null labels and ids teach nothing; without labels every score is one half.
    Repeated rows are scored alike; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    vectors = word_vectors(docs)
    taught = labels.where(~held_out & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    taught = taught.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def features():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            each = pa.array([pooled(t, vectors).tobytes() for t in texts(batch)], pa.binary())
            return pa.RecordBatch.from_arrays([batch.column("quality"), each], ["quality", "features"])

        return rows

    lessons = map_slices(docs.join(F.broadcast(taught), "doc_id").select("quality", "text"), features, "quality int, features binary").collect()
    lessons.sort()
    network = fit(np.array([np.frombuffer(r.features) for r in lessons]).reshape(-1, 2 * WIDTH), np.array([r.quality for r in lessons], int))

    def scored():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            score = network.scores(np.array([pooled(t, vectors) for t in texts(batch)]).reshape(-1, 2 * WIDTH))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score, pa.float64()), pa.array((score >= cut).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

        return rows

    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return map_slices(rows, scored, f"doc_id {type_of(docs, 'doc_id')}, held_out boolean, score double, predicted int")
