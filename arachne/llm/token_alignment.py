"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes of a text, so a token of one and a token of the other are
linked where they overlap.  A pair of ids that is linked in many documents is how
the two vocabularies usually translate into each other.

The links are kept as an inverted table: for every pair, bitmaps of the documents that hold it.  Documents
are numbered inside blocks of bounded size, and a bitmap keeps only its bytes that are not empty.
One bitmap marks the documents; further ones, the planes, hold the
binary digits of how often each has the pair beyond once.  Spark counts their bits
for the whole corpus, and each block's bitmaps then bring the counts back to its documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from arachne.llm.token_counts import PieceCounter
from arachne.llm.words import ROWS, texts, type_of
from arachne.session import run_folder

#: A block of documents is closed once it has this many links.
LINKS = 4_000_000
#: Bits for a document's number in its block.
_NUMBER = 20

#: Decimal ids are followed by one of these: more of the same side, the other side, the next group.
_AFTER = (b",", b"|", b";")


class Vocabulary:
    """A tokenizer's ids with the bytes of each, and its encoding of texts."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.written = [str(i).encode() + after for after in _AFTER for i in range(len(pieces))]

    def encode(self, given: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        raise NotImplementedError

    def covers(self, ids: list[int], text: bytes) -> bool:
        """Whether the ids' bytes are exactly the text with a space before it."""
        return b"".join(map(self.pieces.__getitem__, ids)) == b" " + text


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE file, given as JSON text."""

    def __init__(self, spec: str):
        self.merge = PieceCounter(spec).merge
        printed = sorted(ByteLevel.alphabet())
        free = iter(b for b in range(256) if chr(b) not in printed)
        byte_of = {c: ord(c) if ord(c) < 256 else next(free) for c in printed}
        vocabulary = json.loads(spec)["model"]["vocab"]
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            pieces[i] = bytes(map(byte_of.__getitem__, token))
        super().__init__(pieces)
        id_of = {piece: i for i, piece in enumerate(pieces)}
        ids = [id_of[self.merge.decode_single_token_bytes(rank)] for rank in range(self.merge.n_vocab)]
        self.ids = None if ids == list(range(len(ids))) else ids

    def encode(self, given: list[str]) -> list[list[int]]:
        found = [self.merge.encode_ordinary(" " + text) for text in given]
        return found if self.ids is None else [[self.ids[rank] for rank in ranks] for ranks in found]


class PieceVocabulary(Vocabulary):
    """A sentencepiece model, given as the bytes of its file; it puts the space before a text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(n[3:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])

    def encode(self, given: list[str]) -> list[list[int]]:
        return self.model.encode(given, num_threads=1)


def _bitmaps(pairs: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For sorted (pair, document number) rows: each pair, where its bytes begin, the bytes' places, and the bytes."""
    at = numbers >> 3
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (at[1:] != at[:-1])))
    bits = np.bitwise_or.reduceat(np.left_shift(1, numbers & 7).astype(np.uint8), first)
    owner = pairs[first]
    begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[begin], np.append(begin, len(first)), at[first].astype(np.int32), bits


def _binary(data: np.ndarray, begin: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``data``."""
    offsets = (begin * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begin) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class _Block:
    """The links of up to ``2 ** _NUMBER`` documents, until they are written as bitmaps."""

    def __init__(self, number: int):
        self.number, self.size, self.links, self.keys = number, 0, 0, []

    def rows(self, schema: pa.Schema, second: int) -> Iterator[pa.RecordBatch]:
        """A row for each pair and plane."""
        if not self.links:
            return
        keys = np.sort(np.concatenate(self.keys))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        more = np.diff(np.append(first, len(keys))) - 1
        pairs, numbers = keys[first] >> _NUMBER, keys[first] & ((1 << _NUMBER) - 1)
        held = np.ones(len(first), bool)
        for plane in range(-1, int(more.max()).bit_length()):
            if plane >= 0:
                held = (more >> plane) & 1 == 1
                if not held.any():
                    continue
            pair, begin, at, bits = _bitmaps(pairs[held], numbers[held])
            made = {
                "block": pa.array(np.full(len(pair), self.number)),
                "a": pa.array((pair // second).astype(np.int32)),
                "b": pa.array((pair % second).astype(np.int32)),
                "plane": pa.array(np.full(len(pair), plane, np.int32)),
                "at": _binary(at, begin),
                "bits": _binary(bits, begin),
            }
            yield pa.RecordBatch.from_arrays([made.get(f.name, pa.nulls(len(pair), f.type)) for f in schema], schema=schema)


def _aligned(a: Vocabulary, b: Vocabulary, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Tokens of either side, groups and links of each text; then each link as a number for its ids, and each text's written groups."""
    given = [t.decode("utf-8", "replace") for t in raw]
    both = []
    for x, y, text in zip(a.encode(given), b.encode(given), raw, strict=True):
        both.append((x, y) if text and a.covers(x, text) and b.covers(y, text) else ([], []))
    n_a, n_b = (np.array([len(pair[side]) for pair in both], np.int64) for side in (0, 1))
    ids_a, ids_b = (np.fromiter((i for pair in both for i in pair[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
    # Both sides have equal bytes in every text, so the texts can be laid end to end.
    end_a, end_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    ends = np.sort(np.concatenate([end_a, end_b]))
    new = np.append(ends[1:] != ends[:-1], True)[: len(ends)]
    cuts = ends[:-1][~new[:-1]]  # where tokens of both sides end
    ends = ends[new]
    # Between two neighbouring ends lies the overlap of exactly one token of each side.
    links = ids_a[np.searchsorted(end_a, ends)] * len(b.pieces) + ids_b[np.searchsorted(end_b, ends)]
    text_ends = np.append(0, end_a)[np.cumsum(n_a)]
    n_groups, n_links = (np.diff(np.searchsorted(x, text_ends, "right"), prepend=0) for x in (cuts, ends))
    # Each group is written as its tokens of the one side, then those of the other.
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
    written = np.empty(len(ids_a) + len(ids_b), object)
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
    written[place_a] = np.array(a.written, object)[ids_a + len(a.pieces) * last_a]
    written[place_b] = np.array(b.written, object)[ids_b + 2 * len(b.pieces) * last_b]
    bounds = np.append(0, np.cumsum(n_a + n_b)).tolist()
    lines = [b"".join(written[x:y])[:-1] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    return n_a, n_b, n_groups, n_links, links, lines


def _encoded(byte_spec: str, piece_model: bytes, schema: pa.Schema):
    """Documents in; a row for each document and, per block, the bitmaps of its pairs out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelVocabulary(byte_spec), PieceVocabulary(piece_model)
        block = _Block(TaskContext.get().partitionId() << _NUMBER)
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                n_a, n_b, n_groups, n_links, links, lines = _aligned(a, b, texts(part))
                numbers = block.size + np.arange(len(n_links))
                made = {
                    "row": pa.array((block.number << _NUMBER) + numbers),
                    "doc_id": part.column("doc_id"),
                    **{name: pa.array(n) for name, n in (("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups), ("n_links", n_links))},
                    "groups": pa.array(lines, pa.binary()),
                }
                yield pa.RecordBatch.from_arrays([made.get(f.name, pa.nulls(part.num_rows, f.type)) for f in schema], schema=schema)
                block.keys.append((links << _NUMBER) + np.repeat(numbers, n_links))
                block.links += len(links)
                block.size += len(n_links)
                if block.links >= LINKS or block.size + ROWS > 1 << _NUMBER:
                    yield from block.rows(schema, len(b.pieces))
                    block = _Block(block.number + 1)
        yield from block.rows(schema, len(b.pieces))

    return run


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps with their pair's count, sorted by block, in; the sums of each of a block's documents out."""

    def sums() -> pa.RecordBatch:
        rows = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array((block << _NUMBER) + rows), pa.array(best[rows]), pa.array(total[rows])], ["row", "n_best", "count_sum"])

    block, best, total = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if blocks[start] != block:
                yield sums()
                block, best, total = int(blocks[start]), np.zeros(0, np.int64), np.zeros(0, np.int64)
            held = part.column("bits").to_pylist()
            at = np.frombuffer(b"".join(part.column("at").to_pylist()), np.int32).astype(np.int64)
            byte, bit = np.nonzero(np.unpackbits(np.frombuffer(b"".join(held), np.uint8)[:, None], axis=1, bitorder="little"))
            number = at[byte] * 8 + bit
            owner = np.repeat(np.arange(len(held)), [len(x) for x in held])[byte]
            times = np.left_shift(1, np.maximum(part.column("plane").to_numpy(), 0).astype(np.int64))
            if number.max() >= len(total):
                best, total = (np.append(x, np.zeros(number.max() + 1 - len(x), np.int64)) for x in (best, total))
            np.add.at(total, number, (times * part.column("n_docs").to_numpy())[owner])
            np.add.at(best, number, (times * part.column("is_best").to_numpy(zero_copy_only=False))[owner])
    yield sums()


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """How a byte-level BPE file (side A) and a sentencepiece model (side B) cut ``docs(doc_id, text)``.

    The first result has a row for each document: ``doc_id``, its tokens ``n_a`` and ``n_b``,
    ``n_groups`` (stretches between places where tokens of both sides end), ``n_links`` (pairs of tokens that
    overlap), ``n_best`` (links whose pair is the most frequent one of its A id), ``count_sum`` (over
    links, the documents that hold the pair) and ``groups`` (ids as ``a1,a2|b1;a3|b2``).  The second has
    ``a``, ``b``, ``n_docs``, ``n_links`` and ``is_best`` for each pair of ids: the table that translates one vocabulary
    into the other.  Written groups take several times the space of the texts; ``groups`` may name
    what to keep of them instead, such as their hash.

    Texts are read with a space before them, and special tokens' strings as plain text.  A null or
    empty text, and one that a side does not reproduce byte for byte, has no tokens.  Repeated rows count as
    documents of their own; other columns are ignored; an empty table gives two empty ones.
    Both files are read once, by the driver.
    """
    spark = docs.sparkSession
    with open(byte_file, encoding="utf-8") as f:
        byte_spec = f.read()
    with open(piece_file, "rb") as f:
        piece_model = f.read()
    columns = f"row long, doc_id {type_of(docs, 'doc_id')}, n_a long, n_b long, n_groups long, n_links long, groups binary, block long, a int, b int, plane int, at binary, bits binary"
    shape = spark.createDataFrame([], columns)
    out = run_folder(spark, "token-alignment")
    encoded = docs.select("doc_id", "text").mapInArrow(_encoded(byte_spec, piece_model, shape.toArrow().schema), columns)
    if groups is not None:
        encoded = encoded.withColumn("groups", F.when(F.col("row").isNotNull(), groups))
    encoded.write.parquet(out)
    stored = spark.read.schema(encoded.schema).parquet(out)
    bitmaps = stored.where(F.col("row").isNull())
    held = F.bitmap_count("bits")
    counts = bitmaps.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") < 0, held)).alias("n_docs"), F.sum(F.expr("shiftleft(1L, greatest(plane, 0))") * held).alias("n_links")
    )
    # An id of side A has at most as many partners as side B has ids.
    pairs = counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))
    scored = bitmaps.select("block", "a", "b", "plane", "at", "bits").join(pairs.select("a", "b", "n_docs", "is_best"), ["a", "b"])
    sums = scored.repartition("block").sortWithinPartitions("block").mapInArrow(_returned, "row long, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    found = stored.where(F.col("row").isNotNull()).select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups").join(sums, "row", "left")
    return found.withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")}).drop("row"), pairs
