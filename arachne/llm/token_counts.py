"""Token counts of documents without producing token ids.

Byte-level BPE first splits a text into pre-tokens and never merges across
them, so a text's token count is the sum, over its distinct pre-tokens, of
frequency times pieces.  Each task keeps the piece counts of the pre-tokens it
has met, runs the merges only for new ones, and joins the counts to each
document's pre-token frequencies.  Nothing is shuffled.  A pre-token here is a
word with the white space before it, a boundary that every pre-token respects.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from operator import mul

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from arachne.llm.words import map_slices, texts, type_of

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Piece counts kept per task; beyond this the task starts a new table.
KEPT = 400_000


def _merge_ranks(model: dict) -> dict[bytes, int]:
    """Byte strings of a vocabulary with the rank at which merging makes them.

    The file writes each byte as a printable character: itself where it is
    printable in Latin-1, else the next unused character from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ranks = {bytes([b]): i for i, b in enumerate([*plain, *rest])}
    ranks |= {bytes(byte_of[c] for c in m): 256 + i for i, m in enumerate(merged)}
    if len(ranks) != 256 + len(merged):
        raise ValueError("two merges of this vocabulary give the same piece")
    return ranks


class PieceCounter:
    """Counts tokens as the ``tokenizers`` library does for one byte-level BPE file, given as JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        split = parsed.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or parsed.get("normalizer"):
            raise ValueError("only byte-level BPE files without a normalizer or an added leading space are supported")
        self.merge = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=_merge_ranks(parsed["model"]), special_tokens={})
        added = sorted((t["content"] for t in parsed.get("added_tokens", [])), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.pieces: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's string inside the text is one token."""
        parts = self.added.split(text) if self.added else [text]
        frequencies: Counter[str] = Counter()
        for part in parts:
            frequencies.update(_PRE_TOKEN.findall(part))
        if len(self.pieces) > KEPT:
            self.pieces = {}
        for new in [p for p in frequencies if p not in self.pieces]:
            self.pieces[new] = len(self.merge.encode_ordinary(new))
        return len(parts) - 1 + sum(map(mul, map(self.pieces.__getitem__, frequencies), frequencies.values()))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for each row of ``docs(doc_id, text)``.

    ``tokenizer_file`` is read once, by the driver.  A null text counts as
    empty and has no tokens; repeated rows each get their own row; other
    columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def start():
        counter = PieceCounter(spec)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            raw = texts(batch)
            n = [counter.count(t.decode("utf-8", "replace")) for t in raw]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, raw), pa.int64()), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

        return count

    return map_slices(docs.select("doc_id", "text"), start, f"doc_id {type_of(docs, 'doc_id')}, n_bytes long, n_tokens long, over_limit boolean")
