"""The manifest against a tree built in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from arachne.llm.manifest import audited_manifest, folded, leaf_hash, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, source, lang, n_chars = row[:4]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each of ``nodes`` what lies left and right of its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            run = nodes[start : start + 16]
            for k, below in enumerate(under[start : start + 16]):
                for i in below:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        nodes, under = [digest(*nodes[s : s + 16]) for s in runs], [sum(under[s : s + 16], []) for s in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources}
    trees = {s: tree([leaf(r, r[4]) for r in of[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    out = []
    for source, top in zip(sources, tops, strict=True):
        for row, path in zip(of[source], trees[source][1], strict=True):
            text, path = row[4], path + top
            if text and row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            again = leaf(row, text)
            for left, right in path:
                again = digest(left, again, right)
            proof = digest(*(left + right for left, right in path))
            out.append((row[0], leaf(row, row[4]), trees[source][0], root, proof, again, again == root))
    return sorted(out, key=str)


def rows_of(sizes: dict) -> list[tuple]:
    texts = ["Some Text", "no capitals", "", None, "ÄÖ é É"]
    rows = [(n, source, None if n % 7 == 0 else "en", n if n % 3 else None, texts[n % 5]) for source, size in sizes.items() for n in range(size)]
    return [(*row, "x", "y") for row in rows]


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 16, None: 17}, {"hot": 4097, "b": 1, "é": 256, "z": 257, None: 3}, {f"s{i}": 1 for i in range(40)}],
    ids=["one", "runs", "hot", "many sources"],
)
def test_equals_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    got = audited_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_repeated_rows_ids_and_nulls(spark):
    rows = [(1, "a", "en", 3, "abc", None, None)] * 18 + [(1, "a", "en", 3, "other", None, None), (None, "a", None, None, None, None, None), (None, None, None, None, None, None, None)]
    got = audited_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(spark):
    assert audited_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_any_change_fails_its_proof(spark):
    docs = spark.createDataFrame(rows_of({"a": 40, "b": 2}), SCHEMA)
    proofs = manifest(docs, leaf_hash(n_chars=F.coalesce(F.col("n_chars"), F.lit(0)) + 1))
    assert proofs.where(folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 42
    assert proofs.where(folded(F.col("presented"), F.col("path")) == F.col("root")).count() == 0
