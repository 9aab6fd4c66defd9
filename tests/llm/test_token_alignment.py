"""Token alignment against a token-by-token walk with the tokenizers' own libraries.  Texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from arachne.llm import token_alignment as module
from arachne.llm.token_alignment import token_alignment

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def sides(files: list[str], text: str):
    """The ids and bytes of both sides' tokens."""
    bytes_of = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b for b in range(128)}
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(bytes_of[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    return a, [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def expected(files: list[str], texts: list[str | None]) -> list[tuple]:
    """ASCII texts only."""
    found, links = [], []
    for text in texts:
        a, b = sides(files, text) if text else ([], [])
        i = j = at_a = at_b = 0
        groups, pairs, left, right = [], [], [], []
        while i < len(a):
            pairs.append((a[i][0], b[j][0]))
            end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
            if end_a <= end_b:
                left.append(str(a[i][0]))
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                right.append(str(b[j][0]))
                j, at_b = j + 1, end_b
            if end_a == end_b:
                groups.append(f"{','.join(left)}|{','.join(right)}")
                left, right = [], []
        links.append(pairs)
        found.append((len(a), len(b), len(groups), len(pairs), ";".join(groups)))
    held = Counter(pair for pairs in links for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(*row, sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs)) for row, pairs in zip(found, links, strict=True)]


@pytest.mark.parametrize("links", [4_000_000, 50], ids=["one block", "many blocks"])
def test_equals_a_walk_over_the_tokens(spark, files, monkeypatch, links):
    monkeypatch.setattr(module, "LINKS", links)
    random.seed(3)
    words = ["the", "retokenised", "of", "<|endoftext|>", "<s>", "  ", "\n", "12345", "it's", "xqzw", "and"]
    texts = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(600)] + ["", None, "a", "the " * 5000]
    rows = [(i % 500, text, "x") for i, text in enumerate(texts)]
    found, pairs = token_alignment(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3), *files)
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, bytes(r.groups).decode(), r.n_best, r.count_sum) for r in found.collect()]
    assert sorted(got) == sorted((row[0], *want) for row, want in zip(rows, expected(files, texts), strict=True))
    assert sum(p.n_links for p in pairs.collect()) == sum(row[4] for row in got)


def test_texts_that_a_side_changes_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "a▁b"), (None, "ok")], "doc_id long, text string")
    got = {r.doc_id: (r.n_a, r.n_links, r.count_sum) for r in token_alignment(docs, *files)[0].collect()}
    assert got[1] == (0, 0, 0) and got[None][0] > 0
    found, pairs = token_alignment(docs.limit(0), *files)
    assert found.count() == pairs.count() == 0
