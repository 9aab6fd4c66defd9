"""Document operators against brute force on small built rows, odd ones included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from arachne.llm import near_duplicates as near
from arachne.llm import repeats
from arachne.llm.components import components
from arachne.llm.contamination import aligned, contaminated, plain_words
from arachne.llm.licenses import license_scan, license_spans
from arachne.llm.mixing import mix, mixed_sizes
from arachne.llm.near_duplicates import near_duplicates
from arachne.llm.personal_data import masked, personal_data_digest
from arachne.llm.personal_patterns import base_spans
from arachne.llm.quality_classifier import quality_scores
from arachne.llm.quality_rules import POLICIES, ablation, passes, rule_ledger
from arachne.llm.repeated_bytes import byte_windows, without_repeated_bytes
from arachne.llm.repeated_words import without_repeated_words
from arachne.llm.run_index import later_places
from arachne.llm.token_counts import token_counts
from arachne.llm.words import hashed

SCHEMA = "doc_id long, text string, source string, size long, runs string"
random.seed(11)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[::every] = random.choices(WORDS, k=len(words[::every]))
    return " ".join(words)


PASSAGE = prose(60)
FIRST = prose(200)
TEXTS = [
    (1, FIRST),
    (2, FIRST),
    (3, edited(FIRST, 60)),
    (4, edited(FIRST, 4)),
    (5, prose(80) + "\n" + PASSAGE + " " + prose(20)),
    (6, prose(30) + " " + PASSAGE),
    (7, PASSAGE + " x " + PASSAGE),
    (8, ""),
    (9, None),
    (10, " \t\n"),
    (11, "one two"),
    (12, "one  two"),
    (13, "ab" * 150),
    (14, prose(3000)),
    (15, "é" * 60 + " ü " + "é" * 60),
    (16, "\n".join(["same line"] * 9)),
]
IDS = dict(TEXTS)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without an id, and rows that are there twice."""
    return spark.createDataFrame([(None, PASSAGE, None, 1, None), (None, None, "a", 1, None), (1, FIRST, "a", 1, None), (1, FIRST, "a", 1, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(1, 15)] + [(15, None)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (2, prose(40)), (3, None), (4, "two words")], "item_id long, text string")


@pytest.fixture(params=[1, repeats.MANY])
def many(request, monkeypatch):
    """Stretches from which on an anchor's windows are compared one by one."""
    monkeypatch.setattr(repeats, "MANY", request.param)


def test_repeated_words_match_brute_force(docs, many):
    words = {i: (t or "").encode().split() for i, t in TEXTS}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in without_repeated_words(docs).collect():
        w = words[row.doc_id]
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(w), len(gone), sha256(kept).hexdigest())


def test_run_index_finds_what_started_earlier():
    draw = random.Random(5)
    for _ in range(600):
        letters, size = draw.choice([1, 2, 3, 256]), draw.choice([1, 2, 3, 5, 9, 20])
        parts = [bytes(draw.randrange(letters) for _ in range(draw.randint(0, 40))) for _ in range(draw.randint(1, 6))]
        parts += draw.choice([[], [parts[0], parts[0][1:] + b"x"]])
        seen, want = set(), []
        for part in parts:
            want.append([])
            for i in range(len(part) - size + 1):
                if part[i : i + size] in seen:
                    want[-1].append(i)
                seen.add(part[i : i + size])
        assert [p.tolist() for p in later_places([np.frombuffer(p, np.uint8) for p in parts], size)] == want


def test_no_task_gathers_the_surroundings_of_a_frequent_footer(spark, monkeypatch):
    def gathered(parts, size):
        raise AssertionError(f"{len(parts)} stretches in one place")

    monkeypatch.setattr(repeats, "MANY", 1)
    footer = "all rights reserved by the people who wrote this page " * 2
    rows = [(i, f"{prose(40)}{chr(33 + i)}{footer[:60]}{chr(33 + i)}{prose(40)}") for i in range(50)]
    runs = repeats.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), replace(byte_windows(100), repeats=gathered))
    assert [r.runs for r in runs.collect()] == [None] * 50


def test_repeated_bytes_match_brute_force(docs, many):
    seen, want = set(), {}
    for i, t in TEXTS:
        raw = (t or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        spans = sum(1 for k in gone if k - 1 not in gone)
        want[i] = (len(raw), len(gone), spans, sha256(bytes(b for k, b in enumerate(raw) if k not in gone)).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeated_bytes(docs).collect()}
    assert got == want


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in TEXTS}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_large_clusters_are_compared_in_full_without_all_pairs(spark, monkeypatch):
    """Near copies of one text, chains that drift away from it, and texts that only nearly reach the limit."""
    monkeypatch.setattr(near, "GROUP", 20)
    draw = random.Random(3)
    base = prose(120).split()
    rows, drift = [], list(base)
    for i in range(260):
        words = list(base)
        if i % 4 == 1:
            drift[draw.randrange(120)] = f"d{i}"
            words = list(drift)
        for _ in range(i % 7 if i % 4 else draw.choice([1, 2, 5, 6])):
            words[draw.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(words)))
    sets = {i: set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = {i: i for i in sets}
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert 3 < len(set(least.values())) < 200
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == least


@pytest.mark.parametrize(("group", "calls"), [(500, 1), (2, 3)])
def test_only_candidates_are_sent_to_be_compared(spark, monkeypatch, group, calls):
    """Texts without a near copy are left out, also when a large cluster takes several comparisons."""
    links, sent = near._links, []

    def noted(groups, docs):
        sent.append(docs.count())
        return links(groups, docs)

    monkeypatch.setattr(near, "GROUP", group)
    monkeypatch.setattr(near, "_links", noted)
    base = " ".join(f"w{k}" for k in range(120))
    rows = [(i, f"{base} end{i}") for i in range(3)] + [(i, " ".join(f"{i}x{k}" for k in range(50))) for i in range(3, 40)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 3 else i for i in range(40)}
    assert sent == [3] * calls


def test_joined_copies_are_sent_once(spark):
    n = 4_000
    buckets = spark.range(n).select(F.col("id").alias("rep"), F.explode(F.sequence(F.lit(1), F.lit(32))).alias("band"), F.lit(0).cast("long").alias("low"))
    assert near.starred(buckets).count() == n - 1 + n // near.GROUP
    joined = spark.range(n).select("id", F.lit(0).cast("long").alias("component"))
    assert near.unsettled(buckets, joined).count() == 0
    alone = near.unsettled(buckets.where("band = 1"), joined.where("id != 7"))
    assert n <= alone.count() <= n + n // near.GROUP * 2 + 1


def test_components_of_a_busy_vertex(spark):
    edges = spark.range(1, 60).select(F.lit(30).cast("long").alias("a"), F.col("id").alias("b")).unionAll(spark.createDataFrame([(100, 101), (59, 200)], "a long, b long"))
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {i: 1 for i in [*range(1, 60), 200]} | {100: 100, 101: 100}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 12).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(spark.createDataFrame([(100, 101), (101, 101)], "a long, b long"))
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {i: 1 for i in range(1, 13)} | {100: 100, 101: 100}


def test_token_counts_match_the_library(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    more = ["a<|endoftext|>b  <|endoftext|>", "it's  12\x1c!\x85?　 x\n\n y", "é́ \U0001f600\U0001f600"]
    both = docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    texts = IDS | dict(enumerate(more, 100))
    for row in token_counts(both, path).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)


def test_rules_measure_and_ablate(docs):
    ledger = rule_ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    for i, text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), len("".join(w)), len(again))
    assert rows[16].n_dup_lines == 8
    table = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, 2).collect()}
    assert set(table) == set(POLICIES[2])
    assert table["few_words"][0] == sum(r.n_words < 50 for r in rows.values())
    assert ledger.where(passes(2)).count() == sum(r.failed == 0 for r in rows.values())


def test_mix_meets_each_target(docs):
    rows = mixed_sizes(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        s = sources[r.doc_id]
        taken[s] += r.taken
        size[s] += r.size
        target[s] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(taken[s] == round(target[s]) and target[s] <= 2 * size[s] + 1e-6 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_sizes(docs.repartition(5)).collect()))
    words = Counter()
    for r in mix(docs).collect():
        words[r.source] += len((r.text or "").encode().split())
    assert words == +taken


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "Released Under the MIT License, and under the mit license."),
        (2, "Apache License, Version 2.0 " + "cc-by-nc"),
        (3, "This work is licensed, under the GNU General Public License: version 3"),
        (4, "under the license mit"),
        (5, None),
    ]
    got = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 6, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].n_words) == (2, "apache-2,cc-by-nc", 8)
    assert (got[3].n_base, got[3].first_word, got[3].labels) == (0, None, "gpl-3")
    assert (got[4].labels, got[5].labels, got[5].n_words) == ("", "", 0)


def test_repeated_or_shuffled_words_are_no_license(spark):
    permission = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    words = permission.split()
    parts = [" ".join(words[k : k + 3]) for k in range(0, len(words), 3)]
    rows = [
        (1, "of this software " * 12),
        (2, "public license version " * 7),
        (3, "of this software " * 12 + permission.upper() + " of this software" * 12),
        (4, permission.replace("free of charge", "free of any charge").replace("this software", "this new software")),
        (5, f"{permission} {prose(30)} {permission}"),
        (6, " ".join(reversed(parts))),
        (7, " ".join(words[:8])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan(docs).collect()} == {1: "", 2: "", 3: "mit", 4: "mit", 5: "mit", 6: "", 7: ""}
    spans = {(r.doc, r.first_word, r.last_word) for r in license_spans(docs.where("doc_id = 5")).collect()}
    assert spans == {("5", 0, 19), ("5", 50, 69)}


def test_contamination_finds_the_shortest_items_and_documents(spark):
    items = [(1, "a b c"), (2, "Xylophone!"), (3, "blue whale"), (4, "?"), (5, "whale blue whale"), (6, "blue whale")]
    rows = [(1, "a b"), (2, "a"), (3, "one xylophone, one blue whale"), (4, "a whale that is blue"), (5, "xylophone"), (6, "")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (round(r.score, 2), r.last_word) for r in found.collect()}
    assert got == {(1, 1): (0.67, 1), (3, 2): (1.0, 1), (3, 3): (1.0, 4), (3, 6): (1.0, 4), (3, 5): (0.67, 4), (5, 2): (1.0, 0)}


def test_contamination_finds_copies_and_edits(docs, benchmark, spark):
    more = spark.createDataFrame([(50, prose(40) + " " + edited(PASSAGE, 7).upper() + "!")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contaminated(docs.select("doc_id", "text").unionAll(more), benchmark).collect()}
    assert set(got) == {(5, 1), (6, 1), (7, 1), (50, 1)}
    assert got[6, 1] == 1.0 > got[50, 1]


def test_contamination_finds_items_that_share_their_words(spark):
    question, frame = prose(20), prose(16)
    items = [(i, question) for i in range(7)] + [(i, f"{frame} {WORDS[i]}") for i in range(10, 17)]
    rows = [(1, f"{prose(30)} {question} {prose(30)}"), (2, f"{prose(30)} {frame} {WORDS[12]} {prose(30)}")]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, i) for i in range(7)} | {(2, i) for i in range(10, 17)}


def test_contamination_finds_every_edit_that_scores(spark):
    items, rows = {}, {}
    for n in (15, 24, 37, 60):
        for every in (2, 3, 4, 5):
            k = len(items)
            words = prose(n).split(" ")
            items[k] = " ".join(words)
            replaced = [f"new{i}" if i % every == 0 else w for i, w in enumerate(words, 1)]
            added = [x for i, w in enumerate(words, 1) for x in ([w, f"new{i}"] if i % every == 0 else [w])]
            missing = [w for i, w in enumerate(words, 1) if i % every]
            for kind, edit in enumerate((replaced, added, missing)):
                rows[3 * k + kind] = f"{prose(40)} {' '.join(edit)} {prose(40)}"
    coded = {i: hashed(plain_words(t.encode())) for i, t in items.items()}
    want = {(d, i) for d, t in rows.items() for i, item in coded.items() if aligned(item, hashed(plain_words(t.encode())))[0] >= 0.5}
    assert len(want) > 35
    found = contaminated(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_patterns_match_their_definition():
    def plain(text):
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(out)

    for _ in range(5000):
        text = "".join(random.choices("ab.@+-1 2(5)%é", k=random.randint(0, 40)))
        assert [s for s in base_spans(text) if s[1] != 2] == plain(text)
    assert base_spans("n 4111 1111-1111 1111") == [(2, 2, 21)] and not base_spans("4111111111111112")


def test_personal_data_is_listed_and_masked(spark):
    rows = [(i, f"{prose(12)} mail me at joe{i}@mail.example.com or +1 (555) 555-01{i:02d} {prose(9)}") for i in range(10, 40)] + [(1, None), (2, "no data")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data_digest(docs).collect()}
    assert all((got[i].n_email, got[i].n_phone) == (1, 1) for i in range(10, 40))
    assert got[1].base_sha256 == got[2].base_sha256 == sha256(b"").hexdigest()
    hidden = {r.doc_id: r.text for r in masked(docs).collect()}
    assert all("<email> or <phone>" in hidden[i] and "@" not in hidden[i] for i in range(10, 40)) and hidden[1] is None


def test_quality_scores_separate_held_out_junk(spark):
    rows = [(i, prose(60) if i % 2 else "### ".join(random.choices(WORDS, k=60)), i % 2) for i in range(300)]
    every = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_scores(every.select("doc_id", "text"), every.select("doc_id", "quality")).where("held_out").collect()
    assert got and np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.9


def test_odd_rows_and_empty_tables(odd, docs, labels, benchmark):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for op in (near_duplicates, without_repeated_words, without_repeated_bytes, license_scan, rule_ledger, mixed_sizes, personal_data_digest, lambda d: token_counts(d, path), lambda d: quality_scores(d, labels)):
        assert len(op(odd).collect()) == 4
        assert op(none).collect() == []
    assert contaminated(odd, benchmark).collect() == [] and contaminated(docs, benchmark.where("false")).collect() == []
    assert mix(none).collect() == []
    assert [r.n_removed for r in without_repeated_bytes(odd).where("doc_id = 1").collect()] == [0, 0]
    assert [r.n_removed for r in without_repeated_words(odd).where("doc_id = 1").collect()] == [200, 200]
