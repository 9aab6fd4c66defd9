"""Stages of the corpus pipeline on rows without an id and on repeated rows, and the whole pipeline.

All texts, addresses and items are made up for the tests.
"""

from __future__ import annotations

import random

from arachne.llm.mixing import mix
from arachne.llm.quality_classifier import quality_scores
from arachne.llm.quality_rules import rule_ledger
from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, run

SCHEMA = "doc_id long, text string"


def words(start: int, n: int = 60) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


def test_near_duplicates_leave_one_row_of_each_group(spark):
    rows = [(None, words(0)), (5, words(0)), (5, words(0)), (3, words(0)), (None, words(100)), (None, words(100)), (7, words(200)), (7, words(200)), (8, words(300))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(words(0), 3), (words(100), None), (words(200), 7), (words(300), 8)])


def test_contaminated_rows_go_without_an_id(spark, scratch):
    spark.createDataFrame([(1, words(20, 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, words(0)), (None, words(100)), (4, words(0)), (4, words(200))]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {(None, words(100)), (4, words(200))}


def test_all_stages_in_a_row(spark, scratch):
    random.seed(2)
    terms = ["".join(random.choices("abcdefghij", k=random.randint(3, 8))) for _ in range(900)]

    def prose(n=120):
        return " ".join(random.choices(terms, k=n))

    item, copied = prose(30), prose()
    texts = {i: prose() for i in range(20)} | {20: copied, 21: copied, 22: copied + " more", 23: f"{prose()} {item} {prose()}", 24: "too short", 25: f"{prose()} write to joe@mail.example.com {prose()}", 26: None}
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), "own", i) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, target string, _row int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [name for name, _ in STAGES] == ["quality rules", "near duplicates", "benchmark decontamination", "personal data", "source mix"]
    out = run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "target", "_row", "epoch"]
    found = {r.doc_id: r for r in out.collect()}
    assert set(found) <= {*range(21), 25} and len(found) > 12
    assert all(r.target == "own" and r._row == r.doc_id for r in found.values())
    masked = found.get(25)
    assert masked is None or ("<email>" in masked.text and "@" not in masked.text)


def test_columns_with_the_operators_own_names(spark):
    names = ["_words", "_lines", "_windows", "_at", "target", "source_size", "epochs", "taken", "_size", "_key", "cut_key", "_epoch", "_others", "quality"]
    docs = spark.createDataFrame([(i, words(i * 80), "a", *[i] * len(names)) for i in range(4)], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for rows in (rule_ledger(docs).collect(), mix(docs).collect()):
        assert {r.doc_id for r in rows} <= set(range(4)) and all(r[n] == r.doc_id for r in rows for n in names)
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    assert quality_scores(docs, labels).count() == 4
