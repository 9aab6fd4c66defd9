"""Readers and writers: edge-list tokens, quarantines, rank text, edge files, WAT archives."""

from __future__ import annotations

import gzip
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

from arachne.operators.ordering import with_positions
from arachne.sources.edge_lists import (
    drop_malformed_lines,
    parse_edge_list,
    read_edge_list,
    read_numeric_edges,
    read_vertex_index,
)
from arachne.sources.sinks import (
    rank_text,
    read_edges_by_domain,
    write_edges,
    write_edges_by_domain,
    write_ranks,
)
from arachne.sources.wat_archives import manifest_slice, read_wat_archives, records_in_slice

LINES = [
    (0, "a\tb"),
    (1, " a b"),
    (2, "a "),
    (3, "a\t"),
    (4, ""),
    (5, "   "),
    (6, "# x y"),
    (7, "a b c"),
    (8, "x y z"),
    (9, "p\tq\r"),
    (10, "one"),
    (11, "\x0bv\x0cw"),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "line_no long, line string")


def test_edge_list_tokens_follow_java_split(spark):
    got = {r.line_no: (r.src, r.dst) for r in parse_edge_list(lines_df(spark), keep=("line_no",)).collect()}
    assert got == {
        0: ("a", "b"),
        1: ("", "a"),
        6: ("#", "x"),
        7: ("a", "b"),
        8: ("x y", "z"),
        9: ("p", "q"),
        11: ("", "v"),
    }


def test_drop_malformed_lines_keeps_lines_unchanged(spark):
    kept = {r.line_no: r.line for r in drop_malformed_lines(lines_df(spark)).collect()}
    assert sorted(kept) == [0, 1, 6, 7, 8, 9, 11]
    assert kept[9] == "p\tq\r"


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(x + "\n" for x in lines))


def test_numeric_edges_quarantine_bad_lines(spark, scratch):
    # Made-up arc file with comments, blanks and unparseable lines.
    _write_text(scratch, "arcs.txt", ["# header", "1\t2", "", "2 3", "x\t1", "7", "3\t3", "1\t2", "9223372036854775807\t0", "99999999999999999999\t1"])
    arcs, bad = read_numeric_edges(spark, scratch)
    assert sorted(tuple(r) for r in arcs.collect()) == [(1, 2), (1, 2), (2, 3), (3, 3), (9223372036854775807, 0)]
    assert sorted(r.line for r in bad.collect()) == ["7", "99999999999999999999\t1", "x\t1"]


def test_vertex_index_splits_at_single_whitespace(spark, scratch):
    # Made-up index lines; one id is not a number and one name is empty.
    _write_text(scratch, "index.txt", ["a.test\t0", "b.test 1", "c.test\t2\textra", "bad.test\tnope", "d.test\t\t3", "\t4"])
    index, bad = read_vertex_index(spark, scratch)
    assert sorted(tuple(r) for r in index.collect()) == [(0, "a.test"), (1, "b.test"), (2, "c.test"), (4, "")]
    assert sorted(r.line for r in bad.collect()) == ["bad.test\tnope", "d.test\t\t3"]


def _random_doubles(n=3000, seed=1):
    rnd = random.Random(seed)
    vals = [0.15, 1.0, 12.345, 1e7, 1.5e-4, 0.001, 1234567.0, 9999999.999, 1e-7, 123456789012.5, 2.0 ** 60, 5e-324]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.4:
            vals.append(rnd.uniform(0.15, 50))
        elif kind < 0.7:
            vals.append(10 ** rnd.uniform(-8, 12))
        else:
            vals.append(struct.unpack("<d", struct.pack("<Q", rnd.getrandbits(62) & 0x7FEFFFFFFFFFFFFF))[0])
    return [v for v in vals if v > 0]


RANK_TEXTS = {
    0.15: "0.15",
    1.0: "1.0",
    12.345: "12.345",
    1e7: "10000000.0",
    0.00015: "0.00015",
    1e-7: "0.0000001",
    123456789012.5: "123456789012.5",
    2.0**60: "1152921504606847000.0",
    1.5e21: "1500000000000000000000.0",
    0.1 + 0.2: "0.30000000000000004",
    2.0**-44: "0.00000000000005684341886080802",
}


def test_rank_text_is_the_shortest_without_exponent(spark):
    vals = _random_doubles()
    rows = [(f"u{i}", v) for i, v in enumerate([*RANK_TEXTS, *vals])] + [("none", None)]
    df = spark.createDataFrame(rows, "url string, rank double")
    got = {r.url: r.text for r in df.select("url", rank_text(F.col("rank")).alias("text")).collect()}
    assert [got[f"u{i}"] for i in range(len(RANK_TEXTS))] == list(RANK_TEXTS.values())
    assert got["none"] is None
    for i, v in enumerate(vals, len(RANK_TEXTS)):
        text = got[f"u{i}"]
        assert set(text) <= set("0123456789.") and "." in text and float(text) == v
        assert len(text.replace(".", "").strip("0")) == len(repr(v).split("e")[0].replace(".", "").strip("0"))


def test_write_ranks_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a,(b)", 0.15), ("c", 1.0), ("d\ne", 2.0)], "url string, rank double")
    out = os.path.join(scratch, "ranks")
    assert [r.url for r in write_ranks(df, out).collect()] == ["d\ne"]
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(a,(b),0.15)", "(c,1.0)"]
    with pytest.raises(Exception):
        write_ranks(df, out)


def test_write_edges_round_trips_and_reports_unwritable(spark, scratch):
    edges = spark.createDataFrame([("", "a"), ("a", "b"), ("t\tab", "c"), ("d", "e\nf"), ("x y", "z")], "src string, dst string")
    out = os.path.join(scratch, "edges")
    rejected = write_edges(edges, out)
    assert sorted((r.src, r.dst) for r in rejected.collect()) == [("d", "e\nf"), ("t\tab", "c")]
    back = sorted((r.src, r.dst) for r in read_edge_list(spark, out).collect())
    assert back == [("", "a"), ("a", "b"), ("x", "y")]


def test_write_edges_by_domain_keeps_each_domain_apart(spark, scratch):
    rows = [
        ("kelvora.example", "kelvora.example/a", "kelvora.example/b"),
        ("kelvora.test", "kelvora.test/a", "kelvora.test/b"),
        ("hivenest.test ", "hivenest.test /a", "x"),
        ("localnet", "localnet/a", "localnet/b"),
        ("localnet", "localnet/t\tx", "y"),
    ]
    edges = spark.createDataFrame(rows, "domain string, src string, dst string")
    out = os.path.join(scratch, "by-domain")
    rejected = write_edges_by_domain(edges, out)
    assert rejected.count() == 1
    back = sorted((r.domain, r.line) for r in read_edges_by_domain(spark, out).collect())
    assert back == sorted((d, f"{s}\t{t}") for d, s, t in rows[:4])


def _member(record_type, rid, ctype, payload: bytes) -> bytes:
    head = [b"WARC/1.0", f"WARC-Type: {record_type}".encode(), f"WARC-Record-ID: {rid}".encode()]
    if ctype:
        head.append(f"Content-Type: {ctype}".encode())
    head.append(f"Content-Length: {len(payload)}".encode())
    return gzip.compress(b"\r\n".join(head) + b"\r\n\r\n" + payload + b"\r\n\r\n")


def test_wat_archives_read_positions_and_report_damage(spark, scratch):
    base = os.path.join(scratch, "crawl")
    os.makedirs(os.path.join(base, "seg"), exist_ok=True)
    # Made-up archive contents: a warcinfo record, JSON records, one with Unicode text.
    good = [
        _member("warcinfo", "<urn:uuid:0>", "application/warc-fields", b"software: x\r\nformat: WARC\r\n"),
        _member("metadata", "<urn:uuid:1>", "application/json", '{"Envelope": {"n": "niño"}}'.encode()),
        _member("metadata", "<urn:uuid:2>", None, b"{}"),
    ]
    with open(os.path.join(base, "seg", "a.wat.gz"), "wb") as fh:
        fh.write(b"".join(good))
    damaged = good[:2] + [good[2][: len(good[2]) // 2]]
    with open(os.path.join(base, "seg", "b.wat.gz"), "wb") as fh:
        fh.write(b"".join(damaged))
    records, report = read_wat_archives(spark, [os.path.join(base, "seg", n) for n in ("a.wat.gz", "b.wat.gz")], base_uri=base)
    got = sorted((r.archive, r.record_no, r.content_type, r.payload) for r in records.collect())
    assert ("seg/a.wat.gz", 0, "application/warc-fields", "software: x\r\nformat: WARC\r\n") in got
    assert ("seg/a.wat.gz", 1, "application/json", '{"Envelope": {"n": "niño"}}') in got
    assert ("seg/a.wat.gz", 2, None, "{}") in got
    assert [x[1:] for x in got if x[0] == "seg/b.wat.gz"] == [x[1:] for x in got if x[0] == "seg/a.wat.gz"][:2]
    assert [r.archive for r in report.collect()] == ["seg/b.wat.gz"]


def test_manifest_slice_is_inclusive_and_ranked_by_line_no(spark):
    manifest = spark.createDataFrame([(10, "p0"), (20, "p1"), (25, "p2"), (40, "p1"), (50, "p3")], "line_no long, path string")
    got = sorted((r.path, r.line_no) for r in manifest_slice(manifest, 1, 3).collect())
    assert got == [("p1", 20), ("p2", 25)]
    assert sorted(r.path for r in manifest_slice(manifest, 3, 99).collect()) == ["p1", "p3"]
    records = spark.createDataFrame([("r1", "p1"), ("r2", "p1"), ("r3", "p9")], "record_id string, archive string")
    chosen, missing = records_in_slice(records, manifest_slice(manifest, 1, 3))
    assert sorted(r.record_id for r in chosen.collect()) == ["r1", "r2"]
    assert [r.path for r in missing.collect()] == ["p2"]


def test_positions_are_gap_free_and_ordered(spark):
    rnd = random.Random(4)
    rows = [(f"k{rnd.randrange(500)}", rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = with_positions(df, [F.col("k"), F.col("v")], out="pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.k, r.v) for r in got] == sorted(rows)
