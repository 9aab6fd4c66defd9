"""Archives held in a table: where reading ends, and the extraction job on them.

All archives here are made up for the tests, with damage done on purpose.
"""

from __future__ import annotations

import gzip
import json
import os
import zlib

import pytest

from arachne.operators.domain_links import domain_page_graph
from arachne.plans.extraction import crawl_archive_domain_links
from arachne.sources.sinks import read_edges_by_domain
from arachne.sources.wat_archives import damages, scan_stored_archives

FILES = "path string, content binary"


def record(payload: str, kind: str | None = "application/json") -> bytes:
    body = payload.encode()
    head = ["WARC/1.0", "WARC-Type: metadata", "WARC-Record-ID: <urn:1>", *([f"Content-Type: {kind}"] if kind else []), f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def page(url: str, *links: str) -> str:
    found = [{"path": "A@/href", "url": link} for link in links]
    html = {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": found}}}
    return json.dumps({"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": url}, "Payload-Metadata": html}})


FIVE = [record(f"payload {i} \r\n\r\n é") for i in range(5)]
LARGE = record("x" * 700_000)


@pytest.mark.parametrize(
    ("content", "read", "error"),
    [
        (gzip.compress(b"".join(FIVE)), 5, None),
        (b"".join(map(gzip.compress, FIVE)), 5, None),
        (b"", 0, None),
        (gzip.compress(b"".join(FIVE[:3]) + b"spoiled!" + FIVE[3][8:]) + gzip.compress(FIVE[4]), 3, "does not start"),
        (gzip.compress(FIVE[0]) + b"no gzip here" + gzip.compress(FIVE[1]), 1, "header"),
        (gzip.compress(b"".join(FIVE))[:-3], 5, "cut short"),
        (gzip.compress(b"".join(FIVE)[:-2]), 4, "inside a record"),
        (gzip.compress(LARGE) + gzip.compress(FIVE[0] + LARGE), 3, None),
        (gzip.compress(FIVE[0].replace(b"Content-Length: ", b"Content-Length: x")), 0, "no Content-Length"),
        (gzip.compress(FIVE[0] + FIVE[1], 0)[:-8] + b"\xff" * 40, 2, "error"),
    ],
    ids=["one member", "members", "empty", "spoiled start", "member overwritten", "trailer cut", "record cut", "large", "no length", "checksum"],
)
def test_records_before_the_first_damage_count(spark, content, read, error):
    scan = scan_stored_archives(spark.createDataFrame([("a.gz", content)], FILES))
    records = scan.where("damaged is null").collect()
    assert [r.record_no for r in sorted(records)] == list(range(read))
    report = damages(scan).collect()
    assert [(r.archive, r.records_read) for r in report] == ([("a.gz", read)] if error else [])
    assert not error or error in report[0].error.lower() or error in report[0].error


def test_data_before_a_broken_byte_of_a_member_counts(spark):
    last, packer = record(os.urandom(200_000).hex()), zlib.compressobj(wbits=31)
    start = packer.compress(b"".join(FIVE) + last[:200_000]) + packer.flush(zlib.Z_FULL_FLUSH)
    rest = packer.compress(last[200_000:]) + packer.flush()
    # The damage hits the start of a compressed block: elsewhere it may pass for data until the checksum.
    scan = scan_stored_archives(spark.createDataFrame([("a.gz", start + b"\xff" * 50 + rest[50:])], FILES))
    assert scan.where("damaged is null").count() == 5 and damages(scan).first().records_read == 5


def test_domain_job_on_files(spark, scratch):
    pages = [page("http://x.test/a.html", "/b", "c.html", "http://y.test/"), page("http://sub.x.test/d/e", "http://x.test/a.html?q", "#top")]
    spoiled = gzip.compress(record(pages[1]) + b"spoiled")
    files = [("one", gzip.compress(record(pages[0]) + record("{")) + gzip.compress(record(pages[0]))), ("two", spoiled), ("unlisted", gzip.compress(record(page("http://x.test/no", "/n"))))]
    manifest = spark.createDataFrame([(0, "one"), (3, "two"), (5, "one"), (7, "absent")], "line_no long, path string")
    watchlist = spark.createDataFrame([(0, "x.test"), (1, "sub.x.test")], "position long, domain string")
    out = os.path.join(scratch, "edges")
    result = crawl_archive_domain_links(manifest, spark.createDataFrame(files, FILES), watchlist, out)
    records = spark.createDataFrame([(str(i), "a", i, "application/json", p) for i, p in enumerate(pages)], "record_id string, archive string, record_no long, content_type string, payload string")
    edges = sorted(map(tuple, result.edges.collect()))
    assert edges == sorted(map(tuple, domain_page_graph(records, ["x.test", "sub.x.test"]).collect())) and len(edges) == 4
    result.write_reports(os.path.join(scratch, "reports"))

    def report(name):
        return [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "reports", name)).collect()]

    assert report("counters") == [(4, 1)]
    assert report("missing") == [("absent", 7)]
    assert [r[:2] for r in report("damaged")] == [("two", 1)]
    assert report("rejected") == []
    assert sorted((r.domain, r.line) for r in read_edges_by_domain(spark, out).collect()) == sorted((e[0], f"{e[2]}\t{e[3]}") for e in edges)
    with pytest.raises(Exception, match="(?i)exists"):
        crawl_archive_domain_links(manifest, spark.createDataFrame(files, FILES), watchlist, out)
