"""URL keys and link resolution against a plain-Python statement of the rules, on random inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arachne.functions.tokens import edge_tokens
from arachne.functions.urls import host_key, link_key, page_key, resolve_link

EXT = (".htm", ".html", ".php")


def strip(x):
    for p in ("http://", "https://"):
        if x.startswith(p):
            return x[len(p):]
    return x


def cut_at(x, chars):
    idx = [x.index(c) for c in chars if c in x]
    return x[: min(idx)] if idx else x


def py_host(x):
    return cut_at(strip(x), "?#/")


def py_page(x):
    c = cut_at(strip(x), "?#%")
    if c == "":
        return None
    c = c[:-1] if c.endswith("/") else c
    return c or None


def py_link_key(x):
    c = cut_at(x, "?#%")
    return c[:-1] if c.endswith("/") else c


def py_resolve(src, href, lenient=False):
    for p in ("http://", "https://", "//"):
        if href.startswith(p):
            return href[len(p):], "ok"
    if href.startswith(("#", "mailto", "javascript")):
        return None, "dropped"
    if href.startswith("/"):
        if "/" in src:
            return src[: src.index("/")] + href, "ok"
        return (src + href, "ok") if lenient else (None, "error")
    if "/" not in href and href.endswith(EXT):
        return src[: src.rfind("/") + 1] + href, "ok"
    if href.startswith("../"):
        if not src.endswith(EXT):
            return href, "ok"
        k, rest = 0, href
        while rest.startswith("../"):
            k, rest = k + 1, rest[3:]
        if src.count("/") < k + 1:
            return None, "error"
        parts = src.split("/")
        return "/".join(parts[: len(parts) - k - 1]) + "/" + rest, "ok"
    return href, "ok"


def py_tokens(line):
    import re

    toks = re.split(r"[ \t\n\x0b\x0c\r]+", line)
    while toks and toks[-1] == "":
        toks.pop()
    return toks


PIECES = ["a", "b.test", "X", "/", "//", "../", "./", ".", "?", "#", "%", "q=1", "http://", "https://", "HTTP://",
          "mailto", "javascript:", ".html", ".php", ".htm", " ", "é", "www", "d", "e", ":8080", "@", "\t", "-"]


def random_text(rnd, n_max=7):
    return "".join(rnd.choice(PIECES) for _ in range(rnd.randrange(0, n_max)))


@pytest.fixture(scope="module")
def cases():
    rnd = random.Random(20260901)
    rows = []
    for _ in range(4000):
        rows.append((random_text(rnd), random_text(rnd)))
    rows += [("http://a.com/d/e/p.html", "../../../u.html"), ("a.com", "/x"), ("", ""), ("a.com/p.php", "../")]
    return rows


def test_keys_match_the_rules(spark, cases):
    df = spark.createDataFrame(cases, "u string, h string")
    got = df.select("u", host_key(F.col("u")).alias("host"), page_key(F.col("u")).alias("page"), link_key(F.col("u")).alias("lk")).collect()
    for r in got:
        assert r.host == py_host(r.u), r.u
        assert r.page == py_page(r.u), r.u
        assert r.lk == py_link_key(r.u), r.u


@pytest.mark.parametrize("lenient", [False, True])
def test_resolution_matches_the_rules(spark, cases, lenient):
    keyed = [(py_page(u) or "", h) for u, h in cases if h]
    df = spark.createDataFrame(keyed, "s string, h string")
    res = resolve_link(F.col("s"), F.col("h"), lenient=lenient)
    for r in df.select("s", "h", res["link"].alias("link"), res["status"].alias("status")).collect():
        assert (r.link, r.status) == py_resolve(r.s, r.h, lenient), (r.s, r.h)


def test_edge_tokens_match_java_split(spark, cases):
    lines = [u + " " + h for u, h in cases] + ["\x0bv\x0cw", " a b", "a b c"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    for r in df.select("line", edge_tokens(F.col("line")).alias("t")).collect():
        assert list(r.t) == py_tokens(r.line), repr(r.line)
