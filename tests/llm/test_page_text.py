"""Page texts of small pages.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from arachne.llm.page_text import main_text, page_texts

LONG = "This is one of the longer parts of the text, and it can be judged by the words that are in it."
MENU = "<div><a href='/'>Home</a> | <a href='/news'>News</a></div>"

PAGES = {
    "marked article": (
        f"<head><title>No</title></head><nav>Menu</nav><article><h1>A  title</h1><p>One&nbsp;&amp; two.<p>{LONG}<aside>Not this</aside><p>End.</article><footer>No</footer>",
        f"A title\nOne & two.\n{LONG}\nEnd.",
    ),
    "few stop words in an article": ("<article><p>" + "alpha | beta | " * 20 + "</p></article>", ("alpha | beta | " * 20).strip()),
    "no marked article": (
        f"<body class='has-sidebar'>{MENU}<h2>Heading</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p>{MENU}<p>Imprint</p>{MENU}",
        f"Heading\n{LONG}\nShort.\n{LONG}",
    ),
    "notices, adverts, forms and comments": (
        f"<div class='cookie-notice'><p>{LONG}</p></div><div id=ad-top>{LONG}</div><main><p>Body <b>of</b> it<button>Share</button>.</p>"
        f"<form><label>Mail</label><input></form><ol class='commentList'><li><p>{LONG}</ol></main><p hidden>{LONG}</p>",
        "Body of it.",
    ),
    "link lists inside an article": (f"<article><p>{LONG}</p><ul><li><a href=1>First link</a><li><a href=2>Second</a></ul></article>", LONG),
    "form around the page": ("<form id=page><main><p>Text.</p></main></form>", "Text."),
    "damaged markup": ("<nav>x<article><p>A &lt;b&gt; <!-- <p>no --> c<script>if (a<b) '</p>'</script> d &amp e &am<br>f<p>g <a href='", "A <b> c d & e &am f\ng"),
    "line breaks": ("<article>one<br>two<br><br>three</article>", "one two\nthree"),
    "only a menu": (f"<nav>{LONG}</nav>{MENU}", ""),
    "no markup": (LONG, LONG),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "</div>", "<li>", "<a b='", "<", "<!--", "<script>", "<article>", "a <p>"])
def test_long_damaged_pages_take_linear_time(part):
    start = time.process_time()
    main_text(part * 50_000)
    assert time.process_time() - start < 5


def test_rows(spark):
    long = "<article>" + f"<p>{LONG}</p>" * 20_000
    rows = [(1, "u", "<article>é</article>", "x"), (1, "u", "<article>é</article>", "x"), (2, None, None, None), (None, "v", "", None), (3, "w", long, None)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    every = "\n".join([LONG] * 20_000)
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", "é", 1), (1, "u", "é", 1), (2, None, "", 0), (None, "v", "", 0), (3, "w", every, len(every))], key=str)
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
