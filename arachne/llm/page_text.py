"""The main text of web pages: the article without what surrounds it.

A page is cut into blocks, the stretches between block-level tags.  Elements that never belong to an
article (menus, forms, adverts, comments and so on, by tag, role or class name) are left out at once.
The other blocks are judged in two passes.  The first looks at each block alone: links make it bad, and
enough length and stop words make it good.  Short blocks, and those with few stop words, stay undecided.
The second pass gives them the label of the nearest decided blocks, and headings that of the next one.

Where a page marks its article, only what stands inside is judged, and undecided blocks
there are good unless all that is decided around them is bad.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from arachne.llm.words import map_slices, texts, type_of

#: Characters from which a block can be judged alone.
SHORT = 70
#: Share of a block's characters inside links from which it is bad.
LINKED = 0.5
#: Share of stop words among a block's words: from this on good, and below half of it bad.
STOPS = 0.2

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were her all she there would their we him been has when who will no more if out so what up said its about than into them can only other time some could
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über
    le la les et des en un une du que est pour qui dans par plus pas au sur ne se ce il sont avec son sa ses mais ou comme
    el los las y del que una por con para su al lo como más pero sus este ya entre cuando muy sin sobre también
    """.split()
)

#: Elements that hold code or data, not text.
CODE = frozenset("script style template noscript iframe object svg canvas audio video head title".split())
#: Elements that surround an article.
AROUND = frozenset("nav aside footer form dialog menu".split())
#: Parts of forms that can stand inside a paragraph.
CONTROLS = frozenset("button select option textarea label datalist".split())
#: Elements that hold blocks.
HOLDERS = frozenset("html body main article section div header figure details fieldset ul ol li dl table tr td th blockquote center".split())
#: Other elements that begin a new block.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd thead tbody tfoot caption figcaption summary address legend hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Roles of elements that surround an article.
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Words in class names and ids of such elements.
NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay
    newsletter subscribe subscription signup login sidebar widget widgets related recommended recommendations share sharing social breadcrumb breadcrumbs pagination pager
    menu nav navbar navigation masthead footer comment comments reply replies respond disqus search
    """.split()
)
#: Words that turn such a name into a remark about the layout, as in ``has-sidebar``.
REMARKS = frozenset("has with no without".split())

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"\w+")

#: Where a block stands.
OUTSIDE, AWAY = 0, -1


@dataclass
class Block:
    """A stretch of text, how many of its characters are in links, the number of its article, and whether it is a heading."""

    text: str
    linked: int
    place: int
    heading: bool = False


def _surrounds(tag: str, attributes: str, place: int) -> bool:
    """Whether an element belongs to what surrounds an article."""
    if tag in AROUND or tag in CONTROLS or (tag == "header" and place == OUTSIDE):
        return True
    if "=" not in attributes and "hidden" not in attributes.lower():
        return False
    given = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "").lower():
        return True
    if given.get("role", "").lower() in ROLES:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts & NAMES and not parts & REMARKS:
            return True
    return False


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """The page as ``(text before a tag, whether it ends an element, tag, attributes)``; code is skipped."""
    at = 0
    while found := _TAG.search(html, at):
        before, tag = html[at : found.start()], (found[2] or "").lower()
        at = found.end()
        yield before, found[1] == "/", tag, found[3] or ""
        if tag in CODE and found[1] != "/" and not found[3].endswith("/>"):
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.I).search(html, at)
            at = end.start() if end else len(html)
    yield html[at:], False, "", ""


def blocks(html: str) -> list[Block]:
    """The page's blocks in order, without those in elements that surround an article."""
    out: list[Block] = []
    parts: list[str] = []
    linked, in_link, breaks, articles = 0, False, 0, 0
    open_tags: list[tuple[str, int]] = []
    counts: dict[str, int] = {}
    place, paragraph_away, heading = OUTSIDE, False, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, linked, place, heading))
        parts.clear()
        linked = 0

    def pop(tag: str) -> None:
        nonlocal place
        while open_tags:
            name, _ = open_tags.pop()
            counts[name] -= 1
            if name == tag:
                break
        place = open_tags[-1][1] if open_tags else OUTSIDE

    for before, ends, tag, attributes in _tokens(html):
        if before and place != AWAY and not paragraph_away:
            text = unescape(before)
            parts.append(text)
            if not text.isspace():
                breaks = 0
            if in_link:
                linked += len(text.strip())
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            parts.append(" ")
            breaks += 1
            if breaks > 1:
                close_block()
        elif tag in HOLDERS or tag in AROUND or tag in CONTROLS:
            if tag not in CONTROLS:
                close_block()
                paragraph_away = heading = False
            if ends:
                in_link = False
                if counts.get(tag):
                    pop(tag)
                continue
            if tag in ("article", "main") and place == AWAY and not counts.get("aside") and {n for n, p in open_tags if p == AWAY} <= {"nav", "header", "form"}:
                # An article does not stand in a menu: the menu was never closed, or the form spans the page.
                place = OUTSIDE
            if tag == "li" and counts.get("li"):
                nearest = next(name for name, _ in reversed(open_tags) if name in ("li", "ul", "ol"))
                if nearest == "li":
                    pop("li")
            if place != AWAY:
                if _surrounds(tag, attributes, place):
                    place = AWAY
                elif tag in ("article", "main") and place == OUTSIDE:
                    articles += 1
                    place = articles
            open_tags.append((tag, place))
            counts[tag] = counts.get(tag, 0) + 1
        elif tag in BLOCKS:
            close_block()
            heading = tag in HEADINGS and not ends
            if ends:
                in_link = False
            paragraph_away = not ends and tag not in EMPTY and _surrounds(tag, attributes, place)
    close_block()
    return out


def _judged(block: Block) -> bool | None:
    """First pass: good, bad, or undecided."""
    if block.linked >= LINKED * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    words = _WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if stops >= STOPS * len(words) and words:
        return True
    return None if block.place > OUTSIDE or 2 * stops >= STOPS * len(words) else False


def main_blocks(found: list[Block]) -> list[Block]:
    """Both passes: the blocks that belong to the article."""
    marked = any(b.place > OUTSIDE for b in found)
    found = [b for b in found if b.place > OUTSIDE] if marked else found
    first = [_judged(b) for b in found]
    before: list[tuple[int, bool] | None] = []
    latest = None
    for i, label in enumerate(first):
        latest = latest if label is None else (i, label)
        before.append(latest)
    kept, latest = [], None
    for i in range(len(found) - 1, -1, -1):
        label = first[i]
        if label is None:
            near = [n for n in ((latest,) if found[i].heading else (before[i], latest)) if n]
            if marked:
                label = not near or any(good for _, good in near) or len(near) == 1
            else:
                nearest = min((abs(n - i) for n, _ in near), default=0)
                label = bool(near) and all(good for n, good in near if abs(n - i) == nearest)
        else:
            latest = (i, label)
        if label:
            kept.append(found[i])
    return kept[::-1]


def main_text(html: str) -> str:
    """The article's blocks, one on a line."""
    return "\n".join(b.text for b in main_blocks(blocks(html)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space, character references are decoded, and ``n_chars``
    counts code points.  A null or empty page, and one without an article, has an empty text.
    Damaged markup is read as far as it goes: a tag that the page ends in is dropped.  Repeated rows
    each get their own row; other columns are ignored.
    """

    def start():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [main_text(html.decode("utf-8", "replace")) for html in texts(batch, "html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

        return rows

    return map_slices(pages.select("page_id", "url", "html"), start, f"page_id {type_of(pages, 'page_id')}, url {type_of(pages, 'url')}, text string, n_chars long")
