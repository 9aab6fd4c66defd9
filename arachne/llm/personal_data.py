"""Personal data in documents: patterns, and a trained tagger that finds what they miss.

The patterns label a bounded sample of documents, and the tagger learns from
these spans as they stand and rewritten in forms that no pattern finds: phone numbers
without country code, other separators, spaces around signs, ``(at)`` for the at sign.
All four kinds contain a digit or an at sign in one of its forms, so only the
surroundings of those are tagged; every text is searched for them in full.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.personal_patterns import KINDS, base_spans, luhn
from arachne.llm.span_tagger import CLASSES, WINDOW, classes, decode, train
from arachne.llm.words import map_slices, texts, type_of

#: Documents with a digit or an at sign that teach the tagger; the ones with the smallest hash are taken.
TEACHERS = 1_000
#: Characters around a digit or an at sign that are tagged with it.
AROUND = 24

#: Characters by which the tagger may miss a span's ends.
SLACK = 5

_AT = r"(?:@|[(\[] ?at ?[)\]])"
_SIGN = re.compile(f"(?:[0-9]|{_AT})(?:.{{0,{2 * AROUND}}}(?:[0-9]|{_AT}))*", re.DOTALL)
_COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]?")
#: What a tagged span must look like to count, from one word's edge to another's: shape per kind.
_SHAPES = tuple(
    re.compile(rf"(?<![0-9A-Za-z]){shape}(?![0-9A-Za-z])")
    for shape in (
        rf"[\w.%+-]+ ?{_AT} ?[\w-]+(?:\.[\w-]+)+",
        r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}",
        r"[0-9](?:[ ./-]{0,3}[0-9]){11,18}",
        r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}",
    )
)


def rewritten(kind: int, span: str, draw: Random) -> str:
    """The same data in a form that its pattern misses."""
    if KINDS[kind] == "email":
        span = draw.choice([span, re.sub(r"\.?[0-9]+", "", span)])
        return span.replace("@", draw.choice([" @ ", "(at)", " (at) ", "[at]", " [at] "]))
    if KINDS[kind] == "ip":
        return span.replace(".", draw.choice([" . ", ". "]))
    digits = re.sub("[^0-9]", "", span)
    if KINDS[kind] == "card":
        return draw.choice([".", "/", " - ", "  "]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    local = re.sub("[^0-9]", "", _national(kind, span))[-draw.choice([7, 8, 9, 10, 10]) :]
    area, rest = f"0{local[: draw.choice([2, 3])]}", local[3:]
    split = draw.choice(["-", " ", ".", ""])
    return draw.choice([f"({local[:3]}) {rest[:3]}{split}{rest[3:]}", f"{local[:3]}-{rest[:3]}-{rest[3:]}", f"{local[:3]}.{rest[:3]}.{rest[3:]}", f"{area} {rest}", f"{area}/{rest}", f"{area}-{rest[:3]} {rest[3:]}"])


def _plausible(kind: int, span: str) -> bool:
    """Whether a tagged span passes its kind's own check: a card's check digit, an address's range, more than a bare number."""
    if KINDS[kind] == "card":
        return luhn(re.sub("[^0-9]", "", span))
    if KINDS[kind] == "phone":
        return not span.isdigit() or span[0] == "0"
    return KINDS[kind] != "ip" or all(int(part) < 256 for part in span.split("."))


def _regions(text: str) -> list[tuple[int, int]]:
    return [(max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)) for m in _SIGN.finditer(text)]


def _national(kind: int, span: str) -> str:
    """A phone number without its country code; anything else as it stands."""
    return _COUNTRY.sub("", span, count=1) if KINDS[kind] == "phone" else span


def _labelled(text: str, spans: list[tuple[int, int, int]], form: Callable[[int, str], str]) -> tuple[str, np.ndarray]:
    """A text with its spans in another form, and its tags."""
    parts, tags, at = [], [], 0
    for start, kind, end in spans:
        if start < at:
            continue
        held = form(kind, text[start:end])
        parts += [text[at:start], held]
        tags += [0] * (start - at) + [kind + 1] * len(held)
        at = end
    return "".join([*parts, text[at:]]), np.array([*tags, *[0] * (len(text) - at)])


def lessons(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows of character classes and tags around the signs in a text; tag 0 is none, then the kinds."""
    out, draw = [], Random(text)
    forms = (lambda kind, span: span, _national, *[lambda kind, span: rewritten(kind, span, draw)] * 2)
    for a, b in _regions(text):
        part = text[a : max(b, a + WINDOW)]
        spans = base_spans(part)
        for form in forms if spans else forms[:1]:
            known, tags = _labelled(part, spans, form)
            x = classes(known)
            for at in range(0, max(1, len(x) - WINDOW // 2), WINDOW // 2):
                gap = max(0, at + WINDOW - len(x))
                out.append((np.pad(x[at : at + WINDOW], (0, gap), constant_values=CLASSES - 1), np.pad(tags[at : at + WINDOW], (0, gap))))
    return out


def taught_tagger(docs: DataFrame) -> dict | None:
    """The tagger's weights, learned from at most ``TEACHERS`` documents; None if no document has a sign."""
    first = F.regexp_instr("text", F.lit("[0-9@]"))
    signs = F.substring("text", F.greatest(F.lit(1), first - 200), F.lit(800))
    signed = docs.where(F.col("text").rlike("[0-9@]"))
    # Only about twice as many as needed are sorted, however many tasks there are.
    most = 2**62 // max(1, signed.count() // (2 * TEACHERS)) * 2 - 1
    drawn = F.xxhash64("doc_id", "text").bitwiseAND(2**63 - 1)
    chosen = signed.where(drawn <= most).select(signs.alias("part"), drawn.alias("h")).orderBy("h", "part").limit(TEACHERS).collect()
    made = [lesson for row in chosen for lesson in lessons(row.part)]
    if not made:
        return None
    return train(np.array([x for x, _ in made]), np.array([y for _, y in made]), len(KINDS) + 1)


def _shaped(text: str, kind: int, start: int, end: int) -> tuple[int, int, int] | None:
    """The span of a kind's shape where the tagger saw one, if there is any."""
    stop = end + SLACK + 1
    m = _SHAPES[kind].search(text, max(0, start - SLACK), stop)
    whole = m and m.start() < end and m.end() > start and (m.end() < stop or stop >= len(text))
    return (m.start(), kind, m.end()) if whole and _plausible(kind, m[0]) else None


def tagged_spans(rows: list[str], tagger: dict | None, taken: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """For each text, ``(start, kind, end)`` of what the tagger finds beside the spans already taken."""
    places = [(i, a, b) for i, text in enumerate(rows) for a, b in _regions(text)] if tagger else []
    found: list[set] = [set() for _ in rows]
    for (i, a, b), tags in zip(places, decode([rows[i][a:b] for i, a, b in places], tagger), strict=True):
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
        for start, end in zip(edges, edges[1:], strict=False):
            if tags[start] and (span := _shaped(rows[i], int(tags[start]) - 1, a + start, a + end)):
                found[i].add(span)
    out: list[list[tuple[int, int, int]]] = [[] for _ in rows]
    for mine, known, spans in zip(out, taken, found, strict=True):
        held = sorted(known)
        for start, kind, end in sorted(spans):
            at = bisect_left(held, (end,))
            # Spans of different kinds may overlap among the patterns' own, so a few before are looked at.
            if all(e <= start for _, _, e in held[max(0, at - 2 * len(KINDS)) : at]) and (not mine or mine[-1][2] <= start):
                mine.append((start, kind, end))
    return out


def all_spans(rows: list[str], tagger: dict | None) -> tuple[list, list]:
    """For each text, the patterns' spans, and these with the tagger's."""
    base = [base_spans(text) if _SIGN.search(text) else [] for text in rows]
    more = tagged_spans(rows, tagger, base)
    return base, [sorted(b + m) for b, m in zip(base, more, strict=True)]


def personal_data(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` with ``base`` and ``spans``, both lists of ``(start, end, kind)``.

    ``base`` is what the patterns find, ``spans`` adds the tagger's finds.
    Positions count characters, the end is exclusive.  Null texts have no spans;
    repeated rows are treated alike; other columns are left out.
    """
    tagger = taught_tagger(docs)
    names = ["doc_id", "text", "base", "spans"]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())]))

    def start():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            both = all_spans([t.decode("utf-8", "replace") for t in texts(batch)], tagger)
            columns = [pa.array([[{"start": a, "end": b, "kind": k} for a, k, b in row] for row in spans], kind) for spans in both]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *columns], names)

        return rows

    span = "array<struct<start: long, end: long, kind: int>>"
    return map_slices(docs.select("doc_id", "text"), start, f"doc_id {type_of(docs, 'doc_id')}, text string, base {span}, spans {span}")


def _count(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def _listed(column: str) -> Column:
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``: counts and a hash of the patterns' finds, and all spans."""
    return personal_data(docs).select("doc_id", *map(_count, range(len(KINDS))), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for a, k, b in spans:
        if b > at:
            parts += [text[at : max(a, at)], f"<{KINDS[k]}>"]
            at = b
    return "".join(parts) + text[at:]


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, such as ``<email>``.

    All columns stay; a null text stays null.
    """
    tagger = taught_tagger(docs)

    def start():
        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            known = [t.decode("utf-8", "replace") for t in texts(batch)]
            out = [_masked(text, spans) for text, spans in zip(known, all_spans(known, tagger)[1], strict=True)]
            out = [text if there else None for text, there in zip(out, batch.column("text").is_valid().to_pylist(), strict=True)]
            place = batch.schema.get_field_index("text")
            return batch.set_column(place, "text", pa.array(out, pa.string()))

        return rows

    return map_slices(docs, start, docs.schema)
