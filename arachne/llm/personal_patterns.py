"""Patterns for personal data: e-mail and IP addresses, card and phone numbers.

Each finder walks a text once from left to right, in time that grows with its length, and returns ``(start, end)`` in
characters, leftmost first and without overlaps.  A match that fails its
kind's check is dropped, and the search goes on behind it.
"""

from __future__ import annotations

import re

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> list[tuple[int, int]]:
    """A run of local-part characters, an at sign, and a domain with a dot."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        free = at
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free))
        at = text.find("@", at + 1)
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all patterns, sorted; ``kind`` is an index into ``KINDS``."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m)) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15]
    return sorted(found)
