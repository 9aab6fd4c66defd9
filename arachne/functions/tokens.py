"""Edge-list tokens, split the way Java's ``String.split("\\s+")`` splits.

Whitespace is ASCII only: space, tab, LF, VT, FF and CR.  Trailing empty
tokens are dropped, a leading whitespace run yields an empty first token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters of Java's ``\s``: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def edge_tokens(line: Column) -> Column:
    """Tokens of an edge-list line: split at whitespace runs, trailing empties dropped."""
    trimmed = F.regexp_replace(line, ASCII_WHITESPACE + "+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ASCII_WHITESPACE + "+", -1)
    )


def field_tokens(line: Column) -> Column:
    """Fields of a vertex-index line: split at every single whitespace character."""
    return F.split(line, ASCII_WHITESPACE, -1)


def parse_long(token: Column) -> Column:
    """A decimal 64-bit integer, or null when ``token`` is not one."""
    return F.when(token.rlike("^[+-]?[0-9]+\\z"), token.try_cast("bigint"))
