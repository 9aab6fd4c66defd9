"""A run-length index over short texts: how far each of their places repeats somewhere else.

The texts are laid end to end, each with an end mark of its own, and their
suffixes are sorted.  The codes before the sorted suffixes are the Burrows-Wheeler
transform; texts that resemble each other give it few runs.  Inside a run, going
one code back in the text keeps neighbouring suffixes neighbours and lengthens their match by
one.  So the match lengths need to be measured at run ends only, and one pass
over the text gives all the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Codes packed into the first sort key, with bits for 256 codes and the end mark.
_PACKED, _BITS = 7, 9


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Places of ``codes`` by the suffix that starts there; 0 ends a text, and earlier end marks sort first."""
    n = len(codes)
    key = np.zeros(n, np.int64)
    ended = np.zeros(n, bool)
    padded = np.append(codes, np.zeros(_PACKED, np.int64))
    for step in range(_PACKED):
        ahead = padded[step : step + n]
        ended |= ahead == 0
        key = (key << _BITS) | np.where(ended, 0, ahead)
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order[1:]] != key[order[:-1]]) | ended[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    have = _PACKED
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        at = order[tied]
        key = (rank[at] << 32) | rank[at + have]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        order[tied] = at
        rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        have *= 2
    return order


@dataclass(frozen=True)
class RunIndex:
    """The runs of the transform, in text order.

    ``place`` says where the first code of each run stands in the text, and ``before``
    where the suffix starts that is sorted before the one at ``place``.
    """

    codes: np.ndarray
    place: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, order: np.ndarray) -> RunIndex:
        """The index of texts in their suffix order; end marks differ, so each is a run."""
        source = (order - 1) % len(order)
        last = codes[source]
        place = np.sort(source[np.append(True, (last[1:] != last[:-1]) | (last[1:] == 0))])
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(codes, place, order[rank[place] - 1])

    def matches(self) -> np.ndarray:
        """For each place, how many codes its suffix shares with the one sorted before it."""
        length = np.zeros(len(self.place), np.int64)
        going = np.arange(len(self.place))
        while len(going):
            code = self.codes[self.place[going] + length[going]]
            going = going[(code != 0) & (code == self.codes[self.before[going] + length[going]])]
            length[going] += 1
        return np.repeat(length + self.place, np.diff(self.place, prepend=-1)) - np.arange(len(self.codes))


def later_places(texts: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each text of bytes, where runs of ``size`` bytes start that also start earlier, in it or in a text before."""
    codes = np.concatenate([np.append(t.astype(np.int64) + 1, 0) for t in texts])
    order = suffix_order(codes)
    long = RunIndex.of(codes, order).matches()[order] >= size
    # Suffixes that share ``size`` codes stand side by side; the smallest place among them comes first.
    first = np.minimum.reduceat(order, np.flatnonzero(~long))[np.cumsum(~long) - 1]
    at = np.sort(order[order != first])
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(at, np.append(0, ends))
    return [at[a:b] - (end - len(t) - 1) for a, b, end, t in zip(bounds[:-1], bounds[1:], ends, texts, strict=True)]
