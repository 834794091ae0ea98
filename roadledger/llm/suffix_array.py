"""Suffix arrays by induced sorting, and their common prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def _induce(s: np.ndarray, rising: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from an order of the leftmost rising ones.

    Works a bucket (first symbol) at a time: falling suffixes from the smallest
    bucket up, then rising ones from the largest down.
    """

    def deal(places: np.ndarray, buckets: dict[int, list[np.ndarray]]) -> None:
        symbols = s[places]
        order = np.argsort(symbols, kind="stable")
        cuts = np.flatnonzero(np.diff(symbols[order])) + 1
        for part in np.split(places[order], cuts) if len(places) else ():
            buckets[int(s[part[0]])].append(part)

    def fill(symbol: int, waiting: dict[int, list[np.ndarray]], kind: bool) -> np.ndarray:
        """The suffixes of one kind in a bucket: those waiting, and those that they induce in the same bucket."""
        parts, now = [], np.concatenate(waiting.pop(symbol, [np.empty(0, np.int64)]))
        while len(now):
            parts.append(now)
            before = now[now > 0] - 1
            before = before[rising[before] == kind]
            same = s[before] == symbol
            deal(before[~same], waiting)
            now = before[same]
        return np.concatenate(parts) if parts else now

    seeds: dict[int, list[np.ndarray]] = defaultdict(list)
    deal(leftmost, seeds)
    symbols = np.unique(s).tolist()
    falling, waiting = {}, defaultdict(list)
    for symbol in symbols:
        falling[symbol] = fill(symbol, waiting, False)
        for part in seeds.get(symbol, ()):
            deal(part[part > 0] - 1, waiting)
    out, waiting = [], defaultdict(list)
    for symbol in reversed(symbols):
        up = fill(symbol, waiting, True) if symbol != s[-1] else np.array([len(s) - 1])
        out.append(up[::-1])
        out.append(falling[symbol])
        before = falling[symbol][::-1]
        before = before[before > 0] - 1
        deal(before[rising[before]], waiting)
    return np.concatenate(out[::-1])


def _by_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a sequence of ranked pieces.

    Pieces have far too many different names for buckets, so pairs of ranks are
    ranked again, over spans that double, until all differ.
    """
    span, ranks = 1, names
    while True:
        following = np.zeros(len(names), np.int64)
        following[:-span] = ranks[span:] + 1
        keys = ranks * (len(names) + 1) + following
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(len(names), np.int64)
        ranks[order] = np.r_[0, np.cumsum(np.diff(keys[order]) > 0)]
        if ranks[order[-1]] == len(names) - 1:
            return order
        span *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``s``, whose last symbol is smaller than all others."""
    if len(s) < 3:
        return np.argsort(s, kind="stable")
    step = np.diff(s)
    turns = np.flatnonzero(step)
    rising = np.ones(len(s), bool)
    rising[:-1] = step[turns[np.searchsorted(turns, np.arange(len(s) - 1))]] > 0
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    is_leftmost = np.zeros(len(s), bool)
    is_leftmost[leftmost] = True

    # Sort the pieces from one leftmost rising place to the next, and name them by rank.
    order = _induce(s, rising, leftmost)
    order = order[is_leftmost[order]]
    length = np.ones(len(s), np.int64)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    at, offset = np.flatnonzero(same), 0
    while len(at):
        equal = s[a[at] + offset] == s[b[at] + offset]
        same[at[~equal]] = False
        offset += 1
        at = at[equal & (length[a[at]] > offset)]
    names = np.empty(len(s), np.int64)
    names[order] = np.r_[0, np.cumsum(~same)]
    reduced = names[leftmost]
    return _induce(s, rising, leftmost[_by_names(reduced)])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order`` the length of its common prefix with the one before.

    Computed in text order: a suffix whose match continues the one of the suffix
    to its left shares one symbol less; only the others are compared.
    """
    before = np.full(len(s), -1)
    before[order[1:]] = order[:-1]
    place = np.arange(len(s))
    goes_on = (before > 0) & (place > 0)
    goes_on[goes_on] = s[place[goes_on] - 1] == s[before[goes_on] - 1]
    shared = np.zeros(len(s), np.int64)
    at = np.flatnonzero(~goes_on & (before >= 0))
    while len(at):
        at = at[(at + shared[at] < len(s)) & (before[at] + shared[at] < len(s))]
        at = at[s[at + shared[at]] == s[before[at] + shared[at]]]
        shared[at] += 1
    start = np.maximum.accumulate(np.where(goes_on, -1, place))
    return (shared[start] - (place - start))[order]
