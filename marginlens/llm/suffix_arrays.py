"""Suffix arrays of many short texts at once, by induced sorting.

All texts (shards) lie in one array of symbols. The scan that induces the order
of suffixes is sequential within a shard, so it goes over all shards in step: one
entry of each at a time, as one numpy operation. Where few shards are left that
are so long, each of them is scanned alone, so that time grows with the text only.
"""

from __future__ import annotations

from array import array

import numpy as np

# Entries that are scanned alone in the time of one step of many shards, about.
_STEP = 100


def _rises(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (S-type); the last one counts as such."""
    change = np.sign(np.diff(symbols, append=symbols[-1:] + 1))
    n = len(symbols)
    following = np.minimum.accumulate(np.where(change != 0, np.arange(n), n - 1)[::-1])[::-1]
    return change[following] > 0


def _numbered(places: np.ndarray, symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Ascending numbers of sorted leftmost-smaller substrings, equal for equal ones; each ends where the next begins."""
    length = following[places] - places + 1
    new = np.ones(len(places), bool)
    new[1:] = length[1:] != length[:-1]
    left = np.flatnonzero(~new)
    offset = 0
    while len(left):
        differs = symbols[places[left] + offset] != symbols[places[left - 1] + offset]
        new[left[differs]] = True
        offset += 1
        left = left[~differs]
        left = left[length[left] > offset]
    return np.cumsum(new) - 1


class _Scan:
    """Induces the order of one shard's suffixes, entry by entry."""

    def __init__(self, symbols: np.ndarray, start: int, end: int, *induces: np.ndarray):
        own = symbols[start:end]
        self.start, self.end, self.low, self.high = start, end, own.min(), own.max() + 1
        # The symbol before each place, or -1 where nothing is induced; the last one stands for empty entries.
        before = np.append(own[:1], own[:-1]) - self.low
        self.larger, self.smaller = (array("q", np.append(np.where(i[start:end], before, -1), -1).tobytes()) for i in induces)

    def induce(self, entries: np.ndarray, heads: np.ndarray, tails: np.ndarray) -> None:
        own = entries[self.start : self.end]
        places = array("q", np.where(own < 0, -1, own - self.start).tobytes())
        head, tail = ((x[self.low : self.high] - self.start).tolist() for x in (heads, tails))
        larger, smaller = self.larger, self.smaller
        for j in places:
            symbol = larger[j]
            if symbol >= 0:
                places[head[symbol]] = j - 1
                head[symbol] += 1
        for j in reversed(places):
            symbol = smaller[j]
            if symbol >= 0:
                tail[symbol] -= 1
                places[tail[symbol]] = j - 1
        found = np.frombuffer(places, np.int64)
        entries[self.start : self.end] = np.where(found < 0, -1, found + self.start)


def suffix_arrays(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, shard by shard.

    Every shard ends with a symbol of its own that is its least, and all symbols
    of a shard are greater than those of the shards before it.
    """
    n = len(symbols)
    rises = _rises(symbols)
    is_start = np.zeros(n, bool)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    is_start[starts] = True
    before = np.roll(rises, 1)
    leftmost = rises & ~before & ~is_start
    leftmost[ends - 1] = True
    # For an entry j, whether j - 1 is to be induced from it. The last element stands for empty entries (-1).
    induces_larger = np.append(~before & ~is_start, False)
    induces_smaller = np.append(before & ~is_start, False)
    counts = np.bincount(symbols)
    tails = np.cumsum(counts)
    heads = tails - counts
    order = np.argsort(-lengths, kind="stable")
    longest = np.append(lengths[order], 0)
    alone = int((np.cumsum(longest) - longest + _STEP * longest).argmin())
    scans = [_Scan(symbols, starts[i], ends[i], induces_larger, induces_smaller) for i in order[:alone]]
    first, last = starts[order[alone:]], ends[order[alone:]] - 1
    active = np.searchsorted(-longest[alone:-1], -np.arange(longest[alone]), "left").tolist()

    def induce(sorted_leftmost: np.ndarray) -> np.ndarray:
        entries = np.full(n, -1, np.int64)
        own = symbols[sorted_leftmost]
        entries[tails[own] - np.searchsorted(own, own, "right") + np.arange(len(own))] = sorted_leftmost
        for scan in scans:
            scan.induce(entries, heads, tails)
        head, tail = heads.copy(), tails.copy()
        for k, shards in enumerate(active):
            j = entries[first[:shards] + k]
            j = j[induces_larger[j]] - 1
            symbol = symbols[j]
            at = head[symbol]
            entries[at] = j
            head[symbol] = at + 1
        for k, shards in enumerate(active):
            j = entries[last[:shards] - k]
            j = j[induces_smaller[j]] - 1
            symbol = symbols[j]
            at = tail[symbol] - 1
            entries[at] = j
            tail[symbol] = at
        return entries

    places = np.flatnonzero(leftmost)
    entries = induce(places[np.argsort(symbols[places], kind="stable")])
    ordered = entries[leftmost[entries]]
    following = np.zeros(n, np.int64)
    following[places] = np.append(places[1:], n - 1)
    following[ends - 1] = ends - 1
    numbers = _numbered(ordered, symbols, following)
    if numbers[-1] + 1 < len(ordered):
        # Some substrings are equal: their order is that of the suffixes of the text of their numbers.
        number = np.zeros(n, np.int64)
        number[ordered] = numbers
        inner = np.add.reduceat(leftmost.astype(np.int64), starts)
        ordered = places[suffix_arrays(number[places], inner)]
    return induce(ordered)


def common_prefixes(symbols: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """How many symbols each suffix, in the order of `entries`, has in common with the one before it.

    The lengths are worked out in text order. A length is that of the suffix one
    place earlier less one, unless the symbols before the two suffixes differ;
    only then are symbols compared.
    """
    n = len(symbols)
    previous = np.empty(n, np.int64)
    previous[entries] = np.append(-1, entries[:-1])
    compared = np.ones(n, bool)
    compared[1:] = (previous[1:] <= 0) | (symbols[:-1] != symbols[previous[1:] - 1])
    length = np.zeros(n, np.int64)
    left, offset = np.flatnonzero(compared & (previous >= 0)), 0
    while len(left):
        inside = np.maximum(left, previous[left]) + offset < n
        left = left[inside]
        left = left[symbols[left + offset] == symbols[previous[left] + offset]]
        offset += 1
        length[left] = offset
    at = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return (length[at] - (np.arange(n) - at))[entries]
