"""Suffix arrays of byte shards by induced sorting, and their permuted common prefixes.

Induced sorting places the suffixes that start a leftmost-smaller substring
first and derives the order of all others from them in two sweeps over the
buckets of first bytes. Each sweep handles a whole bucket front at a time as
numpy arrays, so its cost is linear in the shard with few Python steps.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of `text` (uint8) in sorted order.

    A suffix that is a prefix of another sorts before it.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    s = np.zeros(n + 1, np.int64)
    s[:n] = text.astype(np.int64) + 1  # 0 ends the text
    smaller = _is_smaller(s)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(s, smaller, lms)
    ranked = order[_marked(order, lms, n + 1)]
    names = _names(s, lms, ranked, n + 1)
    sorted_lms = lms[_by_rank(names)]
    return _induce(s, smaller, sorted_lms)[1:]


def _is_smaller(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts one later (the last counts as such)."""
    up = np.empty(len(s), np.int8)
    up[:-1] = np.sign(s[1:] - s[:-1])
    up[-1] = 1
    known = np.flatnonzero(up)
    return up[known[np.searchsorted(known, np.arange(len(s)))]] > 0


def _marked(order: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[chosen] = True
    return mask[order]


def _induce(s: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given leftmost-smaller ones in order (stable by first symbol)."""
    counts = np.bincount(s)
    tails = np.cumsum(counts)
    heads = tails - counts
    out = np.full(len(s), -1, np.int64)

    placed = lms[np.argsort(s[lms], kind="stable")]
    per = np.bincount(s[placed], minlength=len(counts))
    at = np.repeat(tails - per, per) + np.arange(len(placed)) - np.repeat(np.cumsum(per) - per, per)
    out[at] = placed

    # Larger suffixes, from the smallest bucket up: each follows the suffix one later.
    fill = heads.copy()
    symbols = np.flatnonzero(counts)
    for c in symbols:
        done = heads[c]
        while done < fill[c]:
            front = out[done : fill[c]]
            done = fill[c]
            _append(s, smaller, front, out, fill, False)
        _append(s, smaller, out[tails[c] - per[c] : tails[c]], out, fill, False)

    # Smaller suffixes, from the largest bucket down.
    larger_end = fill.copy()
    fill = tails.copy()
    for c in symbols[::-1]:
        done = tails[c]
        while done > fill[c]:
            front = out[fill[c] : done][::-1]
            done = fill[c]
            _append(s, smaller, front, out, fill, True)
        _append(s, smaller, out[heads[c] : larger_end[c]][::-1], out, fill, True)
    out[0] = len(s) - 1
    return out


def _append(s: np.ndarray, smaller: np.ndarray, front: np.ndarray, out: np.ndarray, fill: np.ndarray, down: bool) -> None:
    """Puts the suffixes one earlier than `front` into their buckets, in order; `fill` moves on."""
    before = front[front > 0] - 1
    before = before[smaller[before] == down]
    if not len(before):
        return
    symbol = s[before]
    order = np.argsort(symbol.astype(np.uint16), kind="stable")
    before, symbol = before[order], symbol[order]
    starts = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
    sizes = np.diff(np.append(starts, len(symbol)))
    rank = np.arange(len(symbol)) - np.repeat(starts, sizes)
    if down:
        out[fill[symbol] - 1 - rank] = before
        fill[symbol[starts]] -= sizes
    else:
        out[fill[symbol] + rank] = before
        fill[symbol[starts]] += sizes


def _names(s: np.ndarray, lms: np.ndarray, ranked: np.ndarray, size: int) -> np.ndarray:
    """A number for each leftmost-smaller substring, in text order: equal substrings, equal numbers."""
    following = np.zeros(size, np.int64)
    following[lms[:-1]] = lms[1:] - lms[:-1] + 1
    following[lms[-1]] = 1
    length = following[ranked]
    same = np.zeros(len(ranked), bool)
    same[1:] = length[1:] == length[:-1]
    left, offset = np.flatnonzero(same), 0
    while len(left):
        alive = length[left] > offset
        left = left[alive]
        equal = s[ranked[left] + offset] == s[ranked[left - 1] + offset]
        same[left[~equal]] = False
        left, offset = left[equal], offset + 1
    numbers = np.zeros(size, np.int64)
    numbers[ranked] = np.cumsum(~same) - 1
    return numbers[lms]


def _by_rank(names: np.ndarray) -> np.ndarray:
    """Sorted order of the suffixes of a sequence of numbers, by doubling the compared length.

    The numbers are as many as the sequence is long, so buckets of first
    symbols would hold one entry each; only entries still tied are sorted again.
    """
    n = len(names)
    rank = names.copy()
    order = np.argsort(rank, kind="stable")
    span = 1
    while True:
        sorted_rank = rank[order]
        new = np.concatenate([[True], sorted_rank[1:] != sorted_rank[:-1]])
        head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = head
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        members = order[at]
        ahead = members + span
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        again = np.lexsort((second, head[at]))
        order[at] = members[again]
        # Ranks of tied entries become distinct by (first, second) before the next step.
        first, second = head[at][again], second[again]
        fresh = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        rank[order[at]] = np.maximum.accumulate(np.where(fresh, at, 0))
        span *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int, most: int) -> np.ndarray:
    """For each position, the longest prefix that its suffix shares with another suffix.

    Prefixes below `least` count as 0, those above `most` as `most`. The values
    stand in text order (permuted), not in sorted order.
    """
    from cumulus.llm.text import RangeHash

    n = len(text)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    digest = RangeHash(text)
    a, b = order[:-1], order[1:]
    room = n - np.maximum(a, b)
    a, b, room = a[room >= least], b[room >= least], room[room >= least]
    equal = digest(a, a + least) == digest(b, b + least)
    a, b, room = a[equal], b[equal], room[equal]
    low = np.full(len(a), least)
    high = np.minimum(room, most)
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        equal = digest(a, a + middle) == digest(b, b + middle)
        low = np.where(open_ & equal, middle, low)
        high = np.where(open_ & ~equal, middle - 1, high)
    shared[a] = low
    np.maximum.at(shared, b, low)
    return shared
