"""Suffix arrays by induced sorting, with whole buckets moved at a time.

A suffix is *small* if it sorts before the one behind it, else *large*.  The leftmost of each run of small suffixes split the
text into substrings.  Those are sorted and named, and the order of the names' suffixes, found the same way, induces the
order of all others: a scan upwards places the large suffixes, a scan downwards the small ones.
"""

from __future__ import annotations

import numpy as np


def _small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one behind it; the last counts as small."""
    rises = np.r_[text[:-1] < text[1:], True]
    decided = np.r_[text[:-1] != text[1:], True]
    next_decided = np.flatnonzero(decided)
    return np.repeat(rises[next_decided], np.diff(next_decided, prepend=-1))


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order.  ``heads`` are the symbols' bucket starts and the text's length."""
    n, order = len(text), np.empty(len(text), np.int32)
    n_symbols = len(heads) - 1
    seed_ends = np.searchsorted(text[seeds], np.arange(n_symbols + 1))
    previous = np.r_[text[-1:], text[:-1]]  # the symbol before each suffix

    def place(found: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes into their buckets, each behind those already there."""
        symbols = text[found]
        by_symbol = np.argsort(symbols, kind="stable")
        found, symbols = found[by_symbol], symbols[by_symbol]
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        counts = np.diff(starts, append=len(found))
        order[np.repeat(free[symbols[starts]] - step * starts, counts) + step * np.arange(len(found))] = found
        free[symbols[starts]] += step * counts

    def scan(symbols: range, free: np.ndarray, start: np.ndarray, step: int, wanted: bool, seeds_of) -> None:
        for c in symbols:
            done = start[c]
            while done != free[c]:  # suffixes of this bucket may put others into it
                own = order[done:free[c]] if step > 0 else order[free[c] + 1:done + 1][::-1]
                done = free[c]
                before = own[(previous[own] == c) & (own > 0)] - 1
                before = before[small[before] == wanted]
                if len(before):
                    if step > 0:
                        order[free[c]:free[c] + len(before)] = before
                    else:
                        order[free[c] - len(before) + 1:free[c] + 1] = before[::-1]
                    free[c] += step * len(before)
            own = order[start[c]:free[c]] if step > 0 else order[free[c] + 1:start[c] + 1][::-1]
            own = np.concatenate([own, seeds_of(c)])
            own = own[own > 0]
            before = own[previous[own] > c if step > 0 else previous[own] < c] - 1
            before = before[small[before] == wanted]
            if len(before):
                place(before, free, step)

    large_free = heads[:-1].copy()
    scan(range(n_symbols), large_free, heads[:-1], 1, False, lambda c: seeds[seed_ends[c]:seed_ends[c + 1]])
    last = heads[1:] - 1
    small_free = last.copy()
    if n:  # the last suffix has none behind it to induce it
        order[small_free[text[-1]]] = n - 1
        small_free[text[-1]] -= 1
    scan(range(n_symbols - 1, -1, -1), small_free, last, -1, True, lambda c: order[heads[c]:large_free[c]][::-1])
    return order


def _same_substrings(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each substring equals the one before it."""
    same = np.r_[False, lengths[1:] == lengths[:-1]]
    left, at = np.flatnonzero(same), 0
    while len(left):
        differ = text[starts[left] + at] != text[starts[left - 1] + at]
        same[left[differ]] = False
        at += 1
        left = left[~differ & (lengths[left] > at)]
    return same


def _by_doubling(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix order by sorting ever longer prefixes; for short texts of many symbols."""
    places = np.arange(len(text))
    order = np.argsort(text, kind="stable")
    first = np.r_[True, text[order[1:]] != text[order[:-1]]]  # of the suffixes that agree so far
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    length = 1
    while length < depth and len(left := np.flatnonzero(~(first & np.r_[first[1:], True]))):
        rows = order[left]
        behind = np.where(rows + length < len(text), rank[np.minimum(rows + length, len(text) - 1)] + 1, 0)
        key = rank[rows] * (len(text) + 1) + behind
        by_key = np.argsort(key)
        rows, key = rows[by_key], key[by_key]
        order[left], first[left] = rows, np.r_[True, key[1:] != key[:-1]]
        rank[rows] = np.maximum.accumulate(np.where(first[left], left, 0))
        length *= 2
    return order.astype(np.int32)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes in lexicographic order, those that agree in their first ``depth`` symbols in any.

    ``text`` has symbols from 0 on and ends with the only smallest one.
    """
    n_symbols = int(text.max()) + 1
    if len(text) < 300 * n_symbols:
        return _by_doubling(text, depth)
    small = _small(text)
    first = np.flatnonzero(small & ~np.r_[True, small[:-1]]).astype(np.int32)
    heads = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
    in_buckets = first[np.argsort(text[first], kind="stable")]
    order = _induce(text, small, in_buckets, heads)
    is_first = np.zeros(len(text), bool)
    is_first[first] = True
    sorted_first = order[is_first[order]]
    lengths = np.zeros(len(text), np.int32)
    lengths[first] = np.diff(first, append=len(text) - 1) + 1
    names = np.zeros(len(text), np.int32)
    names[sorted_first] = np.cumsum(~_same_substrings(text, sorted_first, lengths[sorted_first])) - 1
    if names[sorted_first[-1]] + 1 < len(first):
        sorted_first = first[suffix_array(names[first], depth // 2 + 1)]  # a name stands for two symbols at least
    return _induce(text, small, sorted_first, heads)
