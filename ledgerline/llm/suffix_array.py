"""Suffix ranks by the difference-cover algorithm, vectorised.

Two thirds of the suffixes, those starting at positions not divisible by three,
are sorted by their first three symbols; the sorted triples get names, and the
text of names is ranked in the same way. The other third follows from its first
symbol and the rank of the next suffix, and both parts are merged by counting.
"""

from __future__ import annotations

import numpy as np


def _below(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of the sorted ``values`` lie below each limit. Limits are looked
    up in order, which is several times faster than at random."""
    order, out = np.argsort(limits), np.empty(len(limits), np.int64)
    out[order] = np.searchsorted(values, limits[order])
    return out


def suffix_ranks(symbols: np.ndarray, levels: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Number of smaller suffixes for each suffix of ``symbols`` (positive
    numbers; 0 separates texts), or for those at the places ``wanted`` only. Suffixes are told apart by at least their
    first ``3 ** levels`` symbols; equal ones share a rank."""
    if not levels or len(symbols) < 3:
        return symbols if wanted is None else symbols[wanted]
    n, text = len(symbols), np.concatenate((symbols, [0, 0, 0])).astype(np.int64)
    base = int(text.max()) + 1
    first, second, third = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate((first, second))

    values, names = np.unique((text[sampled] * base + text[sampled + 1]) * base + text[sampled + 2], return_inverse=True)
    names += 1
    if len(values) < len(names):
        ranks = suffix_ranks(np.concatenate((names[: len(first)], [0], names[len(first) :])), levels - 1)
        names = np.concatenate((ranks[: len(first)], ranks[len(first) + 1 :])) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names

    # A remaining suffix compares with either sampled kind by symbols up to the
    # next position where both have a rank.
    size = int(names.max()) + 1
    by_one = text[:n] * size + rank[1 : n + 1]
    by_two = (text[:n] * base + text[1 : n + 1]) * size + rank[2 : n + 2]
    thirds = np.sort(by_one[third]), np.sort(by_two[third])
    smaller = np.concatenate(([0], np.cumsum(np.bincount(names))))
    places = np.arange(n) if wanted is None else wanted
    kind = places % 3
    third, first_wanted, second_wanted = (places[kind == k] for k in range(3))
    out = np.empty(len(places), np.int64)
    out[kind == 0] = (
        _below(thirds[0], by_one[third]) + _below(np.sort(by_one[first]), by_one[third]) + _below(np.sort(by_two[second]), by_two[third])
    )
    out[kind == 1] = smaller[rank[first_wanted]] + _below(thirds[0], by_one[first_wanted])
    out[kind == 2] = smaller[rank[second_wanted]] + _below(thirds[1], by_two[second_wanted])
    return out


def equal_prefixes(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers the distinct strings of ``length`` symbols at ``starts``:
    suffixes are brought in order and neighbours' prefixes compared."""
    levels = int(np.ceil(np.log(length) / np.log(3)))
    ranks = suffix_ranks(symbols, levels, starts)
    order = np.argsort(ranks, kind="stable")
    windows = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.uint16), length)
    differs = np.zeros(len(starts), np.int64)
    for at in range(1, len(starts), 20_000):
        here = starts[order[at - 1 : at + 20_000]]
        block = windows[here]
        differs[at : at + 20_000] = (block[1:] != block[:-1]).any(axis=1)
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.cumsum(differs)
    return groups
