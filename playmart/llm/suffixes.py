"""Suffix arrays over several sequences at once, and common prefixes of their neighbours."""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray, ends: np.ndarray, step: int = 1,
                  depth: int | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and their ranks by the first step, 2 * step, ... entries.

    ``symbols[i]`` stands for the ``step`` entries from i on; ``ends[i]`` is the end of i's
    sequence, at which its suffix stops. Prefixes are doubled for those suffixes that are
    still tied, until none is or ``depth`` entries are told apart.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.ones(n, dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels = [rank]
    while depth is None or step < depth:
        tied = ~first
        tied[:-1] |= ~first[1:]
        spots = np.flatnonzero(tied)
        if not len(spots):
            break
        here = order[spots]
        after = here + step
        inside = after < ends[here]
        then = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        key = rank[here] * np.int64(n + 1) + then
        again = np.argsort(key, kind="stable")
        key, here = key[again], here[again]
        order[spots] = here
        fresh = np.ones(len(spots), dtype=bool)
        fresh[1:] = key[1:] != key[:-1]
        first[spots] = fresh
        rank = rank.copy()
        rank[here] = spots[np.maximum.accumulate(np.where(fresh, np.arange(len(spots)), 0))]
        levels.append(rank)
        step *= 2
    return order, levels


def common_prefixes(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], ends: np.ndarray,
                    step: int = 1) -> np.ndarray:
    """Entries that the suffixes at a and b have in common, in whole steps."""
    length = np.zeros(len(a), dtype=np.int64)
    last = len(ends)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        inside = (x < ends[a]) & (y < ends[b])
        x, y = np.minimum(x, last - 1), np.minimum(y, last - 1)
        length += np.where(inside & (levels[level][x] == levels[level][y]), step << level, 0)
    return length
