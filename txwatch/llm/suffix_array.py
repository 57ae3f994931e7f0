"""Suffix arrays by the difference cover modulo 3, with sorting left to numpy."""

from __future__ import annotations

import numpy as np


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair, in the pairs' order."""
    width = int(b.max(initial=0)) + 1
    if (int(a.max(initial=0)) + 1) * width >= 2**63:
        a = np.unique(a, return_inverse=True)[1]
    return a * width + b


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of positive integers, in order.

    Suffixes at positions that 3 does not divide are the sample. Their first
    three symbols get names by rank; while names repeat, the sequence of names is
    sorted in the same way. The other suffixes are sorted by their first symbol
    and the sampled suffix behind it, and merged into the sample.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    # With one more position where n leaves a remainder of 1, the last name of the first half is followed by nothing smaller.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triples = _pair(_pair(s[sample], s[sample + 1]), s[sample + 2])
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sample):
        order = suffix_array(names + 1)
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(len(order))
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    ordered = np.empty(len(sample), np.int64)
    ordered[names] = sample
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_pair(s[rest], rank[rest + 1]), kind="stable")]
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    by_one = _pair(s[np.concatenate([rest, one])], rank[np.concatenate([rest, one]) + 1])
    both = np.concatenate([rest, two])
    by_two = _pair(_pair(s[both], s[both + 1]), rank[both + 2])
    before = np.searchsorted(by_one[len(rest) :], by_one[: len(rest)]) + np.searchsorted(by_two[len(rest) :], by_two[: len(rest)])
    out, sampled = np.empty(n, np.int64), np.ones(n, bool)
    places = np.arange(len(rest)) + before
    out[places], sampled[places] = rest, False
    out[sampled] = ordered
    return out
