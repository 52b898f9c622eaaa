"""Suffix arrays by induced sorting, with permuted common prefixes, in whole-array steps."""

from __future__ import annotations

import numpy as np

#: Ends a text within the joined data; no text may hold it. Zero ends the data.
SEPARATOR = 255


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``data`` in order; the last byte must be its only 0.

    A suffix is smaller (S) or larger (L) than the next one. The S suffixes that follow an L one
    are sorted first: their substrings get ranks, and the ranks' sequence is sorted in turn. All
    other suffixes follow from them in two linear passes over the buckets of first bytes.
    """
    n = len(data)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    run_end = change[np.searchsorted(change, np.arange(n))]
    smaller = np.ones(n, bool)
    inner = run_end < n - 1
    smaller[inner] = data[run_end[inner]] < data[run_end[inner] + 1]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(data, smaller, leftmost[np.argsort(data[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    ranks = np.zeros(n, np.int64)
    ranks[ranked] = np.cumsum(_differs_from_previous(data, leftmost, ranked))
    return _induce(data, smaller, leftmost[_sort_sequence(ranks[leftmost])])


def _differs_from_previous(data: np.ndarray, leftmost: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """For substrings in order, whether each differs from the one before it.

    A substring reaches from one leftmost S position to the next, inclusive.
    """
    following = np.zeros(len(data), np.int64)
    following[leftmost] = np.append(leftmost[1:], len(data) - 1)
    length = following[ranked] - ranked + 1
    differs = np.ones(len(ranked), bool)
    differs[1:] = length[1:] != length[:-1]
    open_pairs, at = np.flatnonzero(~differs), 0
    while len(open_pairs):
        unequal = data[ranked[open_pairs] + at] != data[ranked[open_pairs - 1] + at]
        differs[open_pairs[unequal]] = True
        at += 1
        open_pairs = open_pairs[~unequal & (length[open_pairs] > at)]
    return differs


def _sort_sequence(ranks: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a sequence of ranks, comparing twice as many in each round."""
    n, reach = len(ranks), 1
    while True:
        second = np.zeros(n, np.int64)
        second[:max(n - reach, 0)] = ranks[reach:] + 1
        both = ranks * (max(int(ranks.max()), n) + 2) + second
        order = np.argsort(both, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.append(0, both[order][1:] != both[order][:-1]))
        if new[order[-1]] == n - 1:
            return order
        ranks, reach = new, reach * 2


def _induce(data: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    sizes = np.bincount(data, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    out = np.full(len(data), -1, np.int64)
    present = np.flatnonzero(sizes)
    seeds = np.split(leftmost, np.searchsorted(data[leftmost], np.arange(1, 256)))

    filled = starts.copy()
    for c in present:
        at = starts[c]
        while at < filled[c]:
            block, at = out[at:filled[c]], filled[c]
            _place(data, out, filled, _before(block, smaller, False), 1)
        _place(data, out, filled, _before(seeds[c], smaller, False), 1)
    larger_end = filled.copy()

    filled = ends.copy()
    if smaller[-1]:
        out[0] = len(data) - 1  # the final 0 is a bucket of its own
        filled[0] = 0
    for c in present[::-1]:
        at = ends[c]
        while at > filled[c] and c:
            block, at = out[filled[c]:at][::-1], filled[c]
            _place(data, out, filled, _before(block, smaller, True), -1)
        _place(data, out, filled, _before(out[starts[c]:larger_end[c]][::-1], smaller, True), -1)
    return out


def _before(block: np.ndarray, smaller: np.ndarray, kind: bool) -> np.ndarray:
    """The suffixes one longer than those of ``block``, if they are of that kind."""
    longer = block[block > 0] - 1
    return longer[smaller[longer] == kind]


def _place(data: np.ndarray, out: np.ndarray, filled: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Append suffixes to their buckets: upwards from the front or downwards from the back."""
    if not len(suffixes):
        return
    first = data[suffixes]
    order = np.argsort(first, kind="stable")
    first, suffixes = first[order], suffixes[order]
    counts = np.bincount(first, minlength=256)
    place = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
    out[filled[first] + place if step > 0 else filled[first] - 1 - place] = suffixes
    filled += step * counts


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The length of the common prefix of each suffix in ``order`` with the one before it.

    Prefixes end at separators. In text order a prefix is one shorter than that of the position
    before, unless the bytes before the two suffixes differ; only those are compared.
    """
    n = len(data)
    previous = np.full(n, n - 1, np.int64)
    previous[order[1:]] = order[:-1]
    positions = np.arange(n)
    ends = (data == SEPARATOR) | (data == 0)
    compared = np.ones(n, bool)
    compared[1:] = (data[:-1] != data[previous[1:] - 1]) | ends[:-1] | (previous[1:] == 0)
    length = np.zeros(n, np.int64)
    active = np.flatnonzero(compared)
    while len(active):
        at = active + length[active]
        active = active[(data[at] == data[previous[active] + length[active]]) & ~ends[at]]
        length[active] += 1
    source = np.maximum.accumulate(np.where(compared, positions, 0))
    return np.maximum(length[source] - (positions - source), 0)[order]
