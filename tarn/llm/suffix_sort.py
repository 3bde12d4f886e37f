"""Suffix array construction using mergesort with prefix-hash comparisons.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial
prefix hashes, and the next symbol determines their order. Each comparison is therefore logarithmic
in the suffix length. All merges at the same level run together as vectorized operations.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The Mersenne prime 2^31 - 1.
MODULUS = (1 << 31) - 1


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and each one's LCP length with its predecessor (`common`)."""

    order: np.ndarray
    common: np.ndarray


class _Suffixes:
    """Suffixes truncated to a fixed length, one per row, with precomputed prefix hashes."""

    def __init__(self, symbols: np.ndarray, base: int):
        n_suffixes, self._length = symbols.shape
        powers = np.array(
            [pow(base, i, MODULUS) for i in range(self._length)], np.uint64
        )
        hashes = np.zeros((n_suffixes, self._length + 1), np.uint32)
        hashes[:, 1:] = np.cumsum(symbols * powers, axis=1) % MODULUS
        self._hashes = hashes.ravel()
        self._symbols = np.pad(symbols, ((0, 0), (0, 1))).ravel()

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left * (self._length + 1)
        right = right * (self._length + 1)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._length.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self._length)
            hashes_match = (
                self._hashes[left + candidate_lcp]
                == self._hashes[right + candidate_lcp]
            )
            lcp = np.where(hashes_match, candidate_lcp, lcp)
        return self._symbols[left + lcp] < self._symbols[right + lcp]


def _mergesort(suffixes: _Suffixes, bounds: np.ndarray) -> np.ndarray:
    group_sizes = np.diff(bounds)
    order = np.arange(bounds[-1])
    index_in_group = order - np.repeat(bounds[:-1], group_sizes)
    width = 1
    while width < group_sizes.max():
        # Binary search the left run for the insertion point of each element of the right run.
        in_right_run = (index_in_group & width) != 0
        right = np.flatnonzero(in_right_run)
        middle = right - index_in_group[right] % width
        low, high = middle - width, middle.copy()
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            is_less = suffixes.less(order[right[active]], order[probe])
            high[active[is_less]] = probe[is_less]
            low[active[~is_less]] = probe[~is_less] + 1
        from_right = np.zeros(len(order), bool)
        from_right[low + right - middle] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = order[right], order[~in_right_run]
        order, width = merged, 2 * width
    return order


def sort_suffixes(
    symbols: np.ndarray, bounds: np.ndarray, bases: Iterable[int] | None = None
) -> SuffixArray:
    """Sort the rows of `symbols` within each group [bounds[i], bounds[i + 1]).

    The first suffix in each group has an LCP of -1. The result is exact: adjacent suffixes are
    verified symbol by symbol, and if a hash collision left any out of order, the sort is retried
    with the next base in `bases`.
    """
    if bases is None:
        bases = np.random.default_rng(0).integers(1 << 16, MODULUS, 32).tolist()
    for base in bases:
        order = _mergesort(_Suffixes(symbols, base), bounds)
        sorted_rows = symbols[order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        pair_idx = np.arange(len(mismatches))
        mismatch_idx = mismatches.argmax(axis=1)
        lcp = np.concatenate(
            [
                [-1],
                np.where(
                    mismatches[pair_idx, mismatch_idx], mismatch_idx, symbols.shape[1]
                ),
            ]
        )
        lcp[bounds[:-1]] = -1
        if not np.any(
            (
                sorted_rows[pair_idx + 1, mismatch_idx]
                < sorted_rows[pair_idx, mismatch_idx]
            )
            & (lcp[1:] >= 0)
        ):
            return SuffixArray(order, lcp)
    raise ArithmeticError("the prefix hashes collided for every base")
