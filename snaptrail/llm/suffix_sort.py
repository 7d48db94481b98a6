"""Blockwise suffix sorting with a difference cover.

Based on Karkkainen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of
suffixes is ranked first, at positions chosen so that any two suffixes reach sampled positions after
a common shift of less than ``PERIOD`` bytes. The rest are then sorted one bucket at a time on at
most ``PERIOD`` bytes; longer ties, whatever their length, are broken by comparing two sample ranks.
Working arrays therefore cover only the sample or one bucket, never the whole suffix array.
"""

from collections.abc import Iterator

import numpy as np

from snaptrail.llm.blocks import run_starts

PERIOD = 64
# A minimum difference cover: every remainder modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 50_000

_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_SAMPLED_AFTER = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of remainders, the smallest shift that maps both into the cover.
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)


def _remainders(positions: np.ndarray) -> np.ndarray:
    return positions & (PERIOD - 1)


class _SortState:
    """State of a multi-key suffix sort. Each refinement only processes suffixes that are still tied."""

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self.opens_group = np.arange(len(positions)) == 0
        # For the tied suffixes: indices into the sort order, text positions, and group-start flags.
        self.slots, self.tied, self.firsts = (
            np.arange(len(positions)),
            positions,
            self.opens_group.copy(),
        )

    @property
    def key_bits(self) -> int:
        """Number of bits left for the next sort key in a 64-bit word after packing the group id and suffix index."""
        return (
            63
            - (int(np.count_nonzero(self.firsts)) - 1).bit_length()
            - (len(self.tied) - 1).bit_length()
        )

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by ``keys`` and split it where the keys differ."""
        index_bits = (len(keys) - 1).bit_length()
        group_ids = np.cumsum(self.firsts.astype(np.int64)) - 1
        if int(keys.max()).bit_length() <= self.key_bits:
            # Sorting packed integers is several times faster than an indirect sort by key.
            packed = np.sort(
                ((group_ids << self.key_bits | keys) << index_bits)
                | np.arange(len(keys))
            )
            permutation = packed & ((1 << index_bits) - 1)
            is_group_start = run_starts(packed >> index_bits)
        else:
            permutation = np.lexsort((keys, group_ids))
            is_group_start = self.firsts | run_starts(keys[permutation])
        tied = self.tied[permutation]
        self.order[self.slots], self.opens_group[self.slots] = tied, is_group_start
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        self.slots, self.tied, self.firsts = (
            self.slots[still_tied],
            tied[still_tied],
            is_group_start[still_tied],
        )


class SuffixSorter:
    """Sorts an arbitrary subset of the suffixes of a text."""

    def __init__(self, text: bytes):
        self._size = len(text)
        padded = text + bytes(PERIOD + 8)
        self._word_at = np.ndarray(len(padded) - 7, ">u8", padded, strides=1).astype(
            np.uint64
        )
        self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, limit: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``limit`` suffixes.

        Suffixes with the same two-byte prefix share a bucket, so longer matches never span buckets.
        """
        prefixes = self._prefixes(positions, 2)
        counts = np.bincount(prefixes)
        bucket_by_prefix = (np.cumsum(counts) - counts) // limit
        bucket_ids = bucket_by_prefix.astype(
            np.min_scalar_type(len(positions) // limit)
        )[prefixes]
        for bucket_id in np.unique(bucket_by_prefix[counts > 0]).tolist():
            state = self._sort_on_period(
                positions[np.flatnonzero(bucket_ids == bucket_id)]
            )
            while len(state.tied):
                state.refine(self._compare_with_pivots(state))
            yield state.order

    def _prefixes(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Encode the first ``width`` bytes (fewer than eight) of each suffix as an order-preserving integer."""
        return (self._word_at.take(positions) >> np.uint64(64 - 8 * width)).view(
            np.int64
        )

    def _sort_on_period(self, positions: np.ndarray) -> _SortState:
        state, depth = _SortState(positions), 0
        while len(state.tied) and depth < PERIOD:
            width = min(max(state.key_bits // 8, 1), PERIOD - depth)
            state.refine(self._prefixes(state.tied + depth, width))
            depth += width
        return state

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. A sampled position plus a multiple of the period is also sampled."""
        sample = np.add.outer(
            np.arange(0, self._size + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        n_in_bounds = np.searchsorted(sample, self._size)
        # Ranks decrease past the end of the text, so a suffix sorts before any suffix it is a prefix of.
        self._ranks = np.arange(len(sample))[::-1].copy()
        state = self._sort_on_period(sample[:n_in_bounds])
        depth = PERIOD
        changed = np.arange(n_in_bounds)
        while True:
            group_starts = np.maximum.accumulate(
                np.where(state.opens_group[changed], changed, 0)
            )
            self._ranks[self._sample_numbers(state.order[changed])] = (
                group_starts + len(sample) - n_in_bounds
            )
            if not len(changed := state.slots):
                return
            state.refine(self._ranks[self._sample_numbers(state.tied + depth)])
            depth *= 2

    def _compare_with_pivots(self, state: _SortState) -> np.ndarray:
        """Return quicksort keys for all groups: 0, 1 or 2 for below, equal to or above the group's middle suffix."""
        starts = np.flatnonzero(state.firsts)
        sizes = np.diff(starts, append=len(state.tied))
        pivots = np.repeat(state.tied[starts + sizes // 2], sizes)
        shifts = _COMMON_SHIFT[_remainders(state.tied), _remainders(pivots)]
        ranks, pivot_ranks = (
            self._ranks[self._sample_numbers(positions + shifts)]
            for positions in (state.tied, pivots)
        )
        return np.sign(ranks - pivot_ranks) + 1

    @staticmethod
    def _sample_numbers(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[_remainders(positions)]
        )
