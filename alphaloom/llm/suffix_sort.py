"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007, "Fast BWT in small space").

The full suffix array is never held in memory. Only a sample of suffixes is ranked up front, and the
rest are sorted one bucket at a time. Byte comparisons cover at most one period: any two suffixes
reach sampled positions at some common offset, and the ranks at those positions break the tie.
"""

from collections.abc import Iterator

import numpy as np

# Every residue modulo the period is the difference of two members of this cover.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 16_384

_IS_SAMPLED_AT_OFFSET = np.isin(
    np.add.outer(range(COVER_PERIOD), range(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
# For each pair of residues, the smallest offset that moves both into the cover.
_STEP_TO_COVER = np.argmax(
    _IS_SAMPLED_AT_OFFSET[:, None, :] & _IS_SAMPLED_AT_OFFSET[None, :, :], axis=2
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, range(COVER_PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a text by their first `depth` bytes, zero-padding past the end."""

    def __init__(self, text: np.ndarray, depth: int):
        n_periods = len(text) // COVER_PERIOD + 3
        self._text = np.pad(
            text, (0, (n_periods + 1) * COVER_PERIOD + depth - len(text))
        )
        self._depth = depth
        self._ranks = self._rank_sample(n_periods)

    def prefixes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the first `width` bytes of each given suffix as a comparable NumPy byte string."""
        n_strings = len(self._text) - width + 1
        return np.ndarray(n_strings, f"S{width}", self._text, strides=(1,))[starts]

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` bucket by bucket. Equal prefixes share a bucket."""
        prefix_keys = self._leads(starts, min(self._depth, 8))
        splitters = np.unique(
            np.sort(prefix_keys[:: max(1, bucket_size // 64)])[64::64]
        )
        bucket_ids = np.searchsorted(splitters, prefix_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            suffixes = starts[bucket_ids == bucket_id]
            order, run_ids = self._sort_by_period(suffixes)
            yield self._settle_ties(suffixes[order], run_ids)

    def _leads(self, starts: np.ndarray, width: int = 8) -> np.ndarray:
        """Pack the first `width` bytes (at most 8) of each suffix into an integer sort key."""
        return self.prefixes(starts, 8).view(">u8") >> np.uint64(64 - 8 * width)

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position shifted by whole periods is also sampled.
        """
        sample = np.add.outer(
            np.arange(n_periods) * COVER_PERIOD, DIFFERENCE_COVER
        ).ravel()
        order, run_ids = self._sort_by_period(sample)
        ranks = np.empty_like(sample)
        ranks[order] = run_ids
        ranked_periods = 1
        while ranked_periods * COVER_PERIOD < self._depth:
            shifted_ranks = ranks[ranked_periods * len(DIFFERENCE_COVER) :]
            rank_pairs = ranks * len(ranks) + np.pad(
                shifted_ranks, (0, len(ranks) - len(shifted_ranks))
            )
            ranks = np.unique(rank_pairs, return_inverse=True)[1]
            ranked_periods *= 2
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % COVER_PERIOD]
        ]

    def _sort_by_period(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of suffixes by their first period, and run ids that group ties.

        Presorting by the first eight bytes is cheap and leaves the string merge sort little to do.
        """
        order = np.argsort(self._leads(starts))
        prefixes = self.prefixes(starts[order], COVER_PERIOD)
        refined_order = np.argsort(prefixes, kind="stable")
        return order[refined_order], _assign_run_ids(prefixes[refined_order])

    def _settle_ties(self, suffixes: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
        """Quicksort all runs of tied suffixes at once, comparing the ranks of sampled suffixes."""
        indices = np.arange(len(suffixes))
        is_unresolved = np.bincount(run_ids)[run_ids] > 1
        while is_unresolved.any():
            indices = indices[is_unresolved]
            run_ids = _assign_run_ids(run_ids[is_unresolved])
            tied_suffixes = suffixes[indices]
            run_sizes = np.bincount(run_ids)
            pivots = tied_suffixes[np.cumsum(run_sizes) - (run_sizes + 1) // 2][run_ids]
            steps = _STEP_TO_COVER[tied_suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            comparisons = np.sign(
                self._rank_at(tied_suffixes + steps) - self._rank_at(pivots + steps)
            )
            partition_keys = 3 * run_ids + comparisons
            order = np.argsort(partition_keys, kind="stable")
            suffixes[indices] = tied_suffixes[order]
            run_ids = _assign_run_ids(partition_keys[order])
            is_unresolved = (comparisons[order] != 0) & (
                np.bincount(run_ids)[run_ids] > 1
            )
        return suffixes


def _assign_run_ids(values: np.ndarray) -> np.ndarray:
    """Label each run of consecutive equal values with an increasing zero-based id."""
    changes = np.zeros(len(values), np.int64)
    changes[1:] = values[1:] != values[:-1]
    return np.cumsum(changes)
