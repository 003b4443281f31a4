"""Content-defined anchors (winnowing): a substring of each window, selected by the window's bytes.

Identical windows have the same anchor regardless of position, and adjacent windows usually share
one. Runs of windows can therefore be partitioned by anchor with all duplicates co-located.

In a periodic span, such as a long run of spaces, the anchor would change with every period. These
windows need no anchor: they are known duplicates, represented by the first two periods. Shorter
runs of padding, such as in a table, are skipped in favour of the surrounding text.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NO_ANCHOR = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_WINDOWS_PER_BATCH = 1 << 15
_MIN_PROBE_SPACING = 64


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to the batch."""

    text: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    anchor_start: np.ndarray


class Anchors:
    """Selects a `width`-byte anchor for each `length`-byte window in a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, width: int):
        self._bounds = offsets
        self._length = length
        self._width = width
        self._words = np.ndarray(
            len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        self._surplus_bits = np.uint64(8 * max(0, 8 - width))

    def runs(self, periodic_spans: Sequence[int] = ()) -> AnchorRuns:
        """Group windows into maximal runs by anchor, excluding those that cross a text boundary.

        Windows in `periodic_spans` are assigned `NO_ANCHOR`.
        """
        change_points, anchor_starts = self._choices(np.array(periodic_spans, np.int64))
        text_starts = self._bounds[:-1]
        window_stops = np.maximum(text_starts, self._bounds[1:] - self._length + 1)
        boundaries = np.sort(
            np.concatenate([change_points, self._bounds, window_stops])
        )
        run_lengths = np.diff(boundaries)
        run_starts = boundaries[:-1][run_lengths > 0]
        run_lengths = run_lengths[run_lengths > 0]
        text_ids = np.searchsorted(text_starts, run_starts, side="right") - 1
        in_text = run_starts < window_stops[text_ids]
        anchor_indices = (
            np.searchsorted(change_points, run_starts[in_text], side="right") - 1
        )
        return AnchorRuns(
            text_ids[in_text],
            run_starts[in_text],
            run_lengths[in_text],
            anchor_starts[anchor_indices],
        )

    def hashes(self, anchor_starts: np.ndarray) -> np.ndarray:
        """Hash each anchor's bytes. Collisions are rare and add work but do not affect results."""
        state = np.zeros(len(anchor_starts), np.uint64)
        for offset in [*range(0, self._width - 8, 8), max(0, self._width - 8)]:
            state = (
                state ^ (self._words[anchor_starts + offset] << self._surplus_bits)
            ) * _HASH_MULTIPLIER
            state ^= state >> np.uint64(32)
        return state.view(np.int64)

    def _choices(self, periodic_spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows where the anchor changes and the start of each new anchor.

        A window's anchor is its leftmost position with the minimum rank.
        """
        n_candidates = self._length - self._width + 1
        n_windows = self._bounds[-1] - self._length + 1
        change_points = [np.zeros(0, np.int64)]
        anchor_starts = [np.zeros(0, np.int64)]
        previous_anchor = NO_ANCHOR - 1
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, n_windows) + n_candidates - 1
            keys = self._ranks(start, stop) & _HIGH_32_BITS_MASK
            keys |= np.arange(start, stop, dtype=np.uint64)
            window_anchors = (
                _sliding_minimum(keys, n_candidates) & ~_HIGH_32_BITS_MASK
            ).view(np.int64)
            if len(periodic_spans):
                windows = np.arange(start, start + len(window_anchors))
                window_anchors[
                    np.searchsorted(periodic_spans, windows, side="right") % 2 == 1
                ] = NO_ANCHOR
            change_indices = np.flatnonzero(
                np.diff(window_anchors, prepend=previous_anchor) != 0
            )
            change_points.append(start + change_indices)
            anchor_starts.append(window_anchors[change_indices])
            previous_anchor = window_anchors[-1]
        return np.concatenate(change_points), np.concatenate(anchor_starts)

    def _ranks(self, start: int, stop: int) -> np.ndarray:
        """Rank each position by the hash of the first 64-bit word of its candidate anchor.

        All positions in a run of padding would tie, so they use the anchor's last word instead. If
        that is also padding, they rank last.
        """
        first_words = self._words[start:stop] << self._surplus_bits
        ranks = first_words * _HASH_MULTIPLIER
        if self._width >= 8:
            padding_indices = np.flatnonzero(_has_short_period(first_words))
            last_words = self._words[start + padding_indices + self._width - 8]
            ranks[padding_indices] = np.where(
                _has_short_period(last_words),
                _HIGH_32_BITS_MASK,
                last_words * _HASH_MULTIPLIER,
            )
        return ranks


def find_periodic_spans(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> list[int]:
    """Find spans of windows that repeat the two full periods immediately before them.

    Returns a flat list of alternating start and stop positions. Texts are probed every half window
    for periods of up to `length` bytes. A span that falls between two probes is too short to
    matter.
    """
    text = data.tobytes()
    span_bounds = []
    half_window = -(-length // 2)
    for search_start, end in pairwise(offsets.tolist()):
        probe = search_start
        while probe + half_window < end:
            pattern = text[probe : probe + half_window]
            period = (
                text.find(pattern, probe + 1, min(probe + half_window + length, end))
                - probe
            )
            if period > 0:
                reversed_prefix = data[search_start : probe + period][::-1]
                start = probe - _periodic_prefix_length(reversed_prefix, period)
                stop = (
                    probe
                    + period
                    + _periodic_prefix_length(data[probe:end], period)
                    - length
                    + 1
                )
                if start + 2 * period < stop:
                    span_bounds += [start + 2 * period, stop]
                    probe = search_start = stop
            probe += max(half_window, _MIN_PROBE_SPACING)
    return span_bounds


def _has_short_period(words: np.ndarray) -> np.ndarray:
    """Return a mask of the 64-bit words whose bytes repeat with a period of at most four."""
    three_bytes = np.uint64(24)
    four_bytes = np.uint64(32)
    has_period_three = (words ^ words >> three_bytes) << three_bytes == 0
    return has_period_three | ((words ^ words >> four_bytes) << four_bytes == 0)


def _periodic_prefix_length(data: np.ndarray, period: int) -> int:
    """Count the leading bytes that recur `period` bytes later. Cost is linear in the result."""
    n_pairs, scan_length = len(data) - period, 0
    while scan_length < n_pairs:
        scan_length = min(4 * scan_length + 1_024, n_pairs)
        mismatches = data[:scan_length] != data[period : period + scan_length]
        if mismatches.any():
            return int(mismatches.argmax())
    return n_pairs


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
