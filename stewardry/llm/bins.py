"""Bin packing on a length histogram: large-item matching followed by best-fit decreasing.

Items of equal length are interchangeable, as are bins with the same contents, so the plan operates
on ranges of both. Its size depends only on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``items`` equal-length items, starting at ``first_item``, to consecutive bins."""

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` items to bins for each length from 1 to ``capacity``.

    Each length opens or splits at most three bin ranges, and each range holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, which bounds the number of placements.
    """
    packer = _Packer(counts, capacity)
    lengths = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        packer.match(length, large_lengths)
    for length in lengths[len(large_lengths) :]:
        packer.fit(length)
    return packer.placements


class _Packer:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = Counter(counts)
        self._opened = 0
        self._runs_by_gap: list[list[range]] = [[] for _ in range(capacity)]

    def match(self, length: int, candidates: list[int]) -> None:
        """Open a bin for each item of ``length``, pairing it with the longest candidate that fits."""
        for candidate in candidates:
            num_pairs = min(self._left[length], self._left[candidate]) // (
                1 + (candidate == length)
            )
            if num_pairs and length + candidate <= self._capacity:
                self._fill(
                    self._open(num_pairs), self._capacity, Counter([length, candidate])
                )
        if self._left[length]:
            self._fill(self._open(self._left[length]), self._capacity, {length: 1})

    def fit(self, length: int) -> None:
        """Place each item of ``length`` in the best-fit bin, opening a new bin if none has room."""
        while remaining := self._left[length]:
            gaps = (
                gap for gap in range(length, self._capacity) if self._runs_by_gap[gap]
            )
            gap = next(gaps, self._capacity)
            per_bin = min(gap // length, remaining)
            num_bins = remaining // per_bin
            bins = (
                self._open(num_bins)
                if gap == self._capacity
                else self._runs_by_gap[gap].pop()
            )
            if bins[num_bins:]:
                self._runs_by_gap[gap].append(bins[num_bins:])
            self._fill(bins[:num_bins], gap, {length: per_bin})

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _fill(self, bins: range, gap: int, per_bin_counts: Mapping[int, int]) -> None:
        for length, per_bin in per_bin_counts.items():
            num_items = len(bins) * per_bin
            offset = self._capacity - gap
            self._left[length] -= num_items
            placement = Placement(
                length, self._left[length], num_items, bins.start, per_bin, offset
            )
            self.placements.append(placement)
            gap -= length * per_bin
        self._runs_by_gap[gap].append(bins)
