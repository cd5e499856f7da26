"""Minimizer anchors: a sparse sample of text positions that is consistent across equal windows.

Each window selects one of its substrings as its anchor, based only on its own content. Consecutive
windows with the same anchor form a span (Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004).
"""

from typing import NamedTuple

import numpy as np

from stewardry.llm.batches import is_run_start, sliding_uint64

# Anchors are read as 8-byte words.
MIN_ANCHOR_BYTES = 8

_WINDOWS_PER_BATCH = 2**14
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorSpans(NamedTuple):
    """Per-span arrays: text index, first window's offset in the text, window count, anchor hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> AnchorSpans:
    """Group all windows of the texts in ``data``, delimited by ``offsets``, into anchor spans."""
    num_candidates = window_size - anchor_bytes + 1
    words = sliding_uint64(data)
    num_windows = max(len(data) - window_size + 1, 0)
    # Force span breaks so that windows crossing a text boundary can be excluded.
    breaks = np.sort(np.concatenate([offsets, offsets - window_size + 1]))

    start_batches = [np.empty(0, np.int64)]
    position_batches = [np.empty(0, np.int64)]
    for low in range(0, num_windows, _WINDOWS_PER_BATCH):
        base = max(low - 1, 0)
        high = min(low + _WINDOWS_PER_BATCH, num_windows)
        minimizers = _sliding_argmin(
            words[base : high + num_candidates - 1] * _HASH_MULTIPLIER, num_candidates
        )
        is_start = is_run_start(minimizers)
        is_start[breaks[slice(*np.searchsorted(breaks, [low, high]))] - base] = True
        is_start[: low - base] = False
        start_batches.append(np.flatnonzero(is_start) + base)
        position_batches.append(minimizers[is_start].astype(np.int64) + base)

    starts = np.concatenate(start_batches)
    positions = np.concatenate(position_batches)
    window_counts = np.diff(starts, append=num_windows)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    in_bounds = starts + window_size <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    positions = positions[in_bounds]
    hashes = np.zeros(len(positions), np.uint64)
    for word_offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        hashes = (hashes ^ words[positions + word_offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return AnchorSpans(
        text_idx,
        starts[in_bounds] - offsets[text_idx],
        window_counts[in_bounds],
        hashes.view(np.int64),
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)
