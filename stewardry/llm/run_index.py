"""A run-length Burrows-Wheeler transform (BWT) index that computes matching statistics.

It stores one entry per run of equal symbols in the BWT, and samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text
searching in BWT-runs bounded space", 2020; Boucher et al., "PHONI: streamed matching statistics
with multi-genome references", 2021).
"""

import numpy as np

from stewardry.llm.batches import is_run_start, concat_ranges, sliding_uint64

# Symbol 0 is end padding, 1 terminates each text, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE, _SYMBOL_BITS = 1, 2, 9
_SYMBOLS_PER_KEY = 7
# Long queries are split into chunks of this many bytes, which are processed in lockstep.
_PIECE_BYTES = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling, re-sorting only ties."""
    size = len(symbols)
    prefix_length = _SYMBOLS_PER_KEY
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        is_group_start = is_run_start(keys[order])
        ranks[reordered] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = (
            ranks[reordered] * (size + 1)
            + ranks[np.minimum(reordered + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes


class RunLengthIndex:
    """An index of one or more texts stored in ``content`` and delimited by ``offsets``."""

    def __init__(self, content: np.ndarray, offsets: np.ndarray) -> None:
        symbols = np.insert(
            content.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        text_ends = np.repeat(
            offsets[1:] + np.arange(len(offsets) - 1), np.diff(offsets) + 1
        )
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        self._words = sliding_uint64((symbols - _FIRST_BYTE).astype(np.uint8))
        self._starts = np.flatnonzero(is_run_start(bwt))
        self._heads = bwt[self._starts]
        run_lengths = np.diff(self._starts, append=len(symbols))
        # In these three arrays, row 0 describes each run's first BWT row and row 1 its last.
        self._end_rows = np.stack([self._starts, self._starts + run_lengths - 1])
        self._samples = suffixes[self._end_rows]
        self._room = text_ends[self._samples] - self._samples

        self._by_symbol = np.argsort(self._heads, kind="stable")
        self._symbol_keys = self._key(self._heads[self._by_symbol], self._by_symbol)
        # LF-mapping shifts all rows in a run by the same offset.
        self._shifts = -self._starts - run_lengths
        self._shifts[self._by_symbol] += np.cumsum(run_lengths[self._by_symbol])

    @property
    def runs(self) -> int:
        """The number of BWT runs, which grows with distinct content rather than total text size."""
        return len(self._starts)

    def matching_statistics(
        self, content: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each query position.

        Lengths are capped at ``max_length``. All queries are scanned together, from right to left.
        """
        num_chunks = -(-np.diff(offsets) // _PIECE_BYTES)
        starts = np.repeat(offsets[:-1], num_chunks) + _PIECE_BYTES * concat_ranges(
            0 * num_chunks, num_chunks
        )
        ends = np.minimum(
            starts + _PIECE_BYTES + max_length - 1, np.repeat(offsets[1:], num_chunks)
        )
        longest_first = np.argsort(starts - ends, kind="stable")
        starts = starts[longest_first]
        positions = ends[longest_first]

        query_words = sliding_uint64(content)
        statistics = np.zeros(len(content), np.int32)
        rows = np.zeros_like(positions)
        lengths = np.zeros_like(positions)
        while num_active := np.count_nonzero(positions > starts[: len(positions)]):
            positions = positions[:num_active] - 1
            rows = rows[:num_active]
            lengths = lengths[:num_active]
            symbols = content[positions].astype(np.int16) + _FIRST_BYTE
            runs = np.searchsorted(self._starts, rows, "right") - 1
            if len(mismatches := np.flatnonzero(self._heads[runs] != symbols)):
                runs[mismatches], rows[mismatches], lengths[mismatches] = self._jump(
                    runs[mismatches],
                    symbols[mismatches],
                    lengths[mismatches],
                    query_words,
                    positions[mismatches] + 1,
                )
            rows = rows + self._shifts[runs]
            lengths = np.minimum(lengths + 1, max_length)
            # Where chunks overlap, the one that has scanned more of the query writes last.
            statistics[positions] = lengths
        return statistics

    def _key(self, symbols: np.ndarray, runs: np.ndarray) -> np.ndarray:
        return symbols.astype(np.int64) * self.runs + runs

    def _jump(
        self,
        runs: np.ndarray,
        symbols: np.ndarray,
        lengths: np.ndarray,
        query_words: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Jump to the next or previous run of ``symbols``, whichever preserves the longer match.

        Returns that run, its nearest boundary row and the match length (-1 for an unknown symbol).
        """
        side = np.array([[0], [1]])
        insertion_points = np.searchsorted(self._symbol_keys, self._key(symbols, runs))
        candidates = self._by_symbol[(insertion_points - side) % self.runs]
        is_valid = (self._heads[candidates] == symbols) & ((candidates < runs) == side)
        limits = np.where(
            is_valid, np.minimum(lengths, self._room[side, candidates]), -1
        )
        match_lengths = self._common_bytes(
            self._samples[side, candidates].ravel(),
            query_words,
            np.tile(positions, 2),
            limits.ravel(),
        ).reshape(2, -1)
        best_side = (match_lengths[1] > match_lengths[0]).astype(np.int64)
        query_idx = np.arange(len(runs))
        best_runs = candidates[best_side, query_idx]
        return (
            best_runs,
            self._end_rows[best_side, best_runs],
            match_lengths[best_side, query_idx],
        )

    def _common_bytes(
        self,
        samples: np.ndarray,
        query_words: np.ndarray,
        positions: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return common prefix lengths of the text at ``samples`` and the queries at ``positions``.

        Lengths are capped at ``limits``.
        """
        prefix_lengths = np.zeros_like(limits)
        active = np.flatnonzero(limits > 0)
        offset = 0
        while len(active):
            diff_bits = (
                self._words[samples[active] + offset]
                ^ query_words[positions[active] + offset]
            )
            prefix_lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            )
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(prefix_lengths, limits)
