"""Helpers for the Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, uncopied, and the bounds of its values in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """For each position of some bytes, and for their end, the eight from there on as one number."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))


def binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def substrings(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Parts of some bytes, which may overlap, as a binary array."""
    whole = content.tobytes()
    ends = (starts + lengths).tolist()
    return pa.array(
        [whole[start:end] for start, end in zip(starts.tolist(), ends)], pa.binary()
    )


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """A table's rows as one batch, even if there are none."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``size`` bytes and one more value in each."""
    for batch in batches:
        _, bounds = flatten_binary_array(batch[column])
        cuts = np.flatnonzero(is_run_start(bounds[:-1] // size))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that none ends inside a group."""
    held = []
    for batch in filter(len, batches):
        joined = pa.concat_batches([*held, batch])
        keys = joined[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield joined.slice(0, last_group)
        held = [joined.slice(last_group)]
    yield from held
