"""Arrow functions that :mod:`stewardry.llm.repeats` applies per block, bucket or salted shard."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stewardry.llm.anchors import AnchorSpans, find_anchor_spans
from stewardry.llm.batches import (
    split_batches_by_size,
    flatten_binary_array,
    is_run_start,
    to_single_batch,
    substrings,
)
from stewardry.llm.run_index import RunLengthIndex

KEY = ["doc_id", "text_hash"]
# Building an index takes about 100 times the text size in memory, so long documents are split into
# regions, each of which is treated as a separate anchor source.
REGION_BYTES = 2**17
_MAX_INDEX_BYTES = 2**20


@dataclass(frozen=True)
class SearchPass:
    """One pass of the duplicate passage search, using a fixed anchor length."""

    window: int
    anchor_bytes: int

    def list_anchors(self, block: pa.Table, num_buckets: int) -> pa.Table:
        """Return a block's distinct anchors and their earliest locations, grouped by bucket."""
        parts, _, locations = self._stretches(block)
        earliest = locations.take(
            np.sort(np.minimum.reduceat(*_group(locations.anchors)))
        )
        bucketed = earliest.as_lists("bucket", earliest.anchors % num_buckets)
        return bucketed.append_column(
            "block", pa.repeat(parts["block"][0], len(bucketed))
        )

    def cut_passages(self, block: pa.Table, anchor_sources: pa.Table) -> pa.Table:
        """Merge a block's adjacent shared anchor spans with the same source into passages."""
        parts, spans, locations = self._stretches(block)
        earliest, anchor_idx = locations.earliest()
        is_shared = np.zeros(len(earliest.anchors), bool)
        is_shared[anchor_idx[locations.homes != earliest.homes[anchor_idx]]] = True
        global_sources = _Places.from_lists(anchor_sources)
        shared_idx = np.searchsorted(earliest.anchors, global_sources.anchors)
        earliest.homes[shared_idx], earliest.regions[shared_idx] = (
            global_sources.homes,
            global_sources.regions,
        )
        is_shared[shared_idx] = True

        (_, source_ids, regions), is_shared = (
            earliest.take(anchor_idx),
            is_shared[anchor_idx],
        )
        changes = [
            is_run_start(values)
            for values in (spans.text, source_ids, regions, is_shared)
        ]
        run_starts = np.flatnonzero(np.any(changes, axis=0))
        lengths = (
            np.add.reduceat(spans.windows, run_starts)[is_shared[run_starts]]
            + self.window
            - 1
        )
        run_starts = run_starts[is_shared[run_starts]]
        passages = _slice_parts(
            parts, spans.text[run_starts], spans.start[run_starts], lengths
        )
        return pa.table(
            passages | {"home": source_ids[run_starts], "region": regions[run_starts]}
        )

    def stream_passages(self, passages: pa.Table) -> pa.Table:
        """Split query passages into runs of matched windows (with null text) and unmatched windows.

        Identical windows have the same source, so any match in the index is an earlier document.
        """
        is_indexed = pc.equal(passages["doc_id"], passages["home"])
        queries = to_single_batch(passages.filter(pc.invert(is_indexed)))
        content, offsets = flatten_binary_array(queries["text"])
        is_match = np.zeros(len(content), bool)
        for batch in split_batches_by_size(
            [to_single_batch(passages.filter(is_indexed))], "text", _MAX_INDEX_BYTES
        ):
            index = RunLengthIndex(*flatten_binary_array(batch["text"]))
            is_match |= (
                index.matching_statistics(content, offsets, self.window) == self.window
            )

        window_ends = offsets[1:] - self.window + 1
        is_boundary = is_run_start(is_match)
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        run_starts = np.flatnonzero(is_boundary)
        query_idx = np.searchsorted(offsets, run_starts, "right") - 1
        in_bounds = run_starts < window_ends[query_idx]
        lengths = np.diff(run_starts, append=len(content))[in_bounds] + self.window - 1
        run_starts = run_starts[in_bounds]
        query_idx = query_idx[in_bounds]
        runs = _slice_parts(
            queries, query_idx, run_starts - offsets[query_idx], lengths
        )
        unmatched_text = pc.if_else(is_match[run_starts], None, runs["text"])
        return pa.table(runs | {"text": unmatched_text, "end": runs["start"] + lengths})

    def _stretches(
        self, block: pa.Table
    ) -> tuple[pa.RecordBatch, AnchorSpans, "_Places"]:
        parts = to_single_batch(
            block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        )
        spans = find_anchor_spans(
            *flatten_binary_array(parts["text"]), self.window, self.anchor_bytes
        )
        doc_ids = parts["doc_id"].to_numpy()[spans.text]
        regions = (parts["start"].to_numpy() // REGION_BYTES).astype(np.int16)[
            spans.text
        ]
        return parts, spans, _Places(spans.anchor, doc_ids, regions)


class _Places(NamedTuple):
    """Anchor locations, stored as parallel arrays of anchor, document id and region."""

    anchors: np.ndarray
    homes: np.ndarray
    regions: np.ndarray

    @classmethod
    def from_lists(cls, table: pa.Table) -> "_Places":
        return cls(*[pc.list_flatten(table[name]).to_numpy() for name in cls._fields])

    def as_lists(self, key_col: str, keys: np.ndarray) -> pa.Table:
        """Group into one row of lists per key, preserving order so repeated ids compress well."""
        order, group_starts = _group(
            keys.astype(np.min_scalar_type(keys.max(initial=0))), "stable"
        )
        offsets = pa.array(np.append(group_starts, len(keys)), pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, values) for values in self.take(order)
        ]
        return pa.table([keys[order[group_starts]], *lists], [key_col, *self._fields])

    def take(self, indices: np.ndarray) -> "_Places":
        return self._make(values[indices] for values in self)

    def earliest(self) -> tuple["_Places", np.ndarray]:
        """Return each anchor's earliest location, sorted by anchor, and the inverse indices."""
        order, group_starts = _group(self.anchors)
        anchors, doc_ids, regions = self.take(order)
        group_ids = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
        )
        source_ids = np.minimum.reduceat(doc_ids, group_starts)
        regions[doc_ids != source_ids[group_ids]] = np.iinfo(regions.dtype).max
        inverse = np.empty_like(order)
        inverse[order] = group_ids
        return (
            self._make(
                [
                    anchors[group_starts],
                    source_ids,
                    np.minimum.reduceat(regions, group_starts),
                ]
            ),
            inverse,
        )


def elect_homes(bucket: pa.Table) -> pa.Table:
    """Return, for each block, the source of every anchor it shares with another block."""
    block_ids = np.repeat(
        bucket["block"].to_numpy(), pc.list_value_length(bucket["anchors"])
    )
    earliest, anchor_idx = _Places.from_lists(bucket).earliest()
    is_shared = np.bincount(anchor_idx)[anchor_idx] > 1
    return earliest.take(anchor_idx[is_shared]).as_lists("block", block_ids[is_shared])


def _group(
    values: np.ndarray, kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``values`` and the start of each group of equal values in it."""
    order = np.argsort(values, kind=kind)
    return order, np.flatnonzero(is_run_start(values[order]))


def _slice_parts(
    parts: pa.RecordBatch,
    part_idx: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> dict:
    """Return the key, start and text columns for slices of ``parts`` at the given offsets."""
    content, part_offsets = flatten_binary_array(parts["text"])
    return {name: parts[name].take(part_idx) for name in KEY} | {
        "start": parts["start"].to_numpy()[part_idx] + offsets,
        "text": substrings(content, part_offsets[part_idx] + offsets, lengths),
    }
