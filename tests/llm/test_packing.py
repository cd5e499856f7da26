"""Test tokenization and sequence packing against the base tokenizer and a reference bin packer."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stewardry.errors import InvalidSetting
from stewardry.llm.bins import plan_bins
from stewardry.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from stewardry.llm.queries import packed_pieces
from stewardry.llm.tokens import Encoder
from tests.llm.corpus import (
    make_edge_case_docs,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_dir

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0'.1é×ÿ漢",
    "\N{EM SPACE}",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    max_size=4,
)


@cache
def encoders(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_bin_loads(lengths, capacity):
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if best_fit_item := max(
            (item for item in large_items if loads[-1] + item <= capacity), default=0
        ):
            large_items.remove(best_fit_item)
            loads[-1] += best_fit_item
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = encoders(name)
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_bin_plan_matches_reference_packer(counts):
    plan = plan_bins(counts, 30)
    lengths = list(Counter(counts).elements())
    step_items = [(step, index) for step in plan for index in range(step.items)]
    assert sorted(
        (step.length, step.first_item + index) for step, index in step_items
    ) == sorted((length, rank) for length in counts for rank in range(counts[length]))
    placements = [
        (step.first_bin + bin_offset, step.offset + slot * step.length, step.length)
        for step, index in step_items
        for bin_offset, slot in [divmod(index, step.per_bin)]
    ]
    assert get_contiguous_bin_loads(placements) == reference_bin_loads(lengths, 30)


def test_bin_plan_size_is_bounded_for_trillions_of_chunks():
    counts = {length: 10**13 // (length + 300) for length in range(1, 2049)}
    assert len(plan_bins(counts, 2048)) < 30_000


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_packing_preserves_tokens_for_edge_cases_and_empty_input(spark, docs):
    chunks = tokenize_and_chunk(
        with_conflicting_columns(make_df(spark, docs)), capacity=128
    )
    packed_df = pack_chunks(chunks, capacity=128)
    expected = list(reference_chunks(docs, 128))
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_bin_loads([chunk[3] for chunk in expected], 128)

    sequences = assemble_sequences(packed_df).collect()
    assert sorted(len(row.ids) // 4 for row in sequences) == loads
    assert to_multiset((chunk[0], chunk[4]) for chunk in expected) == to_multiset(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 128])
    )


def test_splits_only_documents_exceeding_capacity(spark):
    chunks = tokenize_and_chunk(
        make_df(spark, [(1, "a b c"), (2, "a b c d")]), capacity=4
    )
    assert to_multiset(chunks.drop("ids")) == to_multiset(
        [(1, 0, 0, 4), (2, 0, 0, 1), (2, 1, 1, 4)]
    )
    with pytest.raises(InvalidSetting):
        pack_chunks(chunks, capacity=3)


def test_query_packs_all_tokens_with_high_utilization(spark):
    rows = packed_pieces(spark, sample_dir("sf0.01")).collect()
    chunks = reference_chunks(read_sample_rows("documents", "doc_id", "text"), 2048)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in chunks
    )
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(loads) <= 2048 and sum(loads) / len(loads) > 0.99 * 2048
