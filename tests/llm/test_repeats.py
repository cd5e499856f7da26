"""Test the run-length index, anchors and passage deduplication against brute-force search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stewardry.errors import InvalidSetting
from stewardry.llm.anchors import find_anchor_spans
from stewardry.llm.batches import flatten_binary_array
from stewardry.llm.passages import REGION_BYTES
from stewardry.llm.queries import repeated_passages
from stewardry.llm.repeats import remove_duplicate_passages
from stewardry.llm.run_index import RunLengthIndex, suffix_array
from tests.llm.corpus import (
    make_edge_case_docs,
    make_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_dir

MOTIFS = st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 130])
TEXTS = st.lists(st.lists(MOTIFS, max_size=14).map(b"".join), min_size=1, max_size=4)


def flatten_texts(texts):
    return flatten_binary_array(pa.array(texts, pa.binary()))


def reference_remove_repeats(docs, window):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    for doc_id, text in docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 257]), min_size=1, max_size=90))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int16)).tolist() == expected


@settings(deadline=None, max_examples=150)
@given(TEXTS, TEXTS, st.sampled_from([1, 9, 50, 300]))
def test_matching_statistics_returns_longest_match_lengths(texts, queries, max_length):
    index = RunLengthIndex(*flatten_texts(texts))
    match_lengths = iter(index.matching_statistics(*flatten_texts(queries), max_length))
    for suffix in (
        query[start:][:max_length] for query in queries for start in range(len(query))
    ):
        length = next(match_lengths)
        assert length <= len(suffix) and any(suffix[:length] in text for text in texts)
        assert length == len(suffix) or not any(
            suffix[: length + 1] in text for text in texts
        )


def test_duplicate_texts_do_not_increase_run_count():
    text = random_text(0, 200).encode()
    assert (
        RunLengthIndex(*flatten_texts([text] * 50)).runs
        == RunLengthIndex(*flatten_texts([text])).runs
    )


@pytest.mark.parametrize("anchor_bytes", [8, 11, 16])
def test_spans_cover_each_window_once_and_equal_windows_share_anchor(anchor_bytes):
    texts = [
        b"",
        random_text(0, 6000, "ab").encode(),
        b"short",
        b"a" * 16,
        random_text(1, 900, "ab").encode(),
    ]
    anchors_by_window = defaultdict(set)
    positions = []
    for text_index, start, window_count, anchor in zip(
        *find_anchor_spans(*flatten_texts(texts), 16, anchor_bytes)
    ):
        for offset in range(start, start + window_count):
            anchors_by_window[texts[text_index][offset : offset + 16]].add(anchor)
            positions.append((text_index, offset))
    assert positions == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 15)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_removes_fifty_byte_duplicates_from_later_documents_only(spark):
    passage = random_text(7, 30, "abcdefgh")[:50]
    docs = [
        (1, f"{passage}+{passage}"),
        (2, f"<{passage}>"),
        (3, f"[{passage[:49]}]"),
        (4, passage * 2),
        (5, passage[:25]),
        (6, passage[25:]),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_passages(make_df(spark, docs)).collect()
    }
    assert {n: row.spans for n, row in rows_by_id.items() if row.spans} == {
        2: [(1, 51)],
        4: [(0, 100)],
    }
    assert (rows_by_id[2].kept, rows_by_id[4].kept, rows_by_id[1].kept) == (
        b"<>",
        b"",
        docs[0][1].encode(),
    )


def test_finds_matches_absent_from_first_document_with_same_anchor(
    spark, large_data_plans
):
    rng = random.Random(0)
    shared_text = random_text(0, 4)[:20]
    affixes = [random_text(seed, 3) for seed in range(1, 12)]
    docs = [
        (n, f"{rng.choice(affixes)}{shared_text}{rng.choice(affixes)}")
        for n in range(120)
    ]
    docs += [(n, random_text(n, 40, "ab")) for n in range(120, 200)] + [
        (200, "a" * 900)
    ]
    docs += [(n, random_text(0, 50)) for n in range(300, 400)]
    rng.shuffle(docs)
    result_df = remove_duplicate_passages(
        make_df(spark, docs), window=24, block_bytes=8_000
    )
    assert to_multiset(result_df) == to_multiset(reference_remove_repeats(docs, 24))


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, docs):
    result_df = remove_duplicate_passages(
        with_conflicting_columns(make_df(spark, docs))
    )
    assert to_multiset(result_df) == to_multiset(reference_remove_repeats(docs, 50))


def test_finds_matches_across_region_boundaries(spark):
    long_text = random_text(5, 50_000, "abcdefgh")
    passages = [
        long_text[offset - 30 : offset + 20]
        for offset in (REGION_BYTES, 2 * REGION_BYTES + 29)
    ]
    docs = [
        (1, passages[0]),
        (2, long_text + long_text[:900]),
        (3, passages[1]),
        (4, long_text[:99] + long_text[-950:]),
    ]
    assert to_multiset(remove_duplicate_passages(make_df(spark, docs))) == to_multiset(
        reference_remove_repeats(docs, 50)
    )


def test_rejects_window_too_short_for_anchor(spark):
    with pytest.raises(InvalidSetting):
        remove_duplicate_passages(make_df(spark, []), window=15)


def test_query_matches_brute_force_search(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_remove_repeats(
            read_sample_rows("documents", "doc_id", "text"), 50
        )
    ]
    assert to_multiset(repeated_passages(spark, sample_dir("sf0.01"))) == to_multiset(
        expected
    )
