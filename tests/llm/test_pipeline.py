"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa

from corpus_pipeline import (
    BATCH_BYTES,
    BATCH_SIZE_SETTING,
    STAGES,
    run,
    limit_arrow_batch_size,
)
from stewardry.storage import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import get_contiguous_bin_loads, reference_chunks
from tests.support import to_multiset, settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    sample = read_sample_rows(
        "documents", "doc_id", "text", "lang", "source", scale="sf0.001"
    )
    english_texts = [
        text for _, text, lang, _ in sample if lang == "en" and len(text) > 1000
    ]
    text_a = " ".join(english_texts[:25])
    text_b = " ".join(english_texts[25:50])
    injected_docs = [
        (1000, None),
        (1001, "1 2 3"),
        (1002, text_a),
        (1003, text_a.replace("the", "THE")),
    ]
    injected_docs += [
        (1004, text_b),
        (1004, text_b),
        (None, text_b),
        (1005, f"{text_b} the end"),
    ]
    rows = sample + [(*doc, None, None) for doc in injected_docs]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    stage_outputs = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(list(to_multiset(docs).elements()))
        assert set(stage_outputs[-1]) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}

    injected_id_counts = [
        Counter(row[0] for row in output if row[3] is None)
        for output in stage_outputs[:3]
    ]
    assert injected_id_counts == [
        {1002: 1, 1003: 1, 1004: 2, None: 1, 1005: 1},
        {1003: 1, 1004: 1, 1005: 1},
        {1003: 1, 1004: 1},
    ]
    assert len(stage_outputs[2]) > 0.85 * len(sample)
    assert set(stage_outputs[3]) < set(stage_outputs[2]) and max(
        Counter(stage_outputs[3]).values()
    ) in (2, 3)

    chunks = STAGES[-1][1](spark, docs, "unused").collect()
    assert to_multiset(row[:5] for row in chunks) == to_multiset(
        reference_chunks([row[:2] for row in stage_outputs[3]], 2048)
    )
    assert (
        max(
            get_contiguous_bin_loads(
                (row.sequence_id, row.offset, row.length) for row in chunks
            )
        )
        <= 2048
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )


def test_arrow_batches_are_limited_by_bytes_without_splitting_oversized_text(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text.as_py()) for text in batch["text"]]]}
            )

    spark.conf.unset(BATCH_SIZE_SETTING)
    limit_arrow_batch_size(spark)
    limit = BATCH_BYTES
    lengths = [limit // 4] * 10 + [2 * limit]
    docs = make_df(
        spark, [(n, "a" * length) for n, length in enumerate(lengths)]
    ).coalesce(1)
    batches = [
        row.lengths
        for row in docs.mapInArrow(get_text_lengths, "lengths array<long>").collect()
    ]
    assert sorted(length for batch in batches for length in batch) == lengths
    assert all(sum(batch[:-1]) < limit for batch in batches)


def test_preserves_user_configured_batch_size(spark):
    with settings(spark, {BATCH_SIZE_SETTING: "1m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_SIZE_SETTING) == "1m"
