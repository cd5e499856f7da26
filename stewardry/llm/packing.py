"""Bin-pack tokenized documents into training sequences, splitting only oversized documents.

A single packing plan is computed for the corpus from a histogram of chunk lengths. Each chunk's
position is then derived from its length and its row number among chunks of that length.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import alias_columns
from stewardry.frames.ordered import number_rows
from stewardry.llm.batches import (
    binary_array,
    lengths_to_offsets,
    split_batches_by_size,
    concat_ranges,
)
from stewardry.llm.bins import Placement, plan_bins
from stewardry.llm.rows import integer_divide, require_positive, text_bytes
from stewardry.llm.tokens import ID_TYPE, Encoder
from stewardry.storage import materialize

SEQUENCE_TOKENS = 2048

_TEXT_BYTES_PER_BATCH = 4 * 2**20


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Returns ``doc_id``, ``piece`` (the zero-based
    chunk index), ``start``, ``length`` and ``ids`` (encoded as little-endian uint32).
    ``tokenizer_file`` is a local file in the ``tokenizers`` library's format, and defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Null or empty text yields only ``end_id``. Every row produces its own chunks, even with a null
    or duplicate id. Other columns are ignored, and empty input produces no chunks.
    """
    require_positive(capacity=capacity)
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(
        partial(
            _tokenize_and_chunk_batches,
            path.read_text(encoding="utf-8"),
            capacity,
            end_id,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Chunks longer than a third of ``capacity`` are paired greedily, longest first, and shorter ones
    are placed by best fit. Chunks with the same ``doc_id``, ``piece`` and ``length`` each get a
    position, but may swap positions between runs. Other columns pass through.
    """
    chunks = materialize(chunks)
    length_counts = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not set(length_counts) <= set(range(1, capacity + 1)):
        raise InvalidSetting(f"every piece must have 1 to {capacity} tokens")
    placements = np.array(plan_bins(length_counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    # Order by hash so that adjacent documents are not packed into the same sequence.
    sort_key = F.struct(F.xxhash64("doc_id", "piece").alias("draw"), "doc_id", "piece")
    keyed = chunks.select("length", *alias_columns(order=sort_key, row=F.struct("*")))
    item_index = F.col("number") - 1 - F.col("first_item")
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_bin") + integer_divide(item_index, F.col("per_bin")),
        )
        .withField(
            "offset", F.col("offset") + item_index % F.col("per_bin") * F.col("length")
        )
    )
    return (
        number_rows(
            keyed, "length", "order", "number", total=sum(length_counts.values())
        )
        .join(F.broadcast(plan), "length")
        .filter((item_index >= 0) & (item_index < F.col("items")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            *alias_columns(
                ids=token_ids,
                doc_ids=F.col("pieces.doc_id"),
                offsets=F.col("pieces.offset"),
            ),
        )
    )


def _tokenize_and_chunk_batches(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(definition)
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        num_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), num_chunks)
        chunk_idx = concat_ranges(0 * num_chunks, num_chunks)
        ends = doc_lengths[doc_idx] - (num_chunks[doc_idx] - 1 - chunk_idx) * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_array(
                    token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
        )
