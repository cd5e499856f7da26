"""Toxicity scoring with a factorization machine over hashed words and word stems.

The model learns pairwise term interactions in addition to a weight per term. It can therefore
distinguish an insult that co-occurs with a group name from either term alone, which a linear model
generally cannot.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.frames.keyed import alias_columns, union_by_name
from stewardry.llm.factorization import FactorizationMachine, fit_factorization_machine
from stewardry.llm.rows import require_positive, text_bytes, hash_uniform
from stewardry.llm.words import split_words
from stewardry.storage import materialize

_STEM_BYTES = (4, 6)
# Suffix that marks a stem occurring more than once. It never appears in a word.
_REPEAT_MARKER = b"+"
_DOCS_PER_BATCH = 128


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier fitted by :func:`train_toxicity_model`."""

    machine: FactorizationMachine

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that the ``text`` column is toxic.

        The score uses the full text and no other input. Null and empty texts score the same as a
        text with only out-of-vocabulary words.
        """
        model = self.machine

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for start in range(0, len(texts), _DOCS_PER_BATCH):
                    terms = _hash_terms(texts.slice(start, _DOCS_PER_BATCH))
                    yield pa.array(model.probabilities(*_flatten(terms)))

        return toxicity(text_bytes())


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    sample_docs: int = 5_000,
    sample_terms: int = 8_000_000,
    rank: int = 4,
    epochs: int = 4,
) -> ToxicityModel:
    """Train a classifier on the documents with a ``toxic`` label of 0 or 1 in ``labels_df``.

    The model is fitted on a hash-based sample of at most ``sample_docs`` documents per class and
    at most ``sample_terms`` terms in total. Scores are corrected for the true class priors.
    ``rank`` is the number of latent factors per term.

    Null ids, null labels and labels with no matching document are skipped. Texts are deduplicated
    and count as toxic if any of their labels is toxic. With no training data, every score is 0.1.
    Other columns are ignored.
    """
    require_positive(
        sample_docs=sample_docs, sample_terms=sample_terms, rank=rank, epochs=epochs
    )
    valid_labels_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_samples = [
        doc_labels_df.filter(F.col("toxic") == label)
        .orderBy(hash_uniform("doc_id"))
        .limit(sample_docs)
        for label in (False, True)
    ]
    examples_df = materialize(
        docs_df.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(union_by_name(*class_samples)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            "toxic",
            *alias_columns(
                draw=hash_uniform("text"),
                terms=F.arrow_udf(_hash_terms, "array<int>")("text"),
            ),
        )
    )
    sample = (
        examples_df.orderBy("draw")
        .limit(2 * sample_docs)
        .withColumn("filled", F.sum(F.size("terms")).over(Window.orderBy("draw")))
        .filter(F.col("filled") <= sample_terms)
        .toArrow()
        .sort_by("draw")
    )
    model = fit_factorization_machine(
        *_flatten(sample["terms"]), sample["toxic"].to_numpy(), rank, epochs
    )

    class_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    non_toxic_count, toxic_count = (
        max(class_counts.get(label, 0), sample_docs) for label in (False, True)
    )
    return ToxicityModel(
        model._replace(bias=model.bias + np.log(toxic_count / non_toxic_count))
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the sorted 31-bit term hashes for each text."""
    hashes = [
        np.fromiter(map(crc32, _extract_terms(text.as_py())), np.uint32)
        for text in texts
    ]
    return pa.array(
        [np.sort(doc_hashes >> 1).view(np.int32) for doc_hashes in hashes],
        pa.list_(pa.int32()),
    )


def _extract_terms(text: bytes) -> set[bytes]:
    """Return the distinct words and stems, plus a marker term for each repeated stem."""
    words = split_words(text)
    stems = Counter(
        word[:size] for size in _STEM_BYTES for word in words if len(word) >= size
    )
    return {
        *words,
        *stems,
        *[stem + _REPEAT_MARKER for stem, count in stems.items() if count > 1],
    }


def _flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
