"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most frequent words. A text is
assigned the language whose dictionary compresses it best. It is rejected if the margin over the
runner-up is too small, both for the full text and line by line.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stewardry.errors import InvalidSetting
from stewardry.llm.rows import require_positive, text_bytes, hash_uniform
from stewardry.llm.words import split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "margin": pa.float64(), "rejected": pa.bool_()}
)
# Without chunking, a long text would act as its own dictionary and mask the language differences.
_CHUNK_BYTES = 1024
# Padding stops zstandard from storing short texts uncompressed regardless of the dictionary.
_FILLER = bytes(32)
_QUICK_LEVEL, _THOROUGH_LEVEL = 5, 19
_CONFIDENT_MARGIN = 0.1
# Multiplier on the minimum margin for individual lines, which are noisier than full texts.
_LINE_CAUTION = 2


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]

    def identify(self, *, min_margin: float = 0.02, keep_mixed: bool = True) -> Column:
        """Predict the language of the ``text`` column as a ``(lang, margin, rejected)`` struct.

        ``margin``, from 0 to 1, is the fraction of bytes saved relative to the runner-up language.
        A text below ``min_margin`` is ``rejected`` but still gets a prediction; ties go to the more
        common language. Null texts and texts with no letters are ``und`` and rejected, as are all
        texts if the model has no languages.

        A long quotation in another language also reduces the margin. With ``keep_mixed``, a text is
        not rejected if its lines can be confidently classified individually.
        """
        dictionaries = dict(self.dictionaries)

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = _Classifier(dictionaries, min_margin, keep_mixed)
            for texts in batches:
                yield pa.array(
                    [classifier(text.as_py()) for text in texts], _PREDICTION_TYPE
                )

        return identify(text_bytes())

    def drop_rejected(self, docs: DataFrame, **settings: float) -> DataFrame:
        """Filter out rejected rows, preserving duplicates and leaving all columns unchanged."""
        return docs.where(~self.identify(**settings)["rejected"])


def train_language_model(
    docs: DataFrame, *, sample_docs: int = 500, dictionary_bytes: int = 2**16
) -> LanguageModel:
    """Build a dictionary per ``lang`` from the full texts of up to ``sample_docs`` of its rows.

    Rows with no ``lang`` or no words contribute nothing, and empty input produces a model with no
    languages. Sampling is hash-based, so training is deterministic.
    """
    require_positive(sample_docs=sample_docs, dictionary_bytes=dictionary_bytes)
    labelled = docs.select("doc_id", "lang", text_bytes().alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("doc_id").alias("size")
    )
    counts = dict(counts.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise InvalidSetting(f"the column lang has over {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel({})

    @F.arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [set(split_words(text.as_py())) for text in texts], pa.list_(pa.binary())
        )

    # Downsample by hash first so that a common language shuffles no more text than a rare one.
    doc_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    lang_window = Window.partitionBy("lang")
    cumulative_bytes = F.sum(F.length("word") + 1).over(
        lang_window.orderBy(F.desc("count"), hash_uniform("word"))
    )
    vocabularies = (
        labelled.withColumn("draw", hash_uniform("doc_id", "text"))
        .where(F.col("draw") * doc_count < 2 * sample_docs + 20)
        .withColumn("turn", F.row_number().over(lang_window.orderBy("draw")))
        .where(F.col("turn") <= sample_docs)
        .select("lang", F.explode_outer(distinct_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", cumulative_bytes)
        .where(F.col("filled") <= dictionary_bytes)
        .groupBy("lang")
        # Put the most frequent words last, where back-references are cheapest to encode.
        .agg(
            F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)["word"]
        )
    )
    content = {
        lang: b" ".join(filter(None, words)) for lang, words in vocabularies.collect()
    }
    return LanguageModel(
        {lang: b" %s " % content[lang] for lang in counts if content.get(lang)}
    )


class _Classifier:
    """Compresses a text with every dictionary, retrying at a higher level if the margin is low."""

    def __init__(
        self, dictionaries: Mapping[str, bytes], min_margin: float, keep_mixed: bool
    ) -> None:
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        self._keep_mixed = keep_mixed
        self._quick, self._thorough = (
            [_build_compressor(content, level) for content in dictionaries.values()]
            for level in (_QUICK_LEVEL, _THOROUGH_LEVEL)
        )

    def __call__(self, text: bytes) -> tuple[str, float, bool]:
        if not (
            self._languages and any(map(str.isalpha, text.decode(errors="replace")))
        ):
            return UNDETERMINED, 0.0, True
        chunks = _split_chunks(split_words(text))
        best_idx, margin = _find_best_compressor(self._quick, chunks)
        if margin < max(_CONFIDENT_MARGIN, self._min_margin):
            best_idx, margin = _find_best_compressor(self._thorough, chunks)
        is_rejected = margin < self._min_margin
        if is_rejected and self._keep_mixed:
            is_rejected = self._line_margin(text) < _LINE_CAUTION * self._min_margin
        return self._languages[best_idx], margin, is_rejected

    def _line_margin(self, text: bytes) -> float:
        """Return the length-weighted mean margin when lines are classified independently."""
        lines = filter(None, map(split_words, text.splitlines()))
        chunks = [chunk for words in lines for chunk in _split_chunks(words)]
        weighted_sum = sum(
            len(chunk) * _find_best_compressor(self._thorough, [chunk])[1]
            for chunk in chunks
        )
        return weighted_sum / max(sum(map(len, chunks)), 1)


def _split_chunks(words: Sequence[bytes]) -> list[bytes]:
    text = b" %s " % b" ".join(words)
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_best_compressor(
    compressors: Sequence[zstandard.ZstdCompressor], chunks: Sequence[bytes]
) -> tuple[int, float]:
    """Return the best compressor's index and its margin over the runner-up or uncompressed text."""
    overhead = len(compressors[0].compress(_FILLER))
    sizes = [
        sum(len(compressor.compress(chunk + _FILLER)) - overhead for chunk in chunks)
        for compressor in compressors
    ]
    best_idx = sizes.index(min_size := min(sizes))
    sizes[best_idx] = sum(map(len, chunks))
    return best_idx, max(0.0, 1 - max(min_size, 0) / max(min(sizes), 1))
