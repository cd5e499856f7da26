"""Deduplicate long passages across documents using run-length indexes.

The corpus is too large to index in one task, so text is co-located by anchor. The earliest document
containing an anchor is that anchor's source (the ``home`` column). Source passages are indexed per
shard, and passages from later documents are streamed through their source's index.

A window with no match in its source may still match another later document. Unmatched windows are
reprocessed with the whole window as the anchor until none remain. Hashes are only used for
partitioning: every match is found by an index on the actual bytes.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import lookup, alias_columns, union_by_name
from stewardry.frames.skew import get_shuffle_partitions
from stewardry.llm.anchors import MIN_ANCHOR_BYTES
from stewardry.llm.passages import KEY, REGION_BYTES, SearchPass, elect_homes
from stewardry.llm.rows import require_positive, row_key, text_bytes
from stewardry.storage import materialize

# A document part: the document's row key, the part's byte offset, and its content.
_PART_SCHEMA = "doc_id long, text_hash long, start long, text binary"
# For each anchor, the document id and region of its earliest occurrence.
_ANCHOR_SOURCES_SCHEMA = "anchors array<long>, homes array<long>, regions array<short>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Indexing a text takes far more memory than listing its anchors.
_SHARDS_PER_BLOCK = 32


def remove_duplicate_passages(
    docs: DataFrame, *, window: int = 50, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets ``(start, end)``, and the ``kept`` bytes. A removal may split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Rows with a null id are excluded from matching and left
    intact. Other columns are ignored, and empty input produces an empty result.

    Each search task holds about ``block_bytes`` of text, regardless of document length.
    """
    require_positive(block_bytes=block_bytes)
    if window < 2 * MIN_ANCHOR_BYTES:
        raise InvalidSetting(f"the window must be {2 * MIN_ANCHOR_BYTES} bytes or more")
    texts = docs.select(*alias_columns(key=row_key(), text=text_bytes())).select(
        "key.*", "text"
    )
    region_starts = F.sequence(
        F.lit(0), F.length("text").cast("long") - window, F.lit(REGION_BYTES)
    )
    parts = (
        texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
        .withColumns(
            {"doc_id": F.col("doc_id").cast("long"), "start": F.explode(region_starts)}
        )
        .withColumn(
            "text", F.substring("text", F.col("start") + 1, REGION_BYTES + window - 1)
        )
    )
    with _shuffle_cleanup(docs.sparkSession):
        duplicate_spans = _merge_spans(
            union_by_name(*_find_matches(parts, window, block_bytes))
        )
    return (
        texts.join(duplicate_spans, KEY, "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
        )
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark delete a step's shuffle files once its output is materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _find_matches(
    parts: DataFrame, window: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield, for each pass, the ``(start, end)`` runs of windows found in earlier documents."""
    search_pass = SearchPass(window, anchor_bytes=window // 2)
    estimated_bytes = _total(parts, F.length("text"))
    while True:
        num_blocks = max(
            get_shuffle_partitions(parts), -(-estimated_bytes // block_bytes)
        )
        passages = materialize(_route_passages(parts, search_pass, num_blocks))
        results = materialize(_match_passages(passages, search_pass, block_bytes))
        yield results.filter(F.col("text").isNull()).drop("text")

        search_pass = SearchPass(window, anchor_bytes=window)
        parts = results.dropna(subset="text").drop("end")
        # Each window is now its own anchor, so it costs as much as a first-pass anchor span.
        estimated_bytes = _total(
            parts, (F.length("text") - window + 1).cast("long") * (window // 4)
        )
        if not estimated_bytes:
            return


def _total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _route_passages(
    parts: DataFrame, search_pass: SearchPass, num_blocks: int
) -> DataFrame:
    """Return passages whose anchors occur in multiple documents, with the source id as ``home``.

    Anchors are deduplicated within each block, so frequent anchors do not cause skew.
    """
    by_block = (
        parts.withColumn("block", F.pmod(F.xxhash64(*KEY, "start"), F.lit(num_blocks)))
        .repartition(get_shuffle_partitions(parts), "block")
        .distinct()
    )
    anchor_sources = (
        by_block.groupBy("block")
        .applyInArrow(
            lambda block: search_pass.list_anchors(block, num_blocks),
            f"bucket long, {_ANCHOR_SOURCES_SCHEMA}, block long",
        )
        .groupBy("bucket")
        .applyInArrow(elect_homes, f"block long, {_ANCHOR_SOURCES_SCHEMA}")
    )
    return (
        by_block.groupBy("block")
        .cogroup(anchor_sources.groupBy("block"))
        .applyInArrow(
            lambda block, sources: search_pass.cut_passages(block, sources),
            f"{_PART_SCHEMA}, home long, region short",
        )
    )


def _match_passages(
    passages: DataFrame, search_pass: SearchPass, block_bytes: int
) -> DataFrame:
    """Match each passage against its source's index, salting skewed shards by ``lane``."""
    is_indexed = F.col("doc_id") == F.col("home")
    size = F.length("text")
    query_size_sum = F.sum(F.when(~is_indexed, size))
    indexed_bytes, query_bytes = passages.agg(
        F.sum(F.when(is_indexed, size)), query_size_sum
    ).first()
    num_shards = max(
        get_shuffle_partitions(passages),
        (indexed_bytes or 0) * _SHARDS_PER_BLOCK // block_bytes,
    )
    bytes_per_salt = min(block_bytes, 2 * (query_bytes or 0) // num_shards + 1)

    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("home", "region"), F.lit(num_shards))
    )
    salt_counts = sharded.groupBy("shard").agg(
        F.ceil(query_size_sum / bytes_per_salt).alias("lanes")
    )
    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    query_salt = F.array(F.pmod(F.xxhash64(*KEY, "start"), F.col("lanes")))
    return (
        lookup(sharded, materialize(salt_counts.hint("rebalance")), "shard")
        .withColumn(
            "lane", F.explode(F.when(is_indexed, all_salts).otherwise(query_salt))
        )
        .groupBy("shard", "lane")
        .applyInArrow(
            lambda group: search_pass.stream_passages(group),
            f"{_PART_SCHEMA}, end long",
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into sorted ``spans`` for each document."""
    window_spec = Window.partitionBy(*KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        matches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*KEY, "span")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end")))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_gap_text(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(text))
        return F.substring(text, start + 1, end - start).cast("string")

    return F.concat_ws(
        "", F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_text)
    ).cast("binary")
