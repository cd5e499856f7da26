"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, regardless of column names. Null text is treated as empty,
null ids and sources are allowed, and every stage accepts an empty table.

Stages that send text to Python workers set the session's Arrow batch size if it is unset.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stewardry.llm import exact, language, mixing, packing, simhash
from stewardry.llm.queries import SOURCE_WEIGHTS, is_held_out, read_table
from stewardry.session import build_session
from stewardry.storage import exists, materialize, scratch_scope

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, since each task holds several copies off-heap.

    A text larger than the limit is still sent in full, and the batch size does not affect results.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    limit_arrow_batch_size(spark)
    return language.train_language_model(docs.filter(~is_held_out())).drop_rejected(
        docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source weights."""
    return mixing.plan_mix(docs, mixing.cycled_weights(SOURCE_WEIGHTS)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids, assigned sequence and offset within it."""
    limit_arrow_batch_size(spark)
    return packing.pack_chunks(packing.tokenize_and_chunk(docs))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Turn a folder's documents.parquet into a Parquet table of packed token sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if exists(spark, args.output_dir):
        parser.error(f"{args.output_dir} exists already")
    with scratch_scope(spark):
        sequences = packing.assemble_sequences(run(spark, args.data_dir))
        sequences.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
