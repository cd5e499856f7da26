"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import storage
from stewardry.frames.keyed import alias_columns
from stewardry.frames.skew import ensure_parallelism
from stewardry.llm import (
    exact,
    language,
    mixing,
    packing,
    repeats,
    search,
    sharding,
    simhash,
    toxicity,
    warc,
)
from stewardry.llm.rows import text_bytes, text_or_empty
from stewardry.policy import RUN_TIME

NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100
VECTOR_SCALE = 1024
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 24
# Size of a stored record, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return repeats.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    digest = F.sha2(exact.fold_ascii_case(text_or_empty()), 256)
    docs = read_table(spark, data_dir, "documents")
    return exact.find_exact_duplicates(docs, carry={"text_sha256": digest})


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    chunks = packing.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on labels outside the holdout set, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        "doc_id", *alias_columns(held_out=is_held_out(), score=model.score())
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle balanced by row count."""
    record_size = F.length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES
    records = storage.materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", *alias_columns(size=record_size, text_crc32=F.crc32(text_bytes()))
        )
    )
    return sharding.assign_shards(records, records.columns, NUM_SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using dictionaries built from the training split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language.train_language_model(docs.filter(~is_held_out())).identify()
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        F.col("verdict.margin").alias("score"),
        "verdict.rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 1, 2, 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    report = mixing.plan_mix(docs, mixing.cycled_weights(SOURCE_WEIGHTS)).report()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster.

    Clusters are the connected components of fingerprints within a Hamming distance of three.
    """
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicates, and read them back."""
    pages = read_table(spark, data_dir, "pages")
    files = warc.write_archives(
        pages, storage.new_shared_path(spark, "archives"), RUN_TIME
    )
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
