"""Distributed whole-file reader for folders with very many small files.

Spark's file sources collect the full listing on the driver and launch a task for every few dozen
files. Here the listing is a DataFrame, so both listing and reading run on the executors.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote
from zlib import crc32

import pyarrow
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import storage
from stewardry.frames.keyed import single_row_df, union_by_name

# Target bytes per task and per batch. Each file also counts a fixed open cost toward these.
_TASK_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
_FILE_OPEN_COST_BYTES = 16 * 2**10
_NAMES_PER_BATCH = 10_000
# Adjacent files in a folder tend to be adjacent on disk, so read them in runs of this many bytes.
_RUN_BYTES = 2 * 2**20

_ENTRY_SCHEMA = "name string, size long, run long, is_folder boolean"

# Files and folders that Spark's built-in readers skip: markers and in-progress copies.
_HIDDEN_PATH_PATTERN = r"(/\.[^/]*|/_[^/=]*|\._COPYING_)\z"


class WholeFiles(NamedTuple):
    """``paths`` lists each ``file`` without opening it; ``texts`` also includes its ``content``."""

    paths: DataFrame
    texts: DataFrame


def read_whole_files(spark: SparkSession, folder: str) -> WholeFiles:
    """Recursively read each file as a single UTF-8 string, including empty files.

    Each folder is listed by one task, so millions of files should be spread across subfolders. Glob
    patterns and file systems that PyArrow cannot open fall back to listing on the driver.
    """
    root = storage.qualify_path(spark, folder).removesuffix("/")
    uri = storage.to_arrow_uri(spark, folder)
    if not _is_arrow_directory(uri):
        return _read_through_hadoop(spark, folder)
    listing_df = _list_files(spark, uri)
    file_path = F.concat(F.lit(root), "name").alias("file")
    texts_df = _read_files(listing_df, uri).select(
        file_path, F.col("content").cast("string")
    )
    return WholeFiles(listing_df.select(file_path), texts_df)


def _is_arrow_directory(uri: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (OSError, pyarrow.ArrowException):
        return False


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the ``name``, ``size`` and ``run`` of every file under ``uri``, breadth-first."""

    # Like ``read_batches`` below, this does not depend on stewardry, so executors do not need it.
    def list_entries(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = fs.get_file_info(FileSelector(root + folder))
            entries.sort(key=lambda entry: entry.path)
            end_offsets = accumulate(
                (entry.size or 0) + _FILE_OPEN_COST_BYTES for entry in entries
            )
            first_run_id = crc32(folder.encode())
            run_ids = [first_run_id + offset // _RUN_BYTES for offset in end_offsets]
            for start in range(0, len(entries), _NAMES_PER_BATCH):
                chunk = entries[start : start + _NAMES_PER_BATCH]
                yield pyarrow.record_batch(
                    {
                        "name": [f"{folder}/{entry.base_name}" for entry in chunk],
                        "size": [entry.size or 0 for entry in chunk],
                        "run": run_ids[start : start + _NAMES_PER_BATCH],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in chunk
                        ],
                    }
                )

    level_dfs = []
    folders_df = single_row_df(spark).select(F.lit("").alias("name"))
    num_folders = 1
    while num_folders:
        partitioned_df = folders_df.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )
        entries_df = partitioned_df.mapInArrow(list_entries, _ENTRY_SCHEMA)
        entries_df = storage.materialize(
            entries_df.filter(~F.col("name").rlike(_HIDDEN_PATH_PATTERN))
        )
        level_dfs.append(entries_df.filter(~F.col("is_folder")).drop("is_folder"))
        folders_df = entries_df.filter("is_folder").select("name")
        num_folders = folders_df.count()
    return union_by_name(*level_dfs)


def _read_files(listing_df: DataFrame, uri: str) -> DataFrame:
    """Return the ``name`` and binary ``content`` of each listed file."""

    def read_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        names, contents, buffered_bytes = [], [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with fs.open_input_file(root + name) as stream:
                contents.append(stream.read())
            names.append(name)
            buffered_bytes += len(contents[-1]) + _FILE_OPEN_COST_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pyarrow.record_batch({"name": names, "content": contents})
                names, contents, buffered_bytes = [], [], 0
        if names:
            yield pyarrow.record_batch({"name": names, "content": contents})

    total_bytes = (
        listing_df.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    partitioned_df = listing_df.repartition(num_partitions, "run").select("name")
    return partitioned_df.mapInArrow(read_batches, "name string, content binary")


def _read_through_hadoop(spark: SparkSession, folder: str) -> WholeFiles:
    """Read with Spark's ``binaryFile`` source, adding the empty files it lists but never reads."""
    # This source opens files many times faster than the text source in wholetext mode.
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    texts_df = files_df.select(
        F.col("path").alias("file"), F.col("content").cast("string")
    )
    if len(files_df._jdf.inputFiles()) != files_df.count():
        input_paths = [
            unquote(uri.replace(":///", ":/", 1)) for uri in files_df.inputFiles()
        ]
        paths_df = spark.createDataFrame(pyarrow.table({"file": input_paths}))
        empty_files_df = paths_df.join(texts_df, "file", "left_anti")
        texts_df = union_by_name(
            texts_df, empty_files_df.withColumn("content", F.lit(""))
        )
    return WholeFiles(texts_df.select("file"), texts_df)
