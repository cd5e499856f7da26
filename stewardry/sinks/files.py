"""File sinks for users and downstream programs: ID lists, CSV, JSON Lines and whole documents."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import storage
from stewardry.concurrency import run_concurrently
from stewardry.frames.keyed import union_by_name
from stewardry.functions.json_text import LOSSLESS_OPTIONS

ID_LISTS = {"admins": True, "non_admins": False}

# Lossless RFC 4180 quoting. The same options are used for reading and writing.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_single_line(col_name: str) -> Column:
    """Return a predicate that is true where ``col_name`` contains no line break of any kind."""
    return ~F.col(col_name).rlike(r"\R")


def write_id_lists(names: DataFrame, folder: str) -> None:
    """Write one ``user_name`` per line, split into admin and non-admin lists by ``is_admin``.

    The write fails if a name contains a line break.
    """
    line_break_error = F.raise_error(
        "a name with a line break would read as two people"
    )
    line = F.when(is_single_line("user_name"), F.col("user_name")).otherwise(
        line_break_error
    )

    def write_list(list_name: str, is_admin: bool) -> None:
        names.filter(F.col("is_admin") == is_admin).select(line).write.text(
            f"{folder}/{list_name}"
        )

    run_concurrently(
        names.sparkSession, [partial(write_list, *args) for args in ID_LISTS.items()]
    )


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lists written by :func:`write_id_lists` into a single DataFrame."""
    list_dfs = [
        spark.read.text(f"{folder}/{name}", lineSep="\n").withColumn(
            "is_admin", F.lit(is_admin)
        )
        for name, is_admin in ID_LISTS.items()
    ]
    return union_by_name(*list_dfs).withColumnRenamed("value", "user_name")


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write quoted CSV files with a header and return a DataFrame that reads them back."""
    rows.write.options(**CSV_OPTIONS).csv(folder)
    reader = rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS)
    return reader.csv(folder, mode="FAILFAST")


def write_records(rows: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines files and return a DataFrame that reads them back."""
    rows.write.options(**LOSSLESS_OPTIONS).json(folder)
    reader = rows.sparkSession.read.schema(rows.schema).options(**LOSSLESS_OPTIONS)
    return reader.json(folder, mode="FAILFAST")


def write_documents(documents: DataFrame, folder: str) -> int:
    """Write each ``(name, content)`` row as a UTF-8 file in a new folder; return the file count.

    Spark's text writer would append a newline to each document. Each file is written under a hidden
    temporary name and then renamed, so a failed or retried task leaves no partial document.
    """
    spark = documents.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    uri = storage.to_arrow_uri(spark, folder)

    # This function does not depend on stewardry, so executors do not need it installed.
    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        created_folders = {root}
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                path = f"{root}/{name}"
                parent = posixpath.dirname(path)
                if parent not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                temp_path = f"{parent}/{temp_name}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, path)
            yield pyarrow.record_batch({"files": [batch.num_rows]})

    counts_df = documents.select("name", "content").mapInArrow(
        write_files, "files long"
    )
    file_count = counts_df.agg(F.sum("files")).first()[0] or 0
    storage.create_text_atomically(spark, f"{folder}/_SUCCESS", "")
    return file_count
