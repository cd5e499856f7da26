"""Streaming table sources and streaming query execution."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stewardry import storage
from stewardry.errors import MissingTable, PublishConflict
from stewardry.schemas import TABLES, conform_to_schema
from stewardry.snapshots import open_snapshot
from stewardry.streaming.store import Store


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    By default a job processes all available files and returns. With ``every_seconds`` it runs
    until it is stopped. ``files_per_batch`` limits how much is reprocessed after a restart.
    """

    files_per_batch: int = 1_000
    every_seconds: int | None = None


def _validate_source(spark: SparkSession, path: str, table_name: str) -> None:
    """Check that the source path exists and matches the table's schema.

    Otherwise a stream would wait forever on a wrong path, or read a missing column as null.
    """
    if not storage.exists(spark, path):
        raise MissingTable(f"the table {table_name} is not at {path}")
    try:
        conform_to_schema(spark.read.parquet(path), table_name)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise


class Feed:
    """A job's file stream over a table's directory, as listed in the latest snapshot.

    The job's tables and checkpoint are stored in ``<output_dir>/<job>``, so restarting it with the
    same directory resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        job: str,
        output_dir: str | None,
        pace: Pace,
    ) -> None:
        self._folder = (
            f"{output_dir}/{job}" if output_dir else storage.new_shared_path(spark, job)
        )
        self._progress = f"{self._folder}/_progress"
        self._spark = spark
        self._pace = pace
        (self._source,) = open_snapshot(spark, data_dir).folders[table_name]
        _validate_source(spark, self._source, table_name)
        parent, _, name = self._source.rpartition("/")
        # The braces form a glob, which matches the table whether it is a directory or one file.
        # maxFileAge is effectively disabled, because late files may keep an old modification time.
        self.rows: DataFrame = (
            spark.readStream.schema(TABLES[table_name])
            .options(maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d")
            .parquet(f"{parent}/{{{name}}}")
        )

    def append(self, df: DataFrame, table_name: str) -> DataFrame:
        """Append the stream ``df`` to a Parquet table exactly once, and return the table."""
        output_path = f"{self._folder}/{table_name}"
        self._run(df.writeStream.format("parquet").option("path", output_path))
        return self._spark.read.schema(df.schema).parquet(output_path)

    def fold(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, Store], None],
        **settings: object,
    ) -> Store:
        """Apply each micro-batch of ``df`` to the store exactly once, using ``process_batch``.

        ``settings`` are the job settings that affect the stored rows and must match on restart.
        A restart also fails if the source was republished, since all rows would be reprocessed.
        """
        store = Store(self._spark, self._folder)
        settings["source"] = self._source
        store.require_settings({name: str(value) for name, value in settings.items()})
        if store.last_batch is not None and not storage.exists(
            self._spark, self._progress
        ):
            raise PublishConflict(
                f"{self._folder} has tables but no record of the files behind them"
            )

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.apply(batch_id, lambda: process_batch(batch_df, store))

        self._run(df.writeStream.foreachBatch(on_batch))
        if store.last_batch is None:
            # No input has arrived yet. An empty batch creates the tables so they can be read.
            on_batch(self._spark.createDataFrame([], df.schema), -1)
        return store

    def _run(self, writer: DataStreamWriter) -> None:
        if self._pace.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self._pace.every_seconds} seconds"
            )
        query = writer.option("checkpointLocation", self._progress).start()
        try:
            # Poll in Python so that an interrupt can shut down a long-running query gracefully.
            while self._pace.every_seconds is not None and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()
