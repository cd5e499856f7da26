"""Purge rows and erase superseded table versions so that the rows are unrecoverable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy, storage
from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import membership, alias_columns, union_by_name
from stewardry.frames.skew import estimate_num_partitions
from stewardry.plans.content.jobs import content_purge
from stewardry.plans.retention.jobs import soft_delete_purge
from stewardry.plans.run import Run
from stewardry.snapshots import (
    TableFolderCleaner,
    list_superseded_folders,
    list_table_folders,
)
from stewardry.sources.tables import Tables, load_tables

_ID_COLUMNS = {
    "content_objects": "object_id",
    "responses": "response_id",
    "response_answers": "answer_id",
}


def snapshot_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.CONTENT_CUTOFF,
    run_time: datetime = policy.RUN_TIME,
    grace_days: int = policy.PURGE_GRACE_DAYS,
    list_only: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge a copy of the tables, erase its superseded versions, and count any recoverable rows.

    The copy is published to a new output folder, where ``content_purge`` and ``soft_delete_purge``
    run on it. Only folders written by this run are erased, so the input must be removed by its
    owner. With ``list_only``, the folders are only reported as ``erasable``. Returns the published,
    purged and still recoverable row counts before and after the erasure.
    """
    if output_dir and storage.list_names(spark, output_dir):
        raise InvalidSetting(
            f"an erasure needs a new output folder, but {output_dir} is in use"
        )
    source = load_tables(spark, data_dir, *_ID_COLUMNS)
    with Run(spark, "snapshot_erasure", output_dir) as run, TableFolderCleaner(
        spark, run.output_dir
    ) as cleaner:
        copy_dir = run.output_dir
        run.publish(source, source.snapshot)
        content_purge(
            spark, copy_dir, cutoff=cutoff, run_time=run_time, output_dir=copy_dir
        )
        soft_delete_purge(
            spark,
            copy_dir,
            run_time=run_time,
            grace_days=grace_days,
            output_dir=copy_dir,
        )

        counts_before = _record_id_counts(run, source, "before_erasure")
        run.report(erasable=cleaner.erasable())
        if not list_only:
            cleaner.erase()
        run.report(not_erased=list_superseded_folders(spark, copy_dir))
        return union_by_name(
            counts_before, _record_id_counts(run, source, "after_erasure")
        )


def _record_id_counts(run: Run, source: Tables, moment: str) -> DataFrame:
    """Record per-table counts of published ids, purged ids, and purged ids still in storage."""
    published = load_tables(run.spark, run.output_dir, *_ID_COLUMNS)
    folders = list_table_folders(run.spark, run.output_dir)
    is_purged = F.col("given") & ~F.col("published")

    def count_ids(table: str, id_column: str) -> DataFrame:
        stored_df = run.spark.read.parquet(
            *[path for path in folders if path.endswith(f"/{table}")]
        )
        frames = {
            "given": source[table],
            "published": published[table],
            "stored": stored_df,
        }
        membership_df = membership(
            id_column, estimate_num_partitions(source[table]), **frames
        )
        return membership_df.agg(
            *alias_columns(
                moment=F.lit(moment),
                table_name=F.lit(table),
                published_rows=F.count_if("published"),
                purged_rows=F.count_if(is_purged),
                recoverable_rows=F.count_if(is_purged & F.col("stored")),
            )
        )

    return run.record(
        moment, union_by_name(*[count_ids(*item) for item in _ID_COLUMNS.items()])
    )
