"""Standalone jobs for the two write paths: table snapshots and the request outbox."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import union_by_name
from stewardry.operators import content
from stewardry.plans.run import Run
from stewardry.schemas import TABLES
from stewardry.sinks.outbox import read_outbox
from stewardry.sources.tables import load_table, load_tables


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(TABLES),
    output_dir: str | None = None,
) -> DataFrame:
    """Back up validated tables to a snapshot that is independent of its source.

    Returns the row count of each table, read back from the snapshot.
    """
    source = load_tables(spark, data_dir, *tables)
    with Run(spark, "write_snapshot", output_dir) as run:
        run.publish(source, source.snapshot)
    copied_tables = load_tables(spark, run.output_dir, *tables).items()
    return union_by_name(
        *[
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in copied_tables
        ]
    )


def write_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = policy.CONTENT_CUTOFF,
    kinds: Sequence[str] = content.KINDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Enqueue delete requests derived from the content table, and return the pending requests.

    Unlike ``content_retention`` it needs no API pull, and unlike ``content_purge`` it delegates
    deletion to the platform.
    """
    plan = content.content_purge_plan(
        load_table(spark, data_dir, "content_objects"), cutoff, kinds
    )
    with Run(spark, "write_outbox", output_dir) as run:
        run.set_aside("without_survey", plan.filter(F.col("path").isNull()))
        run.enqueue(
            content.plan_delete_requests(plan.filter(F.col("path").isNotNull()), kinds)
        )
    return read_outbox(spark, f"{run.output_dir}/outbox").select(
        "resource", "entity_key", "step", "method", "path"
    )
