"""JDBC sink for writing an updated table back to the platform's relational database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.errors import IncompleteOutputError
from stewardry.schemas import TIME
from stewardry.sources.database import ROW_COUNT, Database


def write_staging_table(
    df: DataFrame, database: Database, target: str, max_connections: int
) -> int:
    """Write ``df`` to the new database table ``target`` and return the row count.

    An existing table is never modified. The row count and minimum timestamps are reconciled after
    the write, because a task retried after committing inserts duplicates, and JDBC can shift
    timestamps on a machine not set to UTC.
    """
    options = {
        "batchsize": "10000",
        "numPartitions": str(max_connections),
        **database.options,
    }
    df.write.jdbc(database.url, target, mode="errorifexists", properties=options)

    timestamp_cols = [field.name for field in df.schema if field.dataType == TIME]
    expected_stats = df.agg(F.count("*"), *map(F.min, timestamp_cols)).first()
    agg_exprs = [
        f"COALESCE({ROW_COUNT}, 0) AS total",
        *(f'MIN("{name}") AS "{name}"' for name in timestamp_cols),
    ]
    stats_query = f"(SELECT {', '.join(agg_exprs)} FROM {target}) staged"
    actual_stats = database.read(
        df.sparkSession, stats_query, times=timestamp_cols
    ).first()
    if tuple(actual_stats) != tuple(expected_stats):
        raise IncompleteOutputError(
            f"do not use {target}: its row count and earliest times are {tuple(actual_stats)}"
            f" instead of {tuple(expected_stats)}"
        )
    return expected_stats[0]
