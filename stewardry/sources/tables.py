"""Load the platform's tables from a data folder and validate them against the declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stewardry import storage
from stewardry.concurrency import run_concurrently
from stewardry.errors import MissingTable
from stewardry.schemas import TABLES, conform_to_schema
from stewardry.snapshots import Snapshot, open_snapshot


class Tables(dict[str, DataFrame]):
    """Validated DataFrames keyed by table name, all from the same ``snapshot``."""

    def __init__(self, snapshot: Snapshot, *names: str) -> None:
        dfs = run_concurrently(
            snapshot.spark,
            [partial(_read_validated_table, snapshot, name) for name in names],
        )
        super().__init__(zip(names, dfs, strict=True))
        self.snapshot = snapshot


def _read_validated_table(snapshot: Snapshot, name: str) -> DataFrame:
    if name not in TABLES:
        raise MissingTable(
            f"{name} is none of the platform's tables: {', '.join(TABLES)}"
        )
    for folder in snapshot.folders[name]:
        if not storage.exists(snapshot.spark, folder):
            raise MissingTable(f"the table {name} is not at {folder}")
    return conform_to_schema(snapshot.read(name), name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Load tables from a folder of ``<table>.parquet`` files or from a job's output folder.

    Raises :class:`~stewardry.errors.SchemaMismatch` if a table fails schema validation.
    """
    return Tables(open_snapshot(spark, data_dir), *names)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and validate a single table from a data folder."""
    return load_tables(spark, data_dir, name)[name]
