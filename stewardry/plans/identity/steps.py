"""Read-only steps for inspecting the identity migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import identity
from stewardry.operators.identity import MIGRATED_COLUMNS, MIGRATED_TABLES
from stewardry.sources.tables import load_tables


def strip_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source and username after stripping domain prefixes."""
    migrated = identity.strip_domains(
        load_tables(spark, data_dir, *MIGRATED_TABLES)
    ).tables
    usernames = identity.extract_user_names(migrated, MIGRATED_COLUMNS)
    return usernames.groupBy("source", "user_name").agg(F.count("*").alias("row_count"))


def migrated_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plain usernames the migration would produce, deduplicated to one spelling each."""
    change_log = identity.strip_domains(
        load_tables(spark, data_dir, *MIGRATED_TABLES)
    ).summary
    return identity.migrated_usernames(change_log).select("user_name")
