"""Step for inspecting the overlay of captured values without publishing it."""

from pyspark.sql import DataFrame, SparkSession

from stewardry.operators import captures
from stewardry.sources.tables import load_tables
from stewardry.storage import materialize


def overlay_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full answer table with captured values applied and a ``changed`` flag."""
    tables = load_tables(spark, data_dir, "response_answers", "device_captures")
    latest_captures = materialize(
        captures.get_latest_captures(tables["device_captures"])
    )
    return captures.overlay_captured(tables["response_answers"], latest_captures)
