"""Reports on respondent device usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.frames.keyed import latest_per_key, lookup
from stewardry.functions.logic import is_live
from stewardry.operators.captures import (
    CAPTURE_ORDER,
    extract_platform,
    filter_user_agents,
)
from stewardry.sources.tables import load_table, load_tables


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live responses by survey and platform, using each response's latest user agent."""
    tables = load_tables(spark, data_dir, "device_captures", "responses")
    user_agent = F.col("captured")
    devices = filter_user_agents(tables["device_captures"]).select(
        "response_id",
        *CAPTURE_ORDER,
        extract_platform(user_agent).alias("platform"),
        F.lower(user_agent).contains("mobile").alias("is_mobile"),
    )
    responses = tables["responses"].filter(is_live() & F.col("survey_id").isNotNull())
    counts = (
        latest_per_key(devices, "response_id", CAPTURE_ORDER)
        .join(responses.select("response_id", "survey_id"), "response_id")
        .groupBy("survey_id", "platform", "is_mobile")
        .agg(F.count("*").alias("response_count"))
    )
    totals = counts.groupBy("survey_id").agg(F.sum("response_count").alias("total"))
    share = F.col("response_count") / F.col("total")
    return (
        lookup(counts, totals, "survey_id", probe=False)
        .withColumn("share", share)
        .drop("total")
    )


def frequent_user_agents(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find the user agents that account for at least ``min_percent`` of user agent captures.

    Redelivered captures must be deduplicated by ID anyway. The subsequent aggregation shuffles one
    row per task and user agent, so exact counts cost little more than an approximate sketch.
    """
    captures = filter_user_agents(load_table(spark, data_dir, "device_captures"))
    counts = (
        captures.select("capture_id", F.col("captured").alias("user_agent"))
        .distinct()
        .groupBy("user_agent")
        .agg(F.count("*").alias("captures"))
    )
    with_total = counts.withColumn("total", counts.agg(F.sum("captures")).scalar())
    return with_total.filter(F.col("captures") * 100 >= F.col("total") * min_percent)
