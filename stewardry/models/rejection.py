"""Predict the probability that the server rejects a recipient, based on its past responses.

The model is a table of counts at three levels of granularity: address format, address family, and
the address itself. Each level's estimate is smoothed toward its parent's, more strongly when it has
few examples. An unseen address therefore falls back to its domain's rate, and an unseen domain to
that of all well-formed addresses. Training takes one pass, and the table may be as large as the data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.frames.keyed import lookup
from stewardry.functions.logic import explode_named_values
from stewardry.functions.text import is_email
from stewardry.schemas import ID, TEXT, record

MODEL_SCHEMA = record(level=TEXT, feature=TEXT, examples=ID, rejections=ID)

# Pseudo-counts, ordered coarse to fine: the examples a level needs to weigh as much as its parent.
SMOOTHING = {"form": 2.0, "family": 10.0, "address": 20.0}
PRIOR_RISK = 0.5

_FORMAT_LABELS = {True: "well-formed", False: "broken"}


def _extract_features(email_col: str) -> dict[str, Column]:
    """Return each level's feature. Family is the domain, or the character pattern if malformed."""
    address = F.lower(F.trim(email_col))
    is_well_formed = is_email(address)
    domain = F.concat(F.lit("domain "), F.substring_index(address, "@", -1))
    pattern = F.concat(F.lit("shape "), F.regexp_replace(address, r"[a-z0-9]+", "a"))
    return {
        "form": F.when(is_well_formed, _FORMAT_LABELS[True]).otherwise(
            _FORMAT_LABELS[False]
        ),
        "family": F.when(is_well_formed, domain).otherwise(pattern),
        "address": address,
    }


def train(examples_df: DataFrame) -> DataFrame:
    """Count total and ``rejected`` examples for each feature of ``email``."""
    return (
        examples_df.select(
            "rejected",
            explode_named_values(_extract_features("email")).alias("level", "feature"),
        )
        .groupBy("level", "feature")
        .agg(F.count("*").alias("examples"), F.count_if("rejected").alias("rejections"))
    )


def save(model: DataFrame, folder: str) -> None:
    """Write a model to a new directory."""
    model.write.partitionBy("level").parquet(folder)


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved model."""
    return spark.read.schema(MODEL_SCHEMA).parquet(folder)


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``risk`` column that depends only on the row's ``email`` and the model."""
    scored_df = df.withColumn("risk", F.lit(PRIOR_RISK))
    for level, feature in _extract_features("email").items():
        counts_df = model.filter(F.col("level") == level).select(
            "feature", "examples", "rejections"
        )
        if level == "form":
            # The limit drops no rows. It tells Spark that this level is small enough to broadcast.
            counts_df = counts_df.limit(len(_FORMAT_LABELS))
        weight = SMOOTHING[level]
        smoothed_risk = (F.col("rejections") + weight * F.col("risk")) / (
            F.col("examples") + weight
        )
        probe_df = df.select(feature.alias("feature"))
        scored_df = lookup(
            scored_df.withColumn("feature", feature),
            counts_df,
            "feature",
            probe=probe_df,
        )
        scored_df = scored_df.select(
            *df.columns, F.coalesce(smoothed_risk, "risk").alias("risk")
        )
    return scored_df
