"""Metrics for evaluating predicted probabilities against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import alias_columns
from stewardry.frames.ordered import running_sum
from stewardry.storage import materialize


def evaluate_binary_classifier(
    df: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the row count, the observed and predicted positive rates, and the ROC AUC.

    Undefined metrics, such as the AUC when only one class is present, are None.
    """
    counts = alias_columns(
        hits=F.count_if(label_col),
        misses=F.count_if(~F.col(label_col)),
        all=F.lit(True),
    )
    score_counts_df = materialize(
        df.groupBy(F.col(probability_col).alias("level")).agg(*counts)
    )
    cumulative_df = running_sum(
        score_counts_df, "all", "level", F.col("misses"), "misses_so_far"
    )
    totals_df = cumulative_df.agg(
        F.sum("hits"),
        F.sum("misses"),
        F.sum(F.col("level") * (F.col("hits") + F.col("misses"))),
        F.sum(F.col("hits") * (F.col("misses_so_far") - F.col("misses") / 2)),
    )
    positives, negatives, expected_positives, concordant_pairs = (
        value or 0 for value in totals_df.first()
    )
    total = positives + negatives
    return {
        "rows": total,
        "observed_share": positives / total if total else None,
        "predicted_share": expected_positives / total if total else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
