"""Predict the probability that a user logs in again, using only login history.

Labels are derived from the history: each user's features are computed at a cutoff one horizon
before its end, and a logistic regression is trained to predict who logged in after that cutoff.
The same features, computed at the end of the history, are then used for prediction.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions.dates import is_before, timestamp_ntz_literal
from stewardry.storage import materialize

WINDOWS_IN_DAYS = (90, 365)


def _login_features(cutoff: datetime) -> Column:
    """Aggregate a user's logins before ``cutoff`` into a feature array, or null if there are none.

    The features are days since last login, days since first login, and the login count in each
    lookback window. They are bucketed on a coarse log scale, so many users share the same values.
    """
    is_before_cutoff = is_before("last_login", cutoff)
    login = F.when(is_before_cutoff, F.col("last_login"))
    days = [
        F.timestamp_diff("DAY", agg_func(login), timestamp_ntz_literal(cutoff))
        for agg_func in (F.max, F.min)
    ]
    counts = [
        F.count_if(
            is_before_cutoff & ~is_before("last_login", cutoff - timedelta(days=window))
        )
        for window in WINDOWS_IN_DAYS
    ]
    scaled = [F.rint(F.log2(feature + 1) * 2) / 2 for feature in (*days, *counts)]
    return F.when(F.bool_or(is_before_cutoff), F.array(*scaled))


def predict_return_probabilities(
    logins_df: DataFrame, history_end: datetime, horizon: timedelta
) -> DataFrame:
    """Return ``last_seen`` and ``probability`` per ``identity_key`` seen before ``history_end``."""
    training_cutoff = history_end - horizon
    users_df = materialize(
        logins_df.filter(is_before("last_login", history_end))
        .groupBy("identity_key")
        .agg(
            F.max("last_login").alias("last_seen"),
            _login_features(training_cutoff).alias("habits_then"),
            _login_features(history_end).alias("habits_now"),
        )
    )
    # Collapse identical examples into one weighted row so training cost is independent of user count.
    label = (~is_before("last_seen", training_cutoff)).cast("double").alias("label")
    examples_df = materialize(
        users_df.filter(F.col("habits_then").isNotNull())
        .groupBy("habits_then", label)
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions("habits_then", "label")
    )
    class_counts = dict(examples_df.groupBy("label").agg(F.sum("weight")).collect())
    if len(class_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed return rate for all users.
        base_rate = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
        return users_df.select(
            "identity_key", "last_seen", F.lit(base_rate).alias("probability")
        )

    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=25, tol=1e-5
    )
    model = estimator.fit(
        examples_df.withColumn("features", array_to_vector("habits_then"))
    )
    terms = [
        F.col("habits_now")[i] * float(coefficient)
        for i, coefficient in enumerate(model.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return users_df.select(
        "identity_key", "last_seen", probability.alias("probability")
    )
