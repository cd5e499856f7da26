"""Machine learning jobs that predict returning users and cluster users by activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stewardry.frames.keyed import flag_matches
from stewardry.functions.dates import is_before
from stewardry.models import profiles, returning
from stewardry.models.quality import evaluate_binary_classifier
from stewardry.operators import activity
from stewardry.plans.run import Run
from stewardry.sources.tables import load_table, load_tables


def login_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    history_end: datetime = datetime(2024, 3, 1),
    horizon_days: int = 90,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which users log in again within the horizon, to avoid demoting occasional users.

    ``probability`` uses only the logins before ``history_end``. Later logins provide the
    ``returned`` label, which is used to compute the evaluation metrics that the run reports.
    """
    logins = activity.get_valid_logins(load_table(spark, data_dir, "login_activity"))
    horizon = timedelta(days=horizon_days)
    holdout_logins = logins.filter(
        ~is_before("last_login", history_end)
        & is_before("last_login", history_end + horizon)
    )
    predictions = returning.predict_return_probabilities(logins, history_end, horizon)
    with Run(spark, "login_return_model", output_dir) as run:
        labeled_predictions = run.record(
            "forecast",
            flag_matches(
                predictions, holdout_logins, "identity_key", "returned", probe=False
            ),
        )
        run.report(
            **evaluate_binary_classifier(labeled_predictions, "probability", "returned")
        )
    return labeled_predictions.select(
        "identity_key", "last_seen", "returned", "probability"
    )


def role_mining(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    min_actions: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster users by their admin activity profile, as a basis for narrower roles.

    A large ``distance`` from the centroid indicates an outlier who would not fit the cluster's role.
    """
    actions = activity.actions(
        load_tables(spark, data_dir, *activity.ACTIVITY_TABLES),
        activity.ALL_ACTIVITY_RULES,
    )
    user_profiles = profiles.build_activity_profiles(
        actions, activity.ACTIVITY_KINDS, min_actions
    )
    return profiles.cluster_profiles(user_profiles, clusters, seed).drop("profile")
