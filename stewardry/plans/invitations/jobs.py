"""Jobs that send invitation campaigns and model the server's recipient validation results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.functions.dates import is_before
from stewardry.models import rejection
from stewardry.models.quality import evaluate_binary_classifier
from stewardry.operators import invitations
from stewardry.plans.run import Run
from stewardry.sources.replies import parse_replies
from stewardry.sources.tables import load_table, load_tables
from stewardry.storage import materialize


def invitation_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = policy.RUN_TIME,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Enqueue four requests for each uploaded campaign: create, message, recipients, schedule.

    Invitations are scheduled for ``run_time``. The sender replaces ``{id}`` in subsequent paths
    with the ID returned by step 1. Campaigns without a survey are written to the run's
    ``without_survey`` folder.
    """
    campaigns = load_table(spark, data_dir, "campaigns")
    has_survey = F.col("survey_id").isNotNull()
    requests = invitations.campaign_requests(campaigns.filter(has_survey), run_time)
    with Run(spark, "invitation_campaigns", output_dir, preview=preview) as run:
        run.set_aside("without_survey", campaigns.filter(~has_survey))
        run.enqueue(invitations.plan_invitation_requests(requests))
    return requests


def invalid_recipients(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Record a warning for every recipient that the server did not report as valid.

    Failed or unparseable replies contain no recipient results and are quarantined.
    """
    api_replies = load_table(spark, data_dir, "api_replies")
    with Run(spark, "invalid_recipients", output_dir) as run:
        results = invitations.recipient_results(
            run.read_replies(api_replies, "recipient_results")
        )
        return run.record("warnings", invitations.invalid_recipients(results))


def recipient_rejection_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = datetime(2024, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate a model that predicts which email addresses the server rejects.

    Validation results received before ``learn_before`` are used for training and the rest are
    held out. The model is saved to the run's ``model`` folder and reloaded for scoring. Returns
    the holdout rows with their predicted ``risk`` and reports evaluation metrics.
    """
    replies = parse_replies(
        load_table(spark, data_dir, "api_replies"), "recipient_results"
    )
    is_train = is_before("received_at", learn_before)
    with Run(spark, "recipient_rejection_model", output_dir) as run:
        examples = run.record(
            "examples", invitations.get_email_validation_results(replies)
        )
        run.export("model", rejection.train(examples.filter(is_train)), rejection.save)
        model = rejection.load(spark, run.folder("model"))
        scored = run.record(
            "scores",
            rejection.score(examples.filter(~is_train).drop("received_at"), model),
        )
        run.report(**evaluate_binary_classifier(scored, "risk", "rejected"))
    return scored


def recipient_screening(
    spark: SparkSession,
    data_dir: str,
    *,
    min_risk: float = 0.5,
    model_dir: str | None = None,
) -> DataFrame:
    """List the email addresses in each uploaded campaign that the server is likely to reject.

    Loads the model saved by ``recipient_rejection_model`` if ``model_dir`` is set; otherwise
    trains one on all validation results. ``position`` is the 1-based index in the recipient list.
    """
    tables = load_tables(spark, data_dir, "campaigns", "api_replies")
    if model_dir:
        model = rejection.load(spark, model_dir)
    else:
        replies = parse_replies(tables["api_replies"], "recipient_results")
        model = materialize(
            rejection.train(invitations.get_email_validation_results(replies))
        )
    recipients = (
        tables["campaigns"]
        .select("campaign_key", F.posexplode("recipients").alias("position", "email"))
        .filter(F.col("email").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )
    return rejection.score(recipients, model).filter(F.col("risk") > min_risk)
