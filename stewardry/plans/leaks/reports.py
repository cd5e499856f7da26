"""Reports on email addresses and sensitive terms: location, history and affected accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.functions.logic import is_live
from stewardry.functions.text import EMAIL_PATTERN, matches
from stewardry.operators import leaks, roles
from stewardry.operators.content import live_surveys
from stewardry.operators.identity import get_account_emails
from stewardry.operators.roles import ROLE_TABLES
from stewardry.sources.tables import load_table, load_tables

SENSITIVE_TERMS = ("confidential", "internal use only", "(draft)")


def find_emails(
    spark: SparkSession, data_dir: str, *, pattern: str = EMAIL_PATTERN
) -> DataFrame:
    """Find email addresses, or matches of a custom ``pattern``, across all exports and languages."""
    return leaks.find_emails(load_table(spark, data_dir, "survey_exports"), pattern)


def survey_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = SENSITIVE_TERMS,
    language: str = policy.EXPORT_LANGUAGE,
) -> DataFrame:
    """Find the surveys whose latest export contains the given words or phrases.

    Terms are matched as literal substrings. Matching is case-insensitive for ASCII letters.
    """
    return leaks.search_latest_exports(
        load_table(spark, data_dir, "survey_exports"), terms, language
    )


def leaked_contact_exposure(
    spark: SparkSession, data_dir: str, *, language: str = policy.EXPORT_LANGUAGE
) -> DataFrame:
    """Count the live surveys exposing each email, and report whether an account or admin owns it."""
    tables = load_tables(
        spark,
        data_dir,
        "survey_exports",
        "content_objects",
        "credentials",
        *ROLE_TABLES,
    )
    exposed_emails = (
        leaks.extract_latest_emails(tables["survey_exports"], language)
        .join(live_surveys(tables["content_objects"]), "survey_id", "left_semi")
        .select("survey_id", F.explode("emails").alias("email"))
        .groupBy(F.lower("email").alias("email"))
        .agg(
            F.count_distinct("survey_id").alias("surveys"),
            F.count("*").alias("mentions"),
        )
    )
    email_owners = (
        roles.classify_admins(get_account_emails(tables["credentials"]), tables)
        .groupBy("email")
        .agg(
            F.count_distinct("identity_key").alias("owners"),
            F.bool_or("is_admin").alias("admin_owner"),
        )
    )
    return exposed_emails.join(email_owners, "email", "left").fillna(
        {"owners": 0, "admin_owner": False}
    )


def leak_history(
    spark: SparkSession, data_dir: str, *, language: str = policy.EXPORT_LANGUAGE
) -> DataFrame:
    """Report when each email address appeared in a survey's exports and when it was removed.

    An address that reappears starts a new row. ``removed_at`` is null while it is still present.
    """
    return leaks.find_leak_intervals(
        load_table(spark, data_dir, "survey_exports"), language
    )


def decoded_email_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the email addresses in each well-formed export before and after JSON decoding.

    The raw scan misses an address whose ``@`` is escaped (``decoded_only``), and misparses one that
    follows an escaped line break (``raw_only``).
    """
    return leaks.compare_raw_and_decoded_emails(
        load_table(spark, data_dir, "survey_exports")
    )


def answer_email_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts for each question whose live answers contain email addresses."""
    answers = load_table(spark, data_dir, "response_answers").filter(is_live())
    exploded_emails = F.posexplode_outer(matches(F.col("answer"))).alias(
        "index", "email"
    )
    per_email = (
        answers.select("survey_id", "question", exploded_emails)
        .groupBy("survey_id", "question", F.lower("email").alias("email"))
        .agg(
            F.count_if(F.col("index").isNull()).alias("clean_answers"),
            F.count_if(F.col("index") == 0).alias("answers_with_email"),
            F.count("index").alias("matches"),
        )
    )
    return (
        per_email.groupBy("survey_id", "question")
        .agg(
            F.sum(F.col("clean_answers") + F.col("answers_with_email")).alias(
                "live_answers"
            ),
            F.sum("answers_with_email").alias("answers_with_email"),
            F.sum("matches").alias("matches"),
            F.count("email").alias("distinct_emails"),
        )
        .filter(F.col("matches") > 0)
    )
