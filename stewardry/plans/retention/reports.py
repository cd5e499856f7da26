"""Impact reports for response retention, and integrity checks on earlier deletions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry import policy
from stewardry.frames.keyed import (
    union_survey_and_total,
    lookup,
    alias_columns,
    single_row_df,
    union_by_name,
)
from stewardry.functions.dates import as_utc, is_before
from stewardry.functions.logic import any_of, explode_labels, is_live
from stewardry.functions.names import identity_key
from stewardry.functions.sketches import build_name_sketch
from stewardry.operators.content import filter_by_kind
from stewardry.operators.retention import (
    expired_responses,
    is_expired,
    with_answer_count,
)
from stewardry.sources.tables import load_table, load_tables

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def retention_counts(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.RESPONSE_CUTOFF
) -> DataFrame:
    """Count all, old and expiring responses, per survey and in total."""
    tables = load_tables(spark, data_dir, "responses", "response_answers")
    live_answers = tables["response_answers"].filter(is_live())
    expiring_answers = F.when(is_expired(cutoff), F.col("answers")).otherwise(0)
    per_survey = (
        with_answer_count(tables["responses"], live_answers, "answers")
        .groupBy("survey_id")
        .agg(
            F.col("survey_id").isNotNull().cast("long").alias("surveys"),
            F.count("*").alias("all_responses"),
            F.count_if(is_before("last_edit", cutoff)).alias("old_responses"),
            F.count_if(is_expired(cutoff)).alias("expiring_responses"),
            F.sum(expiring_answers).alias("expiring_answers"),
        )
    )
    total = per_survey.agg(
        *[_sum_or_zero(name) for name in per_survey.columns if name != "survey_id"]
    )
    return union_survey_and_total(per_survey, total)


def retention_cutoff_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Report what retention would delete with the first day of each month as its cutoff.

    Each response, survey and respondent is counted once, at the earliest cutoff that affects it,
    and the counts are summed cumulatively. This avoids rescanning the data for each cutoff.
    """
    tables = load_tables(spark, data_dir, "responses", "response_answers")
    first_cutoff = F.trunc(F.lit(first_month), "month")
    last_cutoff = F.trunc(F.lit(last_month), "month")
    next_month = F.add_months(F.trunc(F.col("last_edit").cast("date"), "month"), 1)
    expiry_cutoff = F.when(next_month.isNotNull(), F.greatest(next_month, first_cutoff))
    responses = tables["responses"].filter(is_live()).withColumn("since", expiry_cutoff)
    increments = union_by_name(
        _get_sweep_increments(responses, tables["response_answers"].filter(is_live())),
        # Add a placeholder row so that cutoffs before the oldest response are included.
        single_row_df(spark).select(first_cutoff.alias("since")),
    )
    sum_exprs = [_sum_or_zero(name) for name in increments.columns if name != "since"]
    per_month = (
        increments.filter(F.col("since") <= last_cutoff)
        .groupBy("since")
        .agg(*sum_exprs)
    )
    later_cutoffs = F.sequence(
        "since", last_cutoff, F.make_ym_interval(months=F.lit(1))
    )
    return (
        per_month.withColumn("cutoff", F.explode(later_cutoffs))
        .groupBy("cutoff")
        .agg(*sum_exprs)
    )


def _get_sweep_increments(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Return count increments per response, survey and respondent, effective from ``since``."""
    one = F.lit(1)
    zero = F.lit(0)
    earliest_cutoff = F.min("since").alias("since")
    per_response = with_answer_count(responses, answers, "expired_answers")
    all_expire = F.count("since") == F.count("*")
    per_survey = (
        responses.filter(F.col("survey_id").isNotNull())
        .groupBy("survey_id")
        .agg(earliest_cutoff, F.when(all_expire, F.max("since")).alias("emptied"))
    )
    per_respondent = (
        responses.filter(F.col("unique_identifier").isNotNull())
        .groupBy(identity_key("unique_identifier"))
        .agg(earliest_cutoff)
    )
    # Emit the affected and emptied events from one generator, so surveys are aggregated only once.
    affected = F.struct(
        alias_columns(since=F.col("since"), surveys_affected=one, surveys_emptied=zero)
    )
    emptied = F.struct(
        alias_columns(
            since=F.col("emptied"), surveys_affected=zero, surveys_emptied=one
        )
    )
    return union_by_name(
        per_response.select("since", one.alias("expired_responses"), "expired_answers"),
        per_survey.select(F.inline(F.array(affected, emptied))),
        per_respondent.select("since", one.alias("respondents_affected")),
    )


def deletion_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed cascades, orphaned rows, and mismatches between deletion flags and timestamps.

    ``entity_id`` is the violating answer or response, and ``parent_id`` is the parent it references.
    """
    tables = load_tables(
        spark, data_dir, "content_objects", "responses", "response_answers"
    )
    answers = tables["response_answers"]
    responses = tables["responses"]
    surveys = filter_by_kind(tables["content_objects"], "survey").withColumnRenamed(
        "object_id", "survey_id"
    )
    live = is_live()
    parent_live = F.col("parent_live")
    has_deleted_date = F.col("deleted_date").isNotNull()
    answer_checks = {
        "live_answer_of_deleted_response": live & ~parent_live,
        "answer_without_response": parent_live.isNull(),
    }
    response_checks = {
        "live_response_of_deleted_survey": live & ~parent_live,
        "response_without_survey": parent_live.isNull(),
        "deleted_without_stamp": ~live & ~has_deleted_date,
        "stamped_but_live": live & has_deleted_date,
    }
    return union_by_name(
        _find_integrity_violations(
            answers, "answer_id", responses, "response_id", answer_checks
        ),
        _find_integrity_violations(
            responses, "response_id", surveys, "survey_id", response_checks
        ),
    )


def _find_integrity_violations(
    df: DataFrame,
    key: str,
    parents: DataFrame,
    parent_key: str,
    checks: dict[str, Column],
) -> DataFrame:
    """Return one row per violation. Checks may use ``parent_live``, which is null for orphans."""
    parent_states = parents.select(parent_key, is_live().alias("parent_live"))
    invalid_df = lookup(df, parent_states, parent_key).filter(any_of(checks.values()))
    return invalid_df.select(
        alias_columns(
            finding=explode_labels(checks),
            entity_id=F.col(key),
            parent_id=F.col(parent_key),
        )
    )


def approx_affected_respondents(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = policy.RESPONSE_CUTOFF
) -> DataFrame:
    """Estimate the number of distinct respondents with expiring responses, per survey and in total.

    The total merges the per-survey HLL sketches, which avoids shuffling respondent names.
    """
    expiring = expired_responses(load_table(spark, data_dir, "responses"), cutoff)
    per_survey = expiring.groupBy("survey_id").agg(
        F.count("*").alias("expiring_responses"),
        build_name_sketch(identity_key("unique_identifier")).alias("respondents"),
    )
    total = per_survey.agg(
        _sum_or_zero("expiring_responses"),
        F.hll_union_agg("respondents").alias("respondents"),
    )
    report = union_survey_and_total(per_survey, total)
    return report.withColumn("respondents", F.hll_sketch_estimate("respondents"))


def response_age_quantiles(
    spark: SparkSession, data_dir: str, *, run_time: datetime = policy.RUN_TIME
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the live responses' age in days.

    Reported per survey and in total, to help assess the impact of a retention period.
    """
    responses = load_table(spark, data_dir, "responses")
    age_days = F.date_diff(
        F.lit(as_utc(run_time).date()), F.col("last_edit").cast("date")
    )
    dated_df = responses.filter(is_live() & F.col("last_edit").isNotNull())
    percentiles = {"age_p50": 0.5, "age_p90": 0.9, "age_p99": 0.99}
    measures = alias_columns(
        response_count=F.count("*"),
        ages=F.percentile_approx(
            age_days, list(percentiles.values()), QUANTILE_ACCURACY
        ),
    )
    report = union_survey_and_total(
        dated_df.groupBy("survey_id").agg(*measures), dated_df.agg(*measures)
    )
    quantile_columns = {
        name: F.col("ages")[index] for index, name in enumerate(percentiles)
    }
    return report.withColumns(quantile_columns).drop("ages")
