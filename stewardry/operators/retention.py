"""Retention of responses and their answers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import flag_matches, bloom_prefilter, union_by_name
from stewardry.frames.ordered import split_into_batches
from stewardry.frames.ranges import build_id_range_filter
from stewardry.frames.skew import is_broadcastable
from stewardry.functions.dates import is_before, timestamp_ntz_literal
from stewardry.functions.json_text import json_object
from stewardry.functions.logic import holds, is_live
from stewardry.operators import requests
from stewardry.operators.rewrites import (
    Rewrite,
    cascade_soft_delete,
    hard_delete,
    soft_delete,
    update,
)
from stewardry.schemas import TableSet

# Ids are pre-aggregated in ranges of 2**12 consecutive values before being combined per survey.
_ID_RUN_BITS = 12
# Every answer is checked against each range of expired ids, so only split ranges at wide gaps.
_MIN_ID_GAP = 1 / 32


def is_expired(cutoff: datetime) -> Column:
    """Return whether a response is live and was last edited before the cutoff."""
    return is_live() & is_before("last_edit", cutoff)


def expired_responses(
    responses: DataFrame, cutoff: datetime, live_only: bool = True
) -> DataFrame:
    """Return the responses last edited before the cutoff.

    Pass ``live_only=False`` for responses from API listings, which have no ``deleted`` flag.
    """
    return responses.filter(
        is_expired(cutoff) if live_only else is_before("last_edit", cutoff)
    )


def with_answer_count(
    responses: DataFrame, answers: DataFrame, count_col: str
) -> DataFrame:
    """Add each response's answer count as ``count_col``, aggregating before the join."""
    counts = answers.groupBy("response_id").agg(F.count("*").alias(count_col))
    return responses.join(counts, "response_id", "left").fillna({count_col: 0})


def get_expired_ids(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``response_id`` of each expired response."""
    return expired_responses(responses, cutoff).select("response_id")


def is_candidate_answer(expired_ids: DataFrame) -> Column:
    """Build a join-free prefilter that keeps every live answer to an expired response.

    ``expired_ids`` comes from :func:`get_expired_ids`. The filter excludes answers that are already
    deleted and, unless the ids can be broadcast, those outside the expired id ranges. With
    sequentially assigned response ids, that excludes all recent answers.
    """
    if is_broadcastable(expired_ids):
        return is_live()
    return is_live() & build_id_range_filter(expired_ids, "response_id", _MIN_ID_GAP)


def expire_responses(
    tables: TableSet,
    expired_ids: DataFrame,
    cutoff: datetime,
    now: datetime,
    prefilter: Column | None = None,
) -> Rewrite:
    """Soft-delete the expired responses and their answers; the summary has a row per response.

    ``expired_ids`` comes from :func:`get_expired_ids`. If it is materialized first, Spark knows its
    size and can avoid shuffling the answers when few responses expire. When many do, a
    ``prefilter`` from :func:`is_candidate_answer` lets answers that fail it bypass the shuffle.
    """
    responses = tables["responses"]
    answers = tables["response_answers"]
    expired = F.col("expired")
    live_before = F.col("live_before")
    updated_responses = soft_delete(
        responses.withColumn("expired", holds(is_expired(cutoff))), expired, now
    )
    summary = with_answer_count(
        updated_responses, answers.filter(is_live()), "live_before"
    ).select(
        "response_id",
        "survey_id",
        "deleted",
        "deleted_date",
        "expired",
        F.when(expired, live_before).otherwise(0).alias("answers_flagged"),
        F.when(expired, 0).otherwise(live_before).alias("live_answers"),
    )
    updated_answers = cascade_soft_delete(
        answers, expired_ids, "response_id", prefilter
    )
    return Rewrite(
        summary,
        {
            "responses": updated_responses.drop("expired"),
            "response_answers": updated_answers,
        },
    )


def _is_deleted_at(deleted_at: datetime) -> Column:
    return F.col("deleted") & (
        F.col("deleted_date") == timestamp_ntz_literal(deleted_at)
    )


def get_responses_deleted_at(tables: TableSet, deleted_at: datetime) -> DataFrame:
    """Return the responses soft-deleted at ``deleted_at``, with their deleted answer counts."""
    responses = tables["responses"].filter(_is_deleted_at(deleted_at))
    answers = tables["response_answers"].filter(F.col("deleted"))
    to_restore = responses.select("response_id", "survey_id", "last_edit")
    return with_answer_count(
        to_restore,
        bloom_prefilter(answers, to_restore, "response_id"),
        "answers_restored",
    )


def restore_responses(
    tables: TableSet, response_ids: DataFrame, deleted_at: datetime
) -> dict[str, DataFrame]:
    """Return the response and answer tables with the soft deletes at ``deleted_at`` reverted.

    ``response_ids`` comes from :func:`get_responses_deleted_at`.
    """
    not_deleted = F.lit(False)
    responses = update(
        tables["responses"],
        _is_deleted_at(deleted_at),
        deleted=not_deleted,
        deleted_date=F.lit(None),
    )
    flagged = flag_matches(
        tables["response_answers"], response_ids, "response_id", "_restored"
    )
    answers = update(
        flagged, F.col("_restored") & F.col("deleted"), deleted=not_deleted
    )
    return {"responses": responses, "response_answers": answers.drop("_restored")}


def get_purge_candidates(tables: TableSet, deleted_before: datetime) -> DataFrame:
    """Return the surveys and responses soft-deleted before ``deleted_before``.

    All responses to those surveys are included as well.
    """
    is_purgeable = F.col("deleted") & is_before("deleted_date", deleted_before)
    surveys = (
        tables["content_objects"]
        .filter((F.col("kind") == "survey") & is_purgeable)
        .select(F.col("object_id").alias("survey_id"))
    )
    responses_to_purge = flag_matches(
        tables["responses"], surveys, "survey_id", "survey_due"
    ).filter(is_purgeable | F.col("survey_due"))
    answers = bloom_prefilter(
        tables["response_answers"], responses_to_purge, "response_id"
    )
    responses = with_answer_count(responses_to_purge, answers, "answers_removed")
    survey_totals = responses.groupBy("survey_id").agg(
        F.sum("answers_removed").alias("answers_removed")
    )

    def to_purge_candidates(df: DataFrame, entity: str, reason: Column) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            reason.alias("reason"),
            F.coalesce("answers_removed", F.lit(0)).alias("answers_removed"),
        )

    return union_by_name(
        to_purge_candidates(
            surveys.join(survey_totals, "survey_id", "left"), "survey", F.lit("due")
        ),
        to_purge_candidates(
            responses, "response", F.when(is_purgeable, "due").otherwise("parent")
        ),
    )


def apply_purge(tables: TableSet, candidates: DataFrame) -> dict[str, DataFrame]:
    """Hard-delete :func:`get_purge_candidates` rows from the content, response and answer tables."""

    def select_ids(entity: str, id_col: str) -> DataFrame:
        return candidates.filter(F.col("entity") == entity).select(
            F.col("entity_id").alias(id_col)
        )

    survey_ids = select_ids("survey", "object_id")
    response_ids = select_ids("response", "response_id")
    return {
        "content_objects": hard_delete(
            tables["content_objects"], survey_ids, "object_id"
        ),
        "responses": hard_delete(tables["responses"], response_ids, "response_id"),
        "response_answers": hard_delete(
            tables["response_answers"], response_ids, "response_id"
        ),
    }


def delete_batches(expired: DataFrame, batch_size: int | None = None) -> DataFrame:
    """Build bulk-delete calls for each survey's responses, with ids in ascending order.

    With ``batch_size``, any number of distinct responses is split into calls of at most that many
    ids. Without it, ids are deduplicated and each survey gets one call regardless of size.
    """
    ids = expired.select("survey_id", "response_id").dropna()
    if batch_size is None:
        return build_batches_from_ranges(group_ids_by_range(ids, F.lit(True)))
    return _to_delete_calls(
        split_into_batches(ids, "survey_id", "response_id", batch_size)
    )


def group_ids_by_range(responses: DataFrame, expiry_condition: Column) -> DataFrame:
    """Count distinct ``responses`` and collect expired ``ids`` per survey and fixed-size range."""
    range_index = F.shiftright("response_id", _ID_RUN_BITS).alias("run")
    return responses.groupBy("survey_id", range_index).agg(
        F.size(F.collect_set("response_id")).alias("responses"),
        F.sort_array(
            F.collect_set(F.when(expiry_condition, F.col("response_id")))
        ).alias("ids"),
    )


def build_batches_from_ranges(
    id_ranges: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Build the same calls as :func:`delete_batches` from :func:`group_ids_by_range` output.

    Without ``batch_size``, a survey's final task only concatenates the presorted ranges in order.
    """
    if batch_size is not None:
        ids = id_ranges.select("survey_id", F.explode("ids").alias("response_id"))
        return delete_batches(ids, batch_size)
    batch = F.flatten(F.sort_array(F.collect_list(F.struct("run", "ids")))["ids"])
    survey_batches = (
        id_ranges.filter(F.size("ids") > 0)
        .groupBy("survey_id")
        .agg(batch.alias("batch"))
    )
    return _to_delete_calls(
        survey_batches.withColumn("batch_no", F.lit(1).cast("long"))
    )


def _to_delete_calls(batches: DataFrame) -> DataFrame:
    body = json_object(
        survey_id=F.col("survey_id").cast("string"), response_ids=F.col("batch")
    )
    return batches.select(
        "survey_id",
        "batch_no",
        F.size("batch").cast("long").alias("response_count"),
        requests.build_path(requests.BULK_DELETE).alias("path"),
        body.alias("body"),
    )


def plan_bulk_deletes(batches: DataFrame) -> requests.RequestPlan:
    """Build the outbox request plan from the output of :func:`delete_batches`."""
    request_args = F.col("survey_id"), "POST", F.col("path"), F.col("body")
    outbox_rows = batches.select(requests.build_request("bulk_delete", *request_args))
    return requests.RequestPlan(
        outbox_rows, supersedes=requests.targets_resources("bulk_delete")
    )
