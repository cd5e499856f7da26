"""Merge browser-captured values into survey answers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.frames.keyed import (
    latest_per_key,
    lookup,
    bloom_prefilter,
    union_by_name,
)
from stewardry.frames.ordered import find_slices, collect_sorted_lists, with_batch_no
from stewardry.frames.ranges import build_id_range_filter
from stewardry.frames.skew import is_broadcastable
from stewardry.functions.logic import holds, is_non_empty

QUESTION_KEYS = ("response_id", "question")
CAPTURE_ORDER = ("captured_at", "capture_id")
USER_AGENT = "userAgent"

# Maximum number of captured questions to list in an IN filter.
MAX_LISTED_QUESTIONS = 100


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest non-empty capture for each response and question."""
    valid_captures = captures.filter(is_non_empty("captured")).dropna(
        subset=QUESTION_KEYS
    )
    return latest_per_key(
        valid_captures.select(*QUESTION_KEYS, *CAPTURE_ORDER, "captured"),
        QUESTION_KEYS,
        CAPTURE_ORDER,
    )


def _apply_captures(joined: DataFrame) -> DataFrame:
    captured = F.col("captured")
    is_changed = captured.isNotNull() & ~captured.eqNullSafe(F.col("answer"))
    updates = {"answer": F.coalesce(captured, "answer"), "changed": is_changed}
    return joined.withColumns(updates).drop("captured")


def _is_captured_question(latest_captures: DataFrame) -> Column:
    """Build a prefilter so most answers skip the join, as browsers capture only a few questions."""
    questions = (
        latest_captures.select("question").distinct().take(MAX_LISTED_QUESTIONS + 1)
    )
    if len(questions) > MAX_LISTED_QUESTIONS:
        return F.lit(True)
    return F.col("question").isin([row.question for row in questions])


def captured_answers(answers: DataFrame, latest_captures: DataFrame) -> DataFrame:
    """Apply a batch of captures and return only the matched answers, with capture id and time.

    Prefiltering avoids most reads and nearly all shuffling of answers to other responses.
    """
    pruned = answers.filter(
        _is_captured_question(latest_captures)
        & build_id_range_filter(latest_captures, "response_id")
    )
    candidates = bloom_prefilter(pruned, latest_captures, "response_id")
    return _apply_captures(lookup(candidates, latest_captures, QUESTION_KEYS, "inner"))


def overlay_captured(
    answers: DataFrame,
    latest_captures: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    probe: bool = True,
) -> DataFrame:
    """Return all answers, replacing stored values with the latest captures and adding ``changed``.

    If the captures are too large to broadcast, answers to uncaptured questions bypass the join
    and its shuffle. Callers that read the result twice can pass ``keep`` to persist the joined
    rows. If no response is a hot key, set ``probe=False`` to skip skew detection and save a pass
    over the answers.
    """
    captured_values = latest_captures.drop(*CAPTURE_ORDER)
    if is_broadcastable(captured_values):
        return _apply_captures(lookup(answers, captured_values, QUESTION_KEYS))
    is_candidate = _is_captured_question(latest_captures)
    overlaid = keep(
        _apply_captures(
            lookup(
                answers.filter(is_candidate),
                captured_values,
                QUESTION_KEYS,
                probe=probe,
            )
        )
    )
    return union_by_name(
        overlaid,
        answers.filter(~holds(is_candidate)).withColumn("changed", F.lit(False)),
    )


def nest_answers(
    responses: DataFrame,
    answers: DataFrame,
    latest_captures: DataFrame,
    max_answers: int | None = None,
) -> DataFrame:
    """Apply captures and nest each response's ``answers`` in ascending id order.

    If ``max_answers`` is set, split each response into parts of at most that many answers.
    """
    columns = (*QUESTION_KEYS, "answer_id", "answer")
    records = responses.select(
        "response_id", "survey_id", "unique_identifier", "last_edit"
    )
    if max_answers is None:
        # Reuse one skew sample for both steps: a join key can only be hot if its response_id is.
        slices = find_slices(answers, "response_id", "answer_id")
        overlaid = overlay_captured(
            answers, latest_captures, probe=bool(slices.hot)
        ).select(*columns)
        nested = collect_sorted_lists(
            overlaid, "response_id", "answer_id", "answers", slices=slices
        )
        records = records.join(nested, "response_id", "left")
    else:
        overlaid = overlay_captured(answers, latest_captures).select(*columns)
        sorted_answers = F.sort_array(
            F.collect_list(F.struct("answer_id", "question", "answer"))
        )
        parts = (
            with_batch_no(overlaid, "response_id", "answer_id", max_answers)
            .groupBy("response_id", F.col("batch_no").alias("part"))
            .agg(sorted_answers.alias("answers"))
        )
        records = records.join(parts, "response_id", "left").fillna({"part": 1})
    answers_without_ids = F.transform(
        "answers", lambda answer: answer.dropFields("answer_id")
    )
    return records.withColumn("answers", F.coalesce(answers_without_ids, F.array()))


def filter_user_agents(captures: DataFrame) -> DataFrame:
    """Return the non-empty user agent captures."""
    return captures.filter((F.col("question") == USER_AGENT) & is_non_empty("captured"))


def extract_platform(user_agent: Column) -> Column:
    """Extract the first entry in a user agent's first parentheses, lowercased, or ``unknown``."""
    platform = F.lower(
        F.trim(F.regexp_extract(user_agent, r"\A[^(]*+\(([^;)]*+)[;)]", 1))
    )
    return F.coalesce(F.nullif(platform, F.lit("")), F.lit("unknown"))
