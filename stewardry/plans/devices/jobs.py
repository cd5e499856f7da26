"""Jobs that apply browser-captured values to survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions.logic import is_live
from stewardry.operators.captures import (
    nest_answers,
    overlay_captured,
    get_latest_captures,
)
from stewardry.plans.run import Run
from stewardry.sinks.files import write_records
from stewardry.sources.tables import load_tables


def device_capture_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Overwrite default answers with the latest browser-captured values and publish the result.

    Empty captures and captures with no matching answer row are ignored. Returns every answer
    after the update, with a ``changed`` flag.
    """
    tables = load_tables(spark, data_dir, "response_answers", "device_captures")
    with Run(spark, "device_capture_overlay", output_dir, preview=preview) as run:
        latest_captures = run.record(
            "captures", get_latest_captures(tables["device_captures"])
        )
        answers = overlay_captured(
            tables["response_answers"], latest_captures, keep=run.once
        )
        run.publish({"response_answers": answers.drop("changed")}, tables.snapshot)
    return answers.select("answer_id", "answer", "changed")


def response_export(
    spark: SparkSession,
    data_dir: str,
    *,
    max_answers: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each live response and its live answers as a JSON record, with captures applied.

    Answers are sorted by ascending ID. If ``max_answers`` is set, responses over the limit are
    split across multiple records and every record includes a ``part`` number. Returns the records
    read back from the run's ``records`` folder.
    """
    tables = load_tables(
        spark, data_dir, "responses", "response_answers", "device_captures"
    )
    answers = tables["response_answers"].filter(
        is_live() & F.col("response_id").isNotNull()
    )
    with Run(spark, "response_export", output_dir) as run:
        latest_captures = run.record(
            "captures", get_latest_captures(tables["device_captures"])
        )
        responses = tables["responses"].filter(is_live())
        records = nest_answers(responses, answers, latest_captures, max_answers)
        return write_records(records, run.folder("records"))
