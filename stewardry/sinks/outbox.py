"""Outbox of API requests, stored as JSON Lines for a separate sender to deliver.

Jobs never call the platform directly, because Spark may run a task more than once. Each run submits
its full plan, and the outbox publishes the diff as a snapshot: ``requests`` folders hold the new
requests, and ``withdrawn`` folders identify withdrawn ones by ``plan`` and ``request_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.errors import MissingTable
from stewardry.frames.keyed import union_by_name
from stewardry.functions.json_text import READ_OPTIONS, compact_json
from stewardry.schemas import NUMBER, TEXT, record
from stewardry.snapshots import Draft, Snapshot, open_snapshot

REQUEST = record(
    plan=NUMBER,
    request_id=TEXT,
    resource=TEXT,
    entity_key=TEXT,
    step=NUMBER,
    method=TEXT,
    path=TEXT,
    body=TEXT,
    body_folder=TEXT,
)


def write_outbox(requests_df: DataFrame, replace_where: Column, folder: str) -> None:
    """Enqueue the distinct requests, replacing pending ones that match ``replace_where``.

    An already pending request keeps its ``plan`` number, so reruns are idempotent. A request that
    is resubmitted after being withdrawn gets a new number and is sent again. Each change becomes
    visible to the sender atomically.
    """
    base = open_snapshot(requests_df.sparkSession, folder)
    draft = Draft(base)

    def append(table_name: str, file_format: str, df: DataFrame) -> None:
        draft.write(table_name, df, base.folders.get(table_name, []), file_format)

    new_df = requests_df.withColumn("plan", F.lit(base.version + 1)).select(
        *REQUEST.names
    )
    if base.version:
        pending_df = _pending(base)
        stale_df = pending_df.filter(replace_where).join(
            requests_df, "request_id", "left_anti"
        )
        append("withdrawn", "text", stale_df.select(_request_label()))
        new_df = new_df.join(pending_df, "request_id", "left_anti")
    append("requests", "json", new_df)
    draft.commit()


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outbox's currently pending requests. A malformed record fails the read."""
    outbox = open_snapshot(spark, folder)
    if "requests" not in outbox.folders:
        raise MissingTable(f"there is no outbox at {folder}")
    return _pending(outbox)


def _request_label() -> Column:
    return F.concat_ws(" ", "plan", "request_id")


def _pending(outbox: Snapshot) -> DataFrame:
    reader = outbox.spark.read.schema(REQUEST).options(**READ_OPTIONS)
    requests_df = reader.json(list(outbox.folders["requests"]), mode="FAILFAST")
    if "withdrawn" not in outbox.folders:
        return requests_df
    withdrawn_df = outbox.spark.read.text(list(outbox.folders["withdrawn"]))
    return requests_df.join(
        withdrawn_df, _request_label() == F.col("value"), "left_anti"
    )


def write_array_body(df: DataFrame, folder: str) -> str:
    """Write a column of distinct strings as one JSON array of any size and return their digest.

    Concatenating the part files in name order yields the request body. No single task has to hold
    the whole array.
    """
    df = df.toDF("value")
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "value")) for seed in range(2)]
    first, *digest = df.agg(F.min("value"), *digest).first()
    quoted = F.regexp_extract(compact_json(F.array("value")), r"(?s)\[(.*)\]", 1)
    line = F.when(F.col("value") == F.lit(first), quoted).otherwise(
        F.concat(F.lit(","), quoted)
    )
    brackets_df = df.sparkSession.sql(
        "VALUES (0, '['), (2, ']') AS brackets (section, line)"
    )
    lines_df = union_by_name(
        brackets_df, df.select(F.lit(1).alias("section"), "value", line.alias("line"))
    )
    lines_df.orderBy("section", "value").select("line").write.text(folder)
    return " ".join(map(str, digest))
