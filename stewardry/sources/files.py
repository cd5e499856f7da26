"""Readers for folders of landed API pages and survey exports."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stewardry.errors import IncompleteInputError
from stewardry.frames.keyed import only_in, union_by_name, with_columns_no_inline
from stewardry.functions.json_text import READ_OPTIONS, object_entries, page_entries
from stewardry.schemas import ID, TEXT, record
from stewardry.sources.folders import read_whole_files
from stewardry.sources.replies import body_error_reason, flatten_items, unusable
from stewardry.storage import materialize

# Schema of one page log line. Logs avoid the small-files problem on large extracts.
LOGGED_PAGE = record(reply_id=ID, body=TEXT)


class PageScan(NamedTuple):
    """The typed ``items`` of a paginated list, and the ``unusable`` pages that failed to parse."""

    items: DataFrame
    unusable: DataFrame


def _extract_id_from_path(key: str) -> Column:
    """Extract the ID from the last ``<key>=<number>`` in a path's folder or file names."""
    return (
        F.regexp_extract("file", rf"\A.*[/,]{key}=(-?\d+)", 1)
        .try_cast("long")
        .alias(key)
    )


def _parse_page_bodies(pages_df: DataFrame) -> DataFrame:
    body = F.col("body")
    reason = F.when(F.col("entries").isNull(), body_error_reason(body))
    entries = object_entries(page_entries, body)
    return with_columns_no_inline(pages_df, entries=entries).withColumn(
        "reason", reason
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one page per file as ``file``, ``body``, ``entries`` and ``reason``."""
    return _parse_page_bodies(
        read_whole_files(spark, folder).texts.withColumnRenamed("content", "body")
    )


def read_page_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read one page per JSON line as ``reply_id``, ``body``, ``entries`` and ``reason``.

    Pages logged more than once are deduplicated. A corrupt line is preserved as the body of a page
    with no ID, so that it is reported among the unusable pages.
    """
    schema = StructType([*LOGGED_PAGE, *record(damaged=TEXT)])
    log_df = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .json(folder, recursiveFileLookup=True, columnNameOfCorruptRecord="damaged")
    )
    return _parse_page_bodies(
        log_df.select(
            "reply_id", F.coalesce("damaged", "body").alias("body")
        ).distinct()
    )


def require_valid_pages(pages_df: DataFrame) -> None:
    """Raise :class:`IncompleteInputError` if any page is unusable."""
    invalid_page = unusable(pages_df).drop("body").first()
    if invalid_page:
        raise IncompleteInputError(f"unusable page: {invalid_page.asDict()}")


def scan_pages(
    spark: SparkSession,
    folder: str,
    item_schema: StructType,
    *,
    strict: bool = True,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> PageScan:
    """Read a paginated list landed as one file per page, scanning the files only once.

    An unusable page fails the read if ``strict``; otherwise it is returned alongside the items.
    ``narrow`` filters the pages to extract items from, before any item fields are parsed.
    """
    body_if_unusable = F.when(F.col("entries").isNull(), F.col("body"))
    pages_df = materialize(
        read_page_files(spark, folder).withColumn("body", body_if_unusable)
    )
    if strict:
        require_valid_pages(pages_df)
    return PageScan(
        flatten_items(narrow(pages_df) if narrow else pages_df, item_schema),
        unusable(pages_df),
    )


def scan_child_pages(
    spark: SparkSession,
    folder: str,
    item_schema: StructType,
    parents_df: DataFrame,
    parent_key: str = "survey_id",
    *,
    strict: bool = True,
) -> PageScan:
    """Read one list per parent from ``<parent_key>=<id>`` folders, using :func:`scan_pages`.

    Items are tagged with their parent ID. Lists whose parent is not in ``parents_df`` are excluded.
    """
    parent_id = _extract_id_from_path(parent_key)

    # A large join first samples its rows for hot keys, so joining items would parse them twice.
    def filter_by_parent(pages_df: DataFrame) -> DataFrame:
        non_empty_df = pages_df.filter(F.size("entries") > 0).withColumn(
            parent_key, parent_id
        )
        return only_in(non_empty_df, parents_df, parent_key).drop(parent_key)

    scan = scan_pages(
        spark, folder, item_schema, strict=strict, narrow=filter_by_parent
    )
    return PageScan(*(df.withColumn(parent_key, parent_id) for df in scan))


def scan_exports(
    spark: SparkSession, folder: str, expected_df: DataFrame | None = None
) -> DataFrame:
    """Read each file as a ``content`` string, with ``survey_id`` and ``export_id`` from its path.

    Paths encode these as ``survey_id=<id>`` and ``export_id=<id>``. ID pairs in ``expected_df``
    that have no file are also returned, with null content.
    """
    id_cols = ["survey_id", "export_id"]
    paths_df, texts_df = read_whole_files(spark, folder)
    exports_df = texts_df.select(*map(_extract_id_from_path, id_cols), "content")
    if expected_df is None:
        return exports_df
    # A file listing compresses so well that Spark would underestimate its size and broadcast it.
    landed_df = paths_df.select(*map(_extract_id_from_path, id_cols)).hint("merge")
    return union_by_name(
        exports_df, expected_df.select(*id_cols).join(landed_df, id_cols, "left_anti")
    )
