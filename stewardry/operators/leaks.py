"""Scan survey exports for email addresses and search terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import latest_per_key, alias_columns, with_columns_no_inline
from stewardry.frames.ordered import as_of_join, number_rows
from stewardry.frames.skew import ensure_parallelism
from stewardry.functions.json_text import decoded_strings, is_well_formed
from stewardry.functions.logic import explode_named_values, is_non_empty
from stewardry.functions.text import (
    EMAIL_PATTERN,
    extract_distinct_emails,
    split_on_pattern,
    matches,
    phrase_pattern,
)
from stewardry.operators.requests import edit_url
from stewardry.storage import materialize

_EXPORT_ORDER = ("exported_at", "export_id")


def filter_by_language(exports: DataFrame, language: str) -> DataFrame:
    """Filter exports by exact language code and ensure enough parallelism to scan them."""
    return ensure_parallelism(exports.filter(F.col("language_code") == language))


def scan_latest_exports(
    exports: DataFrame, language: str, **scan_exprs: Column
) -> DataFrame:
    """Return the ``export_id`` and ``scan_exprs`` results of the latest export per ``survey_id``.

    Every version is scanned before the shuffle, so only results are shuffled, never content.
    """
    scanned = filter_by_language(exports, language).select(
        "survey_id", *_EXPORT_ORDER, *alias_columns(**scan_exprs)
    )
    return latest_per_key(scanned, "survey_id", _EXPORT_ORDER).drop("exported_at")


def extract_latest_emails(exports: DataFrame, language: str) -> DataFrame:
    """Extract ``emails`` from each survey's latest export, preserving order and duplicates."""
    return scan_latest_exports(exports, language, emails=matches(F.col("content")))


def find_emails(exports: DataFrame, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Return every match in each export, numbered in text order, with its position in code points.

    ``pattern`` is a Java regular expression that must not match the empty string.
    """
    content = F.col("content")
    scanned = with_columns_no_inline(
        ensure_parallelism(exports), email=matches(content, pattern)
    )
    gap_lengths = F.transform(
        split_on_pattern(content, pattern), lambda gap: F.length(gap)
    ).alias("skipped")
    email_matches = (
        scanned.filter(F.size("email") > 0)
        .select(
            "export_id",
            "survey_id",
            F.posexplode(F.arrays_zip("email", gap_lengths)).alias("index", "hit"),
        )
        .select("export_id", "survey_id", "index", "hit.*")
        .filter(F.col("email").isNotNull())
    )
    length = F.length("email")
    end_pos = F.sum(F.col("skipped") + length).over(
        Window.partitionBy("export_id").orderBy("index")
    )
    return email_matches.select(
        "export_id",
        (F.col("index") + 1).alias("match_no"),
        "survey_id",
        (end_pos - length + 1).cast("int").alias("start_pos"),
        "email",
    )


def email_summary(scanned: DataFrame, server: str) -> DataFrame:
    """Count each survey's ``emails``, treating null as empty, and add an edit URL if it has any."""
    emails = F.coalesce("emails", F.array())
    return scanned.select(
        "survey_id",
        "export_id",
        F.size(emails).cast("long").alias("match_count"),
        emails.alias("emails"),
        F.when(F.size(emails) > 0, edit_url(server)).alias("edit_url"),
    )


def compare_raw_and_decoded_emails(exports: DataFrame) -> DataFrame:
    """Label each email in a well-formed export as found in the raw text, decoded text or both."""
    content = F.col("content")
    raw = F.col("raw")
    decoded = F.col("decoded")
    candidates = exports.filter(content.contains("@") | content.contains("\\u0040"))
    validated = with_columns_no_inline(
        ensure_parallelism(candidates), well_formed=is_well_formed(content)
    )
    scanned = with_columns_no_inline(
        validated.filter(F.col("well_formed")),
        raw=extract_distinct_emails(content),
        decoded=extract_distinct_emails(F.array_join(decoded_strings(content), " ")),
    )
    emails_by_source = {
        "both": F.array_intersect(raw, decoded),
        "raw_only": F.array_except(raw, decoded),
        "decoded_only": F.array_except(decoded, raw),
    }
    unpivoted = scanned.select(
        "export_id",
        "survey_id",
        explode_named_values(emails_by_source).alias("found_in", "emails"),
    )
    return unpivoted.select(
        "export_id", F.explode("emails").alias("email"), "survey_id", "found_in"
    )


def search_latest_exports(
    exports: DataFrame, terms: Sequence[str], language: str
) -> DataFrame:
    """Return the match count and first position of each term in each survey's latest export."""
    if isinstance(terms, str) or not terms:
        raise InvalidSetting("give a list of at least one search term")
    terms = list(dict.fromkeys(terms))

    def build_term_stats(term: Column, segments: Column) -> Column:
        hits = (F.array_size(segments) - 1).cast("long")
        first_pos = F.length(segments[0]) + 1
        return F.struct(alias_columns(term=term, hits=hits, first_pos=first_pos))

    segments_per_term = F.array(
        *[split_on_pattern(F.col("content"), phrase_pattern(term)) for term in terms]
    )
    return (
        scan_latest_exports(
            exports,
            language,
            tallies=F.zip_with(F.lit(terms), segments_per_term, build_term_stats),
        )
        .select("survey_id", "export_id", F.inline("tallies"))
        .filter(F.col("hits") > 0)
        .select("survey_id", "term", "export_id", "hits", "first_pos")
    )


def find_leak_intervals(exports: DataFrame, language: str) -> DataFrame:
    """Return each interval of consecutive exports of a survey that contain a given email.

    Each export is diffed against only the previous one to find added and removed emails. An
    as-of join then matches each removal to the preceding addition.
    """
    scanned = (
        filter_by_language(exports, language)
        .filter(is_non_empty("content"))
        .select(
            "survey_id",
            *_EXPORT_ORDER,
            extract_distinct_emails(F.col("content")).alias("emails"),
        )
    )
    versions = number_rows(materialize(scanned), "survey_id", _EXPORT_ORDER, "version")
    previous_versions = versions.select(
        "survey_id",
        (F.col("version") + 1).alias("version"),
        F.col("emails").alias("before"),
    )
    current_emails = F.coalesce("emails", F.array())
    previous_emails = F.coalesce("before", F.array())
    # The outer join adds an empty version after each survey's last, closing any open intervals.
    diffs = materialize(
        versions.join(previous_versions, ["survey_id", "version"], "full").select(
            "survey_id",
            "version",
            *_EXPORT_ORDER,
            F.array_except(current_emails, previous_emails).alias("appeared"),
            F.array_except(previous_emails, current_emails).alias("vanished"),
        )
    )
    starts = diffs.select(
        "survey_id",
        F.explode("appeared").alias("email"),
        F.col("version").alias("first_version"),
        F.col("export_id").alias("first_export_id"),
        F.col("exported_at").alias("first_seen"),
    )
    ends = diffs.select(
        "survey_id",
        F.explode("vanished").alias("email"),
        (F.col("version") - 1).alias("last_version"),
        F.col("exported_at").alias("removed_at"),
    )
    return as_of_join(
        ends, starts, ["survey_id", "email"], "last_version", "first_version"
    ).select(
        "survey_id",
        "email",
        "first_export_id",
        "first_seen",
        (F.col("last_version") - F.col("first_version") + 1).alias("exports"),
        "removed_at",
    )
