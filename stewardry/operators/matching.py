"""Suggest likely accounts for unmatched user names using fuzzy matching.

To avoid pairwise comparison, each name is reduced to a few signatures (blocking keys), such as its
sorted words, and names match if they share one. A signature's score is inversely proportional to
the number of accounts that have it. All accounts with the same signature get the same score, so
pruning to the top N per signature does not change the top N for any name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.frames.keyed import (
    latest_per_key,
    lookup,
    bloom_prefilter,
    only_in,
    union_by_name,
)
from stewardry.frames.skew import ensure_parallelism
from stewardry.functions.logic import explode_named_values, holds, is_non_empty
from stewardry.functions.names import normalize_email, name_key, strip_domain
from stewardry.operators.content import filter_by_kind
from stewardry.schemas import TableSet
from stewardry.storage import materialize

# Score for each match type when the signature is unique to one account.
MATCH_WEIGHTS = {
    "invited_at_address": 1.0,
    "same_mailbox": 0.95,
    "same_parts": 0.9,
    "one_slip": 0.8,
    "same_phone": 0.7,
    "same_words": 0.6,
    "short_form": 0.4,
    "same_surname": 0.1,
}

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"
_JOIN_KEYS = ["signature", "evidence"]
_BITS_PER_SIGNATURE = 4


def suggest_accounts(names: DataFrame, tables: TableSet, top_n: int) -> DataFrame:
    """Rank the ``top_n`` best-matching accounts with an email per ``plain_key`` in ``names``."""
    unmatched_signatures = materialize(
        _build_unmatched_signatures(names.select("plain_key"), tables)
    )
    account_signatures = _filter_signatures(
        _build_account_signatures(tables["credentials"]), unmatched_signatures
    )
    candidates = materialize(
        latest_per_key(
            account_signatures, [*_JOIN_KEYS, "account_key"], ["trust", "email"]
        )
    )

    tiebreakers = [F.desc("trust"), F.asc("account_key")]
    weights = F.map_from_arrays(
        F.lit(list(MATCH_WEIGHTS)), F.lit(list(MATCH_WEIGHTS.values()))
    )
    score = weights[F.col("evidence")] / F.count("*")
    scores = candidates.groupBy(*_JOIN_KEYS).agg(score.alias("score"))
    top_candidates = (
        _top_n_per_group(candidates, _JOIN_KEYS, tiebreakers, top_n)
        .drop("rank")
        .join(scores, _JOIN_KEYS)
    )

    matches = lookup(unmatched_signatures, top_candidates, _JOIN_KEYS, "inner")
    pairs = latest_per_key(
        matches, ["plain_key", "account_key"], ["score", "trust", "evidence", "email"]
    )
    ranked = _top_n_per_group(
        pairs, ["plain_key"], [F.desc("score"), *tiebreakers], top_n
    )
    return ranked.select(
        "plain_key", "rank", "account_key", "email", "evidence", "score"
    )


def _filter_signatures(signatures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``signatures`` that also appear in ``targets``.

    Each account has dozens of signatures, and very few match. A Bloom filter drops most of the
    others map-side, so only the remainder is materialized and shuffled for the exact comparison.
    """
    hash_col = F.xxhash64(*_JOIN_KEYS).alias("_hash")
    non_empty = signatures.filter(is_non_empty("signature")).select("*", hash_col)
    candidates = bloom_prefilter(
        non_empty, targets.select(hash_col), "_hash", bits_per_key=_BITS_PER_SIGNATURE
    )
    return only_in(materialize(candidates.drop("_hash")), targets, _JOIN_KEYS)


def _top_n_per_group(
    df: DataFrame, group_keys: list[str], order_cols: list[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group. Spark limits each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= top_n)


def _explode_signatures(**signatures: Column) -> Column:
    return explode_named_values(signatures).alias("evidence", "signature")


def _build_unmatched_signatures(names: DataFrame, tables: TableSet) -> DataFrame:
    """Build signatures from the names, their invitation emails and their credentials' phones."""

    def to_plain_key(col_name: str) -> Column:
        return strip_domain(name_key(col_name)).alias("plain_key")

    recipients = filter_by_kind(tables["identity_links"], "invitation_recipient")
    email = normalize_email("detail")
    phone = F.col("phone_sms")
    contact_details = union_by_name(
        recipients.select(
            to_plain_key("identifier"), _explode_signatures(invited_at_address=email)
        ),
        tables["credentials"].select(
            to_plain_key("unique_identifier"), _explode_signatures(same_phone=phone)
        ),
    )
    names = materialize(names)
    signatures = union_by_name(
        _build_name_signatures(names, "plain_key", mirrored=False),
        only_in(contact_details, names, "plain_key"),
    )
    return signatures.filter(is_non_empty("signature")).distinct()


def _build_account_signatures(credentials: DataFrame) -> DataFrame:
    """Build signatures for accounts with an email. ``trust`` favours verified, active accounts."""
    is_verified = holds("is_email_verified")
    is_active = holds(F.col("status") == "Active")
    accounts = credentials.select(
        name_key("unique_identifier").alias("account_key"),
        normalize_email("email").alias("email"),
        (is_verified.cast("int") * 2 + is_active.cast("int")).alias("trust"),
        "phone_sms",
    ).filter(is_non_empty("account_key") & is_non_empty("email"))
    aliases = F.array(strip_domain("account_key"), F.substring_index("email", "@", 1))
    aliased = ensure_parallelism(accounts).withColumn(
        "alias", F.explode(F.array_distinct(aliases))
    )
    contact_signatures = _explode_signatures(
        invited_at_address=F.col("email"), same_phone=F.col("phone_sms")
    )
    name_signatures = _build_name_signatures(aliased, "alias", mirrored=True)
    return union_by_name(
        name_signatures, accounts.select("*", contact_signatures)
    ).drop("alias", "phone_sms")


def _build_name_signatures(
    df: DataFrame, col_name: str, *, mirrored: bool
) -> DataFrame:
    """Explode the lowercase name or email in ``col_name`` into ``evidence``/``signature`` rows.

    Set ``mirrored`` on one side of the join, so that ``maria.weber`` matches ``mweber`` in either
    direction but does not match ``max.weber`` by short form.
    """
    local_part = F.substring_index(col_name, "@", 1)
    unaccented = F.translate(local_part, _ACCENTED, _UNACCENTED)
    tokens, words = F.col("_parts"), F.col("_words")
    text, letters = F.col("_text"), F.col("_letters")
    tokenized = (
        df.withColumn(
            "_parts", F.regexp_extract_all(unaccented, F.lit(r"\p{L}+|[0-9]+"), 0)
        )
        .withColumn("_words", F.filter(tokens, lambda token: F.ascii(token) > ord("9")))
        .withColumns(
            {"_text": F.array_join(tokens, ""), "_letters": F.array_join(words, "")}
        )
    )
    surname = F.when(F.size(words) > 1, F.element_at(words, -1))
    name_forms = [F.concat(F.left(letters, F.lit(1)), surname), letters]
    first, second = reversed(name_forms) if mirrored else name_forms
    variants = {
        "same_mailbox": F.array(local_part),
        "same_parts": F.array(F.array_join(F.sort_array(tokens), " "), text),
        "one_slip": _deletion_variants(text),
        "same_words": F.array(F.array_join(F.sort_array(words), " "), letters),
        "short_form": F.array(
            F.concat(F.lit("<"), first), F.concat(F.lit(">"), second)
        ),
        "same_surname": F.array(surname),
    }
    by_evidence = tokenized.select(
        *df.columns, explode_named_values(variants).alias("evidence", "variants")
    )
    return by_evidence.select(
        *df.columns, "evidence", F.explode("variants").alias("signature")
    )


def _deletion_variants(text: Column) -> Column:
    """Return an array containing ``text`` and all of its single-character deletions."""

    def delete_char_at(position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), delete_char_at)
