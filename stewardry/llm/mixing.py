"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic hash. A source is repeated for as many full epochs as its target
allows, and the remainder is sampled from documents whose hash is below a threshold. The threshold
comes from a histogram of word counts by hash bucket, refining only the boundary bucket. A larger
budget only raises thresholds, so the samples for different budgets are nested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.errors import InvalidSetting
from stewardry.frames.keyed import lookup, alias_columns, union_by_name
from stewardry.frames.ordered import number_rows
from stewardry.llm.rows import integer_divide, require_positive, text_or_empty
from stewardry.storage import materialize

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise InvalidSetting("a source's weight cannot be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"all": F.lit(0), "unnamed": F.col("source").isNull()}
        )
        ranked = number_rows(keyed, "all", ["unnamed", "source"], "rank")
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The result of :func:`plan_mix`: a sampling threshold for each source and budget."""

    measured: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return each document's ``size`` and ``copies``, with its source's size and target."""
        return self._with_copies(self.measured, budget).select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the planned number of copies of each document, with all columns unchanged."""
        hashed_docs = docs.select(
            *_source_key_and_hash(self.seed), F.struct("*").alias("row")
        )
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return (
            self._with_copies(hashed_docs, budget)
            .select("row", repeats)
            .select("row.*")
        )

    def _with_copies(self, hashed_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise InvalidSetting(
                f"the mix was planned for {self.budgets}, not for {budget}"
            )
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        return lookup(hashed_docs, thresholds, "origin", "inner").withColumn(
            "copies", copies.cast("int")
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times to sample each document so every ``source`` gets its share of words.

    A budget is a multiple of the total word count of ``docs``. It is allocated by weight, with each
    source capped at ``max_epochs`` epochs and any shortfall redistributed to the other sources.
    Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Null and blank texts have no words, and sources without
    words are excluded. Rows with the same id and text each count, and are included or excluded
    together. Ids may be null, other columns are ignored, and empty input produces an empty mix.
    """
    require_positive(max_epochs=max_epochs, budgets=min(budgets, default=0))
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", *_source_key_and_hash(seed), word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(weighting(source_sizes))

    target_words = F.round("target").cast("long")
    source_words = F.greatest("source_size", F.lit(1))
    targets = union_by_name(
        *[_allocate_budget(sources, budget, max_epochs) for budget in set(budgets)]
    ).select(
        "*",
        *alias_columns(
            epochs=integer_divide(target_words, source_words),
            need=target_words % source_words,
        ),
    )
    remainder_thresholds = _find_thresholds(
        doc_sizes, targets.filter(F.col("need") > 0)
    )
    thresholds = targets.drop("need").join(
        remainder_thresholds, ["origin", "budget"], "left"
    )
    return MixPlan(
        doc_sizes,
        materialize(thresholds.fillna({"threshold": 0})),
        tuple(budgets),
        seed,
    )


def _source_key_and_hash(seed: int) -> list[Column]:
    """Return the source as a null-safe struct join key, and the document's sampling hash."""
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), "doc_id", text_or_empty())
    return alias_columns(
        origin=F.struct("source"),
        draw=F.shiftrightunsigned(sample_hash, 64 - _SAMPLE_HASH_BITS),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, water-filling until uncapped sources absorb the remainder."""
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    return sources.select(
        *alias_columns(origin=F.struct("source"), budget=F.lit(float(budget))),
        "source_size",
        F.least(max_words, weight * words_per_weight).alias("target"),
    )


def _find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that samples about ``need`` words for each source and budget."""
    group_keys = ["origin", "budget"]
    words_needed = F.col("need")
    bucket_words = F.col("words")
    words_before = (
        F.sum(bucket_words).over(Window.partitionBy(*group_keys).orderBy("bucket"))
        - bucket_words
    )
    # A bucket with a single hash cannot be split, so include it if that is closer to the target.
    threshold = F.when(
        F.col("least") == F.col("greatest"),
        F.col("least") + (2 * words_needed >= bucket_words).cast("long"),
    )

    pending = targets.select(*group_keys, "need", F.lit(0).cast("long").alias("bucket"))
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed = doc_sizes.withColumn("bucket", F.shiftright("draw", shift))
        boundary_buckets = materialize(
            lookup(bucketed, pending, ["origin", "bucket"], "inner")
            .groupBy(
                *group_keys,
                "need",
                F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                *alias_columns(
                    words=F.sum("size"), least=F.min("draw"), greatest=F.max("draw")
                )
            )
            .withColumn("need", words_needed - words_before)
            .filter((words_needed >= 0) & (words_needed < bucket_words))
            .select(*group_keys, "need", "bucket", threshold.alias("threshold"))
        )
        resolved.append(
            boundary_buckets.select(*group_keys, "threshold").dropna(subset="threshold")
        )
        pending = boundary_buckets.filter(F.col("threshold").isNull()).drop("threshold")
        if pending.isEmpty():
            break
    return union_by_name(*resolved)
