"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id, text
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tillhouse.llm.steps import materialise
from tillhouse.llm.text_statistics import text_statistics
from tillhouse.operators.joins import lookup

# Each entry is (numerator, denominator, minimum spread after the arcsine square root transform).
# Most documents have no symbols or repeats, so the minimum keeps small counts from being outliers.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.05),
    ("n_punctuation", "word_chars", 0.04),
    ("n_digits", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.20),
    ("n_repeat_words", "n_words", 0.15),
)
_WORD_LENGTH_SPREAD = 0.10
_NUM_FEATURES = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Documents below ``min_words`` or above ``max_repeat_percent`` fail the base rules. Models are
    fitted on the rest, with ``support`` as the assumed inlier fraction of each group. A source with
    fewer than ``min_group`` such documents falls back to its language's model, and a language that
    small falls back to the corpus model. ``false_alarms`` is the false positive rate of the cutoff
    under a normal distribution. ``noisy_words`` is the word count at which sampling noise is
    assumed to add as much variance as the fitted model has.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    min_group: int = 30
    false_alarms: float = 1e-5
    noisy_words: int = 25


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``doc_id`` with its text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the Mahalanobis distance under the minimum covariance determinant (MCD) model
    for the document's ``lang`` and ``source``; null is treated as a regular value of either. Null
    and empty texts fail the base rules. Duplicate rows are counted separately. If the whole corpus
    is too small to fit a model, the distance is null and only the base rules apply.
    """
    stats = materialise(_compute_text_stats(docs, doc_id()))
    scored = _apply_quality_rules(stats, _fit_by_origin(stats, rules), rules)
    return scored.select("doc_id", "counts.*", "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep rows that pass ``evaluate_quality``. Computes stats twice to avoid shuffling text."""
    models = _fit_by_origin(materialise(_compute_text_stats(docs)), rules)
    scored = _apply_quality_rules(
        _compute_text_stats(docs, F.struct("*").alias("row")), models, rules
    )
    return scored.filter("kept").select("row.*")


def _compute_text_stats(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    origin = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    counts = text_statistics(docs.sparkSession, text())
    return docs.select(
        *passthrough_columns, origin.alias("origin"), counts.alias("counts")
    )


def _fit_by_origin(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a model for each origin, using its most specific group that has enough documents."""
    groups = F.explode(
        F.array(*(F.slice("origin", 1, depth) for depth in range(3)))
    ).alias("group")
    valid_stats = stats.filter(~_fails_base_rules(rules))
    origins = valid_stats.groupBy("origin").count().select("origin", "count", groups)
    group_sizes = origins.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_groups = lookup(
        origins,
        group_sizes.filter(F.col("size") >= rules.min_group),
        "group",
        "left_semi",
    )
    selected_groups = materialise(
        eligible_groups.groupBy("origin").agg(
            F.max_by("group", F.size("group")).alias("group")
        )
    )
    vectors = valid_stats.select(_feature_vector().alias("vector"), "origin").select(
        "vector", groups
    )
    vectors = lookup(
        vectors, selected_groups.select("group").distinct(), "group", "left_semi"
    )
    models = fit_mcd(vectors, _NUM_FEATURES, rules.support)
    return materialise(lookup(selected_groups, models, "group").drop("group"))


def _apply_quality_rules(
    stats: DataFrame, models: DataFrame, rules: QualityRules
) -> DataFrame:
    num_words = F.col("counts.n_words")
    distance = F.sqrt(
        squared_distance(_NUM_FEATURES) * num_words / (num_words + rules.noisy_words)
    )
    max_distance = chi_square_quantile(1 - rules.false_alarms, _NUM_FEATURES) ** 0.5
    passes_base_rules = ~F.col("base_failed")
    return (
        lookup(stats, models, "origin")
        .withColumns(
            {"base_failed": _fails_base_rules(rules), "vector": _feature_vector()}
        )
        .withColumn("distance", F.when(passes_base_rules, distance))
        .withColumn(
            "kept",
            passes_base_rules & (F.coalesce("distance", F.lit(0.0)) <= max_distance),
        )
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    num_words = F.col("counts.n_words")
    num_repeated = F.col("counts.n_repeat_words")
    return (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )


def _feature_vector() -> Column:
    """Build variance-stabilised features from the counts, each scaled by its minimum spread."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col("counts")[numerator] / F.greatest(
            F.col("counts")[denominator], F.lit(1)
        )

    return F.array(
        F.log1p(ratio("word_chars", "n_words")) / _WORD_LENGTH_SPREAD,
        *(
            F.asin(F.sqrt(ratio(numerator, denominator))) / spread
            for numerator, denominator, spread in _RATIO_FEATURES
        ),
    )
