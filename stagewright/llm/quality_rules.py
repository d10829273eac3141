"""Rule-based quality filter: two fixed thresholds, then outlier detection by language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expm1,
    get,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from stagewright.llm.corpus import document_key, text_or_empty
from stagewright.llm.expressions import bind, ngram_hashes, words
from stagewright.llm.robust_distance import RobustEstimator
from stagewright.sources.scratch import Workspace, materialise

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
]
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    `support` is the fraction of a group used to fit its robust estimate. For a group of n documents
    that estimate has weight n / (n + `shrinkage`). `max_distance` is much higher than a normal
    distribution would suggest, because clean text has much heavier tails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    group_by: Sequence[str] = ("lang", "source")
    support: float = 0.75
    shrinkage: float = 20.0
    max_distance: float = 10.0


def text_statistics(text: Column) -> Column:
    """Compute a struct of `STATISTIC_COLUMNS` for a non-null text.

    `word_chars` counts the code points in words, and `n_marks` those that are not part of a letter
    or number. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(text, f"{pattern}+", ""))

    def compute_statistics(parts: Column) -> Column:
        counts = [
            size(parts["words"]),
            length(concat_ws("", parts["words"])),
            count_chars_excluding(f"[^{_SYMBOLS}]"),
            size(parts["lines"]) - size(array_distinct(parts["lines"])),
            _count_repeated_words(parts["words"]),
            size(parts["lines"]),
            count_chars_excluding(r"\P{Lu}"),
            count_chars_excluding(r"[\p{L}\s\p{N}\p{M}]"),
        ]
        return struct(
            [
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, counts)
            ]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        struct(words(text).alias("words"), lines.alias("lines")), compute_statistics
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc`, `doc_id`, `STATISTIC_COLUMNS`, `base_failed`, `distance` and `kept` per row.

    A document fails the base rules if it is too short (including null or empty text) or too
    repetitive. For other documents, `distance` is the robust Mahalanobis distance from their
    group's statistics, and they are kept unless it exceeds `max_distance`. Every group gets its own
    estimate regardless of size. Distances are shrunk on a log scale toward those of the parent
    group (without the last grouping column), recursively up to the whole corpus.

    Null is a regular grouping value, and duplicate rows each contribute to the estimates.
    """
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    group_values = array([col(name).cast("string") for name in rules.group_by]).cast(
        "array<string>"
    )
    features = build_feature_vector()
    estimator = RobustEstimator(len(features), rules.support)

    with Workspace(docs.sparkSession) as workspace:
        statistics = inline(array(text_statistics(text_or_empty())))
        doc_stats = workspace.store(
            docs.select(document_key(), group_values.alias("labels"), statistics)
        )
        rollup_keys = [
            F.slice("labels", 1, level) for level in range(len(rules.group_by) + 1)
        ]
        group_features = doc_stats.filter(~base_failed).select(
            "doc",
            explode(array(rollup_keys)).alias("group"),
            array(features).alias("vector"),
        )
        estimates = estimator.fit(group_features.drop("doc"), workspace)
        distances = estimator.with_distance(group_features, estimates).groupBy("doc")
        distances = distances.agg(
            F.round(_shrinkage_distance(rules), 6).alias("distance")
        )
        return materialise(
            doc_stats.join(distances, "doc", "left").select(
                "doc",
                "doc.doc_id",
                *STATISTIC_COLUMNS,
                base_failed.alias("base_failed"),
                "distance",
                (~base_failed & (col("distance") <= rules.max_distance)).alias("kept"),
            )
        )


def build_feature_vector() -> list[Column]:
    """Build log- and square-root-transformed features, which are closer to normal than raw counts.

    Most documents contain no symbols, so symbols have no robust scale of their own and are covered
    by `n_marks`. All features are ratios, so length alone cannot make a document an outlier. The
    scale divisors only matter when most of a group has exactly the same value for a feature.
    """

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    return [
        log(safe_ratio("word_chars", "n_words")) / 0.1,
        sqrt(safe_ratio("n_marks", "word_chars")) / 0.05,
        sqrt(safe_ratio("n_capitals", "word_chars")) / 0.05,
        sqrt(safe_ratio("n_dup_lines", "n_lines")) / 3,
    ]


def _shrinkage_distance(rules: QualityRules) -> Column:
    """Aggregate a document's distances across grouping levels using hierarchical shrinkage."""

    def value_at_level(level: int, value: Column) -> Column:
        return F.max(when(size("group") == level, value))

    log_distance = log1p(sqrt("squared_distance"))
    blended = value_at_level(0, log_distance)
    for level in range(1, len(rules.group_by) + 1):
        weight = value_at_level(level, col("n") / (col("n") + rules.shrinkage))
        blended = weight * value_at_level(level, log_distance) + (1 - weight) * blended
    return expm1(blended)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash makes duplicate n-grams adjacent, which takes O(n log n) time for any text.
    """
    ngrams = transform(
        ngram_hashes(all_words, _REPEAT_WINDOW),
        lambda ngram_hash, position: struct(
            ngram_hash.alias("hash"), position.alias("at")
        ),
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(_REPEAT_WINDOW))
        )

    return bind(bind(sort_array(ngrams), find_repeat_starts), count_covered_words)
