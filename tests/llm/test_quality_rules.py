from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, inline

from stagewright.llm.corpus import text_or_empty
from stagewright.llm.quality_rules import (
    evaluate_quality,
    build_feature_vector,
    text_statistics,
)
from stagewright.llm.robust_distance import (
    RIDGE_PENALTY,
    RobustEstimator,
    chi_square_cdf,
    chi_square_quantile,
)
from stagewright.sources.scratch import Workspace
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, split_words
from tests.support import assert_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(map(str.isupper, text)),
        sum(not character.isalnum() for character in "".join(words)),
    )


def reference_mcd_distances(points, support=0.75):
    """Compute robust Mahalanobis distances using 100 exact MCD concentration steps to converge."""
    n, n_features = points.shape
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    centre = np.median(points, axis=0)
    covariance = np.eye(n_features)
    for _ in range(100):
        sq_distances = np.sum(
            (points - centre) @ np.linalg.inv(covariance) * (points - centre), axis=1
        )
        nearest = points[sq_distances.argsort()[: max(int(support * n), 1)]]
        centre = nearest.mean(axis=0)
        covariance = consistency * np.cov(nearest.T, bias=True) + np.eye(n_features) * (
            RIDGE_PENALTY + 1 / n
        )
    return np.sqrt(sq_distances)


def make_sentences(generator, capitalized_ratio, period_ratio):
    """Generate 600 words, with the given fractions capitalized and ending in a period."""
    words = generator.text(600).split()
    return " ".join(
        (word.title() if n < 600 * capitalized_ratio else word)
        + "." * (n < 600 * period_ratio)
        for n, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def correlated(corpus):
    """Return groups and verdicts; all but the last two texts have equal capital and period ratios."""
    generator = TextGenerator(4)
    ratios = [(root**2, root**2) for root in np.linspace(0.2, 0.7, 900).tolist()]
    ratios += [(0.06, 0.4), (0.4, 0.06)]
    groups = generator.random.choices(
        [("en", "a"), ("en", "b"), ("fr", "a")], k=len(ratios) - 4
    )
    groups = [("en", "alone"), *[("de", "few")] * 3, *groups]
    rows = [
        (n, make_sentences(generator, *ratios[n]), *groups[n])
        for n in range(len(ratios))
    ]
    verdicts_df = evaluate_quality(corpus(rows, CORPUS_SCHEMA)).orderBy("doc_id")
    return (
        groups,
        verdicts_df.withColumn("vector", array(build_feature_vector())).collect(),
    )


def test_rejects_outliers_detectable_only_by_feature_correlation(correlated):
    _, verdicts = correlated
    vectors = np.array([row.vector for row in verdicts])
    assert (
        abs(vectors[-2:] - vectors.mean(axis=0)) <= 2.5 * vectors.std(axis=0) + 1e-9
    ).all()
    assert [row.kept for row in verdicts] == [True] * 900 + [False] * 2


def test_distances_match_reference_mcd_for_all_group_sizes(correlated):
    groups, verdicts = correlated
    vectors = np.array([row.vector for row in verdicts])
    blended = np.zeros(len(groups))
    for level in range(3):
        for group in {labels[:level] for labels in groups}:
            indexes = [n for n, labels in enumerate(groups) if labels[:level] == group]
            weight = len(indexes) / (len(indexes) + 20) if level else 1
            blended[indexes] += weight * (
                np.log1p(reference_mcd_distances(vectors[indexes])) - blended[indexes]
            )
    assert [row.distance for row in verdicts] == pytest.approx(
        np.expm1(blended), rel=0.1, abs=0.25
    )


def test_estimator_raises_when_not_converged(spark, frame):
    df = frame("group string, vector array<double>", ("a", [1.0]), ("a", [2.0]))
    with Workspace(spark) as workspace, pytest.raises(
        ArithmeticError, match="did not settle"
    ):
        RobustEstimator(1, support=0.75, max_steps=1).fit(df, workspace)


def test_text_statistics_match_brute_force(corpus):
    generator = TextGenerator(1)
    tokens = ["a", "b", "C", "#|", "<é>", "\n", "\n\n", "\r\n", "\t"]
    texts = [" ".join(generator.random.choices(tokens, k=n)) for n in range(60)]
    rows = [
        *enumerate([*texts, "a a a a", "x y z 1 x y z", generator.text(50_000) * 2]),
        *EDGE_CASE_ROWS,
    ]
    stats_df = corpus(rows).select(
        "doc_id", inline(array(text_statistics(text_or_empty())))
    )
    assert_rows(
        stats_df, *[(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    )


def test_outliers_are_detected_per_group(corpus):
    generator = TextGenerator(2)

    def make_prose():
        return generator.text(generator.random.randint(60, 400))

    def make_table():
        return make_prose().replace(" ", " | ")

    case_specs = [
        (300, make_prose, "en", "news", True),
        (40, make_table, "en", "news", False),
        (20, lambda: make_prose().upper(), "en", "news", False),
        (105, make_table, None, None, True),
        (5, make_prose, None, None, False),
        (400, make_prose, "fr", "news", True),
        (2, make_prose, "en", "too small a source", True),
        (3, make_table, "en", "too small a source", False),
        (3, make_table, "too small a language", "news", False),
        (1, lambda: generator.text(49), "en", "news", False),
        (1, lambda: generator.text(50), "en", "news", True),
        (1, lambda: generator.text(100_000), "en", "news", True),
        (1, lambda: generator.text(30) * 3, "en", "news", False),
    ]
    cases = [
        (make_text(), *rest)
        for count, make_text, *rest in case_specs
        for _ in range(count)
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    edge_cases = [(*row, None, "news") for row in EDGE_CASE_ROWS]
    verdicts_df = evaluate_quality(corpus([*rows, rows[0], *edge_cases], CORPUS_SCHEMA))
    assert_rows(
        verdicts_df.select("doc_id", "kept"),
        *[(n, case[3]) for n, case in enumerate(cases)],
        (0, True),
        *[(row[0], False) for row in edge_cases],
    )


def test_single_valid_document_is_not_an_outlier(corpus):
    generator = TextGenerator(3)
    repeated = generator.text(25)
    filler = generator.text(50)
    half_repeated = f"{repeated} {filler} {repeated}"
    rows = [
        (1, half_repeated, "en", "a"),
        (2, half_repeated.replace(filler, generator.text(49)), "en", "a"),
    ]
    verdicts_df = evaluate_quality(corpus(rows, CORPUS_SCHEMA))
    verdicts_df = verdicts_df.selectExpr("base_failed", "distance < 1", "kept")
    assert_rows(verdicts_df, (False, True, True), (True, None, False))
    assert_rows(evaluate_quality(corpus([], CORPUS_SCHEMA)))


def test_estimator_recovers_normal_distribution_with_20_percent_outliers(spark, frame):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 300, 0], [300, 400, -100], [0, -100, 200]])
    inliers = rng.multivariate_normal([50, -20, 0], covariance, 8000)
    points = {
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal(300, 5, (2000, 3))]),
    }
    rows = [(name, point) for name, group in points.items() for point in group.tolist()]
    rows = frame("group string, vector array<double>", *rows)
    estimator = RobustEstimator(3, support=0.75)
    with Workspace(spark) as workspace:
        estimates = {row.group: row for row in estimator.fit(rows, workspace).collect()}

    for estimate in estimates.values():
        assert estimate.centre == pytest.approx([50, -20, 0], abs=1.5)
    cholesky = np.zeros((3, 3))
    cholesky[np.tril_indices(3)] = estimates["clean"].factor
    assert cholesky @ cholesky.T == pytest.approx(covariance, abs=35)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=0.001)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=0.001)
