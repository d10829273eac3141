import itertools
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stagewright.llm.network import fit_temperature, fit_mlp
from stagewright.llm.quality_classifier import train_classifier
from stagewright.llm.word_vectors import learn_word_vectors
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, split_words
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, label int"


def test_scores_unlabelled_documents_accurately_using_full_text(corpus, frame):
    generator = TextGenerator(1)
    # Synthetic corruptions that simulate low-quality text.
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", "$$$ "),
        lambda t: f"{t.split()[0]} " * 80,
    ]
    texts = [generator.text(generator.random.randint(30, 300)) for _ in range(600)]
    rows = [
        (n, corruptions[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    corrupt_tail_row = (700, f"{generator.text(5000)} {generator.text(60_000).upper()}")
    labels = [(n, int(n % 4 != 0)) for n in range(400)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (0, 1),
    ]

    docs_df = corpus([*rows, corrupt_tail_row, *EDGE_CASE_ROWS])
    classifier = train_classifier(
        docs_df, frame(LABEL_SCHEMA, *labels), max_training_rows=300
    )
    scored_rows = classifier.score(docs_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert (
        np.mean([(scores[n] >= 0.7) == (n % 4 != 0) for n in range(400, 600)]) >= 0.97
    )
    assert scores[700] < 0.5
    assert scores[9000] == scores[9001] == scores[9002]


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(corpus, frame):
    docs_df = corpus([(1, "some text"), (2, None)])
    assert_rows(
        train_classifier(corpus([]), frame(LABEL_SCHEMA)).score(docs_df),
        (1, 0.5),
        (2, 0.5),
    )
    single_class_model = train_classifier(docs_df, frame(LABEL_SCHEMA, (1, 1), (2, 1)))
    assert_rows(single_class_model.score(docs_df), (1, 0.75), (2, 0.75))
    assert_rows(single_class_model.score(corpus([])))


def test_word_vectors_match_for_identical_contexts_regardless_of_partitioning(corpus):
    texts = ["red cat sleeps", "red dog sleeps", "many stones fall"]
    texts += TextGenerator(0).text(200).split("a")
    docs_df = corpus(list(enumerate(texts)))
    vectors = learn_word_vectors(docs_df)
    cat, dog, stones = vectors.pool(pa.array(["cat", "dog", "stones"]))
    assert cat == pytest.approx(dog)
    assert cat != pytest.approx(stones, abs=0.1)
    assert np.array_equal(
        learn_word_vectors(docs_df.repartition(5)).table, vectors.table
    )


def test_context_vectors_and_pooling_match_per_word_reference(corpus):
    n_buckets = 64
    dimensions = 6
    generator = TextGenerator(2)
    texts = [generator.text(n).title() for n in (1, 2, 30)] + [
        generator.text(9000),
        "a 7b a",
        " ",
        "",
    ]
    char_classes = [string.ascii_lowercase, string.ascii_uppercase, string.digits]

    def get_row_indexes(word):
        bits = {
            next((1 << n for n, c in enumerate(char_classes) if char in c), 128)
            for char in word
        }
        return [
            sum(bits),
            256 + (xxhash.xxh3_64_intdigest(word.encode()) >> 32) % n_buckets,
        ]

    sums = np.zeros((256 + n_buckets, dimensions))
    for pair in (
        pair for text in texts for pair in itertools.pairwise(split_words(text))
    ):
        for (word, neighbour), shift in itertools.product([pair, pair[::-1]], (0, 16)):
            hash_bits = (xxhash.xxh3_64_intdigest(neighbour.encode()) >> shift) % 2**16
            sums[get_row_indexes(word), hash_bits % dimensions] += (
                -1 if hash_bits // dimensions % 2 else 1
            )
    mean_direction = sums.sum(axis=0) / np.linalg.norm(sums.sum(axis=0))
    table = sums - np.outer(sums @ mean_direction, mean_direction)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)

    vectors = learn_word_vectors(corpus(list(enumerate(texts))), n_buckets, dimensions)
    assert vectors.table == pytest.approx(table, abs=1e-5)
    for text, pooled in zip(texts[:-2], vectors.pool(pa.array(texts))):
        embeddings = np.array(
            [table[get_row_indexes(word)].sum(axis=0) for word in split_words(text)]
        )
        mean_sq_diff = (np.diff(embeddings, axis=0) ** 2).sum() / max(
            len(embeddings) - 1, 1
        )
        expected = [
            *embeddings.mean(axis=0),
            *embeddings.std(axis=0),
            mean_sq_diff,
            len(embeddings) ** -0.5,
        ]
        assert pooled == pytest.approx(expected, abs=1e-3)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_mlp(points[:2000], labels[:2000], hidden_units=16, seed=0)
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
