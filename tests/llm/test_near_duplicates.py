import random

from stagewright.llm.components import find_component_roots
from stagewright.llm.minhash import DocumentSimilarity
from stagewright.llm.near_duplicates import group_near_duplicates
from stagewright.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    sort_distinct_by_id,
    find_similarity_components,
    lower,
    split_words,
)
from tests.support import assert_rows


def brute_force(rows, shingle_size):
    def build_shingles(text):
        words = split_words(lower(text))
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    docs = sort_distinct_by_id(rows)
    shingle_sets = [build_shingles(text) for _, text in docs]
    roots = find_similarity_components(shingle_sets, 80)
    expected_by_doc = {
        doc: (doc[0], len(shingle_sets[n]), docs[roots[n]][0], roots[n] == n)
        for n, doc in enumerate(docs)
    }
    return [expected_by_doc[row] for row in rows]


def test_connected_components_match_brute_force(corpus):
    generator = TextGenerator(3)
    base_text = generator.text(120)
    boilerplate = generator.text(60)
    long_text = generator.text(30_000)
    # Variants fall on both sides of the similarity threshold, so many match only other variants.
    texts = [generator.edited(base_text, n % 6) for n in range(90)]
    texts += [generator.edited(text, 1) for text in texts[:40]]
    texts += [f"{boilerplate} {generator.text(n)}" for n in range(2, 40)]
    edit_chain = [generator.text(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts += [
        *edit_chain,
        long_text,
        generator.edited(long_text, 100),
        base_text.upper(),
        "Two Words",
        "two\twords",
    ]
    threshold_words = generator.text(23).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]),
        " ".join(threshold_words[:15]),
    ]
    generator.random.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    groups_df = group_near_duplicates(
        corpus(rows), DocumentSimilarity(shingle_words=4), block_bytes=60_000
    )
    assert_rows(groups_df.drop("doc"), *brute_force(rows, 4))


def test_empty_input_returns_no_groups(corpus):
    assert_rows(group_near_duplicates(corpus([])))


def test_min_collisions_is_derived_from_miss_rate():
    assert DocumentSimilarity().min_collisions == 79
    assert DocumentSimilarity(miss_rate=0.01).min_collisions == 91
    assert DocumentSimilarity(min_percent=100).min_collisions == 128


def test_union_find_resolves_shuffled_path_to_min_id(spark, frame):
    path = random.Random(0).sample(range(10, 74), 64)
    edges_df = frame(
        "id long, other long", *zip(path, path[1:]), (1, 2), (2, 1), (3, 3), (None, 4)
    )
    with Workspace(spark) as workspace:
        assert_rows(
            find_component_roots(edges_df, workspace),
            (2, 1),
            *[(n, 10) for n in range(11, 74)],
        )
