import random

import pytest
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    shiftright,
    size,
    transform,
    xxhash64,
)

from stagewright.llm import line_duplicates
from stagewright.llm.line_duplicates import LineSimilarity, remove_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    sort_distinct_by_id,
    find_similarity_components,
    split_words,
)
from tests.support import assert_rows

parametrize_vectorised = pytest.mark.parametrize("vectorised", [False, True])


def shingles(line):
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def brute_force(rows):
    lines_by_doc = {
        doc: (doc[1] or "").split("\n") for doc in sort_distinct_by_id(rows)
    }
    positions = [
        (doc, n)
        for doc in lines_by_doc
        for n, line in enumerate(lines_by_doc[doc])
        if split_words(line)
    ]
    roots = find_similarity_components(
        [shingles(lines_by_doc[doc][n]) for doc, n in positions], 80
    )
    duplicate_positions = {
        position for n, position in enumerate(positions) if roots[n] != n
    }

    def build_expected_row(doc):
        retained_lines = [
            line
            for n, line in enumerate(lines_by_doc[doc])
            if (doc, n) not in duplicate_positions
        ]
        n_non_blank = sum(bool(split_words(line)) for line in lines_by_doc[doc])
        return (
            doc[0],
            n_non_blank,
            len(lines_by_doc[doc]) - len(retained_lines),
            "\n".join(retained_lines),
        )

    return [build_expected_row(row) for row in rows]


@parametrize_vectorised
def test_matches_brute_force_with_many_bands(corpus, vectorised):
    generator = TextGenerator(7)
    footer = generator.text(60)
    long_line = generator.text(20_000)
    lines = [generator.edited(footer, n % 6) for n in range(80)]
    lines += [generator.edited(line, 1) for line in lines[:30]]
    lines += [generator.text(n % 30 + 1) for n in range(100)] + [
        "Home",
        "",
        "  ",
        "home",
    ] * 10
    lines += [long_line, generator.edited(long_line, 50), "ab " * 50, "ab " * 500]
    generator.random.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)] + EDGE_CASE_ROWS

    similarity = LineSimilarity(bands=24, band_size=2)
    result_df = remove_duplicate_lines(corpus(rows), similarity, 60_000, vectorised)
    assert_rows(result_df.drop("doc"), *brute_force(rows))


@parametrize_vectorised
def test_default_banding_has_high_recall_and_no_false_positives_near_threshold(
    corpus, vectorised
):
    generator = TextGenerator(8)
    rows = []
    similarities = {}
    while len(rows) < 1000:
        line = generator.text(generator.random.randint(15, 60))
        variant = generator.edited(line, generator.random.randint(1, 3))
        similarity = len(shingles(line) & shingles(variant)) / len(
            shingles(line) | shingles(variant)
        )
        if 0.78 <= similarity < 0.84:
            similarities[len(rows)] = similarity
            rows.append((len(rows), f"{line}\n{variant}"))

    result_df = remove_duplicate_lines(corpus(rows), vectorised=vectorised)
    modified_rows = result_df.filter("n_removed > 0").collect()
    detected_ids = {r.doc_id for r in modified_rows}
    expected_ids = {n for n, s in similarities.items() if s >= 0.8}
    assert detected_ids <= expected_ids
    assert len(detected_ids) >= 0.98 * len(expected_ids)


def test_only_colliding_bands_are_shuffled_as_rows(corpus, monkeypatch):
    posting_counts = []
    group_by_band = line_duplicates._sharing_a_band

    def group_by_band_spy(postings_df):
        posting_counts.append(postings_df.count())
        return group_by_band(postings_df)

    monkeypatch.setattr(line_duplicates, "_sharing_a_band", group_by_band_spy)
    rng = random.Random(0)
    rows = [(n, rng.randbytes(100).hex()) for n in range(300)]
    rows.append((300, rows[0][1] + "!"))
    assert_rows(remove_duplicate_lines(corpus(rows)).drop("doc"), *brute_force(rows))
    assert 0 < posting_counts[0] <= 2 * LineSimilarity().bands


def test_bands_with_identical_members_are_merged_into_one_key(frame):
    postings = [(id_, key) for id_ in (1, 2) for key in range(5)] + [(3, 4), (4, 5)]
    result_df = line_duplicates._sharing_a_band(frame("id long, key long", *postings))
    assert_rows(result_df.select("id", size("keys")), (1, 2), (2, 2), (3, 1))


def test_band_hash_matches_reference_minhash_across_line_lengths(frame):
    similarity = LineSimilarity(bands=1)
    text_rng = random.Random(1)
    mask_rng = random.Random(0)
    texts = ["".join(text_rng.choices("abcdé語", k=length)) for length in range(1, 150)]
    lines_df = frame(
        "place string, copies long, line string", *[(t, 1, t) for t in texts]
    )

    def compute_minhash(mask):
        hashes = line_duplicates._shingles(col("place"), similarity)
        permuted_hashes = transform(
            hashes, lambda h: shiftright(h, 32).cast("int").bitwiseXOR(mask)
        )
        return array_min(permuted_hashes)

    expected_band = xxhash64(
        *[compute_minhash(mask_rng.getrandbits(32) - 2**31) for _ in range(4)]
    )
    bands_df = line_duplicates._with_lsh_bands(lines_df, similarity)
    assert bands_df.filter(col("bands") == array(expected_band)).count() == len(texts)


@parametrize_vectorised
def test_empty_input_returns_no_rows(corpus, vectorised):
    assert_rows(remove_duplicate_lines(corpus([]), vectorised=vectorised))
