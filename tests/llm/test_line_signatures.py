import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm.line_signatures import LineHasher
from tests.llm.corpora import TextGenerator

HASHER = LineHasher(shingle_chars=8, min_percent=80, bands=10, band_size=4)
LINES = st.lists(st.text("ab \0é😀", min_size=1, max_size=24), min_size=1, max_size=8)


def shingles(line, size=8):
    encoded = line.encode("utf-16-le")
    return {
        encoded[offset : offset + 2 * size]
        for offset in range(0, max(len(encoded) - 2 * size + 1, 1), 2)
    }


def jaccard(left, right, size=8):
    left = shingles(left, size)
    right = shingles(right, size)
    return len(left & right) / len(left | right)


def rows(batches):
    return [row for batch in batches for row in batch.to_pylist()]


@settings(deadline=None)
@given(LINES, LINES, st.integers(1, 9), st.booleans())
def test_tile_search_returns_exactly_the_similar_pairs_sharing_a_key(
    left, right, size, is_mirrored
):
    def build_members(lines):
        return [
            dict(id=n, label=-n, keys=[n % 2], content=line)
            for n, line in enumerate(lines)
        ]

    right = left if is_mirrored else right
    tile = {
        "left": build_members(left),
        "right": build_members(right),
        "is_mirrored": is_mirrored,
    }
    edges = rows(
        LineHasher(size, 50, 10, 4).search([pa.RecordBatch.from_pylist([tile])])
    )
    assert sorted((edge["id"], -edge["other"]) for edge in edges) == [
        (m, n)
        for m, left_line in enumerate(left)
        for n, right_line in enumerate(right)
        if m % 2 == n % 2
        and (n > m or not is_mirrored)
        and jaccard(left_line, right_line, size) >= 0.5
    ]


@settings(deadline=None)
@given(LINES)
def test_hashed_sets_have_one_hash_per_distinct_shingle(lines):
    sets = rows(
        HASHER.hashed_sets(
            [pa.record_batch({"id": range(len(lines)), "content": lines})]
        )
    )
    assert [len(row["elements"]) for row in sets] == [
        len(shingles(line)) for line in lines
    ]


def test_signature_is_independent_of_other_lines_in_batch():
    generator = TextGenerator(3)
    lines = [generator.text(n % 40 + 1) for n in range(300)] + [
        "a",
        "ab " * 200_000,
        "😀" * 9,
    ]
    generator.random.shuffle(lines)
    unbatched_signatures = np.concatenate([HASHER.signatures([line]) for line in lines])
    assert (HASHER.signatures(lines) == unbatched_signatures).all()
    assert (
        HASHER.signatures(["ab " * 5]) == HASHER.signatures(["ab " * 200_000])
    ).all()


@pytest.mark.parametrize("n_shingles", [5, 20, 60, 400])
def test_minhash_collision_rate_matches_jaccard_across_line_lengths(n_shingles):
    letters = np.random.default_rng(n_shingles).integers(
        97, 123, (4000, n_shingles + 7), np.uint8
    )
    lines = [row.tobytes().decode() for row in letters]
    truncated = [line[: -(n_shingles // 5)] for line in lines]
    assert {jaccard(*pair) for pair in zip(lines, truncated)} == {0.8}

    assert (
        HASHER.signatures(lines) == HASHER.signatures(truncated)
    ).mean() == pytest.approx(0.8, 0.01)
    bands = HASHER.band_hashes(lines)
    assert (bands == HASHER.band_hashes(truncated)).any(axis=1).mean() >= 0.99
    assert len(np.unique(bands)) == bands.size


def test_sign_skips_blank_lines_and_accepts_arbitrary_bytes():
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [b"", b"one\n \t\r\n\xff\xfe\n\none", b"\n", b"\0"]
    signature_rows = rows(
        HASHER.sign([pa.record_batch({"doc": range(4), "text": texts})])
    )
    assert [(row["doc"], row["line_no"]) for row in signature_rows] == [
        (1, 0),
        (1, 2),
        (1, 4),
        (3, 0),
    ]
    assert (
        len({(row["digest0"], row["digest1"], *row["bands"]) for row in signature_rows})
        == 3
    )
    assert not rows(HASHER.sign([pa.record_batch({"doc": [0], "text": [b" \n"]})]))
