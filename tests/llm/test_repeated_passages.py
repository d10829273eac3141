import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm.repeated_passages import remove_repeated_passages
from stagewright.llm.suffix_arrays import (
    compute_anchor_runs,
    longest_previous_factors,
    previous_smaller_indexes,
)
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, sort_distinct_by_id
from tests.support import assert_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from(b"a\x00\xff"), min_size=12, max_size=80
).map(bytes)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc in sort_distinct_by_id(rows):
        data = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc] = doc[0], len(data), spans, retained
    return [results[row] for row in rows]


@pytest.mark.parametrize("length, most_suffixes", [(100, 250_000), (100, 40), (6, 3)])
def test_removed_bytes_match_brute_force(corpus, length, most_suffixes):
    generator = TextGenerator(4)
    passage = generator.text(60)
    header = generator.text(12)
    long_text = generator.text(7000)
    texts = [
        f"{header}\n{generator.text(n)} {passage[: 80 + 5 * n]}{generator.text(9)}"
        for n in range(30)
    ]
    texts += [
        long_text,
        generator.edited(long_text, 200),
        passage * 3,
        "z" * 99,
        "z" * 100,
        "q" * 101,
    ]
    texts += [
        "abcdefghij" * 11 + "a",
        "é" * 20_000,
        passage[:70],
        passage[70:],
        "\x00" * 130,
    ]
    generator.random.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    result_df = remove_repeated_passages(corpus(rows), length, most_suffixes)
    assert_rows(result_df.drop("doc"), *brute_force(rows, length))


def test_empty_input_returns_no_rows(corpus):
    assert_rows(remove_repeated_passages(corpus([])))


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), unique=True, min_size=1))
def test_previous_smaller_indexes_match_brute_force(values):
    expected = [
        max(
            (prev_index for prev_index in range(n) if values[prev_index] < value),
            default=-1,
        )
        for n, value in enumerate(values)
    ]
    assert previous_smaller_indexes(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(data, depth):
    suffixes = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    expected = [
        max(
            (len(os.path.commonprefix([suffix, other])) for other in suffixes[:n]),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    starts = np.arange(len(suffixes))
    factors = longest_previous_factors(np.frombuffer(data, np.uint8), starts, depth)
    assert factors.tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 4), st.integers(0, 5))
def test_repeated_substrings_share_a_recurring_anchor(data, ngram_size, extra_length):
    length, first_seen = ngram_size + extra_length, {}
    for run, (anchor, run_start, count, recurs) in enumerate(
        zip(*compute_anchor_runs(data, length, ngram_size))
    ):
        for start in range(run_start, run_start + count):
            first_match = first_seen.setdefault(
                data[start : start + length], (anchor, run, start)
            )
            assert first_match[0] == anchor
            assert first_match[1] != run or first_match[2] == start or recurs
