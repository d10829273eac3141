from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stagewright.llm.packing import (
    PackSettings,
    TournamentTree,
    first_fit_decreasing,
    pack_documents,
    explode_sequence_pieces,
)
from stagewright.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from stagewright.llm.text_encoder import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator
from tests.support import assert_rows, to_multiset, session_settings

SETTINGS = PackSettings(max_tokens=96, end_id=7, pad_id=9, group_bytes=20_000)
# Fragments that exercise the special cases of the pre-tokenizer regex.
TEXT_FRAGMENTS = [
    *"ab Z1'.,\n\r\t\x0b\x1c\x00\x85\xa0é😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(12)
    texts = [generator.text(generator.random.randint(1, 60)) for _ in range(500)]
    return [
        *enumerate([*texts, generator.text(30_000), " a" * 95, " a" * 96]),
        *EDGE_CASE_ROWS,
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda n: (-sizes[n], n)):
        candidate_bins = [
            bin_items
            for bin_items in bins
            if sum(sizes[n] for n in bin_items) + sizes[item] <= 20
        ]
        candidate_bins[0].append(item) if candidate_bins else bins.append([item])
    assert first_fit_decreasing(sizes, 20) == bins


def test_raises_when_item_exceeds_bin_capacity():
    with pytest.raises(ValueError, match="no bin has room"):
        TournamentTree(bins=4, capacity=10).place(11)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_fragment_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        sliced_array = pa.array(["skipped", *texts])[1:]
        assert [ids.tolist() for ids in encoder.encode(sliced_array)] == expected

    assert_token_ids_match()


def test_latin_character_encoding_matches_reference_tokenizer(encoder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    texts = [f"{chr(n)} wo{chr(n)}rd" for n in range(0x300)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_packs_every_token_once_with_no_gaps_and_low_padding(corpus, encoder, rows):
    sequences_df = pack_documents(
        corpus(rows).selectExpr("*", "0 AS draw"), encoder, SETTINGS
    )
    packed_rows = sequences_df.collect()
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    assert len({row.sequence_id >> 32 for row in packed_rows}) > 5
    for row in packed_rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        padding = (
            0 if end_offsets[-1] in (1, 2, 4, 8, 16, 32, 64) else 96 - end_offsets[-1]
        )
        assert row.n_tokens == end_offsets[-1] <= 96
        assert (
            np.frombuffer(row.ids, TOKEN_ID_DTYPE)[row.n_tokens :].tolist()
            == [9] * padding
        )
    assert sum(row.n_tokens for row in packed_rows) > 0.98 * 96 * len(packed_rows)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7],
            TOKEN_ID_DTYPE,
        )
        expected += [
            (doc_id, n, len(ids), ids[n:][:96].tobytes())
            for n in range(0, len(ids), 96)
        ]
    pieces_df = explode_sequence_pieces(sequences_df).select(
        "doc_id", "start", "doc_tokens", "ids"
    )
    assert_rows(pieces_df, *expected)


def test_sequences_depend_on_seed_but_not_row_order_or_partitioning(
    spark, corpus, encoder, rows
):
    def pack_rows(rows, seed):
        return to_multiset(
            pack_documents(
                corpus(rows), encoder, PackSettings(group_bytes=9000, seed=seed)
            )
        )

    baseline = pack_rows(rows[:200], seed=0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            pack_rows(rows[199::-1], seed=0)
            == baseline
            != pack_rows(rows[:200], seed=1)
        )


def test_duplicate_rows_are_distributed_across_groups(spark, encoder):
    docs_df = spark.range(4000, numPartitions=16).selectExpr(
        "'same' AS doc_id", "'a copy' AS text"
    )
    pieces_df = explode_sequence_pieces(
        pack_documents(docs_df, encoder, PackSettings(group_bytes=2000))
    )
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces_df.collect())
    assert group_sizes.total() == 4000
    assert max(group_sizes.values()) <= 750


def test_empty_input_returns_no_sequences(corpus, encoder):
    assert_rows(pack_documents(corpus([]), encoder))
    assert_rows(pack_documents(corpus(EDGE_CASE_ROWS).filter("false"), encoder))
