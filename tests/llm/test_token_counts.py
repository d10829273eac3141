import base64

from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm.token_counts import WordPieceCounter, Vocabulary, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, split_words
from tests.support import assert_rows

VOCABULARIES = st.frozensets(
    st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=25
)


def count_tokens_greedy(word, vocabulary):
    """Count tokens by greedy longest match, returning 0 if the word cannot be tokenized."""
    pieces, offset, count = vocabulary.starting, 0, 0
    while offset < len(word):
        lengths = range(min(9, len(word) - offset), 0, -1)
        match_length = next(
            (n for n in lengths if word[offset : offset + n] in pieces), 0
        )
        if not match_length:
            return 0
        pieces, offset, count = vocabulary.continuing, offset + match_length, count + 1
    return count


@settings(deadline=None, max_examples=500)
@given(
    VOCABULARIES, VOCABULARIES, st.text("abc", min_size=1, max_size=12).map(str.encode)
)
def test_word_piece_counter_matches_greedy_tokenization(
    start_pieces, continuation_pieces, word
):
    vocabulary = Vocabulary(start_pieces, continuation_pieces)
    assert WordPieceCounter(vocabulary).count(word) == count_tokens_greedy(
        word, vocabulary
    )


def test_counts_tokens_in_full_documents_including_edge_cases(corpus):
    generator = TextGenerator(9)
    pieces = {
        word[:n].encode() for word in generator.text(500).split() for n in (1, 3, 4)
    }
    vocabulary = Vocabulary(frozenset(pieces), frozenset(pieces - {b"q"}))
    rows = [
        *[(n, generator.text(n)) for n in range(40)],
        (50, "a" * 200_000),
        *EDGE_CASE_ROWS,
    ]

    def make_expected_row(doc_id, text):
        counts = [
            count_tokens_greedy(word.encode(), vocabulary) for word in split_words(text)
        ]
        return doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)

    assert_rows(
        count_tokens(corpus(rows), vocabulary),
        *[make_expected_row(*row) for row in rows],
    )
    assert_rows(count_tokens(corpus([(1, None)]), vocabulary), (1, 0, 0, 0))
    assert_rows(count_tokens(corpus([]), vocabulary))


def test_loads_vocabulary_from_word_piece_and_rank_files(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##able\n##s\n")
    vocabulary = Vocabulary.from_word_pieces(tmp_path / "pieces.txt")
    assert vocabulary == Vocabulary({b"un"}, {b"able", b"s"})

    ranks = [
        b"%s %d" % (base64.b64encode(t), n)
        for n, t in enumerate([b"s", b" un", b"able"])
    ]
    (tmp_path / "ranks").write_bytes(b"\n".join(ranks))
    assert Vocabulary.from_ranks(tmp_path / "ranks") == Vocabulary(
        {b"un", b"s"}, {b"able", b"s"}
    )
