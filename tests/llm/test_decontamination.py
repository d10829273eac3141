import re

import pytest

from stagewright.llm.decontamination import find_contamination
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, lower, split_words
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def normalise_words(text):
    return tuple(split_words(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def brute_force(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = normalise_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)

    def build_expected_row(doc_id, text):
        words, matched_ids = normalise_words(text), set()
        match_mask = bytearray(len(words))
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    match_mask[start:end] = b"x" * (end - start)
                    matched_ids |= item_ids_by_ngram[words[start:end]]
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", match_mask)
        ]
        return (
            doc_id,
            len(words),
            match_mask.count(b"x"),
            spans,
            sorted(matched_ids - {None}),
            bool(spans),
        )

    return [build_expected_row(*row) for row in rows]


@pytest.mark.parametrize(
    "most_broadcast_rows", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_finds_all_benchmark_ngram_occurrences(corpus, frame, most_broadcast_rows):
    generator = TextGenerator(10)
    template = generator.text(12)
    items = [(n, generator.text(n)) for n in range(1, 31)]
    items += [(40 + n, f"{template} {generator.text(5)}") for n in range(3)]
    items += [(50, "la " * 14), (51, None), (52, "?!")]
    items += [(None, generator.text(15)), (7, generator.text(11))]
    excerpts = [
        text.split()[offset:] for _, text in items if text for offset in (0, 1, 3)
    ]
    texts = [
        f"{generator.text(n % 7)} {', '.join(excerpt)} {generator.text(n % 3)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        "la " * 9,
        "LA-" * 300,
        f"{generator.text(30_000)} {template} and {template}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    benchmark_df = frame(ITEM_SCHEMA, *items, *items[:3])
    result_df = find_contamination(
        corpus(rows), benchmark_df, most_broadcast_rows=most_broadcast_rows
    )
    assert_rows(result_df.drop("doc"), *brute_force(rows, items))


def test_empty_benchmark_or_corpus_yields_no_contamination(corpus, frame):
    result_df = find_contamination(corpus(EDGE_CASE_ROWS), frame(ITEM_SCHEMA))
    assert_rows(result_df.drop("doc"), *brute_force(EDGE_CASE_ROWS, []))
    assert_rows(find_contamination(corpus([]), frame(ITEM_SCHEMA, (1, "an item"))))
