import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from stagewright.llm.mixing import MixSettings, plan_mix
from stagewright.llm.queries import MIX_SETTINGS, source_weight
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, split_words
from tests.support import assert_rows, to_multiset, session_settings

CORPUS_SCHEMA = "doc_id long, text string, source string"
SETTINGS = MixSettings(1.5, 2, block_tokens=20, blocks_per_shard=50)
SOURCE_SIZES = {"B": 1000, "a": 3000, "é": 6000, "\U0001f600": 2400, None: 5000}
# Sources with weights 5, 2, 1, 5 and 2 share a 26,100-word budget. Three reach their epoch cap.
TARGET_SIZES = {
    "B": 2000,
    "a": 6000,
    "é": 13300 / 3,
    "\U0001f600": 4800,
    None: 26600 / 3,
}


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(6)
    doc_specs = [
        (n, source)
        for source, size in SOURCE_SIZES.items()
        for n in (7, 33, 160) * (size // 200)
    ]
    return [
        (doc_id, generator.text(n), source)
        for doc_id, (n, source) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def mix(corpus, rows):
    return plan_mix(corpus(rows, CORPUS_SCHEMA), source_weight(), SETTINGS)


def test_source_targets_are_capped_and_excess_is_redistributed(mix):
    sampled_words = Counter()
    for doc in mix.documents.collect():
        assert doc.source_size == SOURCE_SIZES[doc.source]
        assert doc.target == pytest.approx(TARGET_SIZES[doc.source])
        full_epochs = int(doc.target // doc.source_size)
        assert full_epochs * doc.size <= doc.taken <= min(full_epochs + 1, 2) * doc.size
        sampled_words[doc.source] += doc.taken
    assert sampled_words == pytest.approx(TARGET_SIZES, abs=0.5)


def test_quotas_match_sainte_lague_allocation(mix):
    allocated_blocks, quotas = Counter(), Counter()
    for slot in range(sum(math.ceil(target / 20) for target in TARGET_SIZES.values())):
        # Break ties by source name, nulls first.
        sorted_sources = sorted(TARGET_SIZES, key=lambda source: source or "")
        below_target = [
            source
            for source in sorted_sources
            if 20 * allocated_blocks[source] < TARGET_SIZES[source]
        ]
        selected_source = max(
            below_target,
            key=lambda source: TARGET_SIZES[source]
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        quotas[slot // 50, selected_source] += 1
    assert_rows(mix.quotas, *[(*key, blocks) for key, blocks in quotas.items()])


def test_passages_match_source_text_and_fill_slots_contiguously(corpus, rows, mix):
    offsets_by_slot = defaultdict(list)
    for passage in mix.passages(corpus(rows, CORPUS_SCHEMA)).collect():
        words = split_words(rows[passage.doc_id][1])[passage.first_word :][
            : passage.n_words
        ]
        assert split_words(passage.text) == words
        offsets_by_slot[passage.slot] += range(
            passage.slot_offset, passage.slot_offset + len(words)
        )
    assert all(
        sorted(offsets_by_slot[n]) == list(range(len(offsets_by_slot[n])))
        for n in range(len(offsets_by_slot))
    )
    assert Counter(map(len, offsets_by_slot.values())) == {
        20: 1304,
        4433 % 20: 1,
        8867 % 20: 1,
    }


@pytest.mark.parametrize("words", [3, 900, 5000])
def test_block_size_is_independent_of_corpus_size(corpus, words):
    docs_df = corpus([(1, TextGenerator(0).text(2 * words), "only")], CORPUS_SCHEMA)
    pieces = plan_mix(docs_df, lit(1), MIX_SETTINGS).pieces.orderBy("slot").collect()
    epoch_splits = [
        divmod(size, MIX_SETTINGS.block_tokens) for size in (2 * words, words)
    ]
    assert [p.n_words for p in pieces] == [
        n for k, remainder in epoch_splits for n in [2048] * k + [remainder]
    ]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, corpus, rows, mix
):
    docs_df = corpus(rows[::-1], CORPUS_SCHEMA)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(
            plan_mix(docs_df, source_weight(), SETTINGS).pieces
        ) == to_multiset(mix.pieces)
    reseeded_mix = plan_mix(
        docs_df, source_weight(), MixSettings(1.5, 2, 20, 50, seed=1)
    )
    assert to_multiset(reseeded_mix.quotas) == to_multiset(mix.quotas)
    assert to_multiset(reseeded_mix.documents) != to_multiset(mix.documents)


def test_edge_case_rows_are_sampled_twice_when_other_source_has_null_weight(corpus):
    edge_cases = [(*row, "odd") for row in EDGE_CASE_ROWS]
    docs_df = corpus(
        [*edge_cases, (1, TextGenerator(0).text(40_000), "unwanted"), (2, "", "empty")],
        CORPUS_SCHEMA,
    )
    mixed_df = plan_mix(
        docs_df, when(col("source") != "unwanted", 1), MIX_SETTINGS
    ).documents
    expected = [(doc_id, 2 * len(split_words(text))) for doc_id, text, _ in edge_cases]
    assert_rows(mixed_df.select("doc_id", "taken"), *expected, (1, 0), (2, 0))


def test_empty_input_returns_empty_mix(corpus):
    assert_rows(
        plan_mix(corpus([], CORPUS_SCHEMA), source_weight(), MIX_SETTINGS).documents
    )
