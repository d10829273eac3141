import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from stagewright.llm import linking
from stagewright.llm.line_duplicates import remove_duplicate_lines
from stagewright.llm.near_duplicates import group_near_duplicates
from stagewright.llm.prefix_filter import (
    find_candidate_postings,
    find_candidate_block_pairs,
    build_prefix_postings,
)
from stagewright.sources.scratch import materialise
from tests.llm.corpora import TextGenerator


@pytest.fixture
def tile_pairs(monkeypatch):
    """Record the number of candidate pairs in each tiled search that follows anchor matching."""
    pair_counts, make_tiles = [], linking._tiles

    def make_tiles_spy(*args):
        tiles_df = materialise(make_tiles(*args))
        pair_counts.append(
            tiles_df.agg(F.sum(size("left") * size("right"))).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", make_tiles_spy)
    return pair_counts


@pytest.mark.parametrize("vectorised", [False, True])
def test_templated_lines_avoid_all_pairs_comparison(corpus, tile_pairs, vectorised):
    rng = random.Random(0)
    template = "Thank you for your order, which has the reference number "
    rows = [(n, template + rng.randbytes(6).hex()) for n in range(6000)]
    result_df = remove_duplicate_lines(corpus(rows), vectorised=vectorised)
    assert result_df.filter("n_removed > 0").count() < 3000
    assert tile_pairs[0] < 3 * len(rows)


def test_templated_documents_avoid_all_pairs_comparison(corpus, tile_pairs):
    generator = TextGenerator(5)
    template = generator.text(100)
    rows = [(n, f"{template} {generator.text(15)}") for n in range(4000)]
    assert group_near_duplicates(corpus(rows)).filter("kept").count() == len(rows)
    assert tile_pairs[0] < len(rows)


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_prefix_filter_retains_both_sides_of_every_similar_pair(frame, min_percent):
    rng = random.Random(min_percent)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(14)]
    sets = [set(rng.sample(hashes, rng.randint(1, 12))) for _ in range(400)]
    sets_df = frame(
        "id long, elements array<long>", *[(n, list(s)) for n, s in enumerate(sets)]
    )
    postings_df = build_prefix_postings(sets_df, min_percent).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id) AS label",
        "id AS block",
        "-id AS weight",
        "inline(postings)",
    )
    block_pairs_df = find_candidate_block_pairs(find_candidate_postings(postings_df))
    candidate_pairs = set(block_pairs_df.select(explode("ids"), "partner").collect())
    similar_pairs = {
        (a, b)
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a != b
        and (a % 3 or b % 3)
        and 100 * len(left & right) >= min_percent * len(left | right)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert not [pair for pair in candidate_pairs if pair[0] % 3 == pair[1] % 3 == 0]
