import random
from collections import defaultdict

from pyspark.sql import functions as F

from stagewright.llm import repeated_keys
from stagewright.llm.repeated_keys import find_duplicate_postings
from tests.support import assert_rows

KEYS_SCHEMA = "id long, keys array<long>"


def groups(postings):
    ids_by_key = defaultdict(list)
    for id_, key in postings:
        ids_by_key[key].append(id_)
    return sorted(sorted(ids) for ids in ids_by_key.values())


def test_finds_all_duplicate_postings_without_hot_key_skew(frame, monkeypatch):
    shard_sizes = []
    original_shards = repeated_keys._shards

    def spy_shards(postings_df):
        shards_df = original_shards(postings_df)
        shard_sizes.extend(
            size for (size,) in shards_df.select(F.size("packed")).collect()
        )
        return shards_df

    monkeypatch.setattr(repeated_keys, "_shards", spy_shards)
    rng = random.Random(0)
    hot_key, *keys = [rng.getrandbits(64) - 2**63 for _ in range(10_000)]
    items = [
        ((n % 5 << 33) + n // 5, [hot_key, *rng.sample(keys, 3)]) for n in range(3000)
    ]
    duplicates_df = find_duplicate_postings(
        frame(KEYS_SCHEMA, *items).repartition(3), shard_postings=200
    )
    expected = groups((id_, key) for id_, item_keys in items for key in item_keys)
    assert groups(duplicates_df.collect()) == [ids for ids in expected if len(ids) > 1]
    assert max(shard_sizes) < 400


def test_empty_or_single_item_input_returns_no_postings(frame):
    assert_rows(find_duplicate_postings(frame(KEYS_SCHEMA)))
    assert_rows(
        find_duplicate_postings(frame(KEYS_SCHEMA, (0, [-(2**63), 0, 2**63 - 1])))
    )
