import random
from collections import Counter

import pyarrow as pa

from stagewright.llm.shared_keys import _pack_postings, find_shared_postings
from tests.support import assert_rows

HOT_KEY = -(2**63)


def make_items_with_hot_key(count):
    rng = random.Random(5)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(4 * count)]
    return [
        (n, rng.choices(keys, k=n % 4) + [HOT_KEY] * (n % 3 == 0)) for n in range(count)
    ]


def test_returns_only_postings_with_duplicate_keys(spark):
    items = make_items_with_hot_key(3000)
    postings = [(n, key) for n, keys in items for key in keys]
    key_counts = Counter(key for _, key in postings)

    df = spark.createDataFrame(items, "id long, keys array<long>")
    shared_df = find_shared_postings(df, len(postings), shard_postings=300)
    assert_rows(shared_df, *[(n, key) for n, key in postings if key_counts[key] > 1])
    assert_rows(find_shared_postings(df.filter("size(keys) = 0"), 0))


def test_hot_key_is_distributed_across_all_shards():
    ids, keys = zip(*make_items_with_hot_key(30_000))
    packed = _pack_postings(
        pa.record_batch({"id": list(ids), "keys": list(keys)}), n_shards=50
    )
    shard_sizes = [len(postings) for postings in packed["postings"].to_pylist()]
    assert len(shard_sizes) == 50
    assert max(shard_sizes) < 1.3 * min(shard_sizes)
