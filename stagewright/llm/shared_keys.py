"""Find postings with duplicate keys in data where most keys are unique.

Postings are packed by shard, so the shuffle handles one row per batch and shard instead of one per
posting. A key duplicated within a batch is already known to be shared. Only one of its postings
goes to the key's shard; the rest are salted by id to prevent skew from hot keys.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagewright.llm.batches import find_run_bounds

POSTINGS_PER_SHARD = 250_000
_POSTING_DTYPE = np.dtype([("id", "<i8"), ("key", "<i8"), ("is_shared", "?")])


def find_shared_postings(
    items: DataFrame, n_postings: int, shard_postings: int = POSTINGS_PER_SHARD
) -> DataFrame:
    """Return the `id` and `key` of every posting whose key occurs more than once.

    `items` has an `id` and `keys`, an array of non-null 64-bit hashes. It must be materialised so
    that a retried task reads the same batches. `n_postings` only determines the number of shards.
    """
    n_shards = n_postings // shard_postings + 1

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_postings(batch, n_shards) for batch in batches)

    packed = items.select("id", "keys").mapInArrow(
        pack_batches, "shard long, postings binary"
    )
    return packed.groupBy("shard").applyInArrow(
        _filter_shared_postings, "id long, key long"
    )


def _pack_postings(batch: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    keys = batch["keys"].flatten().to_numpy()
    ids = np.repeat(batch["id"].to_numpy(), batch["keys"].value_lengths().to_numpy())
    is_shared = _duplicate_mask(keys)
    shared_indexes = np.flatnonzero(is_shared)
    needs_salt = is_shared.copy()
    needs_salt[
        shared_indexes[np.unique(keys[shared_indexes], return_index=True)[1]]
    ] = False
    postings = np.rec.fromarrays([ids, keys, is_shared], _POSTING_DTYPE).view(
        np.ndarray
    )
    shards = (keys + ids * needs_salt) % n_shards
    order = shards.argsort()
    runs = [order[start:end] for start, end in find_run_bounds(shards[order])]
    return pa.record_batch(
        {
            "shard": pa.array([shards[run[0]] for run in runs], pa.int64()),
            "postings": pa.array(
                [postings.take(run).tobytes() for run in runs], pa.binary()
            ),
        }
    )


def _filter_shared_postings(shard: pa.Table) -> pa.Table:
    postings = np.frombuffer(b"".join(shard["postings"].to_pylist()), _POSTING_DTYPE)
    shared = postings[postings["is_shared"] | _duplicate_mask(postings["key"].copy())]
    return pa.table({name: shared[name].copy() for name in ("id", "key")})


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = keys.argsort()
    sorted_keys = keys[order]
    match_indexes = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[match_indexes]] = is_duplicate[order[match_indexes + 1]] = True
    return is_duplicate
