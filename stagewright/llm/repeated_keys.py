"""Sifting the few postings whose key occurs again from the rest, with built-in functions alone.

A posting is packed into one number, its key above its id, and travels in an array with the others
of its shard. So the shuffle handles a row per task and shard, not one per posting, and sorting a
shard's numbers puts equal keys side by side. Hot keys are known to repeat and pass the shards by.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from stagewright.session import get_shuffle_partitions

POSTINGS_PER_SHARD = 250_000
# `monotonically_increasing_id` counts the rows of a partition in so many low bits.
_ROW_BITS = 33
_PROBE_EVERY = 64
_LEAST_HOT_PROBES = 4
_HOT_KEYS_PER_SHARD = 16


def find_duplicate_postings(
    items: DataFrame, shard_postings: int = POSTINGS_PER_SHARD
) -> DataFrame:
    """The `id` of every posting whose key is posted more than once, and a `key` that stands for it.

    The stored `items` have `keys`, which are 64-bit hashes, and a `monotonically_increasing_id` as
    `id`. Keys give up some bits to the ids, so very rarely two different ones count as one.
    """
    id_, key = col("id"), col("key")
    partition = shiftright(id_, _ROW_BITS)
    row = _low_bits(id_, _ROW_BITS)
    extent = items.agg(F.sum(size("keys")), F.max(partition), F.max(row)).first()
    n_postings, last_partition, last_row = (value or 0 for value in extent)
    row_bits = last_row.bit_length()
    id_bits = last_partition.bit_length() + row_bits
    # With an odd count, a key's shard depends on all of its bits.
    n_shards = (
        max(n_postings // shard_postings, get_shuffle_partitions(items.sparkSession))
        | 1
    )

    postings = items.select("id", explode_outer("keys").alias("key")).filter(
        key.isNotNull()
    )
    hot = broadcast(
        _find_hot_keys(postings, n_postings // (n_shards * _HOT_KEYS_PER_SHARD))
    )
    packed = shiftleft(key, id_bits).bitwiseOR(shiftleft(partition, row_bits) + row)
    ordinary = postings.join(hot, "key", "left_anti")
    shards = _shards(
        ordinary.select(pmod(key, n_shards).alias("shard"), packed.alias("packed"))
    )

    number = _low_bits(col("packed"), id_bits)
    repeated = _find_adjacent_duplicates(shards, id_bits).select(
        shiftleft(shiftright(number, row_bits), _ROW_BITS)
        + _low_bits(number, row_bits),
        xxhash64("shard", shiftright("packed", id_bits)),
    )
    return repeated.toDF("id", "key").unionByName(
        postings.join(hot, "key", "left_semi")
    )


def _low_bits(number: Column, count: int) -> Column:
    return number.bitwiseAND(2**count - 1)


def _find_hot_keys(postings: DataFrame, least_postings: int) -> DataFrame:
    """Keys that surely repeat, and have about `least_postings` or more.

    They only decide which way a posting takes, so it is enough to count those of some items.
    """
    probes = postings.filter(xxhash64("id") % _PROBE_EVERY == 0).groupBy("key").count()
    least = max(least_postings // _PROBE_EVERY, _LEAST_HOT_PROBES)
    return probes.filter(col("count") >= least).select("key")


def _shards(postings: DataFrame) -> DataFrame:
    return postings.groupBy("shard").agg(
        sort_array(collect_list("packed")).alias("packed")
    )


def _find_adjacent_duplicates(shards: DataFrame, id_bits: int) -> DataFrame:
    """Each `shard` and `packed` posting that has the key of the one before or after it."""
    following = F.slice("packed", 2, size("packed")).alias("following")
    pairs = shards.select("shard", inline(arrays_zip("packed", following)))
    equal = pairs.filter(
        shiftright("packed", id_bits) == shiftright("following", id_bits)
    )
    both = explode(array("packed", "following")).alias("packed")
    return equal.select("shard", both).distinct()
