"""Exact prefix filtering for set similarity joins (Xiao et al., 2008).

Elements are ordered globally, rarest first. The overlap of two sets is bounded by the suffix of
each that starts at their first common element, so in a similar pair that element lies in a short
prefix of both. Texts that share only a template have their unique elements first, so they never
become candidates.

A posting indexes a set under one `key` of its prefix. It stores the set's `size` and its `reach`,
the maximum size of a set that it can match if this key is the first they share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
)

from stagewright.operators.skew import splittable_join

# This many leading bits of a key hold the element's log frequency; the rest come from its hash.
_FREQUENCY_BITS = 7
# Bit flags stored in `marks`. Two postings that share a flag cannot produce a new edge.
_LEADING, _SHORT_REACH = 1, 2
_ALL_MARKS = range(4)


def build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build the `postings` array for each `id` from materialised sets of distinct 64-bit `elements`.

    Elements unique to one set count towards its prefix length but are not indexed.
    """
    elements = sets.select(
        "id", F.size("elements").alias("size"), explode("elements").alias("hash")
    )
    shared_counts = elements.groupBy("hash").count().filter("count > 1")
    frequency_bits = shiftleft(floor(log2("count")), 64 - _FREQUENCY_BITS)
    key = frequency_bits.bitwiseOR(shiftrightunsigned("hash", _FREQUENCY_BITS)).alias(
        "key"
    )
    sorted_keys = (
        splittable_join(elements, shared_counts.select("hash", key), ["hash"], "inner")
        .groupBy("id", "size")
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    size = col("size").cast("long")
    n_shared = F.size("keys").cast("long")

    def build_posting(key: Column, position: Column) -> Column:
        max_combined_size = call_function(
            "div", (n_shared - position) * (100 + min_percent), lit(min_percent)
        )
        return _posting_struct(key, size, reach=max_combined_size - size)

    prefix_length = (n_shared - ceil(size * min_percent / 100) + 1).cast("int")
    postings = transform(F.slice("keys", 1, prefix_length), build_posting).alias(
        "postings"
    )
    return sorted_keys.filter(prefix_length > 0).select("id", postings)


def build_fallback_postings(keys: Column, has_prefix: Column) -> Column:
    """Build `postings` that pair any two sets sharing a key, unless both have prefix postings."""
    size = has_prefix.cast("long")
    postings = transform(keys, lambda key: _posting_struct(key, size, reach=1 - size))
    return postings.alias("postings")


def find_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that may match a set with a different `label` under their key, and add `marks`.

    The leading label for each key is that of the posting with the highest `weight`.
    """
    key_stats = postings.groupBy("key").agg(
        *_bounds_aggregates(), max_by("label", "weight").alias("leader")
    )
    key_stats = key_stats.filter(
        "first_label < last_label AND least_size <= most_reach"
    )
    flags = when(col("label") == col("leader"), _LEADING).otherwise(0)
    flags += when(col("reach") < col("size"), _SHORT_REACH).otherwise(0)
    candidates = splittable_join(postings, key_stats, ["key"], "inner")
    candidates = candidates.filter("least_size <= reach AND size <= most_reach")
    return candidates.select(*postings.drop("weight").columns, flags.alias("marks"))


def find_candidate_block_pairs(postings: DataFrame) -> DataFrame:
    """Return (`block`, `partner`) pairs with the `ids` in `block` that may form a new edge.

    The result is symmetric: each set in a similar pair is matched with the other's block. Blocks
    are joined on per-key summaries, and only where their `marks` flags are disjoint. This avoids
    self-joining a large group that is already connected or too dissimilar to match.
    """
    summaries = postings.groupBy("key", "marks", "block").agg(
        struct(_bounds_aggregates()).alias("own"), collect_list("id").alias("ids")
    )
    disjoint_flags = lit(
        [[other for other in _ALL_MARKS if not other & flags] for flags in _ALL_MARKS]
    )
    partner_summaries = (
        postings.groupBy("key", "marks", col("block").alias("partner"))
        .agg(*_bounds_aggregates())
        .withColumn("marks", explode(disjoint_flags[col("marks")]))
    )
    candidate_pairs = splittable_join(
        summaries, partner_summaries, ["key", "marks"], "inner"
    ).filter(
        "least_size <= own.most_reach AND own.least_size <= most_reach "
        "AND (own.first_label != last_label OR own.last_label != first_label)"
    )
    ids = array_distinct(flatten(collect_list("ids")))
    return candidate_pairs.groupBy("block", "partner").agg(ids.alias("ids"))


def _posting_struct(key: Column, size: Column, reach: Column) -> Column:
    return struct(key.alias("key"), size.alias("size"), reach.alias("reach"))


def _bounds_aggregates() -> list[Column]:
    return [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("label").alias("first_label"),
        F.max("label").alias("last_label"),
    ]
