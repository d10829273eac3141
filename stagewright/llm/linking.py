"""Similarity self-join over items that share a blocking key, without enumerating all pairs.

Each item is first compared with its anchor, the most central item it shares a key with. This
resolves a cluster of near duplicates of any size with one comparison per member. The remaining
items are compared in tiles (pairs of size-bounded blocks), and each item is sent only to the tiles
where it may have a match. For a key with few unlinked items, all of them are candidates. Items
under a hot key, such as texts generated from one template, must also pass an exact prefix filter.
The links therefore give the same connected components as comparing every pair that shares a key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stagewright.llm.prefix_filter import (
    find_candidate_postings,
    find_candidate_block_pairs,
    build_fallback_postings,
    build_prefix_postings,
)
from stagewright.operators.skew import splittable_join
from stagewright.session import get_shuffle_partitions
from stagewright.sources.scratch import Workspace

BLOCK_BYTES = 1024 * 1024
# Fixed overhead added to each item's size, which also caps the number of items per block.
_ITEM_OVERHEAD_BYTES = 4096
# Prefix filtering an item costs about as much as searching it in a few tiles, so it only pays off
# for keys that span more than this many blocks.
_HOT_KEY_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityComparator:
    """Callbacks for finding items with a Jaccard similarity of at least `min_percent`.

    `sets` maps items to their `id` and `elements`, an array of distinct 64-bit hashes.

    `search` maps tiles to links. A tile has `left` and `right` arrays of (`id`, `label`, `keys`,
    `content`) structs, and an `is_mirrored` flag that is true when both sides are the same. Items
    with the same label are already connected to the item with that id. A link pairs the `id` of a
    left item with the label (`other`) of a similar right item that shares a key. Transitively
    implied links may be omitted.

    `confirm` does the same as `search` for tiles whose right side is a single item.
    """

    min_percent: int
    sets: Callable[[DataFrame], DataFrame]
    confirm: Callable[[DataFrame], DataFrame]
    search: Callable[[DataFrame], DataFrame]


def find_similar_pairs(
    items: DataFrame,
    comparator: SimilarityComparator,
    workspace: Workspace,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (`id`, `other`) links between similar items.

    `items` must already be materialised, with an `id`, blocking `keys`, a `centrality`, the
    `content` and its approximate size in `bytes`.
    """
    anchored = workspace.store(_assign_anchors(items))
    anchor_links = workspace.store(
        comparator.confirm(_build_anchor_tiles(items, anchored, block_bytes))
    )
    labelled = anchored.join(anchor_links, "id", "left")
    labelled = labelled.withColumn("label", coalesce("other", "id")).drop("other")
    unresolved, counts = workspace.store_counting(
        _find_unresolved_items(
            labelled, crowd=_HOT_KEY_BLOCKS * block_bytes // _ITEM_OVERHEAD_BYTES
        ),
        all=lit(True),
        crowded=col("is_crowded"),
    )
    if not counts["all"]:
        return anchor_links

    postings = unresolved.select(
        "id", build_fallback_postings(col("keys"), col("is_crowded"))
    )
    if counts["crowded"]:
        hot_key_items = items.join(unresolved.filter("is_crowded"), "id", "left_semi")
        sets = workspace.store(comparator.sets(hot_key_items))
        postings = postings.union(
            workspace.store(build_prefix_postings(sets, comparator.min_percent))
        )
    is_linked_to_anchor = col("label") == col("anchor")
    grouped = unresolved.withColumn("group", xxhash64("anchor", is_linked_to_anchor))
    weight = when(is_linked_to_anchor, col("group_size")).otherwise(1).alias("weight")
    block_postings = _assign_blocks(grouped, block_bytes).join(postings, "id")
    block_postings = workspace.store(
        block_postings.select("id", "label", "block", weight, inline("postings"))
    )
    tiles = _tiles(workspace.store(find_candidate_postings(block_postings)), items)
    return anchor_links.unionByName(comparator.search(tiles))


def _assign_anchors(items: DataFrame) -> DataFrame:
    postings = items.select("id", "bytes", "centrality", explode("keys").alias("key"))
    key_leaders = postings.groupBy("key").agg(
        F.max(struct("centrality", "id")).alias("leader")
    )
    grouped_by_item = splittable_join(postings, key_leaders, ["key"], "inner").groupBy(
        "id", "bytes"
    )
    return grouped_by_item.agg(
        F.max("leader")["id"].alias("anchor"), collect_list("key").alias("keys")
    )


def _build_anchor_tiles(
    items: DataFrame, anchored: DataFrame, block_bytes: int
) -> DataFrame:
    non_anchors = anchored.filter(col("id") != col("anchor")).select(
        "id", "bytes", col("anchor").alias("group")
    )
    items = items.withColumn("label", col("id"))
    blocks = (
        items.join(
            _assign_blocks(non_anchors, block_bytes).select("id", "group", "block"),
            "id",
        )
        .groupBy("group", "block")
        .agg(collect_list(_member_struct()).alias("left"))
    )
    anchors = items.select(
        col("id").alias("group"), array(_member_struct()).alias("right")
    )
    tiles = splittable_join(blocks, anchors, ["group"], "inner")
    return tiles.select("left", "right", lit(False).alias("is_mirrored"))


def _find_unresolved_items(labelled: DataFrame, crowd: int) -> DataFrame:
    """Return the items that have unresolved keys, with those keys as `keys`.

    A key is unresolved if some pair of its items has been neither linked nor compared. `is_crowded`
    flags items with a hot key: an unresolved key with more than `crowd` distinct labels.
    """
    item_columns = ["id", "bytes", "anchor", "label"]
    postings = labelled.select(*item_columns, explode("keys").alias("key"))
    has_unlinked_item = bool_or(col("label") != col("anchor"))
    non_anchor_count = count_if(col("id") != col("anchor"))
    is_unresolved = (F.min("anchor") < F.max("anchor")) | (
        has_unlinked_item & (non_anchor_count > 1)
    )
    # Hot key detection affects only the execution strategy, so an approximate count is enough.
    label_count = approx_count_distinct("label", rsd=0.2).alias("labels")
    unresolved_keys = (
        postings.groupBy("key")
        .agg(is_unresolved.alias("is_open"), label_count)
        .filter("is_open")
    )
    return (
        splittable_join(postings, unresolved_keys, ["key"], "inner")
        .groupBy(item_columns)
        .agg(
            collect_list("key").alias("keys"),
            (F.max("labels") > crowd).alias("is_crowded"),
        )
    )


def _assign_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each `group` into blocks of about `block_bytes`, adding `block` and `group_size`."""
    block_count = ceil(F.sum(col("bytes") + _ITEM_OVERHEAD_BYTES) / block_bytes)
    counts = rows.groupBy("group").agg(
        block_count.alias("blocks"), count("*").alias("group_size")
    )
    block = xxhash64("group", pmod(xxhash64("id"), col("blocks")))
    return splittable_join(rows, counts, ["group"], "inner").withColumn("block", block)


def _tiles(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Build a tile per candidate block pair, with the items that may match in the other block."""
    blocks = (
        items.join(postings.select("id", "label", "block").distinct(), "id")
        .groupBy("block")
        .agg(collect_list(_member_struct()).alias("members"))
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    candidates = F.filter("members", lambda member: array_contains("ids", member["id"]))
    sides = [
        flatten(collect_list(expr(f"IF(block = {key}, side, NULL)")))
        for key in tile_keys
    ]
    # Comparisons dominate a tile's cost, so repartition explicitly to spread even small tiles evenly.
    return (
        splittable_join(
            find_candidate_block_pairs(postings), blocks, ["block"], "inner"
        )
        .withColumns({**tile_keys, "side": candidates})
        .select(*tile_keys, "block", "side")
        .repartition(get_shuffle_partitions(items.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(sides[0].alias("left"), sides[1].alias("right"))
        .select("left", "right", (col("low") == col("high")).alias("is_mirrored"))
    )


def _member_struct() -> Column:
    return struct("id", "label", "keys", "content")
