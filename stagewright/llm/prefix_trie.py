"""Build a trie of shared conversation prefixes using vertical bitmaps.

Conversations are range-partitioned into shards by id. Each shard maps every (position, turn) to a
bitset of the conversations containing it. During a depth-first traversal, intersecting a node's
bitset with the postings of the next position yields its children, their popcounts, and the
conversations that end there. Nodes are keyed by a digest of their path, so a plain aggregation
merges them across shards, and even a heavily shared prefix costs only one row per shard.

Subtree totals take one extra step regardless of trie depth. Each node's metrics are assigned to the
shard of its lowest conversation id, where a subtree is a contiguous range in depth-first order.

Very long conversations are split into fixed-length segments placed in different shards, so a task
holds at most one summary row per segment rather than the whole conversation.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewright.llm.corpus import text_or_empty
from stagewright.llm.turn_bitmaps import (
    DIGEST_BYTES,
    ROOT_DIGEST,
    SHARD_NODE_SCHEMA,
    ShardIndex,
    ConversationSegment,
    shards,
)
from stagewright.operators.groups import OrderedGroups
from stagewright.operators.shaping import union_all
from stagewright.operators.skew import splittable_join
from stagewright.sources.scratch import Workspace, materialise

SEGMENTS_PER_SHARD = 2048
TURNS_PER_SEGMENT = 1024
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix.

    `nodes` contains the digests `node`, `parent` and `last_turn`, and the node's `depth`. `conv_id`
    is the lowest conversation id with that prefix, and `parent_conv_id` is the same for the parent.
    `n_convs` counts conversations with the prefix, `n_ends` those ending at the node, `n_children`
    its children, and `n_leaves` the leaves in its subtree (including the node itself).
    `saved_bytes` is the number of UTF-8 bytes the subtree saves by storing each turn once per node
    instead of once per conversation.

    `ends` has one row per conversation: its `conv_id` and terminal `node`.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn in the trie's input `turns`."""
        join_keys = ["conv_id", "last_turn"]
        texts = turns.select(
            "conv_id",
            _turn_digest().alias("last_turn"),
            _role_or_empty(),
            text_or_empty(),
        )
        return self.nodes.join(texts.dropDuplicates(join_keys), join_keys, "left")

    def end_digests(self) -> DataFrame:
        """Return the SHA-256 of the sorted, comma-separated conversation ids ending at each `node`.

        The digest cannot be partially aggregated, so ids are streamed in ascending order from a
        spillable sort instead of being collected in memory.
        """
        schema = StructType.fromDDL("node binary, ends_sha256 string")
        arrow_schema = to_arrow_schema(schema)

        def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for node, rows in itertools.groupby(_rows(batches), itemgetter(0)):
                digest, separator = hashlib.sha256(), b""
                for _, conv_id in rows:
                    digest.update(b"%s%d" % (separator, conv_id))
                    separator = b","
                yield {"node": node, "ends_sha256": digest.hexdigest()}

        sorted_ends = self.ends.repartition("node").sortWithinPartitions(
            "node", "conv_id"
        )
        return sorted_ends.mapInArrow(
            lambda batches: _to_record_batches(compute_digests(batches), arrow_schema),
            schema,
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build a prefix trie from `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Each conversation is ordered by `turn`, nulls first. Rows with the same `turn` are all kept and
    ordered by content digest. A null role or text is treated as empty. Texts are compared by a
    digest of their full content, so no text is shuffled. Rows with a null `conv_id` are dropped.
    `conv_ids` may list additional conversations without turns, which end at the root. With no
    conversations the trie has no nodes, not even a root. `segments_per_shard` and
    `turns_per_segment` bound task memory and do not affect the metrics.
    """
    conv_id = col("conv_id").cast("long").alias("conv_id")
    n_bytes = octet_length(text_or_empty()).alias("n_bytes")
    hashed_turns = turns.select(
        conv_id, "turn", _turn_digest().alias("digest"), n_bytes
    )
    if conv_ids is not None:
        hashed_turns = hashed_turns.unionByName(
            conv_ids.select(conv_id), allowMissingColumns=True
        )
    schema = StructType.fromDDL(SHARD_NODE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_shards = shards(
            itertools.starmap(ConversationSegment, _rows(batches)), segments_per_shard
        )
        node_rows = (
            node for shard in segment_shards for node in ShardIndex(shard).nodes()
        )
        return _to_record_batches(node_rows, arrow_schema)

    with Workspace(turns.sparkSession) as workspace:
        segments = _strands(
            workspace.store(hashed_turns.where(isnotnull("conv_id"))),
            turns_per_segment,
            workspace,
        )
        sorted_segments = (
            segments.repartitionByRange("depth", "conv_id")
            .sortWithinPartitions("depth", "conv_id")
            .withColumn("number", monotonically_increasing_id())
        )
        shard_nodes = materialise(
            sorted_segments.select(*ConversationSegment._fields).mapInArrow(
                index_shards, schema
            )
        )
        merged_nodes = workspace.store(_merge_shard_nodes(shard_nodes))
        parents = merged_nodes.select("node", "conv_id").toDF(
            "parent", "parent_conv_id"
        )
        nodes = splittable_join(merged_nodes, parents, ["parent"], "left").drop(
            "shard", "entered"
        )
        totals = _compute_subtree_totals(shard_nodes, merged_nodes, turns_per_segment)
        nodes = materialise(nodes.join(totals, "node").drop("n_bytes"))
    return PrefixTrie(
        nodes, shard_nodes.select("node", explode("ends").alias("conv_id"))
    )


def _strands(
    hashed_turns: DataFrame, turns_per_segment: int, workspace: Workspace
) -> DataFrame:
    """Split conversations into rows with every `ConversationSegment` field except `number`.

    A node on a segment boundary is keyed by the XOR of all preceding segment hashes, which can be
    computed without traversing those segments.
    """
    ordered_groups = OrderedGroups(["conv_id"], ["turn", "digest"])
    is_turn = isnotnull("digest")
    numbered_turns = ordered_groups.running_total(
        ordered_groups.split(hashed_turns), is_turn.cast("long"), "place"
    )
    sorted_turns = sort_array(
        collect_list(when(is_turn, struct("place", "digest", "n_bytes")))
    )
    depth = _segment_start_depth(greatest("place", lit(1)), turns_per_segment)
    segments = workspace.store(
        numbered_turns.groupBy("conv_id", depth).agg(
            sorted_turns["digest"].alias("turns"),
            sorted_turns["n_bytes"].alias("sizes"),
        )
    )

    depth_window = Window.partitionBy("conv_id").orderBy("depth")
    hashes = {f"hash{seed}": xxhash64(lit(seed), "depth", "turns") for seed in range(2)}
    cumulative_hashes = [
        lpad(F.hex(bit_xor(name).over(depth_window)), 16, "0") for name in hashes
    ]
    boundaries = (
        segments.withColumns({**hashes, "is_full": size("turns") == turns_per_segment})
        .where("is_full OR depth > 0")
        .withColumn("end", when(col("is_full"), unhex(concat(*cumulative_hashes))))
        .withColumn("start", lag("end").over(depth_window))
        .withColumn("goes_on", lead("depth").over(depth_window).isNotNull())
        .select("conv_id", "depth", "start", "end", "goes_on")
    )
    joined = segments.join(workspace.store(boundaries), ["conv_id", "depth"], "left")
    return joined.fillna({"goes_on": False}).withColumn(
        "start", coalesce("start", lit(ROOT_DIGEST))
    )


def _segment_start_depth(depth: Column, turns_per_segment: int) -> Column:
    """Return the start depth of the segment leading to a non-root node at `depth`."""
    return (depth - 1 - (depth - 1) % turns_per_segment).alias("depth")


def _merge_shard_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Aggregate to one row per node, taking `shard` and `entered` from its lowest `conv_id`."""
    return shard_nodes.groupBy("node", "parent", "depth", "last_turn", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(size("ends")).alias("n_ends"),
        *[min_by(name, "conv_id").alias(name) for name in ("shard", "entered")],
    )


def _compute_subtree_totals(
    shard_nodes: DataFrame, merged_nodes: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Compute `n_children`, `n_leaves` and `saved_bytes` for each `node`.

    A shard's contribution to a subtree is its running total at exit minus its running total at
    entry. Metrics from a conversation's later segments are added at the end of each earlier one.
    """
    metrics = {
        "n_leaves": (col("n_ends") == col("n_convs")).cast("long"),
        "saved_bytes": (col("n_convs") - 1) * col("n_bytes"),
    }
    node_metrics = merged_nodes.withColumns(metrics)
    by_segment = node_metrics.where(col("depth") > turns_per_segment).groupBy(
        "conv_id", _segment_start_depth(col("depth"), turns_per_segment)
    )
    reverse_depth_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    continuation_metrics = (
        shard_nodes.select(
            "shard", "entered", "depth", explode("onward").alias("conv_id")
        )
        .join(
            by_segment.agg(*[F.sum(name).alias(name) for name in metrics]),
            ["conv_id", "depth"],
            "left",
        )
        .withColumns({name: F.sum(name).over(reverse_depth_window) for name in metrics})
    )
    metric_events = [
        df.select("shard", col("entered").alias("at"), *metrics)
        for df in (node_metrics, continuation_metrics)
    ]
    subtree_bounds = stack(lit(2), "entered", lit(-1), "left", lit(1)).alias(
        "at", "sign"
    )
    events = union_all(
        [shard_nodes.select("shard", "node", subtree_bounds), *metric_events]
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    contributions = events.select(
        "node",
        *[
            (col("sign") * F.sum(name).over(preceding_window)).alias(name)
            for name in metrics
        ],
    )
    children = merged_nodes.select(
        col("parent").alias("node"), lit(1).alias("n_children")
    )
    return (
        union_all([contributions, children])
        .where(isnotnull("node"))
        .groupBy("node")
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_children", *metrics)
            ]
        )
    )


def _role_or_empty() -> Column:
    return coalesce("role", lit("")).alias("role")


def _turn_digest() -> Column:
    """Hash a turn's role and text, length-prefixing the role to keep the encoding unambiguous."""
    content = concat_ws(
        ":", octet_length(_role_or_empty()), _role_or_empty(), text_or_empty()
    )
    return substring(unhex(sha2(content, 256)), 1, DIGEST_BYTES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, pa.struct(schema)))
