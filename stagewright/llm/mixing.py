"""Mix sources to target weights by Sainte-Lague (Webster) apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed token
count; a token is a word. The mix is a sequence of slots that each hold one block. Slots are
allocated to sources by the highest quotient target / (2k + 1), so every contiguous range of the
mix, and thus every shard, approximates the target proportions. A source's last slot is truncated to
meet its target exactly. Each source's slots are then filled by seeded sampling of its blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stagewright.llm.corpus import document_key, select_keyed_texts, text_or_empty
from stagewright.llm.expressions import WORD_PATTERN, bind, concat_slice, words
from stagewright.operators.skew import splittable_join
from stagewright.session import get_shuffle_partitions
from stagewright.sources.scratch import Workspace, materialise

# Range buckets per shuffle partition for computing running totals. Does not affect results.
_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixSettings:
    """Token budget, block size and shard size of a mix.

    The mix has `budget` times the corpus token count, and uses no token more than `max_repeats`
    times. Blocks hold `block_tokens` tokens, but the last block of a source's epoch may be shorter.
    """

    budget: float = 1.0
    max_repeats: int = 1
    block_tokens: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document spans to the slots and shards of a mix.

    `documents` has one row per input row: `doc_id`, `source`, `size`, its source's `source_size`
    and `target`, and `taken`, the number of tokens sampled from it, including repeats. `quotas` has
    the number of `blocks` per `source` and `shard`. `pieces` has one row per span: `n_words` words
    of a `doc`, starting at `first_word`, placed at `slot_offset` within a `slot` of a `shard`.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return `pieces` with their `text`, sliced from the documents used to plan the mix."""
        piece = struct([name for name in self.pieces.columns if name != "doc"])
        pieces_by_doc = self.pieces.groupBy("doc").agg(
            collect_list(piece).alias("pieces")
        )
        texts = (
            select_keyed_texts(docs).dropDuplicates(["doc"]).join(pieces_by_doc, "doc")
        )

        def extract_passages(spaced_words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                text = concat_slice(
                    spaced_words, piece["first_word"], piece["n_words"], ""
                )
                return piece.withField("text", text)

            return transform("pieces", with_text)

        return texts.select(
            "doc.doc_id",
            inline(bind(words(col("text"), WORD_PATTERN + r"\s*"), extract_passages)),
        )


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents with a `source` column, deterministic for given input and settings.

    `weight` is evaluated on a table with one row per `source`, its `source_size`, and its
    zero-based `rank` by name, nulls last. The budget is split across sources by weight. Each target
    is capped at `max_repeats` times the source's size, and the excess is redistributed to the other
    sources. A source is exhausted before any of it is repeated, and contributes exactly its rounded
    target. Ties between quotients are broken by source name, nulls first.

    A null source is treated as a regular source. A null or negative weight counts as 0. Texts
    without words are never sampled, and long texts span multiple blocks. Duplicate rows each count
    towards their source's size and are sampled separately.
    """
    spark = docs.sparkSession
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    doc_sizes = materialise(
        docs.select(
            document_key(), source_key, size, monotonically_increasing_id().alias("row")
        )
    )
    block_tokens = settings.block_tokens
    with Workspace(spark) as workspace:
        sources = materialise(
            _with_targets(
                workspace.store(_compute_source_weights(doc_sizes, weight, workspace)),
                settings,
            )
        )
        block_requests = workspace.store(
            _generate_block_requests(sources, block_tokens)
        )
        slots = materialise(
            _apportion_slots(block_requests, block_tokens, settings.blocks_per_shard)
        )
        slot_blocks = slots.join(
            _sample_blocks(block_requests, settings.seed), ["origin", "turn"]
        )
        spans = _split_into_blocks(doc_sizes, block_tokens, settings.seed).join(
            slot_blocks, ["origin", "block"]
        )
        n_words = least("n_words", col("slot_tokens") - col("slot_offset"))
        pieces = materialise(spans.withColumn("n_words", n_words).filter("n_words > 0"))

    sampled_counts = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = splittable_join(doc_sizes, sources, ["origin"], "inner").join(
        sampled_counts, "row", "left"
    )
    return MixPlan(
        documents.select(
            "doc.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        ),
        slots.groupBy("shard", "origin.source").agg(count("*").alias("blocks")),
        pieces.select(
            "doc",
            "origin.source",
            "shard",
            "slot",
            "slot_offset",
            "first_word",
            "n_words",
        ),
    )


def _compute_source_weights(
    doc_sizes: DataFrame, weight: Column, workspace: Workspace
) -> DataFrame:
    """Compute each source's size and `weight`. Sources can be high-cardinality, e.g. web domains."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    name_order = [asc_nulls_last("origin.source")]
    bucketed = workspace.store(
        source_sizes.orderBy(name_order).withColumn("range", spark_partition_id())
    )
    ranked = _with_offset(bucketed, [], name_order, lit(1)).withColumnRenamed(
        "offset", "rank"
    )
    clamped_weight = greatest(weight.cast("double"), lit(0.0))
    return ranked.select("*", "origin.source").withColumn("weight", clamped_weight)


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's `target`: its weight times a shared scale factor, capped at its limit.

    Uses water-filling: the factor grows as the excess of capped sources is redistributed.
    """
    weight = col("weight")
    limit = col("source_size") * settings.max_repeats
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = limit <= weight * scale
        remaining_budget = F.sum("source_size") * settings.budget - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        n_capped, next_scale = sources.agg(
            count_if(is_capped), try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            target = least(limit, weight * scale).alias("target")
            return sources.select("origin", "source_size", target)
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def _generate_block_requests(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Generate, in parallel, one row per block required from each source, indexed by `turn`.

    `slot_tokens` is the full block size, or the remainder of the source or of its target.
    """
    n_partitions = get_shuffle_partitions(sources.sparkSession)
    size = col("source_size")
    target_tokens = F.round("target").cast("long")
    request_index = col("turn")
    n_blocks = _integer_divide(size + block_tokens - 1, block_tokens)
    partial_epoch_blocks = _integer_divide(
        target_tokens % size + block_tokens - 1, block_tokens
    )
    last_index = (
        _integer_divide(target_tokens, size) * n_blocks + partial_epoch_blocks - 1
    )
    epoch_tokens = least(
        size, target_tokens - _integer_divide(request_index, n_blocks) * size
    )
    slot_tokens = least(
        lit(block_tokens), epoch_tokens - request_index % n_blocks * block_tokens
    )
    return (
        sources.filter(target_tokens > 0)
        .withColumn(
            "lane", explode(sequence(lit(0), least(last_index, lit(n_partitions - 1))))
        )
        .repartition(n_partitions, "origin", "lane")
        .withColumn(
            "turn",
            explode(sequence("lane", last_index, lit(n_partitions).cast("long"))),
        )
        .select(
            "origin",
            "target",
            request_index,
            n_blocks.alias("blocks"),
            slot_tokens.alias("slot_tokens"),
        )
    )


def _apportion_slots(
    block_requests: DataFrame, block_tokens: int, blocks_per_shard: int
) -> DataFrame:
    """Assign each block request a `slot` and `shard`, in descending quotient order."""
    quotient = col("target") / (2 * col("turn") + 1)
    # The inverse quotient grows linearly with rank, which keeps the range buckets balanced. It
    # exceeds 1 only for a source's last request, and by a lot only for targets far below one block.
    inverse = block_tokens / (2 * quotient)
    progress = when(inverse > 1, 2 - 1 / inverse).otherwise(inverse)
    ranked = _with_offset(
        block_requests.withColumn(
            "range", floor(progress * _range_count(block_requests))
        ),
        groups=[],
        order=[quotient.desc(), "origin"],
        amount=lit(1),
    )
    shard = _integer_divide(col("offset"), blocks_per_shard).alias("shard")
    return ranked.select(
        "origin", "turn", "slot_tokens", col("offset").alias("slot"), shard
    )


def _sample_blocks(block_requests: DataFrame, seed: int) -> DataFrame:
    """Sample a `block` for each source and `turn`.

    Each epoch uses a new seeded permutation, in which the trailing partial block stays last.
    """
    n_blocks = col("blocks")
    epoch_blocks = block_requests.select(
        "origin",
        n_blocks,
        (col("turn") % n_blocks).alias("block"),
        (col("turn") - col("turn") % n_blocks).alias("first_turn"),
    )
    block_hash = xxhash64(lit(seed), "origin", "first_turn", "block")
    sort_hash = when(col("block") < n_blocks - 1, block_hash).otherwise(2**63 - 1)
    ranked = _with_shuffled_offset(
        epoch_blocks, ["origin", "first_turn"], sort_hash, ["block"], lit(1)
    )
    return ranked.select(
        "origin", "block", (col("first_turn") + col("offset")).alias("turn")
    )


def _split_into_blocks(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Split each document into one span per source `block` that it overlaps."""
    sort_hash = xxhash64(lit(seed), "doc")
    doc_offsets = _with_shuffled_offset(
        doc_sizes.filter("size > 0"), ["origin"], sort_hash, ["doc", "row"], col("size")
    )
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    block_ids = sequence(
        _integer_divide(doc_start, block_tokens),
        _integer_divide(doc_end - 1, block_tokens),
    )
    block_start = col("block") * block_tokens
    span_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", explode(block_ids)).select(
        "row",
        "doc",
        "origin",
        "block",
        (span_start - block_start).alias("slot_offset"),
        (span_start - doc_start).alias("first_word"),
        (least(doc_end, block_start + block_tokens) - span_start).alias("n_words"),
    )


def _with_shuffled_offset(
    df: DataFrame,
    groups: Sequence[str],
    sort_hash: Column,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Apply `_with_offset` ordered by a 64-bit hash, using its leading bits as the range bucket."""
    bits = math.ceil(math.log2(_range_count(df)))
    bucketed = df.withColumn("range", shiftright(sort_hash, 64 - bits))
    return _with_offset(bucketed, groups, [sort_hash, *tiebreakers], amount)


def _with_offset(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount` within each group.

    The `range` column must be non-decreasing in `order`. Rows are sorted only within their range,
    and ranges are combined through their subtotals, so no group has to fit in a single partition.
    """
    keys = [*groups, "range"]
    range_totals = df.groupBy(keys).agg(F.sum(amount).alias("amount"))
    range_offset = _preceding_sum(
        col("amount"), Window.partitionBy(*groups).orderBy("range")
    )
    local_offset = _preceding_sum(amount, Window.partitionBy(keys).orderBy(*order))
    joined = df.join(range_totals.select(*keys, range_offset.alias("before")), keys)
    return joined.withColumn("offset", col("before") + local_offset).drop(
        "before", "range"
    )


def _preceding_sum(amount: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))


def _range_count(df: DataFrame) -> int:
    return _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _integer_divide(amount: Column, divisor: Column | int) -> Column:
    return call_function("div", amount, lit(divisor))
