"""Window functions and ordered aggregations for skewed groups that may not fit in one task.

A window or `collect_list` sends an entire group to one task. This module splits large groups into
consecutive blocks, processes each block separately, and carries state across blocks with one
summary row per block. Small groups are not split and cost no more than a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
)

from stagewright.operators.batching import batch_number
from stagewright.operators.filters import all_of
from stagewright.sources.scratch import materialise, materialise_with_counts

BLOCK_COL = "_block"
BLOCK_ROWS = 100_000
_CARRY_COL = "_carried"
_MAX_BROADCAST_KEYS = 10_000


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window partitioned by `keys` (including nulls), in ascending `order`."""

    keys: Sequence[str]
    order: Sequence[str]
    block_rows: int = BLOCK_ROWS

    def split(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COL`: null for small groups, an increasing block ID for large ones.

        The other methods require this column. The result may be filtered or given extra columns
        before it is passed to them.
        """
        group_sizes = df.groupBy(*self.keys).agg(count("*").alias("_rows"))
        skewed_keys = group_sizes.filter(col("_rows") > self.block_rows).drop("_rows")
        skewed_keys, counts = materialise_with_counts(skewed_keys, groups=lit(True))
        null_block_id = lit(None).cast("long")
        if not counts["groups"]:
            return df.withColumn(BLOCK_COL, null_block_id)
        if counts["groups"] <= _MAX_BROADCAST_KEYS:
            skewed_keys = broadcast(skewed_keys)
        # Break ties by source partition ID so that duplicate rows also spread across tasks.
        sorted_df = (
            _join_null_safe(df, skewed_keys, self.keys, "left_semi")
            .withColumn(BLOCK_COL, spark_partition_id())
            .orderBy(*self.keys, *self.order, BLOCK_COL)
        )
        blocks = materialise(
            sorted_df.withColumn(BLOCK_COL, batch_number(self.block_rows))
        )
        small_groups = _join_null_safe(df, skewed_keys, self.keys, "left_anti")
        return small_groups.withColumn(BLOCK_COL, null_block_id).unionByName(blocks)

    def running_total(
        self, blocks: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the per-group cumulative sum of a non-null `value`, including the current row."""
        preceding_blocks = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._carry(
            blocks, F.sum(value), lambda summary: F.sum(summary).over(preceding_blocks)
        )
        running_sum = F.sum(value).over(running_window) + coalesce(_CARRY_COL, lit(0))
        return df.withColumn(output_col, running_sum).drop(_CARRY_COL)

    def previous(self, blocks: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the lag of a non-null `value`. The result is null for a group's first row."""
        last_value = max_by(value, struct(*self.order))
        return self._neighbour(blocks, value, output_col, lag, last_value)

    def following(self, blocks: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the lead of a non-null `value`. The result is null for a group's last row."""
        first_value = min_by(value, struct(*self.order))
        return self._neighbour(blocks, value, output_col, lead, first_value)

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COL)

    def _neighbour(
        self,
        blocks: DataFrame,
        value: Column,
        output_col: str,
        offset_fn: Callable[[Column], Column],
        boundary_agg: Column,
    ) -> DataFrame:
        df = self._carry(
            blocks,
            boundary_agg,
            lambda summary: offset_fn(summary).over(self._across_blocks),
        )
        adjacent_value = coalesce(offset_fn(value).over(self._within_block), _CARRY_COL)
        return df.withColumn(output_col, adjacent_value).drop(_CARRY_COL)

    def _carry(
        self,
        blocks: DataFrame,
        block_agg: Column,
        window_fn: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate large groups by block, apply `window_fn` across blocks and join it back."""
        block_keys = [*self.keys, BLOCK_COL]
        summaries = (
            blocks.filter(isnotnull(BLOCK_COL))
            .groupBy(block_keys)
            .agg(block_agg.alias(_CARRY_COL))
        )
        carry_df = summaries.withColumn(_CARRY_COL, window_fn(col(_CARRY_COL)))
        return _join_null_safe(blocks, carry_df, block_keys, "left")


def collect_by_key(
    df: DataFrame, groups: OrderedGroups, item: Column, output_col: str
) -> DataFrame:
    """Collect each group's items into ordered arrays of at most `groups.block_rows` items per row.

    `part_no` is 0 for a group that fits in one row, and positive and increasing otherwise.
    """
    items = sort_array(collect_list(struct(*groups.order, item.alias("_item"))))[
        "_item"
    ]
    part_no = coalesce(col(BLOCK_COL) + 1, lit(0)).alias("part_no")
    return groups.split(df).groupBy(*groups.keys, part_no).agg(items.alias(output_col))


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
