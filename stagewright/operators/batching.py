"""Split rows into size-limited batches without a global sort or collect."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from stagewright.functions.rendering import UpsertStatement, sql_tuple
from stagewright.session import get_shuffle_partitions

# Number of low bits `monotonically_increasing_id` uses for a row's position within its partition.
_POSITION_BITS = 33


def batch_number(batch_size: int) -> Column:
    """Assign one number to every `batch_size` consecutive rows within a partition.

    Numbers increase across partitions. Sort within partitions first so that task retries produce
    the same numbers.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one row")
    row_id = monotonically_increasing_id()
    partition_start_id = shiftleft(spark_partition_id().cast("long"), _POSITION_BITS)
    return partition_start_id + floor((row_id - partition_start_id) / batch_size)


def batch_rows(df: DataFrame, batch_size: int) -> DataFrame:
    """Group rows into batches with a `batch_no` and a `rows` array of at most `batch_size` rows.

    Each partition has at most one partial batch, and the partition count is capped at the minimum
    number of batches needed, so at most twice that minimum is produced. `df` is evaluated twice.
    """
    batch_no = batch_number(batch_size).alias("batch_no")
    num_partitions = min(
        math.ceil(df.count() / batch_size), get_shuffle_partitions(df.sparkSession)
    )
    partitioned_df = df.repartition(max(num_partitions, 1)).sortWithinPartitions(
        *df.columns
    )
    numbered_df = partitioned_df.select(batch_no, struct("*").alias("row"))
    return numbered_df.groupBy("batch_no").agg(
        sort_array(collect_list("row")).alias("rows")
    )


def render_upserts(
    df: DataFrame, columns: Sequence[str], statement: UpsertStatement, batch_size: int
) -> DataFrame:
    """Render one upsert per batch as `batch_id`, `statement` and `rows` (each with `sql_tuple`)."""
    batches = batch_rows(df.withColumn("sql_tuple", sql_tuple(columns)), batch_size)
    return batches.select(
        col("batch_no").cast("string").alias("batch_id"),
        statement.render(col("rows.sql_tuple")).alias("statement"),
        "rows",
    )


def join_strings(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    separator: str,
    /,
    piece_rows: int,
    **aggregates: Column,
) -> DataFrame:
    """Concatenate each key's non-null strings with `separator`, in chunks of at most `piece_rows`.

    Returns the keys, `piece_no`, `text` and any extra `aggregates` for each chunk. Concatenate a
    key's chunks with the same separator to get its full text.
    """
    sorted_df = df.sortWithinPartitions(*keys, column)
    text = array_join(sort_array(collect_list(column)), separator).alias("text")
    return (
        sorted_df.withColumn("piece_no", batch_number(piece_rows))
        .groupBy(*keys, "piece_no")
        .agg(text, *[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
