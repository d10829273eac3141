"""Pack rows into weight-limited batches, such as statements within a database's packet limit."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    get,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from stagewright.functions.rendering import UpsertStatement, sql_tuple
from stagewright.sources.scratch import materialise

# Each bucket is packed independently and ends with a partial batch. Aim for this many batches per
# bucket, unless that would make the bucket too large to collect into a single array value.
_BATCHES_PER_BUCKET = 64
_MAX_BUCKET_WEIGHT = 16 * 1024 * 1024


class PackedUpserts(NamedTuple):
    """Batched upsert statements, and the rows too large to fit in any statement."""

    # `statement_id`, `statement`, and its `rows` with their `sql_tuple`.
    statements: DataFrame
    # Oversized rows with their `sql_tuple` and `needed_bytes`, the size of a single-row statement.
    oversized: DataFrame


def batch_by_weight(
    df: DataFrame, weight: Column, capacity: int, max_rows: int
) -> DataFrame:
    """Pack a materialised table into batches limited by `max_rows` and total weight `capacity`.

    Returns one row per batch, with `batch_id` and a `rows` array. Rows are hashed into buckets.
    Each bucket is sorted and packed next-fit: a batch is closed only when the next row does not
    fit, so two consecutive batches could never be combined. Raises `ValueError` if a single row
    exceeds `capacity`.
    """
    row_count, total_weight, max_weight = df.agg(
        count("*"), F.sum(weight), F.max(weight)
    ).first()
    if row_count and max_weight > capacity:
        raise ValueError(
            f"a row weighs {max_weight}, and a batch holds only {capacity}"
        )
    total_weight = total_weight or 0
    min_batches = max(total_weight / max(capacity, 1), row_count / max_rows)
    num_buckets = max(
        min_batches / _BATCHES_PER_BUCKET,
        min(total_weight / _MAX_BUCKET_WEIGHT, min_batches / 4),
        1,
    )
    # Hash the partition ID too, to spread duplicate rows that come from different file splits.
    bucket_id = pmod(
        xxhash64(spark_partition_id(), struct("*")), lit(math.ceil(num_buckets))
    )
    item = struct(struct("*").alias("row"), weight.cast("long").alias("weight"))
    grouped = df.select(bucket_id.alias("lot"), item.alias("item")).groupBy("lot")
    items = col("items")

    def make_state(
        starts: Column, batch_weight: Column, packed_count: Column
    ) -> Column:
        return struct(
            starts.alias("starts"),
            batch_weight.alias("held"),
            packed_count.alias("placed"),
        )

    def add_row(acc: Column, row_weight: Column) -> Column:
        starts = acc["starts"]
        batch_weight = acc["held"] + row_weight
        packed_count = acc["placed"]
        fits = (batch_weight <= capacity) & (
            packed_count - element_at(starts, -1) < max_rows
        )
        new_batch_state = make_state(
            array_append(starts, packed_count), row_weight, packed_count + 1
        )
        return when(fits, make_state(starts, batch_weight, packed_count + 1)).otherwise(
            new_batch_state
        )

    def build_batches(final_state: Column) -> Column:
        def slice_batch(start: Column, batch_index: Column) -> Column:
            end = coalesce(
                get(final_state["starts"], batch_index + 1), final_state["placed"]
            )
            return transform(sequence(start, end - 1), lambda i: items[i]["row"])

        return transform(final_state["starts"], slice_batch)

    initial_state = make_state(array(lit(0)), lit(0).cast("long"), lit(0))
    exploded_batches = posexplode_outer(
        aggregate(items["weight"], initial_state, add_row, build_batches)
    )
    return (
        grouped.agg(sort_array(collect_list("item")).alias("items"))
        .select("lot", exploded_batches.alias("n", "rows"))
        .select(concat_ws("-", "lot", "n").alias("batch_id"), "rows")
    )


def pack_upserts(
    df: DataFrame,
    columns: Sequence[str],
    statement: UpsertStatement,
    max_bytes: int,
    max_rows: int,
) -> PackedUpserts:
    """Pack each row's `columns` into exactly one upsert statement of at most `max_bytes`.

    Rows too large for any statement are returned separately.
    """
    overhead_bytes = len((statement.head + statement.tail).encode())
    rendered_df = materialise(df.withColumn("sql_tuple", sql_tuple(columns)))
    needed_bytes = octet_length("sql_tuple").cast("long") + overhead_bytes
    # Count a trailing comma for every tuple, and add a byte of capacity since the last has none.
    weight = octet_length("sql_tuple") + 1
    capacity = max_bytes - overhead_bytes + 1
    batches_df = batch_by_weight(
        rendered_df.filter(needed_bytes <= max_bytes), weight, capacity, max_rows
    )
    statements_df = materialise(batches_df).select(
        col("batch_id").alias("statement_id"),
        statement.render(col("rows.sql_tuple")).alias("statement"),
        "rows",
    )
    return PackedUpserts(
        statements_df,
        rendered_df.filter(needed_bytes > max_bytes).withColumn(
            "needed_bytes", needed_bytes
        ),
    )
