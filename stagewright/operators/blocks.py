"""Process files in blocks so that no single value or task has to hold an entire file.

A *block* is a row with `path`, `modified_ts`, the file's `length`, and the `content` starting at
`offset`. An empty file is represented by one empty block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from stagewright.operators.joins import enrich
from stagewright.sources.scratch import Workspace

MAX_RECORD_BYTES = 256 * 1024 * 1024
_PART_COLUMNS = ["path", "modified_ts", "records_before", "is_last", "content"]


def files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert each file to a single block."""
    length = octet_length("content").cast("long").alias("length")
    offset = lit(0).cast("long").alias("offset")
    return files.select("path", "modified_ts", length, offset, "content")


def align_blocks(
    blocks: DataFrame,
    delimiter: str,
    workspace: Workspace,
    longest: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Align materialised blocks to the record boundaries marked by a single-byte delimiter.

    Returns *parts* with `path`, `modified_ts`, `records_before` (the number of preceding records),
    `is_last` and `content` (complete records separated by the delimiter). Only records at block
    boundaries are shuffled. If one of these exceeds `longest` bytes, its content is null.
    """
    is_whole_file = octet_length("content") == col("length")
    whole_files = blocks.filter(is_whole_file).withColumns(
        {"records_before": lit(0).cast("long"), "is_last": lit(True)}
    )
    # Casting to string preserves every byte, and these functions search it without decoding.
    text = col("content").cast("string")
    size = octet_length("content")
    delimiter_count = (size - octet_length(replace(text, lit(delimiter)))).alias("ends")
    running_count = F.sum("ends").over(Window.partitionBy("path").orderBy("offset"))
    block_stats = blocks.filter(~is_whole_file).select(
        "path", "offset", delimiter_count
    )
    block_stats, counts = workspace.store_counting(
        block_stats.withColumn("after", running_count), blocks=lit(True)
    )
    if not counts["blocks"]:
        return whole_files.select(_PART_COLUMNS)

    head_len, tail_len = (
        octet_length(substring_index(text, delimiter, side)) for side in (1, -1)
    )
    enriched_blocks = enrich(
        blocks.filter(~is_whole_file), block_stats, ["path", "offset"]
    ).withColumns(
        {
            "head": head_len,
            "tail": tail_len,
            "closes": col("offset") + size == col("length"),
        }
    )
    head_len = col("head")
    tail_len = col("tail")
    record_offset = col("after") - col("ends")

    def build_fragment(
        records_before: Column, is_last: Column, start: Column, length: Column
    ) -> Column:
        values = records_before, is_last, substring("content", start + 1, length)
        return struct(
            [value.alias(name) for value, name in zip(values, _PART_COLUMNS[2:])]
        )

    first = build_fragment(record_offset, lit(False), lit(0), head_len)
    middle = build_fragment(
        record_offset + 1, lit(False), head_len + 1, size - head_len - tail_len - 2
    )
    last = build_fragment(col("after"), col("closes"), size - tail_len, tail_len)
    fragments = when(col("ends") > 0, array(first, last)).otherwise(array(last))
    interior_parts = enriched_blocks.filter("ends > 1").select(
        "path", "modified_ts", inline(array(middle))
    )
    boundary_parts = _reassemble_records(
        enriched_blocks.select("path", "modified_ts", "offset", inline(fragments)),
        longest,
    )
    return (
        whole_files.select(_PART_COLUMNS)
        .unionByName(interior_parts)
        .unionByName(workspace.store(boundary_parts))
    )


def _reassemble_records(fragments: DataFrame, longest: int) -> DataFrame:
    """Concatenate fragments from different blocks into one part per record."""
    record_keys = _PART_COLUMNS[:3]
    within_limit = (
        F.sum(octet_length("content")).over(Window.partitionBy(record_keys)) <= longest
    )
    sorted_fragments = sort_array(
        collect_list(when(col("fits"), struct("offset", "content")))
    )
    content = concat_ws("", sorted_fragments["content"].cast("array<string>")).cast(
        "binary"
    )
    return (
        fragments.withColumn("fits", within_limit)
        .groupBy(record_keys)
        .agg(bool_or("is_last"), when(bool_and("fits"), content))
        .toDF(*_PART_COLUMNS)
    )
