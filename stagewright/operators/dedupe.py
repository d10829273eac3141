"""Deduplicate to one row per key.

These operators use aggregates rather than windows. Partial aggregation reduces each task's rows
before the shuffle, so a skewed key costs no more than any other. Columns not listed in `order` act
as tiebreakers, which makes the results deterministic. Null keys are grouped like any other value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

_SELECTED_ROW_COL = "_chosen"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order` (nulls lowest), plus any per-key `aggregates`."""
    ranking_cols = _get_ranking_columns(rows, keys, order)
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped_df = rows.groupBy(*keys).agg(
        F.max(struct(*ranking_cols)).alias(_SELECTED_ROW_COL), *extra_aggs
    )
    return _unpack_selected_row(deduped_df, ranking_cols).select(
        *rows.columns, *aggregates
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order`, with nulls last."""
    ranking_cols = _get_ranking_columns(rows, keys, order)
    nulls_last = [expr for name in ranking_cols for expr in (isnull(name), name)]
    deduped_df = rows.groupBy(*keys).agg(
        F.min(struct(*nulls_last)).alias(_SELECTED_ROW_COL)
    )
    return _unpack_selected_row(deduped_df, ranking_cols).select(*rows.columns)


def most_complete_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's row with the fewest nulls in `columns`, breaking ties by lowest values."""
    null_count = sum(isnull(name).cast("int") for name in columns)
    deduped_df = rows.groupBy(*keys).agg(
        F.min(struct(null_count, *columns)).alias(_SELECTED_ROW_COL)
    )
    return _unpack_selected_row(deduped_df, columns).select(*keys, *columns)


def max_date_by(
    rows: DataFrame, keys: Sequence[str], timestamp_col: str, output_col: str
) -> DataFrame:
    """Return the date of the latest `timestamp_col` value for each key."""
    return rows.groupBy(*keys).agg(F.max(timestamp_col).cast("date").alias(output_col))


def _get_ranking_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys]


def _unpack_selected_row(deduped_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return deduped_df.withColumns(
        {name: col(_SELECTED_ROW_COL)[name] for name in columns}
    )
