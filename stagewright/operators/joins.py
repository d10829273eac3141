"""Equi-joins whose left side may be heavily skewed. Null join keys never match.

`lookup`, `matched` and `anti_join` are intended for materialised tables, and salt hot keys if
adaptive skew join handling is disabled. `enrich` salts only on request, since its input is often a
derived DataFrame that is expensive to recompute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stagewright.operators.buckets import bucket_aware_join
from stagewright.operators.dedupe import first_per_key, latest_per_key
from stagewright.operators.rules import classify
from stagewright.operators.shaping import union_all
from stagewright.operators.skew import balanced_join, splittable_join
from stagewright.sources.scratch import Workspace

MATCH_COL = "_match"


def enrich(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], salt: bool = False
) -> DataFrame:
    """Left join a dimension. Unmatched rows get nulls; duplicate dimension keys fan out rows."""
    join_fn = balanced_join if salt else splittable_join
    return join_fn(df, dimension_df, keys, "left")


def join_small_dimension(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a small dimension on unwrapped keys, so key filters push down to both scans."""
    dimension_cols = [name for name in dimension_df.columns if name not in keys]
    return df.join(dimension_df, [*keys], "left").select(*df.columns, *dimension_cols)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the matching row of `lookup_df` as the struct column `MATCH_COL`.

    Unlike `enrich`, this distinguishes an unmatched row from a match with null values, and allows
    overlapping column names.
    """
    return balanced_join(
        df, lookup_df.select(*keys, struct("*").alias(MATCH_COL)), keys, how
    )


def matched_value(column: str) -> Column:
    """Return a column of the row matched by `lookup` or a merge."""
    return col(MATCH_COL)[column]


def matched(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df` (a left semi join)."""
    return balanced_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, including rows with a null key."""
    return balanced_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def find_common_keys(
    stage_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct shared keys. If `incoming_df` is small, `stage_df` is only scanned."""
    incoming_keys_df = incoming_df.select(*keys).distinct()
    return bucket_aware_join(
        stage_df.select(*keys).distinct(), incoming_keys_df, keys, "left_semi"
    )


@dataclass(frozen=True)
class RoutedRows:
    """Incoming rows split into new and existing rows. Each subset is computed only if used."""

    incoming: DataFrame
    stage: DataFrame
    keys: Sequence[str]

    def new(self) -> DataFrame:
        """Return the rows whose key is not staged, including all duplicates of such a key."""
        return anti_join(self.incoming, self.stage, self.keys)

    def existing(self) -> DataFrame:
        """Return the rows whose key is already staged."""
        return matched(self.incoming, self.stage, self.keys)

    def marked(self) -> DataFrame:
        """Return all rows, with `MATCH_COL` true for `existing` rows and null for `new` rows."""
        staged_keys_df = (
            self.stage.select(*self.keys).distinct().withColumn(MATCH_COL, lit(True))
        )
        return enrich(self.incoming, staged_keys_df, self.keys, salt=True)

    def both(self) -> tuple[DataFrame, DataFrame]:
        """Return the `new` and `existing` rows, written to separate partitions in a single pass."""
        routed_df = Workspace(self.incoming.sparkSession).store(
            self.marked(), partition_by=MATCH_COL
        )
        return routed_df.filter(isnull(MATCH_COL)).drop(MATCH_COL), routed_df.filter(
            col(MATCH_COL)
        ).drop(MATCH_COL)


def flag_in_values(
    df: DataFrame, column: str, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to whether the value of `column` exists in the single-column `values_df`.

    The flag is never null, and the join never fans out.
    """
    lookup_df = values_df.toDF(column).distinct().withColumn(MATCH_COL, lit(True))
    return (
        enrich(df, lookup_df, [column])
        .withColumn(output_col, isnotnull(MATCH_COL))
        .drop(MATCH_COL)
    )


def flag_bridge_membership(
    df: DataFrame,
    bridge_df: DataFrame,
    members_df: DataFrame,
    key: str,
    member_key: str,
    output_col: str,
) -> DataFrame:
    """Set `output_col` to whether the bridge table links the row's `key` to any listed member."""
    memberships_df = matched(
        bridge_df.select(key, member_key), members_df, [member_key]
    )
    return flag_in_values(df, key, memberships_df.select(key), output_col)


def lookup_first_match(
    df: DataFrame, stage_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the first matching staged row, ranked by `order`, as `MATCH_COL`."""
    return lookup(df, first_per_key(stage_df, keys, order), keys)


def lookup_overwrite(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    outcome: str,
) -> DataFrame:
    """Overwrite `columns`, even with nulls, where `lookup_df` has exactly one distinct match.

    The `outcome` column is set to 'hit', 'miss' or 'ambiguous'. Rows with either of the last two
    keep their original values.
    """
    distinct_df = lookup_df.select(*keys, *columns).distinct()
    joined_df = lookup(
        df, latest_per_key(distinct_df, keys, columns, _answers=count("*")), keys
    )
    match_count = matched_value("_answers")
    joined_df = classify(
        joined_df,
        [(match_count == 1, "hit"), (match_count > 1, "ambiguous")],
        outcome,
        "miss",
    )
    updates = {
        c: when(match_count == 1, matched_value(c)).otherwise(col(c)) for c in columns
    }
    return joined_df.withColumns(updates).drop(MATCH_COL)


def reconcile_snapshots(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    carry: dict[str, str],
) -> DataFrame:
    """Join two snapshots by key, keeping unmatched rows from both.

    Each of `columns` takes the current value unless it is null. `carry` maps additional columns of
    the previous snapshot to their new names. This is a full outer join, written as an inner join
    and two anti joins because Spark cannot split skewed partitions in a full outer join.
    """
    current_df = current_df.select(*keys, *columns)
    previous_df = previous_df.select(
        *keys, *columns, *[col(old_name).alias(carry[old_name]) for old_name in carry]
    )
    matched_df = lookup(current_df, previous_df, keys, "inner").select(
        *keys,
        *[coalesce(name, matched_value(name)).alias(name) for name in columns],
        *[matched_value(name).alias(name) for name in carry.values()],
    )
    return union_all(
        [
            matched_df,
            anti_join(current_df, previous_df, keys),
            anti_join(previous_df, current_df, keys),
        ]
    )
