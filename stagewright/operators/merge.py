"""Keyed merges, as pure functions that take a target and a source and return the updated target.

The semantics follow SQL MERGE: a key containing a null never matches, and target rows are never
deleted or duplicated.

A merge uses a left join for updates and an anti join for inserts. Unlike a single full outer join,
these let Spark broadcast a small source or split a hot key on either side. A target marked with
`Buckets` on a subset of the keys is not shuffled at all. A target marked with `Slices` has no hot
keys and is shuffled only once, together with the source.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from stagewright.operators.buckets import Buckets, bucket_aware_join
from stagewright.operators.dedupe import latest_per_key, most_complete_per_key
from stagewright.operators.filters import all_of, is_complete, drop_null_keys
from stagewright.operators.joins import (
    MATCH_COL,
    RoutedRows,
    lookup,
    matched,
    matched_value,
    find_common_keys,
    anti_join,
)
from stagewright.operators.shaping import conform_to_schema, union_all
from stagewright.operators.slices import SLICE_COLUMN, Slices

_CONTENDERS = "_contenders"
_IS_SOURCE = "_is_source"
_IS_NEW = "_is_new"


class DuplicateKeyPolicy(Enum):
    """How a merge handles duplicate keys in the source."""

    FAIL = "the job fails if the key is matched; otherwise all the rows are new"
    SKIP = "matched rows stay as they are; otherwise all the rows are new"
    LATEST = "only the greatest of the rows, by a given order, counts"
    APPEND = (
        "matched rows take the greatest of the rows; otherwise all the rows are new"
    )
    NEVER = "the caller has reduced the source to one row per key"


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column],
    insert: bool = False,
    match_if: Column | None = None,
    update_if: Column | None = None,
    on_repeat: DuplicateKeyPolicy = DuplicateKeyPolicy.FAIL,
    order: Sequence[str] = (),
    known_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge `source` into `target` and return the result.

    Args:
        update: new values for matched rows. Plain column references resolve to the target; use
            `matched_value` for source columns.
        insert: whether to insert unmatched source rows. Missing columns are filled with nulls.
        match_if: a condition on the target only; rows that fail it cannot be matched.
        update_if: a condition on both sides; matched rows that fail it are left unchanged.
        order: the source columns used to rank rows for `DuplicateKeyPolicy.LATEST` and `APPEND`.
            Nulls rank lowest.
        known_keys: the source keys that have a matchable target row, if already materialised.
            Avoids scanning the target to find the inserts.
    """
    match_condition = lit(True) if match_if is None else match_if
    update_condition = lit(True) if update_if is None else update_if
    requires_unique_match = on_repeat in (
        DuplicateKeyPolicy.FAIL,
        DuplicateKeyPolicy.SKIP,
    )

    def apply_updates(joined_df: DataFrame) -> DataFrame:
        if on_repeat is DuplicateKeyPolicy.FAIL:
            joined_df = _raise_on_conflict(
                joined_df, match_condition & (matched_value(_CONTENDERS) > 1), keys
            )
        has_valid_match = (
            matched_value(_CONTENDERS) == 1
            if requires_unique_match
            else isnotnull(MATCH_COL)
        )
        should_update = all_of([has_valid_match, match_condition, update_condition])
        return joined_df.withColumns(
            {
                name: when(should_update, value).otherwise(col(name))
                for name, value in update.items()
            }
        ).drop(MATCH_COL)

    if slices := Slices.of(target, keys):
        combined_df = _match_rows_by_slice(
            slices, target, source, keys, order, match_condition, on_repeat
        )
        retained_df = combined_df.filter(~col(_IS_SOURCE) | (col(_IS_NEW) & insert))
        return conform_to_schema(apply_updates(retained_df), target.schema)

    if on_repeat is DuplicateKeyPolicy.NEVER:
        deduped_df = source.withColumn(_CONTENDERS, lit(1))
    else:
        source_count = count("*") if requires_unique_match else lit(1)
        deduped_df = latest_per_key(source, keys, order, **{_CONTENDERS: source_count})
    updated_df = apply_updates(lookup(target, deduped_df, keys))
    if not insert:
        return updated_df

    matchable_df = target.filter(match_condition)
    insert_deduped = on_repeat in (DuplicateKeyPolicy.LATEST, DuplicateKeyPolicy.NEVER)
    if known_keys is not None:
        inserts_df = anti_join(
            deduped_df if insert_deduped else source, known_keys, keys
        )
        if buckets := Buckets.of(target, keys):
            # Align with the target's buckets, or every task would write a file to every bucket.
            inserts_df = buckets.align(inserts_df)
    elif insert_deduped:
        # Both sides have one row per key, so there is no skew to handle and no extra shuffle.
        inserts_df = bucket_aware_join(
            deduped_df, matchable_df.select(*keys).distinct(), keys, "left_anti"
        )
    else:
        inserts_df = anti_join(
            source, find_common_keys(matchable_df, source, keys), keys
        )
    return updated_df.unionByName(conform_to_schema(inserts_df, target.schema))


def find_conflicting_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is duplicated in the source and exists in the target."""
    duplicate_keys_df = source.groupBy(*keys).count().filter(col("count") > 1)
    return matched(source, find_common_keys(target, duplicate_keys_df, keys), keys)


def build_source_updates(columns: Sequence[str]) -> dict[str, Column]:
    """Build update expressions that copy `columns` from the source, including nulls."""
    return {name: matched_value(name) for name in columns}


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    on_repeat: DuplicateKeyPolicy = DuplicateKeyPolicy.FAIL,
) -> DataFrame:
    """Update `columns` for existing keys and insert the unmatched source rows."""
    updates = build_source_updates(columns)
    return merge(target, source, keys, update=updates, insert=True, on_repeat=on_repeat)


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    update_if: Column | None = None,
) -> DataFrame:
    """Upsert the latest source row per key by `order`. Null keys are deduplicated like any other."""
    return merge(
        target,
        source,
        keys,
        update=build_source_updates(columns),
        insert=True,
        update_if=update_if,
        on_repeat=DuplicateKeyPolicy.LATEST,
        order=order,
    )


def upsert_partial(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert with primary key semantics, dropping source rows that have a null key."""
    return upsert_latest(
        target, drop_null_keys(source, keys), keys, update_columns, order
    )


def upsert_if_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert the latest source row per key, updating only if it is strictly newer by `order`.

    The result does not depend on how the source is batched or the order in which batches arrive.
    """
    is_newer = struct(*[matched_value(name).alias(name) for name in order]) > struct(
        *order
    )
    value_cols = [name for name in source.columns if name not in keys]
    return upsert_latest(target, source, keys, value_cols, order, update_if=is_newer)


def is_inserted_as_of(as_of: Column) -> Column:
    """Check if `insert_ts` is on or before the date of `as_of`; null if `insert_ts` is null."""
    return col("insert_ts").cast("date") <= as_of.cast("date")


def upsert_audited(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    as_of: Column,
    on_repeat: DuplicateKeyPolicy = DuplicateKeyPolicy.FAIL,
    known_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert, setting `update_ts` on every match and both `insert_ts` and `update_ts` on inserts.

    Rows with a null or future `insert_ts` cannot be matched, so their key is inserted again.
    """
    return merge(
        target,
        source.withColumns({"insert_ts": as_of, "update_ts": as_of}),
        keys,
        update=build_source_updates([*columns, "update_ts"]),
        insert=True,
        match_if=is_inserted_as_of(as_of),
        on_repeat=on_repeat,
        known_keys=known_keys,
    )


def update_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Update `columns` of matched rows from the latest source row per key, without inserting."""
    updates = build_source_updates(columns)
    return merge(
        target,
        source,
        keys,
        update=updates,
        on_repeat=DuplicateKeyPolicy.LATEST,
        order=order,
    )


def append_or_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_staged: bool = False,
) -> DataFrame:
    """Append all rows with new keys, and update existing keys from their latest source row.

    If `keep_staged` is true, existing rows are left unchanged.
    """
    common_cols = [
        name for name in source.columns if name in target.columns and name not in keys
    ]
    if Slices.of(target, keys):
        # Each task routes its own slice, so the new and existing rows need not be materialised.
        updates = {} if keep_staged else build_source_updates(common_cols)
        return merge(
            target,
            source,
            keys,
            update=updates,
            insert=True,
            on_repeat=DuplicateKeyPolicy.APPEND,
            order=order,
        )
    routing = RoutedRows(source, target, keys)
    if keep_staged:
        return target.unionByName(conform_to_schema(routing.new(), target.schema))
    inserts_df, existing_df = routing.both()
    updated_df = update_by_key(target, existing_df, keys, common_cols, order)
    return updated_df.unionByName(conform_to_schema(inserts_df, target.schema))


def backfill_from_dimension(
    target: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite `columns` from each key's most complete dimension row, keeping audit timestamps."""
    return merge(
        target,
        most_complete_per_key(dimension_df, keys, columns),
        keys,
        update=build_source_updates(columns),
    )


def update_if_greater(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    as_of: Column,
) -> DataFrame:
    """Update `column` and `update_ts` where the source value is greater. Nulls rank lowest."""
    source_value = matched_value(column)
    is_greater = source_value.isNotNull() & (
        isnull(column) | (source_value > col(column))
    )
    updates = {column: source_value, "update_ts": as_of}
    return merge(target, source, keys, update=updates, update_if=is_greater)


def refresh_column(
    target: DataFrame, derived_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Overwrite one column with values recomputed per key. Rows with a null key are unchanged."""
    return merge(
        target,
        derived_df.select(*keys, column),
        keys,
        update=build_source_updates([column]),
    )


def _match_rows_by_slice(
    slices: Slices,
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    match_condition: Column,
    on_repeat: DuplicateKeyPolicy,
) -> DataFrame:
    """Union both sides, setting `MATCH_COL` on target rows and `_IS_NEW` on rows to insert."""
    tagged_target_df = target.withColumn(_IS_SOURCE, lit(False))
    combined_df = slices.align(
        union_all([tagged_target_df, source.withColumn(_IS_SOURCE, lit(True))])
    )
    sort_cols = [
        name for name in dict.fromkeys([*order, *source.columns]) if name not in keys
    ]
    rank_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        *map(desc, [_IS_SOURCE, *sort_cols])
    )
    key_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    is_source = col(_IS_SOURCE)
    has_key = is_complete(keys)
    source_count = count_if(is_source).over(key_window)
    latest_source_row = (
        first(struct(*source.columns))
        .over(key_window)
        .withField(_CONTENDERS, source_count)
    )
    is_new = ~has_key | (count_if(~is_source & match_condition).over(key_window) == 0)
    if on_repeat is DuplicateKeyPolicy.LATEST:
        is_new &= row_number().over(rank_window) == 1
    match = when(~is_source & has_key & (source_count > 0), latest_source_row)
    return combined_df.withColumns({MATCH_COL: match, _IS_NEW: is_new})


def _raise_on_conflict(
    joined_df: DataFrame, has_conflict: Column, keys: Sequence[str]
) -> DataFrame:
    # Run the check in a filter so that column pruning cannot remove it.
    message = concat(lit("several source rows match the key "), to_json(struct(*keys)))
    return joined_df.filter(when(has_conflict, raise_error(message)).otherwise(True))
