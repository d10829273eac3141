from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.functions.calendar import timestamp_ntz_literal
from stagewright.operators.merge import (
    DuplicateKeyPolicy,
    update_if_greater,
    append_or_update,
    backfill_from_dimension,
    find_conflicting_rows,
    refresh_column,
    update_by_key,
    upsert,
    upsert_audited,
    upsert_if_newer,
    upsert_partial,
)
from tests.support import assert_rows, to_multiset, collect_tuples

NOW = "2024-02-01 00:00:00"
KEY_VALUE_SCHEMA = "key STRING, value INT"
KEY_AT_VALUE_SCHEMA = "key INT, at INT, value INT"

_small_nullable_ints = st.sampled_from([None, 1, 2, 3])
_rows = st.lists(
    st.tuples(_small_nullable_ints, _small_nullable_ints, _small_nullable_ints),
    max_size=12,
)
_fast_settings = settings(max_examples=8, deadline=None, derandomize=True)


def _now_literal():
    return timestamp_ntz_literal(datetime.fromisoformat(NOW))


def _get_max_row(rows):
    return max(rows, key=lambda row: [value or 0 for value in row])


def test_upsert_overwrites_with_null_and_reinserts_null_keys(frame):
    target_df = frame(KEY_VALUE_SCHEMA, ("a", 1), ("a", 2), ("c", 7), (None, 6))
    merged_df = upsert(
        target_df,
        frame(KEY_VALUE_SCHEMA, ("a", None), ("b", 4), ("b", 4), (None, 6)),
        ["key"],
        ["value"],
    )
    assert_rows(
        merged_df,
        ("a", None),
        ("a", None),
        ("b", 4),
        ("b", 4),
        ("c", 7),
        (None, 6),
        (None, 6),
    )


def test_conflicting_source_rows_fail_even_if_no_updated_column_is_read(frame):
    merged_df = upsert(
        frame(KEY_VALUE_SCHEMA, ("a", 1)),
        frame(KEY_VALUE_SCHEMA, ("a", 2), ("a", 2)),
        ["key"],
        ["value"],
    )
    with pytest.raises(
        Exception, match='several source rows match the key {"key":"a"}'
    ):
        merged_df.count()


def test_conflicts_require_duplicate_source_key_present_in_target(frame):
    source_df = frame(
        KEY_VALUE_SCHEMA,
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("c", 2),
        (None, 1),
        (None, 2),
    )
    target_df = frame(KEY_VALUE_SCHEMA, ("a", 0), ("a", 0), ("b", 0), (None, 0))
    assert_rows(
        find_conflicting_rows(target_df, source_df, ["key"]), ("a", 1), ("a", 2)
    )


def test_audited_upsert_sets_timestamps_and_never_matches_undated_or_future_rows(frame):
    past_ts = "2024-01-10 00:00:00"
    end_of_day_ts = "2024-02-01 23:59:59"
    future_ts = "2024-02-02 00:00:00"
    target_df = frame(
        f"{KEY_VALUE_SCHEMA}, insert_ts TIMESTAMP_NTZ, update_ts TIMESTAMP_NTZ",
        ("same", 1, end_of_day_ts, past_ts),
        ("undated", 1, None, past_ts),
        ("future", 1, future_ts, past_ts),
        ("contested", 1, past_ts, past_ts),
    )
    source_df = frame(
        KEY_VALUE_SCHEMA,
        ("same", 1),
        ("undated", 2),
        ("future", 2),
        ("contested", 2),
        ("contested", 3),
    )
    assert_rows(
        upsert_audited(
            target_df,
            source_df,
            ["key"],
            ["value"],
            _now_literal(),
            DuplicateKeyPolicy.SKIP,
        ),
        ("same", 1, end_of_day_ts, NOW),
        ("undated", 1, None, past_ts),
        ("undated", 2, NOW, NOW),
        ("future", 1, future_ts, past_ts),
        ("future", 2, NOW, NOW),
        ("contested", 1, past_ts, past_ts),
    )


def test_update_if_greater_never_decreases_values_or_inserts_rows(frame):
    target_rows = [
        ("later", 1),
        ("unset", None),
        ("equal", 5),
        ("earlier", 9),
        ("blank", None),
    ]
    target_df = frame(
        f"{KEY_VALUE_SCHEMA}, update_ts TIMESTAMP_NTZ",
        *[(*row, None) for row in target_rows],
    )
    source_rows = [
        (key, 5) for key in ("later", "unset", "equal", "earlier", "unknown")
    ]
    assert_rows(
        update_if_greater(
            target_df,
            frame(KEY_VALUE_SCHEMA, *source_rows, ("blank", None)),
            ["key"],
            "value",
            _now_literal(),
        ),
        ("later", 5, NOW),
        ("unset", 5, NOW),
        ("equal", 5, None),
        ("earlier", 9, None),
        ("blank", None, None),
    )


def test_update_only_merges_keep_every_target_row(frame):
    target_df = frame(
        KEY_VALUE_SCHEMA, ("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)
    )
    source_df = frame(
        KEY_VALUE_SCHEMA, ("a", 1), ("a", 2), ("b", None), ("d", 1), (None, 1)
    )
    common_rows = [("b", None), ("c", 0), (None, 0)]
    assert_rows(
        backfill_from_dimension(target_df, source_df, ["key"], ["value"]),
        ("a", 1),
        ("a", 1),
        *common_rows,
    )
    updated_df = update_by_key(
        target_df, source_df, ["key"], ["value"], order=["value"]
    )
    assert_rows(updated_df, ("a", 2), ("a", 2), *common_rows)
    refreshed_df = refresh_column(
        target_df, source_df.filter("NOT value <=> 2"), ["key"], "value"
    )
    assert_rows(refreshed_df, ("a", 1), ("a", 1), *common_rows)


def test_partial_upsert_inserts_whole_rows_and_is_idempotent(frame):
    source_df = frame(
        KEY_AT_VALUE_SCHEMA, (1, 1, 10), (1, 2, 20), (2, 1, 30), (None, 1, 40)
    )
    merged_df = upsert_partial(
        frame(KEY_AT_VALUE_SCHEMA, (1, 0, 0)), source_df, ["key"], ["value"], ["at"]
    )
    assert_rows(merged_df, (1, 0, 20), (2, 1, 30))
    assert to_multiset(
        upsert_partial(merged_df, source_df, ["key"], ["value"], ["at"])
    ) == to_multiset(merged_df)


@_fast_settings
@given(target=_rows, source=_rows)
def test_append_or_update_matches_row_by_row_merge(frame, target, source):
    target_keys = {row[0] for row in target} - {None}
    source_rows_by_key = {
        key: [row for row in source if row[0] == key] for key in target_keys
    }
    updated_rows = [
        _get_max_row(source_rows_by_key.get(row[0]) or [row]) for row in target
    ]
    appended_rows = [row for row in source if row[0] not in target_keys]
    merged_df = append_or_update(
        frame(KEY_AT_VALUE_SCHEMA, *target),
        frame(KEY_AT_VALUE_SCHEMA, *source),
        ["key"],
        ["at"],
    )
    assert_rows(merged_df, *updated_rows, *appended_rows)


@_fast_settings
@given(batches=st.lists(_rows, min_size=2, max_size=3))
def test_upsert_if_newer_keeps_latest_row_regardless_of_batching(frame, batches):
    target_rows = []
    for batch in batches:
        source_df = frame(KEY_AT_VALUE_SCHEMA, *batch).filter("key IS NOT NULL")
        target_rows = collect_tuples(
            upsert_if_newer(
                frame(KEY_AT_VALUE_SCHEMA, *target_rows),
                source_df,
                ["key"],
                ["at", "value"],
            )
        )
    source_rows = [row for batch in batches for row in batch if row[0]]
    expected = [
        _get_max_row([row for row in source_rows if row[0] == key])
        for key in {row[0] for row in source_rows}
    ]
    assert to_multiset(target_rows) == to_multiset(expected)
