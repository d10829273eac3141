"""Test that the single-shuffle sliced merge returns the same rows as the join-based merge."""

import random

import pytest
from pyspark.sql.functions import col, lit

from stagewright.operators import slices
from stagewright.operators.merge import (
    DuplicateKeyPolicy,
    append_or_update,
    build_source_updates,
    merge,
    upsert_if_newer,
)
from stagewright.operators.slices import Slices
from tests.support import to_multiset

ROWS = "account INT, month INT, at INT, value INT"
KEY = ["account", "month"]
MONTH_PARTITION_EXPR = "coalesce(string(month), 'other')"


@pytest.fixture
def sides(frame):
    choice = random.Random(1).choice
    values = [None, 1, 2, 3]
    accounts = [None, *range(15)]
    rows = [
        (choice(accounts), choice(values), choice(values), choice(values))
        for _ in range(150)
    ]
    return frame(ROWS, *rows[:60]).withColumn("note", lit("own")), frame(
        ROWS, *rows[60:]
    )


def mark_slices(target_df):
    return Slices(MONTH_PARTITION_EXPR, KEY, {"1": 2, "2": 1, "3": 1, "other": 2}).mark(
        target_df
    )


def make_merge_fn(duplicate_policy, insert=True):
    options = {"insert": insert, "on_repeat": duplicate_policy, "order": ["at"]}
    return lambda target_df, source_df: merge(
        target_df,
        source_df,
        KEY,
        update=build_source_updates(["value"]),
        match_if=col("at") > 1,
        **options
    )


@pytest.mark.parametrize(
    "change",
    [
        make_merge_fn(DuplicateKeyPolicy.SKIP),
        make_merge_fn(DuplicateKeyPolicy.APPEND),
        make_merge_fn(DuplicateKeyPolicy.LATEST, insert=False),
        lambda target_df, source_df: upsert_if_newer(
            target_df, source_df, KEY, ["at", "value"]
        ),
        lambda target_df, source_df: append_or_update(
            target_df, source_df, KEY, ["at"]
        ),
        lambda target_df, source_df: append_or_update(
            target_df, source_df, KEY, ["at"], keep_staged=True
        ),
    ],
)
def test_sliced_merge_matches_join_based_merge(sides, change):
    target_df, source_df = sides
    assert to_multiset(change(mark_slices(target_df), source_df)) == to_multiset(
        change(target_df, source_df)
    )


def test_sliced_merge_fails_on_conflicting_source_rows(sides):
    target_df, source_df = sides
    with pytest.raises(Exception, match="several source rows match"):
        make_merge_fn(DuplicateKeyPolicy.FAIL)(
            mark_slices(target_df), source_df
        ).collect()


def test_each_task_gets_bounded_slice_of_one_table_partition(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1000)
    df = spark.range(6000).selectExpr(
        "id AS account", "IF(id < 5000, 1, NULL) AS month"
    )
    rows_by_task = (
        Slices.measure(df, MONTH_PARTITION_EXPR, KEY).align(df).rdd.glom().collect()
    )
    assert [len({row.month for row in task_rows}) for task_rows in rows_by_task] == [
        1
    ] * 6
    assert max(map(len, rows_by_task)) < 1200


def test_skewed_key_falls_back_to_joins_for_skew_handling(spark, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 1000)
    skewed_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS account", "1 AS month"
    )
    assert Slices.measure(skewed_df, MONTH_PARTITION_EXPR, KEY) is None
