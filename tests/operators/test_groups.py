import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, lit

from stagewright.operators.groups import BLOCK_COL, OrderedGroups, collect_by_key
from tests.support import to_multiset, session_settings

ORDERED_GROUPS = OrderedGroups(["key"], ["at"], block_rows=7)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows(frame):
    rng = random.Random(0)
    keys = ["hot"] * 90 + [None] * 30 + ["edge"] * 7 + ["single"]
    values = [
        (key, at, rng.randint(-5, 5))
        for at, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return frame("key STRING, at INT, value INT", *values).repartition(4)


def test_blockwise_results_match_native_window_functions(spark, rows):
    value_col = col("value")
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = ORDERED_GROUPS.split(rows).filter(value_col > 2)
    result_df = ORDERED_GROUPS.running_total(result_df, value_col, "so_far")
    result_df = ORDERED_GROUPS.following(
        ORDERED_GROUPS.previous(result_df, value_col, "before"), value_col, "after"
    )
    window = Window.partitionBy("key").orderBy("at")
    window_cols = [
        window_fn(value_col).over(window) for window_fn in (F.sum, lag, lead)
    ]
    assert to_multiset(result_df.drop(BLOCK_COL)) == to_multiset(
        rows.filter(value_col > 2).select("*", *window_cols)
    )


def test_collect_by_key_limits_part_size_and_preserves_order(spark, rows):
    with session_settings(spark, NO_COALESCE_CONF):
        parts = (
            collect_by_key(rows, ORDERED_GROUPS, col("at"), "items")
            .orderBy("part_no")
            .collect()
        )
    assert max(len(part["items"]) for part in parts) <= ORDERED_GROUPS.block_rows
    assert [part.part_no for part in parts if part.key == "edge"] == [0]
    for key, items in rows.groupBy("key").agg(collect_list("at")).collect():
        assert [
            at for part in parts if part.key == key for at in part["items"]
        ] == sorted(items)


def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(200, numPartitions=8).select(
        lit("hot").alias("key"), lit(1).alias("at")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        blocks_df = OrderedGroups(["key"], ["at"], block_rows=100).split(duplicates_df)
    block_sizes = [size for _, size in blocks_df.groupBy(BLOCK_COL).count().collect()]
    assert sum(block_sizes) == 200
    assert max(block_sizes) <= 50
