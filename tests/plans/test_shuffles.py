"""Test that publishing a change to a table partitioned by month needs at most one shuffle."""

import pytest

from stagewright.jobs import JOBS
from tests.support import published_plans


@pytest.mark.parametrize(
    "job",
    ["fee_categorise", "fee_incremental_load", "fee_catch_up_load", "pnl_history"],
)
def test_merge_and_write_share_one_shuffle(spark, small_dir, job):
    with published_plans() as plans:
        JOBS[job](spark, small_dir)
    assert [plan.count(" Exchange ") for plan in plans] == [1]


def test_backfill_skips_rebalance_when_already_partitioned_by_month(
    spark, small_dir, publishing
):
    settings = publishing(small_dir)
    JOBS["fee_incremental_load"](spark, small_dir, settings)
    with published_plans() as plans:
        JOBS["fee_category_backfill"](spark, small_dir, settings)
    assert ["REBALANCE" in plan for plan in plans] == [False]
