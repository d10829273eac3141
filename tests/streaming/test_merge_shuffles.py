"""Tests that each micro-batch shuffles its merge target only once."""

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from tests.support import to_multiset, query_duckdb, published_plans, session_settings


@pytest.mark.parametrize(
    ("job", "table"),
    [("stream_fee_merge", "current_fees"), ("stream_pnl_history", "current_pnl")],
)
def test_batch_reads_and_shuffles_target_once(spark, small_dir, job, table):
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with session_settings(spark, full_paths_conf), published_plans() as plans:
        current_df = JOBS[job](spark, small_dir)
    assert len(plans) > 1
    for plan in plans[1:]:
        assert sum(f"/{table}/data/" in line for line in plan.splitlines()) == 1
        assert "REBALANCE" not in plan
    assert to_multiset(current_df) == to_multiset(
        query_duckdb(small_dir, load_sql_definition(job))
    )
