"""Test that job results are unchanged when nearly every group is split into blocks."""

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from tests.support import to_multiset, query_duckdb


@pytest.mark.parametrize(
    "job", ["pnl_version_history", "manager_portfolio", "rate_outlier_tagging"]
)
def test_small_block_size_does_not_change_results(spark, awkward_dir, job):
    assert to_multiset(JOBS[job](spark, awkward_dir, block_rows=1)) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )
