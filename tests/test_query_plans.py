"""Tests that job query plans contain no unscalable operators."""

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrameWriter

from stagewright.jobs import JOBS
from stagewright.plans.exchange.extracts import query_source_extract
from tests.support import get_executed_plan

UNSCALABLE_OPERATORS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a sort or window in one task": r"Sort \[.*\n.*Exchange SinglePartition",
    "a single partition": r"Coalesce 1\b",
}


def test_job_plans_have_no_unscalable_operators(spark, medium_dir, monkeypatch):
    # The input must span multiple export batches, since a single batch legitimately runs as one task.
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    individual_jobs = [job for name, job in JOBS.items() if not name.endswith("_run")]
    with ThreadPoolExecutor(max_workers=6) as pool:
        result_dfs = list(pool.map(lambda job: job(spark, medium_dir), individual_jobs))
        plans = list(pool.map(get_physical_plan, written_dfs + result_dfs))
    assert len(written_dfs) > len(individual_jobs)
    for description, pattern in UNSCALABLE_OPERATORS.items():
        assert not [plan for plan in plans if re.search(pattern, plan)], description


def test_patterns_detect_unscalable_operators(spark):
    numbers_df = spark.range(4, numPartitions=2)
    ranked_df = numbers_df.selectExpr("rank() OVER (ORDER BY -id)")
    plan = (
        ranked_df.join(numbers_df)
        .coalesce(1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        sum(bool(re.search(pattern, plan)) for pattern in UNSCALABLE_OPERATORS.values())
        == 3
    )


def test_extract_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(query_source_extract(spark, small_dir))
    assert "EqualTo(open_closed,Open)" in plan
    assert "sort_code" not in plan
