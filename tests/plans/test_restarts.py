"""Test that restarting an interrupted job produces the same tables as an uninterrupted run."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from stagewright.plans.run import Settings, create_targets
from stagewright.plans.runs.daily import daily_curation_run
from stagewright.plans.runs.rates import rates_curation_run
from stagewright.sources.tables import MissingTableError, Table
from stagewright.sources.warehouse import SchemaMismatchError
from tests.support import to_multiset, query_duckdb, stop_before_change, collect_tuples

RUN_TIME = datetime(2024, 2, 1)

# Maps each merge job to its target table and the number of changes it publishes.
MERGING_JOBS = {
    "account_hierarchy": ("account_roles", 1),
    "settlement_flag": ("stage_accounts", 1),
    "account_partial_upsert": ("stage_accounts", 1),
    "account_append_new": ("stage_accounts", 1),
    "fee_categorise": ("categorised_fees", 1),
    "fee_incremental_load": ("stage_fees", 2),
    "fee_category_backfill": ("stage_fees", 1),
    "fee_catch_up_load": ("stage_fees", 1),
    "fee_stage_repair": ("stage_fees", 2),
    "fee_files_to_stage": ("stage_fees", 4),
    "merchant_rate_change": ("stage_merchant_status", 1),
    "merchant_performance": ("merchant_performance", 2),
    "pnl_history": ("stage_pnl", 1),
    "tariff_membership": ("stage_tariffs", 1),
    "dimension_refresh": ("stage_managers", 1),
    "validation_error_report": ("error_report", 2),
}


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_job_fails_when_target_is_missing(spark, awkward_dir, output_dir, job):
    with pytest.raises(MissingTableError):
        JOBS[job](spark, awkward_dir, Settings(output_dir, RUN_TIME))
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_interruption_leaves_target_unchanged_and_restarts_are_idempotent(
    spark, awkward_dir, publishing, published, job
):
    target, num_changes = MERGING_JOBS[job]
    settings = publishing(awkward_dir)
    job_kwargs = (
        {"merged_through": date(2024, 1, 26)} if job == "fee_catch_up_load" else {}
    )
    run_job = partial(JOBS[job], spark, awkward_dir, settings, **job_kwargs)
    initial_rows = to_multiset(published(target).read())
    with stop_before_change(num_changes):
        run_job()
    assert to_multiset(published(target).read()) == initial_rows

    run_job()
    assert to_multiset(run_job()) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )


def test_files_are_loaded_exactly_once_across_interruptions(
    spark, awkward_dir, tmp_path
):
    def run_and_read_tables(folder, stop_points):
        settings = Settings(str(tmp_path / folder), RUN_TIME)
        create_targets(spark, awkward_dir, settings.output_dir)
        for stop_point in stop_points:
            with stop_before_change(stop_point):
                JOBS["fee_files_to_stage"](spark, awkward_dir, settings)
        JOBS["fee_files_to_stage"](spark, awkward_dir, settings)
        table_names = ["raw_fee_lines", "quarantined_fee_lines", "stage_fees"]
        return [
            to_multiset(Table(spark, tmp_path / folder / name).read())
            for name in table_names
        ]

    assert run_and_read_tables("stopped", [2, 3, 4]) == run_and_read_tables(
        "unbroken", []
    )


def test_daily_run_resumes_from_interrupted_step(
    spark, awkward_dir, output_dir, published
):
    settings = Settings(output_dir, RUN_TIME)
    # The sixth change is the third job's log entry, written after its target is published.
    with stop_before_change(6):
        daily_curation_run(spark, awkward_dir, settings)
    assert published("run_log").read().count() == 2
    assert not published("stage_fees").exists()
    role_folders = published("account_roles").folders()

    summary_df = daily_curation_run(spark, awkward_dir, settings)
    assert to_multiset(summary_df) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("daily_curation_run"))
    )
    assert published("account_roles").folders() == role_folders


def test_input_schemas_are_validated_before_any_write(
    spark, warehouse, output_dir, publishing
):
    data_dir = warehouse()
    managers_path = Path(data_dir, "raw_managers.parquet")
    pq.write_table(pq.read_table(managers_path).drop_columns("team"), managers_path)
    with pytest.raises(SchemaMismatchError, match="raw_managers lacks team"):
        daily_curation_run(spark, data_dir, Settings(output_dir, RUN_TIME))
    assert not Path(output_dir).exists()
    with pytest.raises(SchemaMismatchError, match="raw_managers lacks team"):
        JOBS["dimension_refresh"](spark, data_dir, publishing(data_dir))


def test_target_is_not_created_from_stage_table_with_missing_column(
    spark, warehouse, output_dir, published
):
    data_dir = warehouse()
    pnl_path = Path(data_dir, "stage_pnl.parquet")
    pq.write_table(pq.read_table(pnl_path).drop_columns("value"), pnl_path)
    with pytest.raises(SchemaMismatchError, match="stage_pnl lacks value"):
        create_targets(spark, data_dir, output_dir)
    assert not published("stage_pnl").exists()


def test_rates_run_logs_each_job_once_after_restart(spark, awkward_dir, output_dir):
    with stop_before_change(5):
        rates_curation_run(spark, awkward_dir, Settings(output_dir, RUN_TIME))
    log = collect_tuples(
        rates_curation_run(spark, awkward_dir, Settings(output_dir, RUN_TIME))
    )
    assert [step for _, step, *_ in log] == [1, 2, 3, 4, 5, 6]
    counts_by_job = {job: counts for job, _, *counts in log}
    predicates = {
        "merchant_performance": "chargeback_total <> 0",
        "rate_outlier_tagging": "tag IN ('low', 'high')",
        "missing_rates": "reason = 'no_tariff'",
        "service_rate_check": "outcome <> 'passed'",
    }
    for job, predicate in predicates.items():
        query = f"SELECT count(*), count(*) FILTER ({predicate}) FROM ({load_sql_definition(job)})"
        assert [tuple(counts_by_job[job])] == collect_tuples(
            query_duckdb(awkward_dir, query)
        )
