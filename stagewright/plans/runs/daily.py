"""Daily curation pipeline for all stage tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagewright.plans.accounts.roles import account_hierarchy
from stagewright.plans.accounts.staging import settlement_flag
from stagewright.plans.exchange.statements import dimension_refresh
from stagewright.plans.fees.categories import fee_categorise, fee_category_backfill
from stagewright.plans.fees.loads import fee_incremental_load
from stagewright.plans.merchants.rate_changes import merchant_rate_change
from stagewright.plans.profit.history import pnl_history
from stagewright.plans.quality.errors import validation_error_report
from stagewright.plans.rates.tariffs import tariff_membership
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.plans.runs.steps import Step, run_steps
from stagewright.schemas import INPUT_SCHEMAS

_INPUTS = [
    "fee_dimension",
    *(n for n in INPUT_SCHEMAS if n.startswith(("raw_", "stage_"))),
]


def daily_curation_run(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Run the ten curation jobs for a run date in order, resuming an interrupted run.

    Targets missing from the output directory are seeded from the input stage tables. Returns one
    row per job, with its target's row count and the number of rows matching `Step.marked`.
    """
    run = Run(spark, data_dir, settings)
    steps = [
        Step(account_hierarchy, "account_roles", "current_mid_type"),
        Step(settlement_flag, "stage_accounts", col("settlement_flag")),
        Step(fee_categorise, "categorised_fees", "category_l1"),
        Step(fee_incremental_load, "stage_fees", "category_l1"),
        Step(fee_category_backfill, "stage_fees", "category_l1"),
        Step(
            merchant_rate_change, "stage_merchant_status", col("update_ts") == run.time
        ),
        Step(pnl_history, "stage_pnl", "value"),
        Step(tariff_membership, "stage_tariffs", col("is_member")),
        Step(dimension_refresh, "stage_managers", "team"),
        Step(validation_error_report, "error_report", col("error_count") > 0),
    ]
    return run_steps(run, "daily_curation_run", _INPUTS, steps)
