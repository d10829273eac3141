"""Curation pipeline for merchant performance and outlet rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stagewright.plans.merchants.performance import merchant_performance
from stagewright.plans.rates.checks import service_rate_check
from stagewright.plans.rates.pricing import interchange_rates, pence_rates
from stagewright.plans.rates.tariffs import missing_rates, rate_outlier_tagging
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.plans.runs.steps import Step, run_steps

_INPUTS = [
    "raw_accounts",
    "stage_fees",
    "stage_pnl",
    "stage_tariffs",
    "stage_merchant_status",
    "fee_dimension",
    "outlet_turnover",
    "interchange_schedule",
]


def rates_curation_run(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Rebuild merchant performance and run the five rate jobs, resuming an interrupted run.

    Returns one row per job, with its table's row count and the number of rows matching
    `Step.marked`.
    """
    run = Run(spark, data_dir, settings)
    has_pence_rate = isnotnull("authorisation_pence") | isnotnull("gateway_pence")
    steps = [
        Step(
            merchant_performance, "merchant_performance", col("chargeback_total") != 0
        ),
        Step(rate_outlier_tagging, "tagged_rates", col("tag").isin("low", "high")),
        Step(missing_rates, "missing_rates", col("reason") == "no_tariff"),
        Step(interchange_rates, "interchange_rates", col("basis") == "own"),
        Step(pence_rates, "outlet_rates", has_pence_rate),
        Step(service_rate_check, "service_rate_checks", col("outcome") != "passed"),
    ]
    return run_steps(run, "rates_curation_run", _INPUTS, steps)
