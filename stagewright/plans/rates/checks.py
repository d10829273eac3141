"""Daily validation of each outlet's service rate, recorded by check date."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from stagewright.functions.calendar import to_month_index, period_month
from stagewright.functions.totals import money_or_zero
from stagewright.operators.dedupe import max_date_by
from stagewright.operators.filters import filter_eligible
from stagewright.operators.joins import enrich
from stagewright.operators.rules import classify
from stagewright.plans.accounts.ownership import (
    aggregate_fees_by_account,
    is_live,
    is_outlet,
)
from stagewright.plans.rates.tariffs import get_tariff_rates
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import MERCHANT_KEY
from stagewright.sources.tables import RunId

# Percent of turnover. A rate outside this range most likely has a misplaced decimal point.
PLAUSIBLE_RATE_RANGE = (Decimal("0.25"), Decimal("5.00"))


def service_rate_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    plausible: tuple[Decimal, Decimal] = PLAUSIBLE_RATE_RANGE,
    recent_months: int = 3,
) -> DataFrame:
    """Validate each live outlet's service rate and append the day's outcomes to `service_rate_checks`.

    `outcome` is the first matching rule below, or 'passed' if none match:

    - 'no_rate': no tariff row has a rate.
    - 'conflicting_rates': the outlet's tariff rows have different rates.
    - 'implausible_rate': the rate is outside the `plausible` range.
    - 'change_not_recorded': the merchant's status does not reflect the latest rate change.
    - 'not_billed': the outlet has no fees in the `recent_months` before the run month.
    """
    run = Run(spark, data_dir, settings)
    check_date = settings.run_time.date()
    change_date = col("rate_change_ts").cast("date")
    outlets_df = (
        filter_eligible(
            run.read("raw_accounts"), isnotnull("internal_mid"), is_outlet(), is_live()
        )
        .groupBy("internal_mid")
        .agg(
            F.min("merchant_mid").alias("merchant_mid"),
            F.max(when(change_date <= check_date, change_date)).alias(
                "rate_change_date"
            ),
        )
    )
    is_recent = (to_month_index(run.time) - period_month()).between(1, recent_months)
    recent_fees_df = aggregate_fees_by_account(run.read("stage_fees").filter(is_recent))
    rates_df = outlets_df.join(
        get_tariff_rates(run.read("stage_tariffs")), "internal_mid", "left"
    )
    status_df = run.read("stage_merchant_status")
    recorded_changes_df = max_date_by(
        status_df, MERCHANT_KEY, "rate_change_date", "recorded_change_date"
    )
    enriched_df = enrich(
        rates_df.join(recent_fees_df, "internal_mid", "left"),
        recorded_changes_df,
        MERCHANT_KEY,
    )

    is_recorded = (col("recorded_change_date") >= col("rate_change_date")).eqNullSafe(
        True
    )
    rules = [
        (~col("has_rate").eqNullSafe(True), "no_rate"),
        (isnull("service_rate"), "conflicting_rates"),
        (~col("service_rate").between(*plausible), "implausible_rate"),
        (isnotnull("rate_change_date") & ~is_recorded, "change_not_recorded"),
        (isnull("fee_rows"), "not_billed"),
    ]
    outcomes_df = classify(enriched_df, rules, "outcome", "passed").select(
        lit(check_date).alias("check_date"),
        "internal_mid",
        "merchant_mid",
        "service_rate",
        "rate_change_date",
        "recorded_change_date",
        money_or_zero("fee_total").alias("recent_fees"),
        "outcome",
    )
    daily_run_id = RunId("service_rate_check", check_date.isoformat())
    checks_df = run.append("service_rate_checks", outcomes_df, daily_run_id)
    return checks_df.filter(col("check_date") == check_date)
