"""Track each merchant's latest service rate change and its impact on fees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, when

from stagewright.functions.calendar import to_month_index, is_valid_period, period_month
from stagewright.functions.totals import total
from stagewright.operators.dedupe import max_date_by
from stagewright.operators.filters import filter_eligible, drop_null_keys
from stagewright.operators.merge import update_if_greater
from stagewright.plans.accounts.ownership import is_live
from stagewright.plans.merchants.performance import aggregate_by_merchant
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import MERCHANT_KEY

_RATE_CHANGE_COLUMN = "rate_change_date"


def get_latest_rate_changes(accounts: DataFrame) -> DataFrame:
    """Return each merchant's latest `rate_change_date` across its live accounts."""
    eligible_accounts = filter_eligible(
        accounts, is_live(), isnotnull("rate_change_ts")
    )
    return max_date_by(
        eligible_accounts, MERCHANT_KEY, "rate_change_ts", _RATE_CHANGE_COLUMN
    )


def update_rate_change_dates(
    status: DataFrame, accounts: DataFrame, as_of: Column
) -> DataFrame:
    """Advance each status row to the latest rate change across the merchant's live accounts."""
    return update_if_greater(
        status,
        get_latest_rate_changes(accounts),
        MERCHANT_KEY,
        _RATE_CHANGE_COLUMN,
        as_of,
    )


def merchant_rate_change(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Advance the rate-change dates in `stage_merchant_status`; no merchant is added."""
    run = Run(spark, data_dir, settings)
    status = run.target("stage_merchant_status")
    accounts = run.read("raw_accounts")
    status.rewrite(
        lambda df: update_rate_change_dates(df, accounts, run.time),
        run.id("merchant_rate_change"),
    )
    return status.read()


def rate_change_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    months: int = 3,
) -> DataFrame:
    """Compare each merchant's fees in the months before and after its latest rate-change month."""
    run = Run(spark, data_dir, settings)
    accounts = run.read("raw_accounts")
    status = update_rate_change_dates(
        run.read("stage_merchant_status"), accounts, run.time
    )
    valid_status = drop_null_keys(status, [*MERCHANT_KEY, _RATE_CHANGE_COLUMN])
    latest_changes = max_date_by(
        valid_status, MERCHANT_KEY, _RATE_CHANGE_COLUMN, _RATE_CHANGE_COLUMN
    )
    fees = filter_eligible(
        run.read("stage_fees"), isnotnull("fee_value"), is_valid_period()
    )
    monthly_fees = aggregate_by_merchant(fees, accounts, amount=col("fee_value"))

    month_offset = period_month() - to_month_index(_RATE_CHANGE_COLUMN)
    windows = {
        "before": month_offset.between(-months, -1),
        "after": month_offset.between(1, months),
    }
    aggregations = []
    for suffix, in_window in windows.items():
        aggregations.append(
            total(when(in_window, col("amount"))).alias(f"fees_{suffix}")
        )
        aggregations.append(count_if(in_window).cast("int").alias(f"months_{suffix}"))
    joined = latest_changes.join(monthly_fees, "merchant_mid", "left")
    return joined.groupBy("merchant_mid", _RATE_CHANGE_COLUMN).agg(*aggregations)
