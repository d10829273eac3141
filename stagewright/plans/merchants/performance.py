"""Monthly fees, chargebacks and profit per merchant."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, isnotnull, row_number, when

from stagewright.functions.calendar import is_valid_period
from stagewright.functions.totals import total
from stagewright.operators.filters import filter_eligible, drop_null_keys
from stagewright.operators.shaping import union_all
from stagewright.operators.skew import splittable_join
from stagewright.plans.accounts.ownership import get_account_attribute
from stagewright.plans.fees.categories import CHARGEBACK_CATEGORIES
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, PNL_KEY


def aggregate_by_merchant(
    df: DataFrame, accounts: DataFrame, **amounts: Column
) -> DataFrame:
    """Count the accounts with rows in `df` and sum each amount, per merchant and period.

    Pre-aggregates by account before the join, so even a very large account is one row per period.
    """
    by_account = (
        drop_null_keys(df, PNL_KEY)
        .groupBy(*PNL_KEY)
        .agg(*[total(amount).alias(name) for name, amount in amounts.items()])
    )
    account_merchants = get_account_attribute(accounts, "merchant_mid")
    return (
        splittable_join(by_account, account_merchants, ACCOUNT_KEY, "inner")
        .groupBy("merchant_mid", "period")
        .agg(
            count("*").alias("accounts"), *[total(name).alias(name) for name in amounts]
        )
    )


def merchant_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Truncate and reload `merchant_performance` from the staged fees and profit.

    The table is truncated first so that readers do not see stale data if the rebuild fails.
    """
    run = Run(spark, data_dir, settings)
    performance = run.target("merchant_performance")
    run_id = run.id("merchant_performance")
    if not performance.has_applied(run_id):
        merchant_totals = aggregate_by_merchant(
            union_all([run.read("stage_fees"), run.read("stage_pnl")]),
            run.read("raw_accounts"),
            fee_total=col("fee_value"),
            chargeback_total=when(
                col("category_l2") == "Chargebacks", col("fee_value")
            ),
            pnl_total=col("value"),
        )
        performance.truncate()
        performance.append(merchant_totals, run_id)
    return performance.read()


def top_chargeback_merchants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    places: int = 10,
    chargeback_ids: Collection[int] = tuple(CHARGEBACK_CATEGORIES),
) -> DataFrame:
    """Rank the merchants with the highest chargeback fees in each month.

    Spark applies the rank limit before the shuffle, so no task receives a whole month.
    """
    run = Run(spark, data_dir, settings)
    merchant_totals = aggregate_by_merchant(
        filter_eligible(
            run.read("stage_fees"), isnotnull("fee_value"), is_valid_period()
        ),
        run.read("raw_accounts"),
        chargeback_total=when(col("fee_id").isin(*chargeback_ids), col("fee_value")),
        fee_total=col("fee_value"),
    )
    chargebacks = col("chargeback_total")
    fees = col("fee_total")
    chargeback_share = when(fees > 0, chargebacks.cast("double") / fees.cast("double"))
    rank_window = Window.partitionBy("period").orderBy(
        chargebacks.desc(), "merchant_mid"
    )
    ranked = merchant_totals.filter(chargebacks > 0).select(
        "period",
        row_number().over(rank_window).alias("place"),
        "merchant_mid",
        chargebacks,
        fees,
        chargeback_share.alias("chargeback_share"),
    )
    return ranked.filter(col("place") <= places)
