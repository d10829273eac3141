"""Trailing-year and point-in-time P&L reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    sequence,
)

from stagewright.functions.calendar import (
    to_month_index,
    is_valid_period,
    month_start,
    period_month,
)
from stagewright.functions.totals import money_or_zero, total
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.shaping import union_all
from stagewright.plans.profit.history import LATEST_PNL_ORDER
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import PNL_KEY


def pnl_trailing_year(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return the latest monthly values with their trailing 12-month totals and prior-year values."""
    run = Run(spark, data_dir, settings)
    # Raw values take precedence over staged ones, as in `pnl_history`; ranking avoids its two joins.
    raw_df = run.read("raw_pnl").select(
        *PNL_KEY, *LATEST_PNL_ORDER, lit(True).alias("is_loaded")
    )
    combined_df = union_all([raw_df, run.read("stage_pnl")]).filter(is_valid_period())
    latest_df = latest_per_key(
        drop_null_keys(combined_df, PNL_KEY), PNL_KEY, ["is_loaded", *LATEST_PNL_ORDER]
    )

    # Window partitions stay small: each account has at most one row per calendar month.
    account_window = Window.partitionBy("internal_mid").orderBy("month")
    trailing_window = account_window.rangeBetween(-11, 0)
    return latest_df.withColumn("month", period_month()).select(
        *PNL_KEY,
        "value",
        money_or_zero(F.sum("value").over(trailing_window)).alias("trailing_total"),
        count("value").over(trailing_window).cast("int").alias("trailing_months"),
        F.max("value")
        .over(account_window.rangeBetween(-12, -12))
        .alias("year_ago_value"),
    )


def pnl_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    cutoffs: int = 13,
) -> DataFrame:
    """Return each period's total profit as of each of the last `cutoffs` month starts.

    Computes the delta that each month's loads made to a value and sums the deltas, which avoids
    ranking all loads once per cutoff.
    """
    run = Run(spark, data_dir, settings)
    last_cutoff = to_month_index(run.time)
    known_from = greatest(to_month_index("load_ts") + 1, last_cutoff - (cutoffs - 1))
    loads_df = (
        drop_null_keys(run.read("raw_pnl"), [*PNL_KEY, "load_ts"])
        .select(*PNL_KEY, *LATEST_PNL_ORDER, known_from.alias("known_from"))
        .filter(is_valid_period() & (col("known_from") <= last_cutoff))
    )
    latest_df = latest_per_key(loads_df, [*PNL_KEY, "known_from"], LATEST_PNL_ORDER)

    # Window partitions stay small: each key has at most one row per cutoff.
    amount = money_or_zero("value")
    previous_amount = lag(amount).over(
        Window.partitionBy(*PNL_KEY).orderBy("known_from")
    )
    deltas_df = (
        latest_df.withColumn("before", previous_amount)
        .groupBy("period", "known_from")
        .agg(
            count_if(isnull("before")).alias("new_accounts"),
            total(amount - money_or_zero("before")).alias("movement"),
        )
    )
    return (
        deltas_df.withColumn("month", explode(sequence("known_from", last_cutoff)))
        .groupBy(month_start(col("month")).alias("cutoff"), "period")
        .agg(
            F.sum("new_accounts").alias("accounts"),
            total("movement").alias("pnl_total"),
        )
    )
