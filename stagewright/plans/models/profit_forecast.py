"""Forecast each account's profit for the month whose data is still incomplete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
)

from stagewright.functions.calendar import to_month_index, period_month
from stagewright.operators.filters import drop_null_keys
from stagewright.plans.profit.history import newest_figures
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import PNL_KEY
from stagewright.sources.scratch import materialise

MIN_HISTORY_MONTHS = 3

# The ratio of each value to its account's mean is clipped to this range.
_SEASONAL_FACTOR_BOUNDS = (0.25, 2.5)


def pnl_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    decay: float = 0.7,
) -> DataFrame:
    """Forecast each account's profit for the month before the run month, using earlier months.

    The forecast is the account's level times the month's seasonal factor. Factors are estimated
    across all accounts. The level is the exponentially weighted mean of the account's seasonally
    adjusted values, with each month weighted `decay` times as much as the next.
    """
    run = Run(spark, data_dir, settings)
    target_month = to_month_index(run.time) - 1
    month = col("month")
    monthly_pnl = materialise(
        newest_figures(drop_null_keys(run.read("raw_pnl"), PNL_KEY))
        .select("internal_mid", period_month().alias("month"), "value")
        .filter(isnotnull("value") & (month <= target_month))
    )
    history = monthly_pnl.filter(month < target_month)
    factors = lit(_compute_seasonal_factors(history))

    # Each account has at most one row per calendar month.
    age_months = F.max(month).over(Window.partitionBy("internal_mid")) - month
    weight = col("weight")
    deseasonalised = col("value") / factors[month % 12]
    level = F.sum(weight * deseasonalised) / F.sum(weight)
    forecasts = (
        history.withColumn("weight", F.pow(lit(decay), age_months))
        .groupBy("internal_mid")
        .agg(
            count("*").cast("int").alias("history_months"),
            max_by("value", month).alias("last_figure"),
            F.round(level * factors[target_month % 12], 2).alias("forecast"),
        )
        .filter(col("history_months") >= MIN_HISTORY_MONTHS)
    )
    actuals = monthly_pnl.filter(month == target_month).select(
        "internal_mid", col("value").alias("actual")
    )
    return forecasts.join(actuals, "internal_mid", "left").select(
        "internal_mid", "history_months", "last_figure", "actual", "forecast"
    )


def _compute_seasonal_factors(history: DataFrame) -> list[float]:
    """Return the average ratio of value to account mean for each month, January to December."""
    account_mean = avg(col("value").cast("double")).over(
        Window.partitionBy("internal_mid")
    )
    lower_bound, upper_bound = map(lit, _SEASONAL_FACTOR_BOUNDS)
    clipped_ratio = least(
        greatest(col("value") / col("usual"), lower_bound), upper_bound
    )
    by_month = (
        history.withColumn("usual", account_mean)
        .filter(col("usual") > 0)
        .groupBy(col("month") % 12)
        .agg(F.round(avg(clipped_ratio), 6))
    )
    factors = dict(by_month.collect())
    return [factors.get(month, 1.0) for month in range(12)]
