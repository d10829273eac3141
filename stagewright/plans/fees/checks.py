"""Reconciliation and data quality checks for raw and staged fees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lead,
    lit,
    size,
    sort_array,
)

from stagewright.functions.calendar import (
    to_month_index,
    is_valid_period,
    month_index_to_period,
    period_month,
)
from stagewright.functions.totals import total
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import enrich, matched
from stagewright.operators.merge import is_inserted_as_of
from stagewright.operators.rules import classify
from stagewright.plans.fees.categories import fee_definitions
from stagewright.plans.fees.loads import get_latest_fees
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY


def fee_merge_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find the keys on which the next daily merge would fail in strict mode or leave duplicates.

    All three tables are aggregated per key before they are joined, to avoid join fan-out.
    """
    run = Run(spark, data_dir, settings)
    daily_fees = drop_null_keys(run.read_recent("raw_fees"), FEE_KEY)
    incoming_counts = daily_fees.groupBy(*FEE_KEY).agg(
        count("*").alias("incoming_rows")
    )
    dimension_counts = (
        run.read("fee_dimension")
        .groupBy("fee_id")
        .agg(count("*").alias("dimension_rows"))
    )
    matching_count = count_if(is_inserted_as_of(run.time))
    staged_counts = (
        run.read("stage_fees")
        .groupBy(*FEE_KEY)
        .agg(
            matching_count.alias("matching_rows"),
            (count("*") - matching_count).alias("blocked_rows"),
        )
    )
    count_columns = ["incoming_rows", "dimension_rows", "matching_rows", "blocked_rows"]
    joined = incoming_counts.join(staged_counts, list(FEE_KEY), "left")
    key_counts = enrich(joined, dimension_counts, ["fee_id"]).fillna(0, count_columns)

    source_count = col("incoming_rows") * greatest("dimension_rows", lit(1))
    is_staged = col("matching_rows") > 0
    rules = [
        (is_staged & (source_count > 1), "fails"),
        (~is_staged & (source_count + col("blocked_rows") > 1), "duplicates"),
    ]
    return drop_null_keys(
        classify(key_counts.select(*FEE_KEY, *count_columns), rules, "outcome"),
        ["outcome"],
    )


def fee_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Reconcile staged and latest raw amounts, returning counts and control totals per period."""
    run = Run(spark, data_dir, settings)
    latest_fees = get_latest_fees(run.read("raw_fees")).withColumn("is_raw", lit(True))
    staged_totals = (
        drop_null_keys(run.read("stage_fees"), FEE_KEY)
        .groupBy(*FEE_KEY)
        .agg(count("*").alias("staged_rows"), F.sum("fee_value").alias("staged_value"))
    )
    rules = [
        (isnull("staged_rows"), "raw_only"),
        (isnull("is_raw"), "stage_only"),
        (col("staged_rows") > 1, "repeated"),
        (col("staged_value").eqNullSafe(col("fee_value")), "equal"),
    ]
    key_statuses = classify(
        latest_fees.join(staged_totals, list(FEE_KEY), "full"),
        rules,
        "status",
        "different",
    )
    return key_statuses.groupBy("period", "status").agg(
        count("*").alias("key_count"),
        total("fee_value").alias("raw_total"),
        total("staged_value").alias("stage_total"),
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report how many months late fees first arrive, to help decide when a period is complete."""
    raw_fees = Run(spark, data_dir, settings).read("raw_fees")
    arrival_counts = (
        drop_null_keys(raw_fees, [*FEE_KEY, "load_ts"])
        .groupBy(*FEE_KEY)
        .agg(to_month_index(F.min("load_ts")).alias("arrival_month"))
        .groupBy("period", "arrival_month")
        .agg(count("*").alias("fee_count"))
        .filter(is_valid_period())
    )
    # Window partitions are small: each period has at most one row per calendar month.
    period_window = Window.partitionBy("period")
    cumulative_count = F.sum("fee_count").over(period_window.orderBy("arrival_month"))
    return arrival_counts.select(
        "period",
        (col("arrival_month") - period_month()).alias("months_late"),
        "fee_count",
        (cumulative_count / F.sum("fee_count").over(period_window)).alias(
            "share_arrived"
        ),
    )


def missing_fee_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find gaps between the billed months of each account's recurring fees.

    Chargebacks are repeatable but not due every month, so they do not count as recurring.
    """
    run = Run(spark, data_dir, settings)
    recurring_definitions = fee_definitions(run.read("fee_dimension")).filter(
        (col("category_l1") == "Repeatable")
        & ~col("category_l2").eqNullSafe("Chargebacks")
    )
    staged = drop_null_keys(run.read("stage_fees"), FEE_KEY).filter(is_valid_period())
    billed_months = (
        matched(staged, recurring_definitions, ["fee_id"])
        .select("internal_mid", "fee_id", period_month().alias("month"))
        .distinct()
    )
    # Window partitions are small: each account and fee has at most one row per calendar month.
    history_window = Window.partitionBy("internal_mid", "fee_id").orderBy("month")
    gaps = billed_months.withColumn(
        "gap_months", lead("month").over(history_window) - col("month") - 1
    )
    return gaps.filter(col("gap_months") > 0).select(
        "internal_mid",
        "fee_id",
        month_index_to_period(col("month") + 1).alias("gap_start"),
        month_index_to_period(col("month") + col("gap_months")).alias("gap_end"),
        "gap_months",
    )


def fee_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    factor: int = 20,
    min_months: int = 3,
) -> DataFrame:
    """Find loaded fees that are zero or at least `factor` times their baseline in magnitude.

    These amounts are valid numbers, so they pass load validation. Only the latest row per key is
    checked, so corrected amounts are not reported. The baseline is the lower median of the
    account's monthly amounts for that fee, and requires at least `min_months` months of history.
    """
    raw_fees = Run(spark, data_dir, settings).read("raw_fees")
    monthly_fees = drop_null_keys(
        get_latest_fees(raw_fees.filter(is_valid_period())), ["fee_value"]
    )
    # Window partitions are small: each account and fee has at most one row per calendar month.
    history_window = Window.partitionBy("internal_mid", "fee_id")
    amount = col("fee_value")
    median_amount = col("usual_value")
    num_months = size("amounts")
    fees_with_median = (
        monthly_fees.withColumn(
            "amounts", sort_array(collect_list(amount).over(history_window))
        )
        .filter(num_months >= min_months)
        .withColumn("usual_value", get("amounts", ((num_months - 1) / 2).cast("int")))
        .filter(median_amount != 0)
        .drop("amounts")
    )
    rules = [
        (amount == 0, "zero"),
        (F.abs(amount) >= F.abs(median_amount) * factor, "too_large"),
    ]
    return drop_null_keys(classify(fees_with_median, rules, "finding"), ["finding"])
