"""Tariff jobs: product membership flags, missing rates and rate outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from stagewright.functions.totals import count_or_zero, money_or_zero
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.groups import BLOCK_ROWS, OrderedGroups
from stagewright.operators.joins import enrich, flag_bridge_membership
from stagewright.operators.merge import refresh_column
from stagewright.operators.rules import classify
from stagewright.plans.accounts.ownership import (
    get_account_attribute,
    aggregate_fees_by_account,
    get_live_outlets,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY
from stagewright.sources.scratch import materialise

# Tukey's fences: an outlier lies this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = Decimal("1.5")


def get_tariff_rates(tariffs_df: DataFrame) -> DataFrame:
    """Return each account's `has_rate` flag and `service_rate`, which is null if missing or conflicting."""
    min_rate = F.min("service_rate")
    max_rate = F.max("service_rate")
    return (
        drop_null_keys(tariffs_df, ACCOUNT_KEY)
        .groupBy("internal_mid")
        .agg(
            min_rate.isNotNull().alias("has_rate"),
            when(min_rate == max_rate, min_rate).alias("service_rate"),
        )
    )


def refresh_membership(
    tariffs_df: DataFrame, accounts_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return the tariffs with `is_member` true where any of the account's external IDs is enrolled."""
    ids_df = tariffs_df.select("internal_mid").distinct()
    flags_df = flag_bridge_membership(
        ids_df, accounts_df, members_df, "internal_mid", "external_mid", "is_member"
    )
    return refresh_column(tariffs_df, flags_df, ACCOUNT_KEY, "is_member")


def tariff_membership(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Recompute the add-on product's membership flag in `stage_tariffs`, setting or clearing it."""
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_tariffs")
    accounts_df = run.read("raw_accounts")
    members_df = run.read("raw_members")
    stage_table.rewrite(
        lambda tariffs_df: refresh_membership(tariffs_df, accounts_df, members_df),
        run.id("tariff_membership"),
    )
    return stage_table.read()


def missing_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Write `missing_rates`: live outlets without a service rate, and the fees billed to them."""
    run = Run(spark, data_dir, settings)
    unrated_df = (
        get_live_outlets(run.read("raw_accounts"))
        .join(get_tariff_rates(run.read("stage_tariffs")), "internal_mid", "left")
        .filter(~col("has_rate").eqNullSafe(True))
    )
    report_df = unrated_df.join(
        aggregate_fees_by_account(run.read("stage_fees")), "internal_mid", "left"
    ).select(
        "internal_mid",
        when(isnull("has_rate"), "no_tariff").otherwise("null_rate").alias("reason"),
        count_or_zero("fee_rows").alias("fee_rows"),
        money_or_zero("fee_total").alias("fee_total"),
    )
    return run.save("missing_rates", report_df)


def rate_outlier_tagging(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Write `tagged_rates`: each tariff tagged as missing, low, high or normal for its industry.

    Tariffs with an unknown industry form their own peer group.
    """
    run = Run(spark, data_dir, settings)
    industries_df = get_account_attribute(run.read("raw_accounts"), "industry_code")
    rates_df = run.read("stage_tariffs").drop("is_member")
    tariffs_df = enrich(rates_df, industries_df, ACCOUNT_KEY, salt=True)
    # Wrap the join key in a struct so that null industries match each other.
    tariffs_df = materialise(tariffs_df).withColumn("peers", struct("industry_code"))

    rate = col("service_rate")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * lit(IQR_MULTIPLIER)
    rules = [
        (rate.isNull(), "missing"),
        (rate < q1 - fence_offset, "low"),
        (rate > q3 + fence_offset, "high"),
    ]
    joined_df = enrich(
        tariffs_df,
        _compute_peer_quartiles(tariffs_df, block_rows),
        ["peers"],
        salt=True,
    ).drop("peers")
    return run.save("tagged_rates", classify(joined_df, rules, "tag", "normal"))


def _compute_peer_quartiles(tariffs_df: DataFrame, block_rows: int) -> DataFrame:
    """Compute each peer group's exact quartiles from cumulative counts of its distinct rates."""
    counts_df = (
        drop_null_keys(tariffs_df, ["service_rate"])
        .groupBy("peers", "service_rate")
        .count()
    )
    group_sizes_df = counts_df.groupBy("peers").agg(F.sum("count").alias("size"))
    peer_groups = OrderedGroups(["peers"], ["service_rate"], block_rows)
    cumulative_df = peer_groups.running_total(
        peer_groups.split(counts_df), col("count"), "position"
    )
    conditions = {f"q{n}": col("position") * 4 >= col("size") * n for n in (1, 3)}
    quartiles = [
        F.min(when(condition, col("service_rate"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        enrich(cumulative_df, group_sizes_df, ["peers"])
        .groupBy("peers")
        .agg(*quartiles)
    )
