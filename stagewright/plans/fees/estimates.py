"""Approximate fee analytics using sketches and samples, at a fraction of the cost of exact queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stagewright.operators.filters import drop_null_keys
from stagewright.operators.key_filter import KeyFilter
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, FEE_KEY, MONEY
from stagewright.sources.tables import Table

# 2^14 registers: at most 16 KB per day, with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# About 50 KB per fee, with a rank error near 0.1%.
KLL_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    trailing_days: int = 30,
) -> DataFrame:
    """Estimate the distinct accounts per load date and over the trailing window ending on it.

    One HyperLogLog sketch per day is stored in `daily_account_sketches`. The estimates use only
    that table, and `estimate_active_accounts` can query it for any other date range.
    """
    run = Run(spark, data_dir, settings)
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("internal_mid"), HLL_REGISTER_BITS)
    daily_sketches = run.save(
        "daily_account_sketches",
        drop_null_keys(run.read("raw_fees"), ["internal_mid", "load_ts"])
        .groupBy(col("load_ts").cast("date").alias("load_day"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch")),
    )
    window_end_dates = sequence("load_day", date_add("load_day", trailing_days - 1))
    trailing_estimates = (
        daily_sketches.select(explode(window_end_dates).alias("load_day"), "sketch")
        .groupBy("load_day")
        .agg(_estimate_distinct_accounts().alias("trailing_accounts"))
    )
    daily_estimates = daily_sketches.withColumn(
        "day_accounts", hll_sketch_estimate("sketch")
    ).drop("sketch")
    return daily_estimates.join(trailing_estimates, "load_day")


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct `accounts` in an inclusive date range from the daily sketches."""
    sketches_in_range = sketches.filter(col("load_day").between(start_date, end_date))
    return sketches_in_range.agg(_estimate_distinct_accounts().alias("accounts"))


def approx_fee_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Estimate amount quantiles per fee id, as thresholds for detecting incorrect charges.

    The KLL sketch stores integer pence rather than doubles, so every estimate is an observed amount.
    """
    fees = drop_null_keys(
        Run(spark, data_dir, settings).read("raw_fees"), ["fee_id", "fee_value"]
    )
    fee_stats = fees.groupBy("fee_id").agg(
        count("*").alias("row_count"),
        F.min("fee_value").alias("min_value"),
        F.max("fee_value").alias("max_value"),
        kll_sketch_agg_bigint((col("fee_value") * 100).cast("long"), KLL_SIZE).alias(
            "sketch"
        ),
    )

    def estimate_quantile(rank: float) -> Column:
        pence = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (pence.cast("decimal(20,0)") / 100).cast(MONEY)

    estimates = {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
    return fee_stats.withColumns(estimates).drop("sketch")


def approx_heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    one_in: int = 500,
) -> DataFrame:
    """Find heavy hitters: accounts with at least `1 / one_in` of the raw fee rows.

    The first pass keeps `2 * one_in` counters per task, which guarantees no false negatives. The
    second pass counts only those candidates, so the reported counts are exact.
    """
    raw_fees = Run(spark, data_dir, settings).read("raw_fees")
    account_ids = drop_null_keys(raw_fees, ACCOUNT_KEY).select(*ACCOUNT_KEY)
    frequent_ids = account_ids.freqItems(["internal_mid"], 1 / (2 * one_in)).toDF("ids")
    # Safe to broadcast: at most `2 * one_in` rows, regardless of table size.
    candidates = broadcast(frequent_ids.select(explode("ids").alias("candidate")))
    candidate_counts = (
        account_ids.join(candidates, col("internal_mid") == col("candidate"), "left")
        .groupBy(col("candidate").alias("internal_mid"))
        .agg(count("*").alias("estimated_rows"))
    )
    # The row with a null id holds the combined row count of all non-candidate accounts.
    counts_with_total = candidate_counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_heavy_hitter = isnotnull("internal_mid") & (
        col("estimated_rows") * one_in >= col("total_rows")
    )
    return counts_with_total.select(inline("counts"), "total_rows").filter(
        is_heavy_hitter
    )


def approx_staged_key_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Screen the latest day's fee keys so that definitely new ones can be appended without a merge.

    A membership filter of the staged keys is saved to `staged_key_filter`, the only table that
    `screen_fee_keys` needs.
    """
    run = Run(spark, data_dir, settings)
    staged = drop_null_keys(run.read("stage_fees"), FEE_KEY)
    key_filter = KeyFilter.sized_for(staged, FEE_KEY)
    filter_blocks = key_filter.build(staged)
    filter_table = run.table("staged_key_filter").create_if_missing(
        filter_blocks.schema
    )
    filter_table.overwrite(filter_blocks, state={"blocks": str(key_filter.blocks)})
    return screen_fee_keys(run.read_recent("raw_fees"), filter_table)


def screen_fee_keys(fees: DataFrame, filter_table: Table) -> DataFrame:
    """Return the distinct non-null fee keys, with `maybe_staged` false only if definitely new."""
    key_filter = KeyFilter(FEE_KEY, int(filter_table.state()["blocks"]))
    distinct_keys = drop_null_keys(fees, FEE_KEY).select(*FEE_KEY).distinct()
    return key_filter.screen(distinct_keys, filter_table.read(), "maybe_staged")


def fee_audit_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    per_stratum: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Draw a random sample of staged fee keys, stratified by `category_l2`, for manual audit.

    The keys with the lowest seeded hash are selected, so the sample is independent of row order and
    each task emits only its local top-k. `weight` extrapolates findings to the whole stratum.
    """
    staged_keys = (
        drop_null_keys(Run(spark, data_dir, settings).read("stage_fees"), FEE_KEY)
        .groupBy(*FEE_KEY)
        .agg(F.min("category_l2").alias("category_l2"))
    )
    sampling_window = Window.partitionBy("category_l2").orderBy(
        xxhash64(lit(seed), *FEE_KEY), *FEE_KEY
    )
    ranked_keys = staged_keys.withColumn("draw", row_number().over(sampling_window))
    sampled_keys = ranked_keys.filter(col("draw") <= per_stratum)
    stratum_counts = staged_keys.groupBy(col("category_l2").alias("stratum")).count()
    return sampled_keys.join(
        stratum_counts, col("category_l2").eqNullSafe(col("stratum"))
    ).select(
        *FEE_KEY,
        "category_l2",
        col("count").alias("stratum_keys"),
        (col("count") / least("count", lit(per_stratum))).alias("weight"),
    )


def _estimate_distinct_accounts() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
