"""Categorise fees using a static code mapping or `fee_dimension`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    spark_partition_id,
    struct,
    when,
)

from stagewright.functions.totals import count_or_zero, money_or_zero, total
from stagewright.operators.dedupe import most_complete_per_key
from stagewright.operators.filters import is_complete, drop_null_keys
from stagewright.operators.joins import MATCH_COL, lookup, lookup_overwrite
from stagewright.operators.merge import append_or_update, backfill_from_dimension
from stagewright.operators.rules import classify, map_codes
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings, StrictModeError
from stagewright.schemas import CATEGORY_COLUMNS, FEE_KEY, LINEAGE_COLUMNS
from stagewright.session import estimate_num_tasks

# Maps each chargeback fee id to its three category levels.
CHARGEBACK_CATEGORIES = {
    8: ("Repeatable", "Chargebacks", "Fees_Chargebacks"),
    369: ("Non-Repeatable", "Chargebacks", "Fees_ChargebacksSuspense"),
    23379: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
    27917: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
    28046: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
    28279: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
    28525: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
    29542: ("Repeatable", "Chargebacks", "Fees_MerchChargeback"),
}

_LATEST_ROW_ORDER = ("load_ts", "fee_value", "file_name", "validation_errors")


def fee_definitions(dimension: DataFrame) -> DataFrame:
    """Deduplicate the dimension by fee id, keeping the most complete set of categories."""
    return most_complete_per_key(
        drop_null_keys(dimension, ["fee_id"]), ["fee_id"], CATEGORY_COLUMNS
    )


def count_fee_definitions(dimension: DataFrame) -> DataFrame:
    """Count the distinct `definitions` per fee id and flag whether all of them are `complete`."""
    distinct_definitions = (
        drop_null_keys(dimension, ["fee_id"])
        .select("fee_id", *CATEGORY_COLUMNS)
        .distinct()
    )
    return distinct_definitions.groupBy("fee_id").agg(
        count("*").alias("definitions"),
        bool_and(is_complete(CATEGORY_COLUMNS)).alias("complete"),
    )


def with_current_categories(fees: DataFrame, dimension: DataFrame) -> DataFrame:
    """Update fee categories from the dimension, leaving unmatched fee ids unchanged."""
    return backfill_from_dimension(fees, dimension, ["fee_id"], CATEGORY_COLUMNS)


def mark_stale(fees: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add `is_stale`: true where `with_current_categories` would change the row."""
    joined = lookup(fees, fee_definitions(dimension), ["fee_id"])
    return joined.withColumn(
        "is_stale", col(MATCH_COL) != struct("fee_id", *CATEGORY_COLUMNS)
    ).drop(MATCH_COL)


def fee_categorise(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    codes: Mapping[int, Sequence[str]] = CHARGEBACK_CATEGORIES,
    keep_staged: bool = False,
) -> DataFrame:
    """Categorise raw fees with a static mapping and upsert them into `categorised_fees`.

    Fees missing from `codes` get null categories, so the target is separate from the staging table
    categorised from the dimension. With `keep_staged`, existing keys are not updated.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("categorised_fees")
    incoming = map_codes(run.read("raw_fees"), "fee_id", codes, CATEGORY_COLUMNS)
    stage_table.rewrite(
        lambda staged: append_or_update(
            staged, incoming, FEE_KEY, _LATEST_ROW_ORDER, keep_staged
        ),
        run.id("fee_categorise"),
        touching=incoming.select(*FEE_KEY),
        merge_keys=FEE_KEY,
    )
    return stage_table.read().select(*incoming.columns)


def fee_category_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Backfill all categories in `stage_fees` from the current dimension, preserving timestamps.

    Only months with stale rows are rewritten, so an unchanged dimension costs just a narrow scan.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_fees")
    dimension = run.read("fee_dimension")
    stage_table.rewrite(
        lambda staged: with_current_categories(staged, dimension),
        run.id("fee_category_backfill"),
        touching=mark_stale(stage_table.read(), dimension)
        .filter("is_stale")
        .select(*FEE_KEY),
        row_by_row=True,
    )
    return stage_table.read().drop(*LINEAGE_COLUMNS)


def fee_lookup_enrich(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return the staged fees enriched with dimension categories where the lookup is unambiguous.

    Fee ids with conflicting definitions are written to `ambiguous_fee_ids`, or fail the run in
    strict mode. The staging table is not modified.
    """
    run = Run(spark, data_dir, settings)
    dimension = run.read("fee_dimension")
    ambiguous_ids = (
        count_fee_definitions(dimension).filter(col("definitions") > 1).drop("complete")
    )
    if settings.strict and (example := ambiguous_ids.first()):
        raise StrictModeError(
            f"fee_dimension is ambiguous, for example on fee {example.fee_id}"
        )
    run.save("ambiguous_fee_ids", ambiguous_ids)
    fees = run.read("stage_fees").select(*FEE_KEY, "fee_value", *CATEGORY_COLUMNS)
    return lookup_overwrite(
        fees, dimension, ["fee_id"], CATEGORY_COLUMNS, outcome="lookup"
    )


def fee_category_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report missing or conflicting definitions and the impact of a backfill for each fee id."""
    run = Run(spark, data_dir, settings)
    dimension = run.read("fee_dimension")
    category_totals = (
        drop_null_keys(run.read("stage_fees"), ["fee_id"])
        .groupBy("fee_id", *CATEGORY_COLUMNS)
        .agg(count("*").alias("row_count"), total("fee_value").alias("amount"))
    )
    usage_stats = (
        mark_stale(category_totals, dimension)
        .groupBy("fee_id")
        .agg(
            F.sum("row_count").alias("staged_rows"),
            total("amount").alias("fee_total"),
            F.sum(when(col("is_stale"), col("row_count"))).alias("stale_rows"),
        )
    )
    rules = [
        (isnull("definitions"), "unlisted"),
        (col("definitions") > 1, "conflicting"),
        (~col("complete"), "incomplete"),
        (isnull("staged_rows"), "unused"),
    ]
    fee_stats = count_fee_definitions(dimension).join(usage_stats, "fee_id", "full")
    return classify(fee_stats, rules, "status", "ok").select(
        "fee_id",
        count_or_zero("definitions").alias("definitions"),
        "status",
        count_or_zero("staged_rows").alias("staged_rows"),
        money_or_zero("fee_total").alias("fee_total"),
        count_or_zero("stale_rows").alias("stale_rows"),
    )


def fee_category_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Roll up the staged fees per period at every level of the current category hierarchy.

    `depth` distinguishes a null category from a rolled-up one. Each account is counted only on its
    first row in a branch of the hierarchy. This makes distinct account counts additive like the
    amounts, so only the leaf aggregates are expanded for each grouping set.
    """
    run = Run(spark, data_dir, settings)
    fees = drop_null_keys(run.read("stage_fees"), ["period"])
    dimension = run.read("fee_dimension")
    account_period_key = ["internal_mid", "period"]
    num_partitions = estimate_num_tasks(fees)
    # Pre-aggregate per input partition so that a skewed account stays spread across tasks.
    account_totals = (
        with_current_categories(
            fees.withColumn("split", spark_partition_id()), dimension
        )
        .repartition(num_partitions, *account_period_key, "split")
        .groupBy(*account_period_key, "split", *CATEGORY_COLUMNS)
        .agg(count("*").alias("lines"), total("fee_value").alias("amount"))
        .repartition(num_partitions, *account_period_key)
    )
    grouping_sets = [
        ["period", *CATEGORY_COLUMNS[:depth]]
        for depth in range(len(CATEGORY_COLUMNS) + 1)
    ]
    category_window = Window.partitionBy(*account_period_key).orderBy(*CATEGORY_COLUMNS)

    def is_first_in_group(group_key: Column) -> Column:
        return isnotnull("internal_mid") & ~lag(group_key).over(
            category_window
        ).eqNullSafe(group_key)

    first_row_flags = {
        f"first{depth}": is_first_in_group(struct(*cols))
        for depth, cols in enumerate(grouping_sets)
    }
    leaf_totals = (
        account_totals.withColumns(first_row_flags)
        .groupBy("period", *CATEGORY_COLUMNS)
        .agg(
            F.sum("lines").alias("lines"),
            total("amount").alias("amount"),
            *[count_if(name).alias(name) for name in first_row_flags],
        )
    )
    rollup_totals = leaf_totals.groupingSets(
        grouping_sets, "period", *CATEGORY_COLUMNS
    ).agg(
        (len(CATEGORY_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("row_count"),
        array(*map(F.sum, first_row_flags)).alias("firsts"),
        total("amount").alias("fee_total"),
    )
    account_count = count_or_zero(col("firsts")[col("depth")]).alias("accounts")
    return rollup_totals.select(
        "period", "depth", *CATEGORY_COLUMNS, "row_count", account_count, "fee_total"
    )
