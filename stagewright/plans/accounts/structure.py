"""Graph analysis of the account hierarchy, at any depth and regardless of account type.

An account with several rows can have several parents. Edges to unknown parents are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
)

from stagewright.functions.totals import money_or_zero, total
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.graph import (
    find_connected_components,
    find_cycle_components,
    find_nearest_goal,
    find_reachable_pairs,
)
from stagewright.operators.joins import enrich, matched, anti_join
from stagewright.operators.rollup import compute_subtree_totals
from stagewright.operators.shaping import union_all
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, PNL_KEY, LONG
from stagewright.sources.scratch import materialise


def account_ancestors(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Write every account's ancestors, so that reports can select all descendants of an office."""
    run = Run(spark, data_dir, settings)
    ancestor_pairs = find_reachable_pairs(
        _links(_read_account_nodes(run), "parent_mid")
    )
    return run.save(
        "account_ancestors",
        ancestor_pairs.toDF("internal_mid", "ancestor_mid", "distance"),
    )


def account_roots(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find the root of each account's hierarchy and check whether it is the recorded merchant.

    Accounts in or below a cycle with no outgoing edge have no root.
    """
    accounts = _read_account_nodes(Run(spark, data_dir, settings))
    edges = materialise(
        _links(accounts, "parent_mid").filter(col("node") != col("next_node"))
    )
    roots = find_nearest_goal(
        edges, anti_join(accounts.select("node"), edges, ["node"])
    )
    merchant_is_root = coalesce(bool_or(col("merchant_mid") == col("goal")), lit(False))
    return (
        enrich(accounts.select("node", "merchant_mid"), roots, ["node"], salt=True)
        .groupBy("node", "goal", "distance")
        .agg(merchant_is_root)
        .toDF("internal_mid", "root_mid", "depth", "merchant_agrees")
    )


def hierarchy_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List the accounts whose parent edges form a cycle, identifying each cycle by its minimum id."""
    members = find_cycle_components(
        _links(_read_account_nodes(Run(spark, data_dir, settings)), "parent_mid")
    )
    with_cycle_size = enrich(members, members.groupBy("group").count(), ["group"])
    return with_cycle_size.toDF("internal_mid", "loop_id", "loop_size")


def hierarchy_fee_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Roll up monthly fees over each account and all of its descendants.

    An account is counted once per ancestor, even if several paths connect them.
    """
    run = Run(spark, data_dir, settings)
    accounts = _read_account_nodes(run)
    monthly_fees = (
        drop_null_keys(run.read("stage_fees"), PNL_KEY)
        .groupBy(col("internal_mid").alias("node"), "period")
        .agg(total("fee_value").alias("own_total"))
    )
    monthly_fees = materialise(matched(monthly_fees, accounts, ["node"]))
    amounts = monthly_fees.withColumnRenamed("own_total", "subtree_total")
    amounts = amounts.withColumn("billed_accounts", lit(1).cast(LONG))
    totals = compute_subtree_totals(amounts, _links(accounts, "parent_mid"), ["period"])
    return totals.join(monthly_fees, ["node", "period"], "left").select(
        col("node").alias("internal_mid"),
        "period",
        money_or_zero("own_total").alias("own_total"),
        "subtree_total",
        "billed_accounts",
    )


def linked_account_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Group accounts connected by parent, merchant or external id, for merchant entity resolution.

    Accounts that share an external id are linked to their minimum account id rather than pairwise.
    """
    accounts = _read_account_nodes(Run(spark, data_dir, settings))
    external_ids = drop_null_keys(accounts, ["external_mid"]).select(
        "node", "external_mid"
    )
    representatives = external_ids.groupBy("external_mid").agg(
        F.min("node").alias("next_node")
    )
    edges = union_all(
        [
            _links(accounts, "parent_mid", "merchant_mid"),
            enrich(external_ids, representatives, ["external_mid"], salt=True).drop(
                "external_mid"
            ),
        ]
    )
    components = materialise(
        find_connected_components(accounts.select("node", "merchant_mid"), edges)
    )
    component_stats = components.groupBy("group").agg(
        F.min("node").alias("group_id"),
        count_distinct("node").alias("group_size"),
        count_distinct("merchant_mid").alias("merchants"),
    )
    members = components.select(col("node").alias("internal_mid"), "group").distinct()
    return enrich(members, component_stats, ["group"], salt=True).drop("group")


def _read_account_nodes(run: Run) -> DataFrame:
    accounts = drop_null_keys(run.read("raw_accounts"), ACCOUNT_KEY)
    return accounts.withColumnRenamed("internal_mid", "node")


def _links(accounts: DataFrame, *columns: str) -> DataFrame:
    """Build edges from each account to the existing accounts it references in `columns`."""
    edges = accounts.select("node", explode(array(*columns)).alias("next_node"))
    known_ids = accounts.select(col("node").alias("next_node"))
    return matched(drop_null_keys(edges, ["next_node"]), known_ids, ["next_node"])
