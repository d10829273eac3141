"""Assign each account a role in its merchant's hierarchy.

Chain levels count upward from the outlets: `Chain_L1` is the office directly above an outlet.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stagewright.functions.totals import total
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.graph import find_nearest_goal
from stagewright.operators.joins import enrich, matched, reconcile_snapshots
from stagewright.operators.levels import prepare_traversal, label_hierarchy_levels
from stagewright.operators.rules import classify
from stagewright.plans.accounts.ownership import aggregate_fees_by_account
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY
from stagewright.sources.scratch import materialise

# Account types that map directly to a role.
ROLE_BY_ACCOUNT_TYPE = {
    "INTL": "Internal",
    "AGNY": "Agency",
    "SING": "Outlet",
    "OUT": "Outlet",
}
CHAIN_PREFIX = "Chain_L"
TOP_CHAIN_LEVEL = 6
ROLE_COLUMN = "current_mid_type"

_HIERARCHY_COLUMNS = ("parent_mid", "merchant_mid", "account_type")


def assign_direct_roles(
    current: DataFrame,
    previous: DataFrame,
    role_by_type: Mapping[str, str] = ROLE_BY_ACCOUNT_TYPE,
) -> DataFrame:
    """Reconcile the snapshots and assign the roles that depend only on an account's own row."""
    accounts = reconcile_snapshots(
        current,
        previous,
        ACCOUNT_KEY,
        _HIERARCHY_COLUMNS,
        carry={ROLE_COLUMN: "previous_mid_type"},
    )
    rules = [
        (col("account_type") == account_type, role)
        for account_type, role in role_by_type.items()
    ]
    rules.append((col("internal_mid") == col("merchant_mid"), "Merchant"))
    return materialise(classify(accounts, rules, ROLE_COLUMN))


def assign_roles(
    current: DataFrame,
    previous: DataFrame,
    role_by_type: Mapping[str, str] = ROLE_BY_ACCOUNT_TYPE,
    max_level: int = TOP_CHAIN_LEVEL,
) -> DataFrame:
    """Return every account in either snapshot with its previous and current role."""
    roles = assign_direct_roles(current, previous, role_by_type)
    return label_hierarchy_levels(
        roles,
        "internal_mid",
        "parent_mid",
        ROLE_COLUMN,
        "Outlet",
        CHAIN_PREFIX,
        max_level,
    )


def get_current_roles(run: Run) -> DataFrame:
    """Return this run's `account_hierarchy` result, though duplicate rows may be omitted."""
    roles_table = run.published("account_roles")
    if roles_table and roles_table.has_applied(run.id("account_hierarchy")):
        return roles_table.read()
    return assign_roles(*_read_distinct_snapshots(run))


def account_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Overwrite `account_roles` with every account's current and previous role.

    The existing table is the previous snapshot, so each run builds on the one before. Accounts
    missing from the current snapshot are kept, and nulls fall back to the previous value. Duplicate
    ids join many-to-many, so their rows multiply on every run unless `account_role_repair`
    deduplicates them.
    """
    run = Run(spark, data_dir, settings)
    roles_table = run.target("account_roles")
    run_id = run.id("account_hierarchy")
    if not roles_table.has_applied(run_id):
        roles = assign_roles(run.read("raw_accounts"), _read_previous_snapshot(run))
        roles_table.overwrite(roles, run_id)
    return roles_table.read()


def account_role_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Remove exact duplicates from `account_roles`, so that duplicate ids stop multiplying.

    Each duplicated row goes to `quarantined_roles` with its `surplus_copies` count and the run time.
    """
    run = Run(spark, data_dir, settings)
    roles_table = run.target("account_roles")
    run_id = run.id("account_role_repair")

    def quarantine_duplicates(df: DataFrame) -> DataFrame:
        duplicate_count = (count("*") - 1).alias("surplus_copies")
        deduplicated = materialise(df.groupBy(df.columns).agg(duplicate_count))
        duplicates = deduplicated.filter("surplus_copies > 0").withColumn(
            "run_ts", run.time
        )
        run.append("quarantined_roles", duplicates, run_id)
        return deduplicated

    roles_table.rewrite(quarantine_duplicates, run_id)
    return roles_table.read()


def chain_levels_unbounded(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compute chain office levels with no depth limit, flagging those above `TOP_CHAIN_LEVEL`."""
    roles = assign_direct_roles(
        *_read_distinct_snapshots(Run(spark, data_dir, settings))
    )
    unlabelled_edges, first_level = prepare_traversal(
        roles, "internal_mid", "parent_mid", ROLE_COLUMN, "Outlet"
    )
    child_edges = unlabelled_edges.select(
        col("parent").alias("node"), col("node").alias("next_node")
    )
    distances = find_nearest_goal(
        matched(child_edges, unlabelled_edges, ["node"]), first_level
    )
    level = col("distance") + 1
    return distances.select(
        col("node").alias("internal_mid"),
        level.alias("chain_level"),
        (level > TOP_CHAIN_LEVEL).alias("beyond_limit"),
    )


def role_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Count accounts and sum their fees for each pair of previous and current role."""
    run = Run(spark, data_dir, settings)
    roles = drop_null_keys(get_current_roles(run), ACCOUNT_KEY)
    transitions = roles.select(
        "internal_mid", "previous_mid_type", ROLE_COLUMN
    ).distinct()
    return (
        enrich(
            transitions, aggregate_fees_by_account(run.read("stage_fees")), ACCOUNT_KEY
        )
        .groupBy("previous_mid_type", ROLE_COLUMN)
        .agg(count("*").alias("accounts"), total("fee_total").alias("fee_total"))
    )


def _read_distinct_snapshots(run: Run) -> tuple[DataFrame, DataFrame]:
    """Read the current and previous snapshots, dropping duplicates that a join would multiply."""
    current = run.read("raw_accounts").select(*ACCOUNT_KEY, *_HIERARCHY_COLUMNS)
    return (
        current.distinct(),
        _read_previous_snapshot(run).select(*current.columns, ROLE_COLUMN).distinct(),
    )


def _read_previous_snapshot(run: Run) -> DataFrame:
    roles_table = run.published("account_roles")
    return (
        roles_table.read() if roles_table else run.inputs.read_table("stage_accounts")
    )
