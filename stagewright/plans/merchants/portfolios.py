"""Portfolio metrics per relationship manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from stagewright.functions.totals import count_or_zero, money_or_zero, total
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.groups import BLOCK_ROWS, OrderedGroups
from stagewright.operators.joins import enrich
from stagewright.operators.shaping import union_all
from stagewright.plans.accounts.ownership import get_account_attribute
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import MANAGERS_SCHEMA
from stagewright.sources.scratch import materialise


def get_current_managers(raw_managers: DataFrame) -> DataFrame:
    """Return each manager's id, name and team from the latest extract that includes them."""
    managers = drop_null_keys(raw_managers, ["manager_id"]).select(
        *MANAGERS_SCHEMA.names, "load_ts"
    )
    return latest_per_key(managers, ["manager_id"], ["load_ts", "name", "team"]).drop(
        "load_ts"
    )


def manager_portfolio(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each manager's team, account count, fees and profit, ranked by profit within the team.

    Managers with equal profit share a rank. A team with more than `block_rows` distinct profit
    values is ranked across multiple tasks.
    """
    run = Run(spark, data_dir, settings)
    by_account = (
        union_all([run.read("stage_fees"), run.read("stage_pnl")])
        .groupBy("internal_mid")
        .agg(total("fee_value").alias("fees"), total("value").alias("profit"))
    )
    by_manager = (
        get_account_attribute(run.read("raw_accounts"), "manager_id")
        .join(by_account, "internal_mid", "left")
        .groupBy("manager_id")
        .agg(
            count("*").alias("held"),
            total("fees").alias("fees"),
            total("profit").alias("profit"),
        )
    )
    managers = get_current_managers(run.read("raw_managers")).join(
        by_manager, "manager_id", "left"
    )
    portfolios = managers.select(
        *MANAGERS_SCHEMA.names,
        count_or_zero("held").alias("accounts"),
        money_or_zero("fees").alias("fee_total"),
        money_or_zero("profit").alias("pnl_total"),
    )
    return _with_team_rank(materialise(portfolios), block_rows)


def _with_team_rank(portfolios: DataFrame, block_rows: int) -> DataFrame:
    # Use a struct as the join key so that rows with a null team still match.
    join_key = struct("team", "pnl_total").alias("standing")
    tie_counts = (
        portfolios.groupBy("team", "pnl_total")
        .count()
        .withColumn("loss", -col("pnl_total"))
    )
    team_groups = OrderedGroups(["team"], ["loss"], block_rows)
    running_counts = team_groups.running_total(
        team_groups.split(tie_counts), col("count"), "level_or_ahead"
    )
    rank = (col("level_or_ahead") - col("count") + 1).cast("int").alias("team_place")
    ranked = enrich(
        portfolios.select("*", join_key),
        running_counts.select(join_key, rank),
        ["standing"],
    )
    return ranked.drop("standing")
