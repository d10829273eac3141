"""Jobs that upsert the latest P&L values into `stage_pnl` and report their change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum, struct

from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.groups import BLOCK_ROWS, OrderedGroups
from stagewright.operators.joins import lookup, matched_value
from stagewright.operators.merge import DuplicateKeyPolicy, upsert
from stagewright.operators.tally import PartitionRowCounter
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.plans.targets import MONTH_PARTITION_EXPR
from stagewright.schemas import MONEY_TOTAL, PNL_KEY
from stagewright.sources.scratch import Workspace

LATEST_PNL_ORDER = ("load_ts", "value")


def newest_figures(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded `value` and `load_ts` for each account and period."""
    return latest_per_key(
        raw_df.select(*PNL_KEY, "value", "load_ts"), PNL_KEY, LATEST_PNL_ORDER
    )


def pnl_history(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Upsert the latest value for each account and period into `stage_pnl`.

    A value restated to null overwrites the existing one. Rows with a null key column never match,
    so they are inserted.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_pnl")
    run_id = run.id("pnl_history")
    if not stage_table.has_applied(run_id):
        with Workspace(spark) as workspace:
            counter = PartitionRowCounter(
                newest_figures(run.read("raw_pnl")).drop("load_ts"),
                MONTH_PARTITION_EXPR,
            )
            latest_df = workspace.store(counter.rows)
            stage_table.rewrite(
                lambda target_df: upsert(
                    target_df, latest_df, PNL_KEY, ["value"], DuplicateKeyPolicy.NEVER
                ),
                run_id,
                touching=latest_df.select(*PNL_KEY),
                merge_keys=PNL_KEY,
                tally=counter,
            )
    return stage_table.read()


def pnl_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return the staged values that the next `pnl_history` run would update."""
    run = Run(spark, data_dir, settings)
    old_value = col("value")
    new_value = matched_value("value")
    matched_df = lookup(
        run.read("stage_pnl"), newest_figures(run.read("raw_pnl")), PNL_KEY, "inner"
    )
    return matched_df.filter(~old_value.eqNullSafe(new_value)).select(
        *PNL_KEY,
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        (new_value - old_value).cast(MONEY_TOTAL).alias("difference"),
        (signum(old_value) * signum(new_value)).eqNullSafe(-1).alias("sign_changed"),
        matched_value("load_ts").alias("load_ts"),
    )


def pnl_version_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history of P&L values, with version numbers and validity intervals.

    Reloading an unchanged value does not create a version. A key with more than `block_rows` loads
    is split across multiple tasks.
    """
    raw_df = Run(spark, data_dir, settings).read("raw_pnl")
    loads_df = (
        drop_null_keys(raw_df, [*PNL_KEY, "load_ts"])
        .groupBy(*PNL_KEY, col("load_ts").alias("valid_from"))
        .agg(F.max("value").alias("value"))
    )
    key_groups = OrderedGroups(PNL_KEY, ["valid_from"], block_rows)
    # Wrap the value in a struct to distinguish a null value from a missing previous load.
    value_struct = struct("value")
    lagged_df = key_groups.previous(key_groups.split(loads_df), value_struct, "before")
    changes_df = lagged_df.filter(~value_struct.eqNullSafe(col("before")))
    versions_df = key_groups.running_total(changes_df, lit(1), "version_no")
    return key_groups.following(versions_df, col("valid_from"), "valid_to").select(
        *PNL_KEY, col("version_no").cast("int"), "value", "valid_from", "valid_to"
    )
