"""In-place curation of account roles, fees and P&L in named catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from stagewright.functions.calendar import timestamp_ntz_literal
from stagewright.functions.totals import total
from stagewright.operators.shaping import union_tagged
from stagewright.plans.accounts.roles import ROLE_COLUMN, account_hierarchy
from stagewright.plans.fees.loads import fee_incremental_load
from stagewright.plans.profit.history import pnl_history
from stagewright.plans.run import Run, Settings


def named_table_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    namespace: str,
    roles_table: str = "roles",
    fees_table: str = "fees",
    pnl_table: str = "pnl",
) -> DataFrame:
    """Overwrite the roles and merge the fees and P&L into three existing catalog tables.

    Each table is updated once per run time; in a partitioned table, only the months present in the
    source are affected. Returns control totals per table and account, computed by reading the
    tables back through the catalog.
    """
    tables = {
        "account_roles": roles_table,
        "stage_fees": fees_table,
        "stage_pnl": pnl_table,
    }
    qualified_names = {
        target: f"{namespace}.{table}" for target, table in tables.items()
    }
    settings = settings.with_targets(**qualified_names)
    # Fail fast on a missing table, before any other table is modified.
    for target in qualified_names:
        Run(spark, data_dir, settings).target(target)
    for job in (account_hierarchy, fee_incremental_load, pnl_history):
        job(spark, data_dir, settings)

    control_exprs = {
        roles_table: (isnotnull(ROLE_COLUMN), lit(0)),
        fees_table: (
            col("update_ts") == timestamp_ntz_literal(settings.run_time),
            col("fee_value"),
        ),
        pnl_table: (isnotnull("value"), col("value")),
    }
    return union_tagged(
        {
            table: spark.table(f"{namespace}.{table}")
            .groupBy("internal_mid")
            .agg(
                count("*").alias("row_count"),
                count_if(condition).alias("marked_rows"),
                total(amount).alias("amount_total"),
            )
            for table, (condition, amount) in control_exprs.items()
        }
    )
