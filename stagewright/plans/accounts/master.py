"""Build one master record per account from the four curated account-level datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from stagewright.operators.dedupe import max_date_by
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import enrich
from stagewright.plans.accounts.roles import ROLE_COLUMN, get_current_roles
from stagewright.plans.accounts.staging import merge_settlement
from stagewright.plans.merchants.rate_changes import update_rate_change_dates
from stagewright.plans.rates.tariffs import refresh_membership
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, MERCHANT_KEY


def account_master(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Overwrite `account_master` with each account's role, settlement, membership and last rate change.

    `is_member` is null for an account without a tariff. The staging tables are not modified.
    """
    run = Run(spark, data_dir, settings)
    accounts = run.read("raw_accounts")
    roles = (
        drop_null_keys(get_current_roles(run), ACCOUNT_KEY)
        .groupBy("internal_mid")
        .agg(
            F.min("merchant_mid").alias("merchant_mid"),
            F.min(ROLE_COLUMN).alias(ROLE_COLUMN),
        )
    )
    settlement = merge_settlement(run.read("stage_accounts"), accounts)
    tariffs = refresh_membership(
        run.read("stage_tariffs"), accounts, run.read("raw_members")
    )
    merchant_status = update_rate_change_dates(
        run.read("stage_merchant_status"), accounts, run.time
    )
    with_flags = (
        roles.join(
            _any_per_account(settlement, "settlement_flag"), "internal_mid", "left"
        )
        .join(_any_per_account(tariffs, "is_member"), "internal_mid", "left")
        .fillna({"settlement_flag": False})
    )
    latest_rate_changes = max_date_by(
        merchant_status, MERCHANT_KEY, "rate_change_date", "rate_change_date"
    )
    return run.save(
        "account_master", enrich(with_flags, latest_rate_changes, MERCHANT_KEY)
    )


def _any_per_account(df: DataFrame, flag_column: str) -> DataFrame:
    return df.groupBy("internal_mid").agg(bool_or(flag_column).alias(flag_column))
