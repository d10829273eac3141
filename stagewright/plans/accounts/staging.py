"""Three strategies for loading the current account snapshot into `stage_accounts`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagewright.operators.joins import RoutedRows
from stagewright.operators.merge import append_or_update, upsert_partial
from stagewright.operators.rules import flag_prefix
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY

# Two-digit sort code prefixes of the acquirer's own banks.
IN_HOUSE_PREFIXES = ("30", "77", "12", "80")

_COLUMNS = ("internal_mid", "parent_mid", "merchant_mid", "account_type", "sort_code")
_LATEST_ROW_ORDER = (
    "load_ts",
    "sort_code",
    "parent_mid",
    "merchant_mid",
    "account_type",
)


def merge_settlement(
    staged: DataFrame,
    accounts: DataFrame,
    prefixes: Sequence[str] = IN_HOUSE_PREFIXES,
    keep_staged: bool = False,
) -> DataFrame:
    """Upsert `accounts` into `staged`, deriving `settlement_flag` from the sort code prefix."""
    incoming = flag_prefix(
        accounts.select(*_COLUMNS, "load_ts"), "sort_code", prefixes, "settlement_flag"
    )
    return append_or_update(
        staged, incoming, ACCOUNT_KEY, _LATEST_ROW_ORDER, keep_staged
    )


def settlement_flag(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    prefixes: Sequence[str] = IN_HOUSE_PREFIXES,
    keep_staged: bool = False,
) -> DataFrame:
    """Flag the accounts that settle in-house, inserting new accounts and updating existing ones.

    A null or malformed sort code gives false. With `keep_staged`, existing accounts are not updated.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_accounts")
    accounts = run.read("raw_accounts")
    stage_table.rewrite(
        lambda staged: merge_settlement(staged, accounts, prefixes, keep_staged),
        run.id("settlement_flag"),
    )
    return stage_table.read().select(*_COLUMNS, "settlement_flag")


def account_partial_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    keys: Sequence[str] = ACCOUNT_KEY,
    update_columns: Sequence[str] = ("parent_mid", "merchant_mid"),
) -> DataFrame:
    """Insert new accounts in full, and update only `update_columns` for existing ones."""
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_accounts")
    incoming = run.read("raw_accounts").select(*_COLUMNS, "load_ts")
    stage_table.rewrite(
        lambda staged: upsert_partial(
            staged, incoming, keys, update_columns, _LATEST_ROW_ORDER
        ),
        run.id("account_partial_upsert"),
    )
    return stage_table.read().select(*_COLUMNS)


def account_append_new(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Append accounts that are not yet in the staging table, leaving existing rows unchanged."""
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_accounts")
    incoming = run.read("raw_accounts").select(*_COLUMNS)
    routed = RoutedRows(incoming, stage_table.read(), ACCOUNT_KEY)
    stage_table.append(routed.new(), run.id("account_append_new"))
    return stage_table.read().select(*_COLUMNS)
