"""Data quality checks to run on the account snapshot before it is curated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from stagewright.operators.filters import drop_null_keys
from stagewright.operators.joins import enrich, matched, anti_join
from stagewright.operators.rules import classify
from stagewright.operators.shaping import union_all, union_tagged
from stagewright.plans.accounts.ownership import is_outlet
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, MERCHANT_KEY

SORT_CODE_PATTERN = r"\A([0-9]{6}|[0-9]{2}-[0-9]{2}-[0-9]{2})\z"

_COMPARED_COLUMNS = ("parent_mid", "merchant_mid", "account_type", "sort_code")


def account_snapshot_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List the accounts added, removed or changed since the previous snapshot.

    A column has changed if any of its values, including null, occurs in only one snapshot. Checking
    which snapshots contain each value avoids a many-to-many join on duplicate ids.
    """
    snapshots = _union_account_tables(
        Run(spark, data_dir, settings),
        ["raw_accounts", "stage_accounts"],
        *_COMPARED_COLUMNS
    )
    is_current = col("table_name") == "raw_accounts"
    value_presence = (
        snapshots.unpivot(
            ["table_name", "internal_mid"], list(_COMPARED_COLUMNS), "column", "value"
        )
        .groupBy("internal_mid", "column", "value")
        .agg(bool_or(is_current).alias("today"), bool_or(~is_current).alias("before"))
    )
    is_changed = col("today") != col("before")
    changed_names = [
        when(bool_or(is_changed & (col("column") == c)), c) for c in _COMPARED_COLUMNS
    ]
    accounts = value_presence.groupBy("internal_mid").agg(
        bool_or("today").alias("today"),
        bool_or("before").alias("before"),
        concat_ws(",", *changed_names).alias("differing"),
    )
    rules = [(~col("before"), "new"), (~col("today"), "gone")]
    changes = classify(
        accounts.filter(col("differing") != ""), rules, "change", "changed"
    )
    changed_columns = when(col("change") == "changed", col("differing"))
    return changes.select(
        "internal_mid", "change", changed_columns.alias("changed_columns")
    )


def account_integrity_check(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List integrity violations, one row per account and violation."""
    accounts = drop_null_keys(
        Run(spark, data_dir, settings).read("raw_accounts"), ACCOUNT_KEY
    )
    account_id = col("internal_mid")
    parent_id = col("parent_mid")
    merchant_id = col("merchant_mid")

    # A group has a value that differs from a given one if and only if its min or max differs.
    account_stats = accounts.groupBy("internal_mid").agg(
        count("*").alias("row_count"),
        F.min(merchant_id).alias("low"),
        F.max(merchant_id).alias("high"),
    )
    parents = account_stats.withColumnRenamed("internal_mid", "parent_mid")
    children = drop_null_keys(
        accounts.select(account_id, parent_id, merchant_id), ["parent_mid"]
    )
    external_ids = accounts.groupBy("external_mid").agg(
        (F.min(account_id) != F.max(account_id)).alias("several")
    )
    shared_external_ids = external_ids.filter("several")
    merchant_refs = drop_null_keys(
        accounts.select(account_id, merchant_id), MERCHANT_KEY
    )
    outlets = accounts.filter(is_outlet()).select(account_id)
    ids_with_children = accounts.filter(parent_id != account_id).select(
        parent_id.alias("internal_mid")
    )
    always_true = lit(True)

    violations = [
        _find_violations(account_stats, repeated_id=col("row_count") > 1),
        _find_violations(
            accounts,
            own_parent=parent_id == account_id,
            no_merchant=merchant_id.isNull(),
            bad_sort_code=~col("sort_code").rlike(SORT_CODE_PATTERN),
        ),
        _find_violations(
            enrich(children, parents, ["parent_mid"], salt=True),
            unknown_parent=isnull("row_count"),
            merchant_mismatch=(merchant_id != col("low"))
            | (merchant_id != col("high")),
        ),
        _find_violations(
            anti_join(
                merchant_refs,
                accounts.select(account_id.alias("merchant_mid")),
                MERCHANT_KEY,
            ),
            unknown_merchant=always_true,
        ),
        _find_violations(
            matched(outlets, ids_with_children, ACCOUNT_KEY),
            outlet_with_children=always_true,
        ),
        _find_violations(
            matched(
                accounts.select(account_id, "external_mid"),
                shared_external_ids,
                ["external_mid"],
            ),
            shared_external_id=always_true,
        ),
    ]
    return union_all(violations).distinct()


def orphan_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find account ids in the fee, P&L and tariff tables that are missing from both snapshots.

    Suggest a known id if exactly one matches after stripping surrounding spaces and leading zeros.
    """
    run = Run(spark, data_dir, settings)
    known_ids = (
        _union_account_tables(run, ["raw_accounts", "stage_accounts"])
        .select("internal_mid")
        .distinct()
    )
    orphans = (
        _union_account_tables(run, ["raw_fees", "raw_pnl", "stage_tariffs"])
        .groupBy("table_name", "internal_mid")
        .agg(count("*").alias("row_count"))
        .join(known_ids, "internal_mid", "left_anti")
    )
    suggestions = (
        known_ids.groupBy(_normalised_id())
        .agg(when(count("*") == 1, F.min("internal_mid")).alias("suggested_mid"))
        .filter(col("bare_id") != "")
    )
    with_suggestions = enrich(
        orphans.select("*", _normalised_id()), suggestions, ["bare_id"]
    )
    return with_suggestions.select(
        "table_name", "internal_mid", "row_count", "suggested_mid"
    )


def _find_violations(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return the account id and condition name for every condition that each row matches."""
    violations = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.select("internal_mid", explode(violations).alias("problem"))


def _normalised_id() -> Column:
    return regexp_replace(trim("internal_mid"), r"\A0+", "").alias("bare_id")


def _union_account_tables(run: Run, tables: list[str], *columns: str) -> DataFrame:
    """Union the tables, tagging each row with its `table_name` and dropping null account ids."""
    combined = union_tagged(
        {name: run.read(name).select(*ACCOUNT_KEY, *columns) for name in tables}
    )
    return drop_null_keys(combined, ACCOUNT_KEY)
