"""Copy tables to and from a relational database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import max_load_day, drop_null_keys
from stagewright.plans.merchants.rate_changes import get_latest_rate_changes
from stagewright.plans.run import Run, Settings
from stagewright.schemas import INPUT_SCHEMAS, MANAGERS_SCHEMA, MERCHANT_KEY
from stagewright.sources.databases import Database
from stagewright.sources.jdbc import JdbcDatabase
from stagewright.sources.scratch import materialise


def export_table(
    df: DataFrame,
    database: Database | JdbcDatabase,
    table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update_columns: Sequence[str],
    order: Sequence[str],
) -> int:
    """Upsert `columns` of each non-null key's latest row by `order`; return the number of rows sent."""
    latest_records = latest_per_key(drop_null_keys(df, keys), keys, order)
    return database.upsert(latest_records.select(*columns), table, keys, update_columns)


def import_table(
    run: Run,
    database: Database | JdbcDatabase,
    table: str,
    schema: StructType,
    partition_column: str,
) -> DataFrame:
    """Read a database table in parallel partitions, and overwrite `raw_TABLE` with it."""
    return run.save(
        f"raw_{table}", database.read(run.spark, table, schema, partition_column)
    )


def database_upsert_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    database: Database | JdbcDatabase,
    table: str = "managers",
) -> DataFrame:
    """Upsert the managers into a database table keyed by `manager_id`, and read that table back.

    Earlier extracts are sent first, then the latest day's. For an existing manager, `name` is
    updated and `team` keeps its originally inserted value.
    """
    managers = (
        Run(spark, data_dir, settings)
        .read("raw_managers")
        .select(*MANAGERS_SCHEMA.names, "load_ts")
    )
    is_latest = coalesce(
        col("load_ts").cast("date") == max_load_day(managers), lit(False)
    )
    for extract in (managers.filter(~is_latest), managers.filter(is_latest)):
        export_table(
            extract,
            database,
            table,
            MANAGERS_SCHEMA.names,
            keys=["manager_id"],
            update_columns=["name"],
            order=["load_ts", "name", "team"],
        )
    return database.read(spark, table, MANAGERS_SCHEMA, slice_by="manager_id")


def database_status_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    database: Database | JdbcDatabase,
    table: str = "merchant_status",
) -> DataFrame:
    """Sync merchants' rate-change dates from the current account snapshot to a database table.

    Only changes are sent: an 'insert' for a new merchant and an 'update' for a later date, both
    stamped with the run time. The database merges them one range at a time. Returns the synced
    table with each row's `action`, which is 'keep' for unchanged rows. The sync is idempotent: a
    rerun sends nothing, and a retry after a failure sends only the remaining changes.
    """
    run = Run(spark, data_dir, settings)
    schema = INPUT_SCHEMAS["stage_merchant_status"]
    date_column = "rate_change_date"
    existing = database.read(spark, table, schema, slice_by="merchant_mid")
    existing = existing.select(*MERCHANT_KEY, struct(date_column).alias("stored"))
    is_later = coalesce(col(date_column) > col("stored")[date_column], lit(True))
    action = when(isnull("stored"), "insert").when(is_later, "update").alias("action")
    changes = materialise(
        drop_null_keys(get_latest_rate_changes(run.read("raw_accounts")), MERCHANT_KEY)
        .join(existing, [*MERCHANT_KEY], "left")
        .select(*MERCHANT_KEY, date_column, run.time.alias("update_ts"), action)
        .filter(isnotnull("action"))
    )
    database.merge(
        changes.drop("action"), table, MERCHANT_KEY, [date_column, "update_ts"]
    )
    synced = database.read(spark, table, schema, slice_by="merchant_mid")
    actions = changes.select(*MERCHANT_KEY, "action")
    return synced.join(actions, [*MERCHANT_KEY], "left").fillna({"action": "keep"})
