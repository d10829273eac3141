"""Export staged fees as SQL scripts, for a database accessible only through a plain SQL client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnull, octet_length

from stagewright.functions.rendering import UpsertStatement
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.packets import pack_upserts
from stagewright.operators.shaping import union_all
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY

# The target table, its columns, and the columns that an upsert overwrites.
_VALUE_COLUMNS = ("fee_value", "validation_errors")
STAGE_UPSERT = UpsertStatement("my_table", (*FEE_KEY, *_VALUE_COLUMNS), _VALUE_COLUMNS)


def sql_script_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    max_bytes: int = 4096,
    max_rows: int = 1000,
    statement: UpsertStatement = STAGE_UPSERT,
) -> DataFrame:
    """Export the latest fee for each non-null key to `fee_scripts`, as `.sql` files of upserts.

    No statement exceeds `max_bytes` of UTF-8 (the target's packet limit) or `max_rows`. Each key
    occurs once, so the files can be run in any order. A row that exceeds the limit on its own is
    written to `oversized_fees` instead of being truncated or exported. Returns each row's SQL tuple
    with the id and size of its statement.
    """
    run = Run(spark, data_dir, settings)
    fees = drop_null_keys(run.read("stage_fees"), FEE_KEY).select(
        *FEE_KEY, *_VALUE_COLUMNS, "update_ts"
    )
    latest_fees = latest_per_key(fees, FEE_KEY, ["update_ts", *_VALUE_COLUMNS]).drop(
        "update_ts"
    )
    statements, oversized = pack_upserts(
        latest_fees, latest_fees.columns, statement, max_bytes, max_rows
    )
    oversized = run.save("oversized_fees", oversized)
    run.export("fee_scripts").write_scripts(statements.select("statement"))

    statement_bytes = octet_length("statement").cast("long").alias("statement_bytes")
    with_size = statements.select("statement_id", statement_bytes, "rows")
    exported = with_size.select("statement_id", "statement_bytes", inline("rows"))
    is_oversized = isnull("statement_id").alias("oversized")
    return union_all([exported, oversized]).select(
        *FEE_KEY, "sql_tuple", is_oversized, "statement_id", "statement_bytes"
    )
