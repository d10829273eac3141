"""Export rows as upsert statements for a database that is loaded by executing SQL.

Values may contain line breaks, so statements are stored as JSON Lines to be read back intact. With
`as_scripts`, batched exports write `.sql` files instead. Each run overwrites its export folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from stagewright.functions.rendering import UpsertStatement, sql_tuple
from stagewright.operators.batching import join_strings, render_upserts
from stagewright.operators.joins import lookup, matched_value
from stagewright.operators.merge import is_inserted_as_of
from stagewright.plans.fees.loads import (
    FEE_VALUE_COLUMNS,
    last_merged_day,
    pending_fees,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY, MANAGERS_SCHEMA
from stagewright.sources.exports import ExportFolder
from stagewright.sources.scratch import materialise

# The target tables, their columns, and the columns that an upsert overwrites.
MANAGER_UPSERT = UpsertStatement(
    "my_table", ("relationship_manager_id", "name", "team"), ("name", "team")
)
FEE_UPSERT = UpsertStatement(
    "outlet_fees", (*FEE_KEY, *FEE_VALUE_COLUMNS), FEE_VALUE_COLUMNS
)
# Tuple format for the full dimension refresh. Only the team is preceded by a space.
DIMENSION_ROW_TEMPLATE = "(%s,%s, %s)"


def dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    statement: UpsertStatement = MANAGER_UPSERT,
    piece_rows: int = 1000,
) -> DataFrame:
    """Overwrite `stage_managers` with the raw rows and write one statement that upserts them all.

    The statement is stored in chunks in `manager_statement`; concatenate `text` in `piece_no` order
    to rebuild it. It is rendered from the published table, so both always contain the same rows.
    """
    run = Run(spark, data_dir, settings)
    dimension_table = run.target("stage_managers")
    dimension_table.overwrite(run.read("raw_managers"), run.id("dimension_refresh"))
    managers = dimension_table.read().withColumn(
        "sql_tuple", sql_tuple(MANAGERS_SCHEMA.names, DIMENSION_ROW_TEMPLATE)
    )

    chunks = materialise(join_strings(managers, [], "sql_tuple", ",", piece_rows))
    chunk_no = col("piece_no")
    first_chunk_no, last_chunk_no = (
        chunks.select(agg_fn("piece_no")).scalar() for agg_fn in (F.min, F.max)
    )
    prefix = when(chunk_no == first_chunk_no, statement.head).otherwise(",")
    suffix = when(chunk_no == last_chunk_no, statement.tail).otherwise("")
    statement_chunks = chunks.withColumn("text", concat(prefix, "text", suffix))
    run.save("manager_statement", statement_chunks, "json")
    return managers


def batched_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    batch_size: int = 3,
    statement: UpsertStatement = MANAGER_UPSERT,
    as_scripts: bool = False,
) -> DataFrame:
    """Write one statement per batch to `manager_upserts` and return each manager with its batch."""
    run = Run(spark, data_dir, settings)
    managers = run.read("raw_managers").select(*MANAGERS_SCHEMA.names)
    batches = materialise(
        render_upserts(managers, MANAGERS_SCHEMA.names, statement, batch_size)
    )
    _write(batches, run.export("manager_upserts"), as_scripts)
    exported_rows = batches.select(inline("rows"), "batch_id", "statement")
    return exported_rows.select("manager_id", "sql_tuple", "batch_id", "statement")


def fee_change_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    merged_through: date | None = None,
    batch_size: int = 1000,
    statement: UpsertStatement = FEE_UPSERT,
    as_scripts: bool = False,
) -> DataFrame:
    """Export pending fees that are new or differ from `stage_fees` to `fee_upserts`."""
    run = Run(spark, data_dir, settings)
    pending = materialise(
        pending_fees(run, last_merged_day(run, merged_through)).drop("load_ts")
    )
    incoming_values = struct(
        *[matched_value(name).alias(name) for name in FEE_VALUE_COLUMNS]
    )
    change_flags = (
        lookup(
            run.read("stage_fees").filter(is_inserted_as_of(run.time)),
            pending,
            FEE_KEY,
            "inner",
        )
        .groupBy(*FEE_KEY)
        .agg(bool_or(struct(*FEE_VALUE_COLUMNS) != incoming_values).alias("differs"))
    )
    action = when(isnull("differs"), "insert").when(col("differs"), "update")
    changes = pending.join(change_flags, list(FEE_KEY), "left").withColumn(
        "action", action
    )
    changes = materialise(changes.filter(isnotnull("action")).drop("differs"))

    batches = materialise(
        render_upserts(changes, [*FEE_KEY, *FEE_VALUE_COLUMNS], statement, batch_size)
    )
    _write(batches, run.export("fee_upserts"), as_scripts)
    exported_rows = batches.select(inline("rows"), "batch_id")
    return exported_rows.select(
        *FEE_KEY, "fee_value", "action", "sql_tuple", "batch_id"
    )


def _write(batches: DataFrame, export_folder: ExportFolder, as_scripts: bool) -> None:
    if as_scripts:
        export_folder.write_scripts(batches.select("statement"))
    else:
        export_folder.write_json(batches.drop("rows"))
