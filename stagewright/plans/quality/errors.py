"""Report and quarantine rows that failed validation, across all tables in the raw layer.

Tables are discovered by name prefix, regardless of schema. A table without `validation_errors` has
no invalid rows. Tables with the same schema share a scan, so the query plan does not grow with
their number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stagewright.functions.rendering import named_column, serialize_row
from stagewright.operators.batching import join_strings
from stagewright.operators.filters import error_rows
from stagewright.operators.shaping import column_or_null, create_empty_df, union_all
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import STRING, TIMESTAMP_NTZ, build_schema
from stagewright.sources.scans import TABLE_COLUMN, TableGroup, scan_table_groups

RAW_PREFIX = "raw_"
ROW_SEPARATOR = " | "


def scan_raw_tables(run: Run, prefix: str) -> list[TableGroup]:
    """Scan tables matching `prefix`; if none match, return an empty group to keep the output schema."""
    if groups := scan_table_groups(run.inputs, prefix):
        return groups
    empty_df = create_empty_df(run.spark, build_schema(id=STRING))
    return [TableGroup([], empty_df.schema, empty_df.withColumn(TABLE_COLUMN, lit("")))]


def lineage_columns(df: DataFrame) -> list[Column]:
    """Return `file_name`, `load_ts` and `validation_errors`, using nulls for missing columns."""
    column_types = {
        "file_name": STRING,
        "load_ts": TIMESTAMP_NTZ,
        "validation_errors": STRING,
    }
    return [
        column_or_null(df, name, data_type) for name, data_type in column_types.items()
    ]


def validation_error_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    prefix: str = RAW_PREFIX,
    piece_rows: int = 1000,
) -> DataFrame:
    """Append one entry to `error_report` per table with invalid rows, and return the new entries.

    Each entry holds the error count and a sample message. The invalid rows themselves are written
    to `error_report_text` in chunks of ' | '-separated JSON objects, under the same table name and
    timestamp.
    """
    run = Run(spark, data_dir, settings)
    report_table = run.target("error_report")
    run_id = run.id("validation_error_report")
    is_current_run = col("report_ts") == run.time
    chunks_df = join_strings(
        _union_invalid_rows(scan_raw_tables(run, prefix)),
        ["table_name"],
        "row_json",
        ROW_SEPARATOR,
        piece_rows,
        error_count=count("*"),
        validation_errors=F.min("validation_errors"),
    )
    report_text_df = run.append(
        "error_report_text", chunks_df.withColumn("report_ts", run.time), run_id
    )
    entries_df = (
        report_text_df.filter(is_current_run)
        .groupBy("table_name", "report_ts")
        .agg(
            F.sum("error_count").alias("error_count"),
            F.min("validation_errors").alias("validation_errors"),
        )
    )
    report_table.append(entries_df, run_id)
    return report_table.read().filter(is_current_run)


def error_row_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Quarantine invalid rows in `error_rows` and write each table's valid rows to `clean_NAME`.

    `row_json` serialises each invalid row losslessly. All outputs are overwritten, so reruns are
    idempotent.
    """
    run = Run(spark, data_dir, settings)
    for name, df in run.inputs.scan_tables(prefix).items():
        is_valid = column_or_null(df, "validation_errors", STRING).isNull()
        run.save(f"clean_{name}", df.filter(is_valid))
    return run.save("error_rows", _union_invalid_rows(scan_raw_tables(run, prefix)))


def _union_invalid_rows(groups: list[TableGroup]) -> DataFrame:
    """Union all tables' invalid rows into a common schema, with each full row in `row_json`."""

    def to_error_schema(group: TableGroup) -> DataFrame:
        return group.rows.select(
            col(TABLE_COLUMN).alias("table_name"),
            named_column(group.schema.names[0]).cast(STRING).alias("record_id"),
            *lineage_columns(group.rows),
            serialize_row(group.schema.names).alias("row_json"),
        )

    return error_rows(union_all([to_error_schema(group) for group in groups]))
