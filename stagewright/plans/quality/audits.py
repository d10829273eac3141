"""Data-quality audits of table keys and delivered files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
    split,
    substring_index,
    when,
)

from stagewright.functions.rendering import named_column
from stagewright.functions.totals import count_or_zero
from stagewright.operators.filters import error_rows, is_complete, drop_null_keys
from stagewright.operators.shaping import union_all, union_tagged
from stagewright.plans.quality.errors import (
    RAW_PREFIX,
    lineage_columns,
    scan_raw_tables,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import (
    ACCOUNT_KEY,
    FEE_KEY,
    LINEAGE_COLUMNS,
    MERCHANT_KEY,
    PNL_KEY,
)
from stagewright.sources.scans import TABLE_COLUMN

# The expected unique key of each merge target and of the fee dimension.
TABLE_KEYS = {
    "stage_accounts": ACCOUNT_KEY,
    "stage_fees": FEE_KEY,
    "stage_pnl": PNL_KEY,
    "stage_merchant_status": MERCHANT_KEY,
    "stage_tariffs": ACCOUNT_KEY,
    "fee_dimension": ("fee_id",),
}


def table_key_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    table_keys: Mapping[str, Sequence[str]] = TABLE_KEYS,
) -> DataFrame:
    """Count the null keys, duplicate keys and duplicate rows in each table."""
    run = Run(spark, data_dir, settings)
    return union_tagged(
        {
            name: _compute_key_metrics(run.read(name), key_columns)
            for name, key_columns in table_keys.items()
        }
    )


def load_file_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Summarise each delivered file: total and distinct row counts, load times and error kinds.

    The error kind is the message text before the first colon, where the loader names the invalid field.
    """
    raw_dfs = [
        group.rows for group in scan_raw_tables(Run(spark, data_dir, settings), prefix)
    ]
    metrics_df = union_all([_compute_file_metrics(df) for df in raw_dfs])
    lineage_df = union_all(
        [df.select(_table_name(), *lineage_columns(df)) for df in raw_dfs]
    )
    error_kinds_df = (
        error_rows(lineage_df)
        .withColumn("message", explode(split("validation_errors", "; ")))
        .select(
            "table_name", "file_name", substring_index("message", ":", 1).alias("kind")
        )
        .filter(col("kind") != "")
        .distinct()
        .groupBy("table_name", "file_name")
        .agg(array_join(sort_array(collect_list("kind")), " | ").alias("error_kinds"))
    )
    return metrics_df.join(error_kinds_df, ["table_name", "file_name"], "left")


def _compute_key_metrics(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    keys_df = distinct_df.groupBy(*key_columns).agg(
        F.sum("copies").alias("size"), count("*").alias("versions")
    )
    rows_per_key = col("size")
    has_complete_key = is_complete(key_columns)
    metrics = {
        "row_count": F.sum(rows_per_key),
        "null_key_rows": F.sum(when(~has_complete_key, rows_per_key)),
        "key_count": count_if(has_complete_key),
        "repeated_keys": count_if(has_complete_key & (rows_per_key > 1)),
        "max_rows_per_key": F.max(when(has_complete_key, rows_per_key)),
        "duplicate_rows": F.sum(rows_per_key - col("versions")),
    }
    return keys_df.agg(
        *[count_or_zero(metric).alias(name) for name, metric in metrics.items()]
    )


def _compute_file_metrics(df: DataFrame) -> DataFrame:
    data_columns = [
        named_column(name) for name in df.columns if name.lower() not in LINEAGE_COLUMNS
    ]
    file_rows_df = drop_null_keys(
        df.select(*data_columns, *lineage_columns(df)), ["file_name"]
    )
    distinct_df = file_rows_df.groupBy("file_name", *data_columns).agg(
        count("*").alias("_copies"),
        count("validation_errors").alias("_errors"),
        F.min("load_ts").alias("_first"),
        F.max("load_ts").alias("_last"),
    )
    return distinct_df.groupBy(_table_name(), "file_name").agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum("_errors").alias("error_rows"),
        F.min("_first").alias("first_load"),
        F.max("_last").alias("last_load"),
    )


def _table_name() -> Column:
    return col(TABLE_COLUMN).alias("table_name")
