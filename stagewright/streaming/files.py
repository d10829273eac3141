"""Streaming ingestion of fee files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnull,
    lit,
    nullif,
    raise_error,
    sha2,
    struct,
    when,
)

from stagewright.functions.totals import count_or_zero, money_or_zero, total
from stagewright.operators.delimited import is_valid_utf8_content
from stagewright.operators.filters import filter_valid_rows, error_rows
from stagewright.operators.joins import enrich
from stagewright.plans.fees.files import FEE_FILE_PATTERN, parse_fee_files
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import (
    BOOLEAN,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    build_schema,
)
from stagewright.sources.scratch import Workspace
from stagewright.sources.tables import RunId
from stagewright.streaming.feed import StreamContext

FILE_LEDGER_SCHEMA = build_schema(
    path=STRING,
    decodable=BOOLEAN,
    good_rows=LONG,
    bad_rows=LONG,
    fee_total=MONEY_TOTAL,
    modified_ts=TIMESTAMP_NTZ,
    sha256=STRING,
)
# Hashing needs the whole file in a single value, and this is close to Spark's size limit.
_MAX_FILE_BYTES = 2_000_000_000


def stream_file_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Ingest each new fee file once and record it in `fee_file_ledger` to identify duplicates.

    Valid lines go to `streamed_fee_lines` and invalid ones to `streamed_bad_lines`. The ledger is
    written last, so a retried batch treats the same files as new. The ledger is append-only and
    an original may arrive after its duplicates, so `copy_of` is computed at read time.
    """
    run = Run(spark, data_dir, settings)
    ledger = run.table("fee_file_ledger").create_if_missing(FILE_LEDGER_SCHEMA)
    size_error = raise_error(
        concat("path", lit(" is too large; use stream_landing_intake"))
    )

    def ingest_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        whole_files_df = batch_df.filter(
            when(col("offset") > 0, size_error).otherwise(True)
        )
        new_files_df = whole_files_df.join(
            ledger.read().select("path"), "path", "left_anti"
        )
        with Workspace(batch_df.sparkSession) as workspace:
            lines_df = workspace.store(parse_fee_files(new_files_df))
            run.append("streamed_fee_lines", filter_valid_rows(lines_df), batch_id)
            run.append("streamed_bad_lines", error_rows(lines_df), batch_id)
            ledger.append(_build_ledger_entries(new_files_df, lines_df), batch_id)

    stream_ctx = StreamContext(run, "stream_file_ingest")
    stream_ctx.consume(
        stream_ctx.landing_blocks(FEE_FILE_PATTERN, _MAX_FILE_BYTES), ingest_batch
    )
    metric_columns = ["decodable", "good_rows", "bad_rows", "fee_total"]
    return mark_duplicate_files(ledger.read()).select(
        "path", "copy_of", *metric_columns
    )


def mark_duplicate_files(ledger_df: DataFrame) -> DataFrame:
    """Add `copy_of`: the path of the earliest file with the same hash, or null for originals."""
    originals_df = ledger_df.groupBy("sha256").agg(
        F.min(struct("modified_ts", "path"))["path"].alias("copy_of")
    )
    return enrich(ledger_df, originals_df, ["sha256"]).withColumn(
        "copy_of", nullif("copy_of", "path")
    )


def _build_ledger_entries(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    is_valid = isnull("validation_errors")
    metrics_df = lines_df.groupBy("path").agg(
        count_if(is_valid).alias("good"),
        count_if(~is_valid).alias("bad"),
        total(when(is_valid, col("fee_value"))).alias("amount"),
    )
    metadata_df = files_df.select(
        "path",
        "modified_ts",
        is_valid_utf8_content().alias("decodable"),
        sha2("content", 256).alias("sha256"),
    )
    return metadata_df.join(metrics_df, "path", "left").select(
        *metadata_df.columns,
        count_or_zero("good").alias("good_rows"),
        count_or_zero("bad").alias("bad_rows"),
        money_or_zero("amount").alias("fee_total"),
    )
