"""Parse and validate delivered fee files and load them into the staging table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from stagewright.functions.calendar import PERIOD_PATTERN
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.delimited import parse_delimited_lines, is_valid_utf8_content
from stagewright.operators.filters import filter_valid_rows, error_rows
from stagewright.operators.joins import matched
from stagewright.plans.fees.loads import FEE_VALUE_COLUMNS, categorise_fees, merge_fees
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY, MONEY, STRING, LONG
from stagewright.sources.folders import with_content
from stagewright.sources.scratch import materialise

# Maps each fee file column to its validation regex and data type.
FEE_FILE_COLUMNS = {
    "internal_mid": (r"\A[0-9]+\z", STRING),
    "period": (PERIOD_PATTERN, STRING),
    "fee_id": (r"\A[0-9]{1,18}\z", LONG),
    "fee_value": (r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z", MONEY),
}
FEE_FILE_PATTERN = r"\.csv(?![\s\S])"
# Each line is tagged with the sequence number of its ingest batch.
_INGEST_COLUMN = "ingest_no"
_LAST_MERGED_INGEST_KEY = "last_merged_ingest"


def is_fee_file() -> Column:
    """Return a predicate that matches fee files by path."""
    return col("path").rlike(FEE_FILE_PATTERN)


def parse_fee_files(files: DataFrame) -> DataFrame:
    """Parse fee files into one typed row per line. Invalid values become null.

    `validation_errors` lists the null columns, or is 'field_count' if the line does not match its
    header. Files that are not valid UTF-8 produce no rows.
    """
    typed_columns = {
        name: when(col(name).rlike(pattern), col(name)).cast(data_type)
        for name, (pattern, data_type) in FEE_FILE_COLUMNS.items()
    }
    lines = parse_delimited_lines(files, list(FEE_FILE_COLUMNS)).withColumns(
        typed_columns
    )
    null_columns = concat_ws(
        "; ", *[when(isnull(name), name) for name in FEE_FILE_COLUMNS]
    )
    errors = when(~col("well_formed"), "field_count").when(
        null_columns != "", null_columns
    )
    return lines.select(
        "path",
        "line_no",
        *FEE_FILE_COLUMNS,
        col("modified_ts").alias("load_ts"),
        errors.alias("validation_errors"),
    )


def fee_file_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Append all lines from new fee files, including invalid lines, to `raw_fee_lines`.

    Files that are not valid UTF-8 are listed in `undecodable_fee_files`. No path is loaded twice.
    """
    return _ingest(Run(spark, data_dir, settings)).drop(_INGEST_COLUMN)


def fee_files_to_stage(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Load fee files end to end: parse, quarantine invalid lines, categorise and merge.

    Each step is idempotent and reads the previous step's published output, so a restart at any
    point creates no duplicates in `raw_fee_lines`, `quarantined_fee_lines` or `stage_fees`. The
    staging table stores an ingest watermark. New lines are deduplicated against the full history,
    but no line is merged twice, so later corrections by other jobs are preserved.
    """
    run = Run(spark, data_dir, settings)
    stage_table = run.target("stage_fees")
    lines = _ingest(run)
    run.append(
        "quarantined_fee_lines", run.unseen(error_rows(lines), "quarantined_fee_lines")
    )

    # Keep one watermark per source: a named staging table may be loaded from several output
    # folders, each with its own ingest sequence.
    watermark_key = _LAST_MERGED_INGEST_KEY + run.table("raw_fee_lines").identity()
    is_unmerged = col(_INGEST_COLUMN) > int(stage_table.state().get(watermark_key, 0))
    unmerged_lines = filter_valid_rows(lines).filter(is_unmerged)
    if max_ingest_no := unmerged_lines.agg(F.max(_INGEST_COLUMN)).first()[0]:
        candidate_lines = matched(filter_valid_rows(lines), unmerged_lines, FEE_KEY)
        latest_lines = latest_per_key(
            candidate_lines, FEE_KEY, ["load_ts", "path", "line_no"]
        ).filter(is_unmerged)
        latest_lines = latest_lines.withColumnRenamed("path", "file_name")
        source = materialise(categorise_fees(latest_lines, run.read("fee_dimension")))
        stage_table.rewrite(
            lambda staged: merge_fees(
                staged, source, run.time, [*FEE_VALUE_COLUMNS, "file_name"]
            ),
            touching=source.select(*FEE_KEY),
            state={watermark_key: str(max_ingest_no)},
            merge_keys=FEE_KEY,
        )
    return stage_table.read().select(
        *FEE_KEY, *FEE_VALUE_COLUMNS, "insert_ts", "update_ts", "file_name"
    )


def _ingest(run: Run) -> DataFrame:
    files = run.landing_files().filter(is_fee_file())

    def read_pending_files() -> DataFrame:
        return with_content(run.unseen(files, "raw_fee_lines"))

    raw_table = run.table("raw_fee_lines")
    ingest_no = lit(raw_table.version() + 1 if raw_table.exists() else 1).alias(
        _INGEST_COLUMN
    )
    lines = run.append(
        "raw_fee_lines", parse_fee_files(read_pending_files()).select("*", ingest_no)
    )
    # After the append, only the few files that produced no rows are read a second time.
    run.save(
        "undecodable_fee_files",
        read_pending_files().filter(~is_valid_utf8_content()).drop("content"),
    )
    return lines
