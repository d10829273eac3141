"""Streaming ingestion of landing files, routed to target tables by file type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, isnull, lit

from stagewright.functions.pdf import plain_pdf_pages
from stagewright.functions.totals import count_or_zero
from stagewright.operators.blocks import align_blocks
from stagewright.operators.delimited import split_decodable, prepend_headers
from stagewright.operators.filters import filter_valid_rows, error_rows
from stagewright.operators.joins import find_common_keys, anti_join
from stagewright.operators.pages import (
    Extractor,
    extract_page_rows,
    split_print_page_rows,
)
from stagewright.operators.rules import classify
from stagewright.operators.shaping import union_all
from stagewright.plans.documents.text import is_pdf, is_print_file
from stagewright.plans.fees.files import is_fee_file, parse_fee_files
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import STRING, LONG, build_schema
from stagewright.sources.scratch import Workspace
from stagewright.sources.tables import RunId
from stagewright.streaming.feed import StreamContext

INTAKE_LEDGER_SCHEMA = build_schema(
    path=STRING, length=LONG, kind=STRING, status=STRING, records=LONG, bad_records=LONG
)


def stream_landing_intake(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    extractor: Extractor = plain_pdf_pages,
) -> DataFrame:
    """Ingest each new file once, route it by type, and record it in `intake_ledger`.

    Raw file content goes to `intake_files` as blocks. Valid fee lines go to `intake_fee_lines` and
    invalid ones to `intake_bad_lines`; pages from PDFs and print files go to `intake_pages`.
    A file's `status` is 'empty', 'stored' (unrecognised `kind`), 'unreadable' or 'loaded'. For
    loaded files, `records` is the number of lines or pages.

    All five tables are append-only. The ledger is written last, so a retried batch treats the same
    files as new. Large fee and print files are read and parsed in parallel across tasks.
    """
    run = Run(spark, data_dir, settings)
    ledger = run.table("intake_ledger").create_if_missing(INTAKE_LEDGER_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: RunId) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            incoming_df = workspace.store(batch_df)
            ingested_paths_df = workspace.store(
                find_common_keys(ledger.read(), incoming_df, ["path"])
            )
            blocks_df = anti_join(incoming_df, ingested_paths_df, ["path"])
            run.append("intake_files", blocks_df, batch_id)

            non_empty_df = blocks_df.filter("length > 0")
            fee_blocks_df = align_blocks(
                non_empty_df.filter(is_fee_file()), "\n", workspace
            )
            decodable_df, undecodable_df = split_decodable(fee_blocks_df, workspace)
            lines_df = workspace.store(parse_fee_files(prepend_headers(decodable_df)))
            run.append("intake_fee_lines", filter_valid_rows(lines_df), batch_id)
            run.append("intake_bad_lines", error_rows(lines_df), batch_id)

            print_pages_df = split_print_page_rows(
                non_empty_df.filter(is_print_file()), workspace
            ).drop("first_page")
            pdf_pages_df = extract_page_rows(non_empty_df.filter(is_pdf()), extractor)
            pages_df = workspace.store(print_pages_df.union(pdf_pages_df))
            run.append(
                "intake_pages",
                filter_valid_rows(pages_df, "error").drop("error"),
                batch_id,
            )
            ledger.append(
                _entries(blocks_df, lines_df, undecodable_df, pages_df), batch_id
            )

    stream_ctx = StreamContext(run, "stream_landing_intake")
    stream_ctx.consume(stream_ctx.landing_blocks(), ingest_batch)
    return ledger.read()


def _entries(
    blocks_df: DataFrame,
    lines_df: DataFrame,
    undecodable_df: DataFrame,
    pages_df: DataFrame,
) -> DataFrame:
    def select_flags(df: DataFrame, is_record: Column, is_invalid: Column) -> DataFrame:
        return df.select(
            "path", is_record.alias("is_record"), is_invalid.alias("is_bad")
        )

    flag_dfs = [
        select_flags(lines_df, lit(True), isnotnull("validation_errors")),
        select_flags(pages_df, isnull("error"), lit(False)),
        select_flags(undecodable_df, lit(False), lit(False)),
    ]
    counts_df = union_all(flag_dfs).groupBy("path")
    counts_df = counts_df.agg(
        bool_and("is_record").alias("readable"),
        count_if("is_record").alias("records"),
        count_if("is_bad").alias("bad_records"),
    )
    files_df = (
        blocks_df.filter("offset = 0")
        .select("path", "length")
        .join(counts_df, "path", "left")
    )
    kind_rules = [
        (is_fee_file(), "fees"),
        (is_pdf(), "pdf"),
        (is_print_file(), "print"),
    ]
    status_rules = [
        (col("length") == 0, "empty"),
        (col("kind") == "other", "stored"),
        (~col("readable"), "unreadable"),
    ]
    entries_df = classify(
        classify(files_df, kind_rules, "kind", "other"),
        status_rules,
        "status",
        "loaded",
    )
    return entries_df.withColumns(
        {name: count_or_zero(name) for name in ("records", "bad_records")}
    )
