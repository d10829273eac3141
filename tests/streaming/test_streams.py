"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from stagewright.streaming.files import stream_file_ingest
from stagewright.streaming.monitors import (
    stream_error_monitor,
    stream_load_sessions,
    merge_sessions,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    to_multiset,
    add_input_file,
    query_duckdb,
    records,
    session_settings,
    stop_before_change,
)

STREAMED_TABLES = ["raw_fees", "raw_pnl", "raw_accounts", "landing_files"]
REJECTED_FEES_QUERY = (
    "FROM raw_fees WHERE internal_mid || period || fee_id || load_ts IS NULL"
)
INVALID_LINES_QUERY = (
    f"FROM ({load_sql_definition('fee_file_ingest')}) WHERE validation_errors"
)

# Side output tables for each job, mapped to queries for their expected final contents.
SIDE_OUTPUT_QUERIES = {
    "stream_fee_merge": {"rejected_fees": REJECTED_FEES_QUERY},
    "stream_pnl_history": {},
    "stream_rate_change": {},
    "stream_fee_deduplicate": {},
    "stream_error_monitor": {},
    "stream_load_sessions": {},
    "stream_file_ingest": {
        "streamed_fee_lines": f"{INVALID_LINES_QUERY} IS NULL",
        "streamed_bad_lines": f"{INVALID_LINES_QUERY} IS NOT NULL",
    },
}


@pytest.fixture
def data(tmp_path):
    return str(tmp_path / "input")


@pytest.mark.parametrize("job", SIDE_OUTPUT_QUERIES)
def test_interrupted_stream_matches_batch_query_after_restart(
    spark, awkward_dir, data, publishing, published, job
):
    tables = {
        name: random.Random(5).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(1).items()
    }
    for name, rows in tables.items():
        for chunk in (rows[0::3], rows[1::3]) if name in STREAMED_TABLES else (rows,):
            add_input_file(data, name, chunk)
    settings = publishing(data)
    commits_per_batch = 1 + len(SIDE_OUTPUT_QUERIES[job])
    with stop_before_change(2 * commits_per_batch):
        JOBS[job](spark, data, settings)

    for name in STREAMED_TABLES:
        add_input_file(data, name, tables[name][2::3])
    assert to_multiset(JOBS[job](spark, data, settings)) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )
    for name, query in SIDE_OUTPUT_QUERIES[job].items():
        assert to_multiset(published(name).read()) == to_multiset(
            query_duckdb(awkward_dir, query)
        )


@pytest.mark.parametrize("job", ["stream_fee_deduplicate", "stream_load_sessions"])
def test_batch_committed_before_failure_is_not_reapplied(
    spark, awkward_dir, publishing, output_dir, job
):
    settings = publishing(awkward_dir)
    with stop_before_change(2, or_just_after=True):
        JOBS[job](spark, awkward_dir, settings)
    assert to_multiset(JOBS[job](spark, awkward_dir, settings)) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )
    assert Path(output_dir, "streams", job, "checkpoint", "commits", "2").exists()


def test_replaced_input_file_raises_error(spark, warehouse, publishing):
    data_dir = warehouse()
    stream_load_sessions(spark, data_dir, publishing(data_dir))
    warehouse(raw_fees=records("file_name load_ts", ("f", "2024-01-30")))
    with pytest.raises(ValueError, match="raw_fees was replaced"):
        stream_load_sessions(spark, data_dir, publishing(data_dir))


def test_ingests_late_file_with_old_modification_time(spark, data, publishing):
    add_input_file(
        data, "raw_fees", records("file_name load_ts", ("recent", "2024-01-30"))
    )
    stream_load_sessions(spark, data, publishing(data))
    add_input_file(
        data, "raw_fees", records("file_name load_ts", ("restored", "2023-01-30"))
    )
    os.utime(Path(data, "raw_fees.parquet", "1.parquet"), (1, 1))
    sessions_df = stream_load_sessions(spark, data, publishing(data))
    assert_rows(sessions_df.select("file_name"), ("recent",), ("restored",))


def test_late_row_merges_two_sessions(spark, data, publishing):
    def ingest_and_get_sessions(*times):
        rows = [(f"2024-01-30 {time}",) for time in times]
        add_input_file(
            data, "raw_fees", records("load_ts", *rows, file_name="f", fee_value="1")
        )
        return stream_load_sessions(spark, data, publishing(data)).select(
            "row_count", "fee_total"
        )

    assert_rows(
        ingest_and_get_sessions("10:00:00", "11:00:00", "11:30:00.000001"),
        *[(1, "1.00")] * 3,
    )
    assert_rows(ingest_and_get_sessions("10:30:00"), (3, "3.00"), (1, "1.00"))


def test_late_rows_can_trigger_alert(spark, data, publishing):
    def ingest_and_get_alerts(*errors):
        rows = records(
            "validation_errors",
            *[(error,) for error in errors],
            load_ts="2020-01-01 09:59:59",
        )
        add_input_file(data, "raw_fees", rows)
        add_input_file(data, "raw_pnl", [])
        return stream_error_monitor(spark, data, publishing(data)).select(
            "hour_start", "alert"
        )

    assert_rows(ingest_and_get_alerts("", *[None] * 19), ("2020-01-01 09:00:00", False))
    assert_rows(ingest_and_get_alerts("late"), ("2020-01-01 09:00:00", True))


def test_handles_original_arriving_after_duplicate_and_loads_each_path_once(
    spark, data, publishing, published
):
    def ingest_and_get_ledger(*files):
        add_input_file(
            data,
            "landing_files",
            records("path modified_ts", *files, content=b"fee_id\n8"),
        )
        return stream_file_ingest(spark, data, publishing(data)).select(
            "path", "copy_of"
        )

    assert_rows(ingest_and_get_ledger(("a.csv", "2024-01-31")), ("a.csv", None))
    ledger_df = ingest_and_get_ledger(("b.csv", "2024-01-30"), ("a.csv", "2024-01-31"))
    assert_rows(ledger_df, ("a.csv", "b.csv"), ("b.csv", None))
    assert_rows(
        published("streamed_bad_lines").read().select("path"), ("a.csv",), ("b.csv",)
    )


def test_sessionization_ignores_dst_in_spark_time_zone(spark, frame):
    start_times_df = frame(
        "session_start TIMESTAMP_NTZ",
        ("2023-03-26 01:05:00",),
        ("2023-03-26 02:20:00",),
    )
    sessions_df = start_times_df.selectExpr(
        "'f' AS file_name",
        "*",
        "session_start AS session_end",
        "1 AS row_count",
        "0 AS fee_total",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        assert merge_sessions(sessions_df, timedelta(minutes=30)).count() == 2


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_load_sessions, "load_sessions"), (stream_file_ingest, "fee_file_ledger")],
)
def test_large_batch_of_new_files_does_not_rewrite_history(
    spark, data, publishing, published, job, table
):
    def ingest_and_get_table_files(day):
        names = [f"{day} {i}" for i in range(200)]
        add_input_file(data, "raw_fees", records("file_name", *zip(names), load_ts=day))
        files = [(f"{name}.csv", name.encode()) for name in names]
        add_input_file(
            data, "landing_files", records("path content", *files, modified_ts=day)
        )
        job(spark, data, publishing(data))
        return set(published(table).read().inputFiles())

    assert (
        set()
        < ingest_and_get_table_files("2023-12-30")
        < ingest_and_get_table_files("2024-01-30")
    )


def test_session_spans_month_boundary(spark, data, publishing):
    for expected_count, load_ts in enumerate(
        ["2024-01-01 00:10", "2023-12-31 23:40", "2024-01-01 00:40"], 1
    ):
        add_input_file(data, "raw_fees", records("file_name load_ts", ("f", load_ts)))
        sessions_df = stream_load_sessions(spark, data, publishing(data))
        assert_rows(sessions_df.select("row_count"), (expected_count,))


def test_batch_size_is_limited_by_max_batch_bytes(spark, data, publishing, published):
    for name in "abc":
        add_input_file(
            data, "raw_fees", records("file_name load_ts", (name, "2024-01-30"))
        )
    stream_load_sessions(
        spark, data, publishing(data, backlog_batches=1, max_batch_bytes=100)
    )
    assert published("load_sessions").version() == 3
