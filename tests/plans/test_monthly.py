"""Test jobs on month-partitioned catalog tables, including recovery from a failure at each step."""

import dataclasses
from datetime import date, datetime

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.operators.buckets import Buckets
from stagewright.plans.fees.monthly import (
    create_merge_log,
    create_monthly_table,
    fee_retention_move,
    partitioned_fee_merge,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run
from stagewright.schemas import LINEAGE_COLUMNS
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.storage import Storage
from stagewright.sources.tables import MissingTableError
from tests.support import (
    assert_rows,
    to_multiset,
    read_catalog_table,
    query_duckdb,
    records,
    count_rows_read,
    stop_at_call,
)

MERGED_THROUGH = date(2024, 1, 26)


def on(*date_parts):
    return dataclasses.replace(DRY_RUN_SETTINGS, run_time=datetime(*date_parts))


@pytest.fixture
def merge_run(spark, namespace):
    def set_up(data, buckets=None):
        create_monthly_table(
            f"{namespace}.fees", Run(spark, data).read("stage_fees"), buckets
        )
        create_merge_log(spark, f"{namespace}.merge_log")
        return lambda settings=DRY_RUN_SETTINGS: partitioned_fee_merge(
            spark.newSession(), data, settings, namespace, merged_through=MERGED_THROUGH
        )

    return set_up


@pytest.mark.parametrize("buckets", [None, Buckets(2, ["internal_mid"])])
def test_restarts_merge_and_log_each_day_exactly_once(
    spark, awkward_dir, namespace, merge_run, buckets
):
    run = merge_run(awkward_dir, buckets)
    for step in [
        (NamedTable, "_point", 2),
        (NamedTable, "append", 1),
        (Storage, "rename", 1),
    ]:
        with stop_at_call(*step):
            run()
    for _ in range(2):
        assert to_multiset(run()) == to_multiset(
            query_duckdb(awkward_dir, load_sql_definition("partitioned_fee_merge"))
        )
    fees_df = read_catalog_table(spark, f"{namespace}.fees").drop(
        *LINEAGE_COLUMNS, "period_month"
    )
    assert to_multiset(fees_df) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("fee_catch_up_load"))
    )


def test_merge_logs_daily_counts_and_reprocesses_incomplete_day(warehouse, merge_run):
    def write_inputs(*raw_rows):
        staged_rows = [
            ("A", "1", "2024-01-01"),
            ("A", "1", "2024-01-01"),
            ("B", "1", None),
        ]
        fee_defaults = {"period": "2024-01", "fee_id": 8}
        return warehouse(
            stage_fees=records(
                "internal_mid fee_value insert_ts", *staged_rows, **fee_defaults
            ),
            raw_fees=records(
                "internal_mid fee_value load_ts", *raw_rows, **fee_defaults
            ),
        )

    raw_rows = [
        ("A", "5", "2024-01-27"),
        ("B", "7", "2024-01-27"),
        ("B", None, "2024-02-01"),
    ]
    run = merge_run(write_inputs(*raw_rows))
    expected_log = [("2024-01-27", 1, 2, 4, "18.00"), ("2024-02-01", 0, 1, 4, "11.00")]
    assert_rows(run().drop("period"), *expected_log)
    assert_rows(run().drop("period"), *expected_log)
    write_inputs(*raw_rows, ("C", "2", "2024-02-01 18:00"))
    assert_rows(
        run(on(2024, 2, 2)).drop("period"),
        *expected_log,
        ("2024-02-01", 1, 1, 5, "13.00"),
    )


@pytest.mark.parametrize("buckets", [None, Buckets(2, ["internal_mid"])])
def test_merge_matches_keys_for_all_days_in_one_table_scan(
    spark, warehouse, merge_run, buckets
):
    fee_defaults = {"period": "2024-01", "fee_id": 8}
    days = ["2024-01-27", "2024-01-28", "2024-01-29"]
    accounts = [*map(str, range(4996)), "twice", "twice", None]
    staged_rows = [*[(mid, "2024-01-01") for mid in accounts], ("undated", None)]
    raw_rows = [
        (mid, "1", day)
        for mid in ("new", "new", "twice", "undated", None)
        for day in days
    ]
    data = warehouse(
        stage_fees=records("internal_mid insert_ts", *staged_rows, **fee_defaults),
        raw_fees=records(
            "internal_mid fee_value load_ts",
            *raw_rows,
            ("", None, days[1]),
            **fee_defaults,
        ),
    )
    run = merge_run(data, buckets)
    # One scan matches keys, then each day reads its partition twice: to rewrite and to aggregate.
    assert count_rows_read(spark, run) // len(staged_rows) == 1 + 2 * len(days)
    assert_rows(
        run().drop("period"),
        (days[0], 2, 2, 5002, "4.00"),
        (days[1], 1, 4, 5003, "4.00"),
        (days[2], 0, 4, 5003, "4.00"),
    )


def test_merge_finds_days_and_partitions_in_one_scan_of_deduplicated_rows(
    spark, warehouse, merge_run
):
    raw_rows = [(str(mid), "2024-01", "2024-01-27") for mid in range(1000)]
    raw_rows += [("A", period, "2024-01-27") for period in ("", "", None)]
    data = warehouse(
        stage_fees=records("internal_mid period", ("A", "2023-12"), fee_id=8),
        raw_fees=records("internal_mid period load_ts", *raw_rows, fee_id=8),
    )
    run = merge_run(data)
    # Expected scans: read input (1), list months (1), match (2), count (1), merge (3), total (1).
    assert count_rows_read(spark, run) // 1000 <= 9
    log_df = run().select("period", "inserted_rows", "row_count")
    assert_rows(log_df, ("2024-01", 1000, 1000), ("", 1, 1))


def test_merge_matches_row_appended_concurrently_between_days(
    spark, warehouse, namespace, merge_run, frame, monkeypatch
):
    raw_rows = [("A", "1", "2024-01-27"), ("B", "2", "2024-01-28")]
    raw_fees = records(
        "internal_mid fee_value load_ts", *raw_rows, period="2024-01", fee_id=8
    )
    run = merge_run(warehouse(raw_fees=raw_fees))
    original_append = NamedTable.append
    schema = (
        "internal_mid STRING, period STRING, fee_id BIGINT, insert_ts TIMESTAMP_NTZ"
    )
    pending_writes = [frame(schema, ("B", "2024-01", 8, "2024-01-01"))]

    def append_with_concurrent_write(*args):
        original_append(*args)
        if pending_writes:
            original_append(
                NamedTable(spark, f"{namespace}.fees"), pending_writes.pop()
            )

    monkeypatch.setattr(NamedTable, "append", append_with_concurrent_write)
    expected_log = [("2024-01-27", 1, 0, 1, "1.00"), ("2024-01-28", 0, 1, 2, "3.00")]
    assert_rows(run().drop("period"), *expected_log)


def test_merge_fails_before_writing_when_log_table_is_missing(
    spark, awkward_dir, namespace
):
    fees_table = create_monthly_table(
        f"{namespace}.fees", Run(spark, awkward_dir).read("stage_fees")
    )
    with pytest.raises(MissingTableError, match="merge_log"):
        partitioned_fee_merge(
            spark,
            awkward_dir,
            DRY_RUN_SETTINGS,
            namespace,
            merged_through=MERGED_THROUGH,
        )
    assert not fees_table.state()


@pytest.fixture
def retention(spark, awkward_dir, namespace):
    fees_df = Run(spark, awkward_dir).read("stage_fees")
    recent_table = create_monthly_table(f"{namespace}.recent", fees_df)
    history_table = create_monthly_table(f"{namespace}.history", fees_df.limit(0))
    return (
        recent_table,
        history_table,
        lambda settings: fee_retention_move(spark, awkward_dir, settings, namespace),
    )


def test_retention_moves_expired_partitions_without_rewriting_other_files(
    awkward_dir, retention
):
    recent_table, history_table, run = retention
    retained_files = {
        path
        for path in recent_table.read().inputFiles()
        if path.split("=")[1] >= "2023-02"
    }
    run(on(2024, 1, 1))
    first_run_files = set(history_table.read().inputFiles())
    for _ in range(2):
        assert to_multiset(run(DRY_RUN_SETTINGS)) == to_multiset(
            query_duckdb(awkward_dir, load_sql_definition("fee_retention_move"))
        )
    assert set(recent_table.read().inputFiles()) == retained_files
    assert set() < first_run_files < set(history_table.read().inputFiles())


@pytest.mark.parametrize(
    "step",
    [
        (NamedTable, "_commit", 1),
        (Storage, "rename", 2),
        (NamedTable, "_commit", 2),
        (NamedTable, "_point", 2),
    ],
)
def test_interrupted_retention_move_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, retention, step
):
    recent_table, history_table, run = retention
    with stop_at_call(*step):
        run(on(2024, 1, 1))
    fees_df = Run(spark, awkward_dir).read("stage_fees")
    late_df = fees_df.filter("period = '2022-11'")
    recent_table.append(late_df)
    run(DRY_RUN_SETTINGS)
    assert to_multiset(recent_table.read()) + to_multiset(
        history_table.read()
    ) == to_multiset(fees_df) + to_multiset(late_df)
    assert (
        recent_table.read()
        .filter("period LIKE '2022%' OR period = '2023-01'")
        .isEmpty()
    )
