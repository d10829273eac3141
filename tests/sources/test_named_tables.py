"""Tests for catalog tables as write targets, across all table layouts."""

import dataclasses

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from stagewright.definitions import load_sql_definition
from stagewright.functions.calendar import timestamp_ntz_literal
from stagewright.operators.buckets import Buckets
from stagewright.operators.merge import (
    update_by_key,
    upsert,
    upsert_audited,
    upsert_latest,
)
from stagewright.plans.accounts.staging import account_append_new
from stagewright.plans.fees.files import fee_files_to_stage
from stagewright.plans.profit.history import pnl_history
from stagewright.plans.run import DRY_RUN_SETTINGS, Run
from stagewright.plans.targets import MONTH_PARTITION_EXPR
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.storage import Storage
from stagewright.sources.tables import RunId
from tests.support import (
    assert_rows,
    to_multiset,
    read_catalog_table,
    query_duckdb,
    records,
    session_settings,
    stop_at_call,
)

ROWS = "id STRING, period STRING, n INT"
KEY = ["id", "period"]
MONTHS = {"month": MONTH_PARTITION_EXPR}
BUCKETS = Buckets(3, ["id"])
LAYOUTS = {
    "plain": (),
    "months": (MONTHS,),
    "buckets": (None, BUCKETS),
    "both": (MONTHS, BUCKETS),
}
PERIODS = ["2023-01", "2023-02", "2023-03", None, "", "2023-01 "]
INITIAL_ROWS = [(key, period, 0) for key in ("a", "b", "c", None) for period in PERIODS]


@pytest.fixture
def create(frame, namespace):
    return lambda *layout: NamedTable.create(
        f"{namespace}.t", frame(ROWS, *INITIAL_ROWS), *layout
    )


def seen(table):
    return read_catalog_table(table.spark, table.name).select("id", "period", "n")


def files(table):
    return set(read_catalog_table(table.spark, table.name).inputFiles())


def upsert_into(table, source_df, run_key):
    run_id = RunId("merge", run_key)
    table.rewrite(
        lambda rows: upsert(rows, source_df, KEY, ["n"]), run_id, source_df.select(KEY)
    )


def increment(rows):
    return rows.withColumn("n", col("n") + 1)


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_writes_are_idempotent_and_preserve_layout(spark, frame, create, layout):
    table = create(*layout)
    new_rows = [("d", "2023-01", 1), ("d", "2024-05", 1), (None, None, 1)]
    files_before = files(table)
    for _ in range(2):
        table.append(
            frame(ROWS, *new_rows).select("n", "period", "id"), RunId("a", "1")
        )
    assert files_before < files(table)
    assert_rows(table.appended_by(RunId("a", "1")), *new_rows)
    for _ in range(2):
        table.rewrite(increment, RunId("b", "1"))
    assert_rows(
        seen(table), *[(*row[:2], row[2] + 1) for row in INITIAL_ROWS + new_rows]
    )
    # Bucket pruning scans only the key's bucket, so a row in the wrong file would be missed.
    catalog_df = read_catalog_table(spark, table.name)
    catalog_df.sparkSession.conf.set(
        "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    )
    assert catalog_df.filter("id = 'd'").count() == 2

    table.overwrite(frame(ROWS, *new_rows[:2]))
    assert_rows(seen(table), *new_rows[:2])
    table.truncate()
    assert_rows(seen(table))
    assert [t.name for t in spark.catalog.listTables(table.name.split(".")[0])] == ["t"]


@pytest.mark.parametrize("layout", [LAYOUTS["months"], LAYOUTS["both"]])
def test_upsert_rewrites_only_affected_month_partition(frame, create, layout):
    table = create(*layout)
    files_before = files(table)
    upsert_into(table, frame(ROWS, ("a", "2023-02", 5), ("z", "2023-02", 6)), "1")
    assert files_before & files(table) == {
        path for path in files_before if "month=2023-02" not in path
    }
    assert all("month=2023-02" in path for path in files(table) - files_before)
    unchanged_rows = [row for row in INITIAL_ROWS if row[:2] != ("a", "2023-02")]
    assert_rows(seen(table), *unchanged_rows, ("a", "2023-02", 5), ("z", "2023-02", 6))


@pytest.mark.parametrize(
    "step, number, new_months", [("_commit", 1, 0), ("_point", 3, 2)]
)
def test_interrupted_rewrite_is_atomic_per_partition_and_retry_is_idempotent(
    create, step, number, new_months
):
    table = create(MONTHS)
    with stop_at_call(NamedTable, step, number):
        table.rewrite(increment, RunId("b", "1"))
    assert_rows(
        seen(table),
        *[(*row[:2], int(row[1] in PERIODS[:new_months])) for row in INITIAL_ROWS],
    )
    table.rewrite(increment, RunId("b", "1"))
    assert_rows(seen(table), *[(*row[:2], 1) for row in INITIAL_ROWS])


def test_append_interrupted_between_files_resumes_without_duplicates(frame, create):
    table = create(MONTHS)
    new_rows = [("d", "2023-01", 1), ("d", "2024-05", 1), ("d", None, 1)]
    with stop_at_call(Storage, "rename", 2):
        table.append(frame(ROWS, *new_rows), RunId("a", "1"))
    table.append(frame(ROWS, *new_rows), RunId("a", "1"))
    assert_rows(seen(table), *INITIAL_ROWS, *new_rows)


@pytest.mark.parametrize("layout", [LAYOUTS["plain"], LAYOUTS["months"]])
def test_alternating_sessions_do_not_lose_updates(spark, create, layout):
    tables = [
        NamedTable(spark.newSession(), name) for name in [create(*layout).name] * 2
    ]
    for table in tables:
        assert table.spark.table(table.name).count() == len(INITIAL_ROWS)
    new_rows = [(str(i), "2023-01", i) for i in range(3)]
    for row, table in zip(new_rows, tables * 2):
        upsert_into(
            table,
            table.spark.sql("SELECT ? AS id, ? AS period, ? AS n", [*row]),
            row[0],
        )
    assert_rows(seen(tables[0]), *INITIAL_ROWS, *new_rows)


def test_supports_externally_created_table_with_custom_partitioning(
    spark, frame, namespace
):
    table_name = f"{namespace}.t"
    special_chars = "a/b=c %41'é"
    initial_rows = [
        ("a", special_chars, 1),
        ("b", special_chars, None),
        ("a", None, 2),
        ("a", "kept", 3),
    ]
    frame(ROWS, *initial_rows).write.saveAsTable(
        table_name, "orc", partitionBy=["period", "n"]
    )
    table = NamedTable(spark, table_name)
    files_before = files(table)
    upsert_into(table, frame(ROWS, ("a", special_chars, 7), ("c", None, 8)), "1")
    table.append(frame(ROWS, ("d", special_chars, 7)))
    assert_rows(
        seen(table),
        ("a", special_chars, 7),
        *initial_rows[1:],
        ("c", None, 8),
        ("d", special_chars, 7),
    )
    assert ["period=kept" in path for path in files_before & files(table)] == [True]
    with pytest.raises(Exception, match="an empty period would be read back"):
        table.append(frame(ROWS, ("e", "", 1)))


def test_rewrite_cannot_overwrite_unread_partition(frame, create):
    table = create(MONTHS)
    january_df = frame("period STRING", ("2023-01",))
    with pytest.raises(ValueError, match="month=2023-02"):
        table.rewrite(
            lambda rows: rows.withColumn("period", lit("2023-02")), touching=january_df
        )
    assert_rows(seen(table), *INITIAL_ROWS)


def get_scan_shuffle_flags(plan, is_shuffled=False):
    """Return one flag per bucketed scan, true if there is an Exchange above it in the plan."""
    if "Bucketed: true" in plan.simpleString(100):
        return [is_shuffled]
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    is_shuffled |= "Exchange" in plan.nodeName()
    return [
        flag
        for child in children
        for flag in get_scan_shuffle_flags(child, is_shuffled)
    ]


@pytest.mark.parametrize(
    "merge",
    [
        lambda rows, source_df: upsert(rows, source_df, KEY, ["n"]),
        lambda rows, source_df: upsert_audited(
            rows,
            source_df,
            KEY,
            ["n"],
            timestamp_ntz_literal(DRY_RUN_SETTINGS.run_time),
        ),
        lambda rows, source_df: upsert_latest(rows, source_df, KEY, ["n"], order=["n"]),
        lambda rows, source_df: update_by_key(rows, source_df, KEY, ["n"], order=["n"]),
    ],
)
def test_merge_does_not_shuffle_bucketed_target(spark, frame, namespace, merge):
    audit_columns = dict.fromkeys(
        ["insert_ts", "update_ts"], expr("TIMESTAMP_NTZ '2024-01-01'")
    )
    staged_df = frame(ROWS, *INITIAL_ROWS).withColumns(audit_columns)
    table = NamedTable.create(f"{namespace}.t", staged_df, MONTHS, BUCKETS)
    source_df = frame(
        ROWS, ("a", "2023-02", 5), ("z", "2023-02", 6), (None, "", 7), ("b", "", 8)
    )

    def merge_and_check_plan(rows):
        merged_df = merge(rows, source_df)
        shuffle_flags = get_scan_shuffle_flags(
            merged_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        assert shuffle_flags and not any(shuffle_flags)
        return merged_df

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.rewrite(merge_and_check_plan, touching=source_df.select(KEY))
    assert to_multiset(table.read()) == to_multiset(merge(staged_df, source_df))


def test_upsert_with_known_keys_repartitions_inserts_by_bucket(spark):
    now = timestamp_ntz_literal(DRY_RUN_SETTINGS.run_time)
    buckets = Buckets(2, ["id"])
    source_df = spark.range(1000, numPartitions=8).withColumn("n", lit(1))
    staged_df = source_df.filter("id = 0").withColumns(
        {"insert_ts": now, "update_ts": now}
    )
    known_keys_df = spark.range(1)
    merged_df = upsert_audited(
        buckets.mark(staged_df), source_df, ["id"], ["n"], now, known_keys=known_keys_df
    )
    partitions = merged_df.select("id", pmod(F.hash("id"), lit(2))).rdd.glom().collect()
    assert (
        sum(
            len({bucket for key, bucket in partition if key})
            for partition in partitions
        )
        == buckets.count
    )


def test_new_accounts_are_appended_to_catalog_table_as_new_files(
    spark, awkward_dir, namespace
):
    table = NamedTable.create(
        f"{namespace}.t", Run(spark, awkward_dir).read("stage_accounts")
    )
    files_before = files(table)
    settings = DRY_RUN_SETTINGS.with_targets(stage_accounts=table.name)
    expected = to_multiset(account_append_new(spark, awkward_dir))
    for _ in range(2):
        assert to_multiset(account_append_new(spark, awkward_dir, settings)) == expected
    assert files_before < files(table)


def test_fee_files_load_into_same_catalog_table_across_output_dirs(
    spark, warehouse, namespace, tmp_path
):
    stage_table = NamedTable.create(
        f"{namespace}.t", Run(spark, warehouse()).read("stage_fees"), MONTHS
    )
    for day in "12":
        content = f"internal_mid,period,fee_id,fee_value\n{day},2024-01,8,1".encode()
        data_dir = warehouse(
            landing_files=records("path content", (f"{day}.csv", content))
        )
        settings = dataclasses.replace(DRY_RUN_SETTINGS, output_dir=str(tmp_path / day))
        fee_files_to_stage(
            spark, data_dir, settings.with_targets(stage_fees=stage_table.name)
        )
    assert_rows(stage_table.read().select("internal_mid"), ("1",), ("2",))


@pytest.fixture
def profit_by(spark, awkward_dir, namespace):
    """Return a factory that creates a P&L table with plain Spark, partitioned by a SQL expression."""

    def create_pnl_table(month_expr):
        pnl_df = (
            Run(spark, awkward_dir)
            .read("stage_pnl")
            .withColumn("month", expr(month_expr))
        )
        pnl_df.write.saveAsTable(f"{namespace}.stage_pnl", partitionBy="month")
        return DRY_RUN_SETTINGS.with_targets(stage_pnl=f"{namespace}.stage_pnl")

    return create_pnl_table


def test_maintains_externally_created_month_partition_column(
    spark, awkward_dir, namespace, profit_by
):
    month_expr = MONTH_PARTITION_EXPR.replace("'other'", "NULL")
    expected = to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("pnl_history"))
    )
    assert (
        to_multiset(pnl_history(spark, awkward_dir, profit_by(month_expr))) == expected
    )
    assert (
        read_catalog_table(spark, f"{namespace}.stage_pnl")
        .filter(f"NOT month <=> {month_expr}")
        .isEmpty()
    )
    # The table directory still holds stale partitions, so a new target must not be seeded from it.
    assert (
        to_multiset(Run(spark, f"catalog:{namespace}").target("stage_pnl").read())
        == expected
    )


def test_rejects_month_column_with_unknown_partition_expression(
    spark, awkward_dir, profit_by
):
    with pytest.raises(ValueError, match="NamedTable.derive"):
        pnl_history(spark, awkward_dir, profit_by("LEFT(period, 4)"))
