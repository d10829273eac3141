"""Tests for grouped multi-table scans and the jobs that use them."""

import math
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stagewright.plans.quality.errors import validation_error_report
from stagewright.plans.quality.profiles import warehouse_column_profile
from stagewright.sources.catalog import open_warehouse
from stagewright.sources.scans import TABLE_COLUMN, scan_table_groups
from tests.support import assert_rows, get_executed_plan


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_error_report_plan_size_is_constant_for_same_schema_tables(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def count_plan_lines(num_tables):
        for n in range(num_tables):
            write(
                tmp_path / f"raw_{n}.parquet",
                id=[1, 2],
                validation_errors=[None, f"bad {n}"],
            )
        written_dfs.clear()
        report_df = validation_error_report(spark, str(tmp_path)).drop("report_ts")
        assert_rows(
            report_df, *[(f"raw_{n}", 1, f"bad {n}") for n in range(num_tables)]
        )
        plan = written_dfs[0]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == plan.count("IsNotNull(validation_errors)") == 1
        return plan.count("\n")

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    assert count_plan_lines(2) == count_plan_lines(200)


def test_rows_are_tagged_with_source_table_for_any_layout(spark, tmp_path):
    root = tmp_path / "in put é"
    subpaths = {
        "raw_file": "",
        "raw_50% + é": "",
        "raw_folder": "/a.parquet",
        "raw_folder.parquet x": "/raw_file.parquet",
    }
    for name, subpath in subpaths.items():
        write(
            root / f"{name}.parquet{subpath}",
            table_name=[name],
            n=pa.array([1], pa.int32()),
        )
    write(root / "raw_divided.parquet/n=1/a.parquet", table_name=["raw_divided"])
    write(root / "raw_unlike.parquet", table_name=["raw_unlike"])
    write(root / "other.parquet", table_name=["other"])

    main_group, other_group = scan_table_groups(
        open_warehouse(spark, root), ["raw_", "none"]
    )
    assert (main_group.names, other_group.names) == (
        sorted([*subpaths, "raw_divided"]),
        ["raw_unlike"],
    )
    assert_rows(
        main_group.rows.select(TABLE_COLUMN, "table_name", "n"),
        *[(t, t, 1) for t in main_group.names],
    )
    assert get_executed_plan(main_group.rows).count("FileScan") == 3


def test_plain_catalog_tables_share_scan(spark, namespace):
    for name, file_format in [
        ("raw_a", "parquet"),
        ("raw_b", "parquet"),
        ("raw_c", "orc"),
    ]:
        spark.sql(
            f"CREATE TABLE {namespace}.{name} USING {file_format} AS SELECT '{name}' AS origin"
        )
    (group,) = scan_table_groups(open_warehouse(spark, f"catalog:{namespace}"), "raw_")
    assert_rows(group.rows, *[(name, name) for name in ("raw_a", "raw_b", "raw_c")])
    assert get_executed_plan(group.rows).count("FileScan") == 2


def test_profile_compares_values_by_native_type(spark, tmp_path):
    # Both instants are 01:30 in the test session's time zone because of the DST transition.
    timestamps = [
        datetime(2023, 11, 5, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    columns = {
        "a.text": [
            "",
            " ",
            "NULL",
            "\xe9",
            "e\N{COMBINING ACUTE ACCENT}",
            "\xe9 ",
            None,
        ],
        "moment": [*timestamps * 3, None],
        "real": [0.0, -0.0, math.nan, math.nan, math.nan, 1e-300, None],
        "bytes": [b"\xfe", b"\xff", b"", b" ", None, None, None],
        "list": [["a, b"], ["a", "b"], ["null"], [None], [], [], None],
    }
    write(tmp_path / "stage_odd.parquet", **columns)
    for name in ("raw_one", "raw_two"):
        write(tmp_path / f"{name}.parquet", value=pa.array([], pa.string()))
    assert_rows(
        warehouse_column_profile(spark, str(tmp_path)),
        ("stage_odd", "a.text", 7, 1, 6, 1, 1, 2),
        ("stage_odd", "moment", 7, 1, 2, 3, None, None),
        ("stage_odd", "real", 7, 1, 3, 3, None, None),
        ("stage_odd", "bytes", 7, 3, 4, 1, None, None),
        ("stage_odd", "list", 7, 1, 5, 2, None, None),
        *[(name, "value", 0, 0, 0, 0, 0, 0) for name in ("raw_one", "raw_two")],
    )


@pytest.mark.parametrize("prefixes", [[], ["RAW_"]])
def test_profile_is_empty_when_no_tables_match(spark, small_dir, prefixes):
    assert_rows(warehouse_column_profile(spark, small_dir, prefixes=prefixes))
