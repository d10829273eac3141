from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, to_date

from stagewright.sources.scratch import (
    Workspace,
    materialise,
    materialise_with_counts,
    get_shared_folder,
)
from stagewright.sources.storage import Storage
from stagewright.sources.warehouse import SchemaMismatchError, Warehouse, read_query
from tests.support import assert_rows, add_input_file, records


def test_scan_tables_matches_exact_prefix(spark, frame, tmp_path):
    for name in ("raw_b", "raw_a", "RAW_c", "other"):
        frame(f"{name} INT", (1,)).write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "raw_notes.txt").touch()
    tables = Warehouse(spark, tmp_path).scan_tables("raw_")
    assert {name: df.columns for name, df in tables.items()} == {
        "raw_a": ["raw_a"],
        "raw_b": ["raw_b"],
    }


@pytest.mark.parametrize(
    ("first_day", "days"),
    [(None, [30, 30]), (date(2024, 1, 29), [29, 30, 30]), (date(2024, 2, 1), [])],
)
def test_read_recent_prunes_partitions(spark, tmp_path, first_day, days):
    for file_days in ([1, 2, 3], [28, 29], [24, 30], [30], [None]):
        timestamps = [(day and f"2024-01-{day:02d}",) for day in file_days]
        add_input_file(tmp_path / "flat", "raw_fees", records("load_ts", *timestamps))
    unpartitioned = Warehouse(spark, tmp_path / "flat")
    partitioned = Warehouse(spark, tmp_path / "divided")
    fees_df = unpartitioned.read_table("raw_fees").withColumn(
        "load_date", to_date("load_ts")
    )
    fees_df.write.partitionBy("load_date").parquet(partitioned.path("raw_fees"))

    for warehouse in (unpartitioned, partitioned):
        recent_df = warehouse.read_recent("raw_fees", first_day)
        assert sorted(row.load_ts.day for row in recent_df.collect()) == days
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "PartitionFilters: [isnotnull(load_date" in scan.toString()
    assert scan.metrics().apply("numOutputRows").value() == len(days)


def test_check_columns_reports_all_schema_mismatches(spark, frame, tmp_path):
    frame("Internal_MID STRING, value DOUBLE").write.parquet(
        str(tmp_path / "stage_pnl.parquet")
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        Warehouse(spark, tmp_path).check_columns(["stage_pnl", "raw_pnl"])
    assert str(exc_info.value) == (
        "stage_pnl lacks period string; stage_pnl lacks value decimal(18,2); raw_pnl is missing"
    )


def test_query_parameters_are_bound_as_literals(spark, frame):
    # Synthetic SQL injection payload.
    payload = "x' OR '{1}'='{1}"
    names_df = frame("name STRING", ("a",), (payload,))
    query = "WITH all_names AS (SELECT * FROM {names}) SELECT * FROM all_names WHERE name = :name"
    assert_rows(
        read_query(spark, query, {"name": payload}, {"names": names_df}), (payload,)
    )


def test_query_preserves_braces_that_are_not_table_placeholders(spark, frame):
    ids_df = frame("id STRING", ("123",), ("1234",))
    query = "SELECT id, '{x}}{{' FROM {ids} WHERE id RLIKE '^[0-9]{3}$'"
    assert_rows(read_query(spark, query, tables={"ids": ids_df}), ("123", "{x}}{{"))
    assert_rows(read_query(spark, "SELECT '{0}'"), ("{0}",))


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = materialise(spark.range(3))
    with Workspace(spark) as workspace:
        files = workspace.store(external_df).inputFiles()
        workspace.discard(external_df)
    assert not any(Storage(spark, path).exists(path) for path in files)
    assert external_df.count() == 3


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, counts = materialise_with_counts(spark.range(10), even=col("id") % 2 == 0)
    assert counts == {"even": 5}
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
