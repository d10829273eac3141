import dataclasses

import pytest
from pyspark.errors import AnalysisException

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from stagewright.plans.run import DRY_RUN_SETTINGS
from stagewright.plans.runs.named import named_table_publish
from stagewright.sources.catalog import append_to_catalog, open_warehouse
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.tables import MissingTableError
from tests.support import assert_rows, to_multiset, query_duckdb, stop_at_call


@pytest.fixture(scope="module")
def namespace(spark, awkward_dir):
    spark.sql("CREATE DATABASE acquirer")
    for name, df in open_warehouse(spark, awkward_dir).scan_tables("").items():
        df.write.saveAsTable(f"acquirer.{name}")
    return "catalog:acquirer"


@pytest.mark.parametrize(
    "job", ["fee_incremental_load", "load_file_audit", "stream_rate_change"]
)
def test_catalog_and_folder_inputs_give_same_results(
    spark, awkward_dir, namespace, job
):
    assert to_multiset(JOBS[job](spark, namespace)) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )


def test_path_lookup_rejects_non_parquet_tables(spark, namespace):
    spark.sql("CREATE TABLE acquirer.notes (id INT) USING json")
    with pytest.raises(ValueError, match="not stored as plain Parquet"):
        open_warehouse(spark, namespace).path("notes")


def test_append_requires_existing_table_and_matches_columns_by_name(
    spark, frame, namespace
):
    df = frame("B INT, unused INT", (1, 0))
    with pytest.raises(AnalysisException):
        append_to_catalog(df, "acquirer.results")
    spark.sql("CREATE TABLE acquirer.results (a STRING, b BIGINT) USING parquet")
    for expected_count in (1, 2):
        append_to_catalog(df, "acquirer.results")
        assert_rows(spark.table("acquirer.results"), *[(None, 1)] * expected_count)


def test_named_target_update_is_atomic_and_idempotent(spark, awkward_dir, namespace):
    spark.table("acquirer.stage_pnl").write.saveAsTable("acquirer.profit")
    initial_rows = to_multiset(spark.table("acquirer.profit"))
    settings = dataclasses.replace(
        DRY_RUN_SETTINGS, named_targets={"stage_pnl": "acquirer.profit"}
    )
    with stop_at_call(NamedTable, "_commit", 1):
        JOBS["pnl_history"](spark, namespace, settings)
    assert to_multiset(spark.table("acquirer.profit")) == initial_rows

    for _ in range(2):
        JOBS["pnl_history"](spark, namespace, settings)
    expected = to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("pnl_history"))
    )
    assert (
        to_multiset(spark.newSession().sql("SELECT * FROM acquirer.profit")) == expected
    )


def test_missing_named_table_leaves_other_tables_unchanged(spark, namespace):
    initial_files = spark.table("acquirer.stage_accounts").inputFiles()
    with pytest.raises(MissingTableError, match="acquirer.pnl"):
        named_table_publish(
            spark,
            namespace,
            DRY_RUN_SETTINGS,
            "acquirer",
            "stage_accounts",
            "stage_fees",
        )
    assert spark.table("acquirer.stage_accounts").inputFiles() == initial_files
