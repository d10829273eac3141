"""Test input tables partitioned by a schema column or by an extra column."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stagewright.definitions import load_sql_definition
from stagewright.jobs import JOBS
from stagewright.sources.warehouse import Warehouse
from tests.support import to_multiset, query_duckdb


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("partitioned")
    for name, df in Warehouse(spark, awkward_dir).scan_tables("").items():
        partition_columns = ["shard", "fee_id"] if "fee_id" in df.columns else ["shard"]
        sharded_df = df.withColumn("shard", pmod(F.hash(df.columns[0]), lit(2)))
        sharded_df.write.partitionBy(partition_columns).parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


@pytest.mark.parametrize(
    "job",
    [
        "account_append_new",
        "fee_categorise",
        "fee_incremental_load",
        "fee_stage_repair",
        "stream_fee_merge",
    ],
)
def test_input_partitioning_does_not_change_results(
    spark, awkward_dir, partitioned_dir, job
):
    assert to_multiset(JOBS[job](spark, partitioned_dir)) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition(job))
    )


def test_stage_table_preserves_extra_columns(
    spark, partitioned_dir, publishing, published
):
    JOBS["fee_category_backfill"](spark, partitioned_dir, publishing(partitioned_dir))
    original_df = Warehouse(spark, partitioned_dir).read_as_stored("stage_fees")
    columns = ["internal_mid", "shard"]
    assert to_multiset(published("stage_fees").read().select(columns)) == to_multiset(
        original_df.select(columns)
    )
