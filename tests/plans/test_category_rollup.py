"""Test that the category rollup scales its partition count with the size of the staging table."""

from stagewright import session
from stagewright.definitions import load_sql_definition
from stagewright.plans.fees.categories import fee_category_rollup
from tests.support import to_multiset, query_duckdb, get_executed_plan, records


def test_partitions_scale_with_row_count_and_accounts_are_not_expanded_per_level(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    num_partitions = spark.sparkContext.defaultParallelism + 15
    names = [None, "a", "b", "c", "d"]
    fee_rows = [
        (names[n % 5], "2024-01", "1.50", names[n % 2], names[n % 3], names[n % 7 % 3])
        for n in range(20 * num_partitions)
    ]
    columns = "internal_mid period fee_value category_l1 category_l2 category_l3"
    data_dir = warehouse(stage_fees=records(columns, *fee_rows))

    totals_df = fee_category_rollup(spark, data_dir)
    plan_nodes = [
        node
        for node in get_executed_plan(totals_df).splitlines()
        if "internal_mid" in node
    ]
    assert not [node for node in plan_nodes if "Expand" in node]
    assert [
        f", {num_partitions})" in node for node in plan_nodes if "Exchange" in node
    ] == [True, True]
    assert to_multiset(totals_df) == to_multiset(
        query_duckdb(data_dir, load_sql_definition("fee_category_rollup"))
    )
