import dataclasses
from datetime import date, datetime

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.fees.rollback import fee_load_rollback
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    records,
    stop_before_change,
)

ROLLBACK_DATES = {
    "withdrawn_day": date(2024, 1, 10),
    "merged_through": date(2024, 1, 20),
}
NOW = "2024-02-01 00:00:00"


@pytest.fixture
def data(warehouse):
    raw_rows = [(key, "9", "2024-01-10 23:59:59") for key in [*"ABCDEZ", None]]
    raw_rows += [
        ("A", "1", "2024-01-09"),
        ("A", "2", "2024-01-09"),
        ("A", "3", "2024-01-01"),
    ]
    raw_rows += [
        ("B", "4", "2024-01-21"),
        ("B", "4", None),
        ("C", None, "2024-01-20 23:59:59"),
    ]
    raw_rows += [("D", "9", "2024-01-11"), ("F", "1", "2024-01-09")]
    fee = {"period": "2024-01", "fee_id": 8}
    staged = records(
        "internal_mid", *zip([*"AABCDEEF", None]), fee_value="9", file_name="f", **fee
    )
    staged += records("internal_mid period fee_id", ("A", "2023-12", 8))
    return warehouse(
        raw_fees=records("internal_mid fee_value load_ts", *raw_rows, **fee),
        stage_fees=staged,
    )


@pytest.mark.parametrize("stop", [1, 2])
def test_keys_are_restored_or_removed_and_audited_once(
    spark, data, publishing, published, stop
):
    settings = publishing(data)
    with stop_before_change(stop):
        fee_load_rollback(spark, data, settings, **ROLLBACK_DATES)
    assert to_multiset(published("stage_fees").read()) == to_multiset(
        query_duckdb(data, "FROM stage_fees")
    )

    next_day_settings = dataclasses.replace(settings, run_time=datetime(2024, 2, 2))
    for run_settings in (settings, settings, next_day_settings):
        fee_load_rollback(spark, data, run_settings, **ROLLBACK_DATES)
    stage_df = published("stage_fees").read()
    assert_rows(
        stage_df.select("internal_mid", "fee_value", "update_ts", "file_name"),
        *[("A", "2.00", NOW, "f")] * 2,
        ("A", None, None, None),
        ("C", None, NOW, "f"),
        *[(key, "9.00", None, "f") for key in ("D", "F", None)],
    )
    assert_rows(
        published("rolled_back_fees")
        .read()
        .select("internal_mid", "fee_value", "action"),
        *[(key, "9.00", "changed") for key in "AAC"],
        *[(key, "9.00", "removed") for key in "BEE"],
    )


def test_rollback_of_non_default_day_matches_sql_on_edge_case_tables(
    spark, awkward_dir
):
    reference_sql = load_sql_definition("fee_load_rollback").replace(
        "2023-12-30", "2024-01-30"
    )
    actual = to_multiset(
        fee_load_rollback(spark, awkward_dir, withdrawn_day=date(2024, 1, 30))
    )
    assert actual == to_multiset(query_duckdb(awkward_dir, reference_sql))
    assert actual.total() < query_duckdb(awkward_dir, "FROM stage_fees").num_rows


def test_rollback_of_published_stage_requires_withdrawn_day(spark, data, publishing):
    with pytest.raises(ValueError, match="give withdrawn_day"):
        fee_load_rollback(spark, data, publishing(data))
