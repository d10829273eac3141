import dataclasses
from datetime import datetime

import pytest

from stagewright.definitions import load_sql_definition
from stagewright.plans.accounts.checks import account_snapshot_diff, orphan_accounts
from stagewright.plans.accounts.roles import (
    account_hierarchy,
    account_role_repair,
    chain_levels_unbounded,
    role_transitions,
)
from stagewright.plans.accounts.staging import (
    account_append_new,
    account_partial_upsert,
    settlement_flag,
)
from stagewright.plans.accounts.structure import hierarchy_fee_rollup
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    records,
    collect_tuples,
    write_warehouse,
)

# Rows are (account, parent, account type, expected role). All accounts belong to merchant M.
HIERARCHY = [
    ("M", None, "HEAD", "Merchant"),
    ("O1", "C1", "OUT", "Outlet"),
    *[
        (f"C{n}", f"C{n + 1}", "CHN", f"Chain_L{n}" if n <= 6 else None)
        for n in range(1, 9)
    ],
    ("O2", "M", "SING", "Outlet"),
    ("O3", "internal", "OUT", "Outlet"),
    ("internal", "blocked", "INTL", "Internal"),
    ("blocked", None, "CHN", None),
    ("O4", "far1", "OUT", "Outlet"),
    ("far1", "far2", "CHN", "Chain_L1"),
    ("far2", "fork", "CHN", "Chain_L2"),
    ("O5", "near1", "OUT", "Outlet"),
    ("near1", "fork", "CHN", "Chain_L1"),
    ("fork", None, "CHN", "Chain_L2"),
    ("O6", "loop1", "OUT", "Outlet"),
    ("loop1", "loop2", "CHN", "Chain_L1"),
    ("loop2", "loop1", "CHN", "Chain_L2"),
    ("lower case", "blocked", "out", None),
]


@pytest.fixture(scope="module")
def hierarchy_dir(tmp_path_factory):
    accounts = records(
        "internal_mid parent_mid account_type role", *HIERARCHY, merchant_mid="M"
    )
    return write_warehouse(tmp_path_factory.mktemp("hierarchy"), raw_accounts=accounts)


def test_roles_follow_shortest_unblocked_path_up_to_level_six(spark, hierarchy_dir):
    roles_df = account_hierarchy(spark, hierarchy_dir).drop(
        "merchant_mid", "previous_mid_type"
    )
    assert_rows(roles_df, *HIERARCHY)


def test_unbounded_levels_extend_beyond_role_depth_limit(spark, hierarchy_dir):
    levels_within_limit = [
        (row[0], int(row[3][-1]), False) for row in HIERARCHY if "Chain" in str(row[3])
    ]
    assert_rows(
        chain_levels_unbounded(spark, hierarchy_dir),
        *levels_within_limit,
        ("C7", 7, True),
        ("C8", 8, True),
    )


def test_published_roles_become_previous_snapshot_for_next_run(
    spark, warehouse, publishing
):
    data_dir = warehouse(
        raw_accounts=records(
            "internal_mid account_type", ("gone", "OUT"), ("A", "AGNY")
        )
    )
    settings = publishing(data_dir)
    account_hierarchy(spark, data_dir, settings)

    warehouse(
        raw_accounts=records("internal_mid account_type", ("A", None), ("new", "INTL"))
    )
    roles_df = account_hierarchy(
        spark, data_dir, dataclasses.replace(settings, run_time=datetime(2024, 2, 2))
    )
    assert_rows(
        roles_df.select("internal_mid", "previous_mid_type", "current_mid_type"),
        ("gone", "Outlet", "Outlet"),
        ("A", "Agency", "Agency"),
        ("new", None, "Internal"),
    )


def test_duplicate_ids_fan_out_on_each_run_until_repaired(
    spark, warehouse, publishing, published
):
    data_dir = warehouse(
        raw_accounts=records("internal_mid account_type", ("A", "OUT"), ("A", "OUT")),
        stage_accounts=records("internal_mid", ("gone",), ("gone",)),
    )
    daily_settings = [
        publishing(data_dir, run_time=datetime(2024, 2, day)) for day in (1, 2, 3)
    ]
    for settings, expected_count in zip(daily_settings, (2, 4, 8)):
        counts_df = (
            account_hierarchy(spark, data_dir, settings).groupBy("internal_mid").count()
        )
        assert_rows(counts_df, ("A", expected_count), ("gone", 2))

    assert account_role_repair(spark, data_dir, daily_settings[-1]).count() == 2
    quarantined_df = (
        published("quarantined_roles").read().select("internal_mid", "surplus_copies")
    )
    assert_rows(quarantined_df, ("A", 7), ("gone", 1))


@pytest.fixture
def known_and_new(warehouse):
    columns = "internal_mid parent_mid sort_code"
    return warehouse(
        raw_accounts=records(
            columns, ("known", "P2", "30-00-00"), ("new", "P2", "99"), (None, "P2", "")
        ),
        stage_accounts=records(
            columns, ("known", "P1", "11"), current_mid_type="Outlet"
        ),
    )


def test_settlement_flag_preserves_staged_role_columns(
    spark, known_and_new, publishing, published
):
    settlement_flag(spark, known_and_new, publishing(known_and_new))
    assert_rows(
        published("stage_accounts")
        .read()
        .select("internal_mid", "settlement_flag", "current_mid_type"),
        ("known", True, "Outlet"),
        ("new", False, None),
        (None, False, None),
    )


def test_settlement_flag_with_keep_staged_skips_existing_accounts(spark, known_and_new):
    merged_df = settlement_flag(spark, known_and_new, prefixes=["99"], keep_staged=True)
    flags_df = merged_df.select("sort_code", "settlement_flag")
    assert_rows(flags_df, ("11", None), ("99", True), ("", False))


def test_reports_use_roles_published_by_current_run(spark, awkward_dir, publishing):
    settings = publishing(awkward_dir)
    account_hierarchy(spark, awkward_dir, settings)
    expected = query_duckdb(awkward_dir, load_sql_definition("role_transitions"))
    assert to_multiset(role_transitions(spark, awkward_dir, settings)) == to_multiset(
        expected
    )


def test_partial_upsert_updates_only_specified_columns(spark, known_and_new):
    merged_df = account_partial_upsert(
        spark, known_and_new, update_columns=["sort_code"]
    )
    assert_rows(
        merged_df.select("internal_mid", "parent_mid", "sort_code"),
        ("known", "P1", "30-00-00"),
        ("new", "P2", "99"),
    )


def test_append_does_not_rewrite_staged_files(
    spark, known_and_new, publishing, published
):
    settings = publishing(known_and_new)
    staged_files = set(published("stage_accounts").read().inputFiles())
    appended_df = account_append_new(spark, known_and_new, settings)
    assert staged_files < set(appended_df.inputFiles())
    assert_rows(
        appended_df.select("internal_mid", "parent_mid"),
        ("known", "P1"),
        ("new", "P2"),
        (None, "P2"),
    )


def test_rollup_does_not_double_count_account_with_two_paths(spark, warehouse):
    edges = [
        ("shop", "left"),
        ("shop", "right"),
        ("left", "top"),
        ("right", "top"),
        ("top", "top"),
    ]
    data_dir = warehouse(
        raw_accounts=records("internal_mid parent_mid", *edges),
        stage_fees=records(
            "internal_mid fee_value",
            ("shop", "5"),
            ("top", "1"),
            ("x", "9"),
            period="p",
        ),
    )
    totals = {
        row[0]: tuple(map(float, row[2:]))
        for row in collect_tuples(hierarchy_fee_rollup(spark, data_dir))
    }
    assert totals == {
        "shop": (5, 5, 1),
        "left": (0, 5, 1),
        "right": (0, 5, 1),
        "top": (1, 6, 2),
    }


def test_snapshot_diff_compares_value_sets_per_column(spark, warehouse):
    columns = "internal_mid parent_mid sort_code"
    data_dir = warehouse(
        raw_accounts=records(
            columns, ("swap", "a", "1"), ("swap", "b", "2"), ("blank", None, "1")
        ),
        stage_accounts=records(
            columns, ("swap", "a", "2"), ("swap", "b", "1"), ("blank", "", "1")
        ),
    )
    assert_rows(
        account_snapshot_diff(spark, data_dir), ("blank", "changed", "parent_mid")
    )


def test_orphan_accounts_suggests_only_unambiguous_matches(spark, warehouse):
    data_dir = warehouse(
        raw_accounts=records("internal_mid", ("001",), ("002",), ("02",), ("000",)),
        raw_fees=records("internal_mid", (" 1 ",), ("2",), ("",), ("001",)),
    )
    suggestions_df = orphan_accounts(spark, data_dir).select(
        "internal_mid", "suggested_mid"
    )
    assert_rows(suggestions_df, (" 1 ", "001"), ("2", None), ("", None))
