"""Test that pricing jobs recover the known rates used to generate synthetic billing data."""

import pytest

from stagewright.plans.rates.pricing import (
    interchange_rates,
    merchant_margin,
    pence_rates,
)
from tests.support import assert_rows, query_duckdb, records, collect_tuples

RATE_SCHEDULE = records(
    "card_type industry_code valid_from rate",
    ("DEBIT", None, "2022-04-01", "0.1"),
    ("DEBIT", None, "2023-02-01", "0.15"),
    ("DEBIT", None, "2023-02-01", "0.2"),
    ("DEBIT", None, "2023-02-01", "0.2"),
    ("DEBIT", None, "2023-06-01", None),
    ("DEBIT", None, "2024-04-01", "9"),
    ("DEBIT", "5411", "2023-02-15", "0"),
    ("CREDIT", None, "2022-04-01", "1"),
    ("CREDIT", None, None, "9"),
)
OUTLETS = records(
    "internal_mid industry_code",
    *[("A", "0613"), ("A", "0613"), ("B", "5411"), ("C", "0613"), ("D", None)],
    merchant_mid="M",
    account_type="OUT",
    open_closed="Open",
    test_account=False,
)
SALES_COLUMNS = "internal_mid period card_type turnover"


def test_interchange_is_turnover_weighted_average_of_effective_rates(spark, warehouse):
    sales = [("A", "DEBIT", "300"), ("A", "CREDIT", "100"), ("A", "GIFT", "50")]
    sales += [("B", "DEBIT", "600"), ("B", "CREDIT", "-10"), ("C", "GIFT", "5")]
    turnover = records("internal_mid card_type turnover", *sales, period="2023-01")
    data = warehouse(
        raw_accounts=OUTLETS,
        interchange_schedule=RATE_SCHEDULE,
        outlet_turnover=turnover,
    )
    assert_rows(
        interchange_rates(spark, data).drop(
            "industry_code", "service_rate", "margin_rate"
        ),
        ("A", "450.00", "50.00", "0.4000", "own"),
        ("B", "590.00", "0.00", "0.0000", "own"),
        ("C", "5.00", "5.00", "0.4000", "industry"),
        ("D", "0.00", "0.00", "0.1600", "overall"),
    )


def test_margin_uses_rates_effective_at_start_of_month(spark, warehouse):
    data = warehouse(
        raw_accounts=OUTLETS,
        interchange_schedule=RATE_SCHEDULE,
        outlet_turnover=records(
            SALES_COLUMNS,
            *[("A", "2023-01", "DEBIT", "5")] * 2,
            ("B", "2023-02", "DEBIT", "1000"),
            ("B", "2023-02", "debit", "7"),
            ("B", "2023-03", "DEBIT", "1000"),
            ("D", "2023-03", "CREDIT", "-0.5"),
            ("A", "2023-13", "DEBIT", "1"),
            ("A", "2023-05", "DEBIT", None),
        ),
        stage_fees=records(
            "period fee_value", ("2023-02", "5"), ("2023-04", "1"), internal_mid="A"
        ),
    )
    assert_rows(
        merchant_margin(spark, data),
        ("M", "2023-01", "10.00", "0.00", "0.02", "0.00", "-0.02"),
        ("M", "2023-02", "1007.00", "7.00", "2.00", "5.00", "3.00"),
        ("M", "2023-03", "999.50", "0.00", "-0.01", "0.00", "0.01"),
        ("M", "2023-04", "0.00", "0.00", "0.00", "1.00", "1.00"),
    )


def test_pence_rates_are_recovered_despite_missing_categories(spark, warehouse):
    # Account A pays 2.5p for authorisation and 4p for the gateway; fee 2 is not in the dimension.
    data = warehouse(
        fee_dimension=records(
            "fee_id category_l2", (1, "Authorisation"), (3, "Terminal")
        ),
        stage_fees=records(
            "internal_mid period fee_id category_l2 fee_value",
            ("A", "2023-01", 1, None, "5"),
            ("A", "2023-02", 1, "Outdated", "25"),
            ("A", "2023-03", 1, None, "99"),
            ("A", "2023-01", 2, None, "8"),
            ("A", "2023-01", 3, "Gateway", "99"),
            ("B", "2023-01", 2, "Gateway", "3"),
            ("C", "2023-01", 1, None, "3"),
        ),
        outlet_turnover=records(
            "internal_mid period transactions",
            *[("A", "2023-01", 100)] * 2,
            ("A", "2023-02", 1000),
            ("B", "2023-02", 50),
            ("B", "2023-03", 150),
            ("unknown", "2023-03", 1),
        ),
        stage_tariffs=records("internal_mid", ("A",), ("D",)),
    )
    assert_rows(
        pence_rates(spark, data).drop("service_rate", "insert_ts", "update_ts"),
        ("A", "2.50", "billed_months", "4.00", "billed_months"),
        ("B", None, "not_billed", "3.00", "other_months"),
        ("C", None, "no_transactions", None, "not_billed"),
        ("D", None, "not_billed", None, "not_billed"),
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_pence_rate_basis_is_valid_and_explains_missing_rates(request, spark, data):
    for row in pence_rates(spark, request.getfixturevalue(data)).collect():
        for category in ("authorisation", "gateway"):
            basis = row[f"{category}_basis"]
            assert basis in (
                "billed_months",
                "other_months",
                "no_transactions",
                "not_billed",
            )
            assert basis.endswith("_months") or row[f"{category}_pence"] is None


def test_interchange_includes_all_turnover_for_active_outlets(spark, medium_dir):
    query = """SELECT internal_mid, coalesce(sum(turnover), 0) FROM outlet_turnover
        WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1"""
    turnover_by_outlet = dict(collect_tuples(query_duckdb(medium_dir, query)))
    rates = interchange_rates(spark, medium_dir).collect()
    assert all(
        row.turnover_total == turnover_by_outlet.get(row.internal_mid, 0)
        for row in rates
    )
    assert sum(row.basis == "own" for row in rates) > 0.9 * len(rates)
