import dataclasses
from datetime import datetime

from stagewright.plans.merchants.performance import merchant_performance
from stagewright.plans.rates.checks import service_rate_check
from stagewright.plans.rates.pricing import interchange_rates, pence_rates
from stagewright.plans.rates.tariffs import rate_outlier_tagging
from tests.support import assert_rows, records

OPEN_OUTLET_DEFAULTS = {
    "account_type": "OUT",
    "open_closed": "Open",
    "test_account": False,
    "merchant_mid": "M",
}


def make_next_day_settings(settings):
    return dataclasses.replace(settings, run_time=datetime(2024, 2, 2))


def test_rate_on_outlier_boundary_is_tagged_normal(spark, warehouse):
    rates = ["0.4999", "0.5", "2", "2", "2", "3", "3", "3", "4.5", "4.5001"]
    data_dir = warehouse(
        stage_tariffs=records("service_rate", *[(rate,) for rate in rates])
    )
    assert_rows(
        rate_outlier_tagging(spark, data_dir)
        .filter("tag <> 'normal'")
        .drop("internal_mid", "industry_code"),
        ("0.4999", "2.0000", "3.0000", "low"),
        ("4.5001", "2.0000", "3.0000", "high"),
    )


def test_interchange_rates_use_weighted_average_with_fallbacks(spark, warehouse):
    industries = [("mixed", "1"), ("mixed", "1"), ("unbilled", "1"), ("alone", None)]
    sales = [("DEBIT", "1500"), ("BUSINESS", "500")]
    rates = [("DEBIT", "0.2"), ("BUSINESS", "0.8")]
    data_dir = warehouse(
        raw_accounts=records(
            "internal_mid industry_code", *industries, **OPEN_OUTLET_DEFAULTS
        ),
        stage_tariffs=records(
            "internal_mid service_rate", ("mixed", "2"), ("unbilled", "0")
        ),
        outlet_turnover=records(
            "card_type turnover", *sales, internal_mid="mixed", period="2023-01"
        ),
        interchange_schedule=records("card_type rate", *rates, valid_from="2024-02-01"),
    )
    assert_rows(
        interchange_rates(spark, data_dir),
        ("mixed", "1", "2.0000", "2000.00", "0.00", "0.3500", "own", "1.6500"),
        ("unbilled", "1", "0.0000", "0.00", "0.00", "0.3500", "industry", "-0.3500"),
        ("alone", None, None, "0.00", "0.00", "0.3500", "overall", None),
    )


def test_pence_rates_are_derived_and_merged(spark, warehouse, publishing):
    def write_inputs(transactions, *tariffs):
        fees = records(
            "category_l2 fee_id fee_value", ("Authorisation", 1, "3.5"), **key
        )
        return warehouse(
            stage_fees=fees,
            outlet_turnover=records("transactions", (transactions,), **key),
            stage_tariffs=records("internal_mid service_rate", *tariffs),
        )

    key = {"internal_mid": "A", "period": "2023-01"}
    bases = ("billed_months", None, "not_billed")
    data_dir = write_inputs(100, ("A", "2"), ("A", "2"), ("gone", None), (None, "1"))
    settings = publishing(data_dir)
    first_ts = "2024-02-01 00:00:00"
    second_ts = "2024-02-02 00:00:00"
    unchanged_row = (
        "gone",
        None,
        None,
        "not_billed",
        None,
        "not_billed",
        first_ts,
        first_ts,
    )
    rates_df = pence_rates(spark, data_dir, settings)
    assert_rows(
        rates_df, ("A", "2.0000", "3.50", *bases, first_ts, first_ts), unchanged_row
    )

    merged_df = pence_rates(
        spark, write_inputs(200, ("A", "1")), make_next_day_settings(settings)
    )
    assert_rows(
        merged_df, ("A", "1.0000", "1.75", *bases, first_ts, second_ts), unchanged_row
    )


def test_rate_checks_are_recorded_once_per_day(spark, warehouse, publishing, published):
    rates = [("no_rate", None), ("conflicting_rates", "1"), ("conflicting_rates", "2")]
    rates += [
        ("implausible_rate", "11"),
        ("change_not_recorded", "1"),
        ("not_billed", "1"),
        ("passed", "5"),
    ]
    changes = [
        (name, "2024-01-20" if "change" in name else "2024-01-10") for name, _ in rates
    ]
    data_dir = warehouse(
        raw_accounts=records(
            "internal_mid rate_change_ts", *changes, **OPEN_OUTLET_DEFAULTS
        ),
        stage_tariffs=records("internal_mid service_rate", *rates),
        stage_merchant_status=records(
            "merchant_mid rate_change_date", ("M", "2024-01-10")
        ),
        stage_fees=records(
            "internal_mid period", ("passed", "2023-11"), ("not_billed", "2023-10")
        ),
    )
    settings = publishing(data_dir)
    for run_settings in (settings, settings, make_next_day_settings(settings)):
        df = service_rate_check(spark, data_dir, run_settings).select(
            "internal_mid", "outcome"
        )
        assert_rows(df, *{(name, name) for name, _ in rates})
    assert published("service_rate_checks").read().count() == 12


def test_merchant_performance_overwrites_previous_output(spark, warehouse, publishing):
    accounts = records("internal_mid merchant_mid", ("A", "M2"), ("A", "M1"))
    columns = "internal_mid period value"
    data_dir = warehouse(
        raw_accounts=accounts, stage_pnl=records(columns, ("A", "old", "1"))
    )
    settings = publishing(data_dir)
    merchant_performance(spark, data_dir, settings)
    warehouse(raw_accounts=accounts, stage_pnl=records(columns, ("A", "new", "2")))
    assert_rows(
        merchant_performance(spark, data_dir, make_next_day_settings(settings)),
        ("M1", "new", 1, "0.00", "0.00", "2.00"),
    )
