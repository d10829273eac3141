from stagewright.plans.profit.history import pnl_history, pnl_version_history
from stagewright.plans.profit.reports import pnl_as_of, pnl_trailing_year
from tests.support import assert_rows, records


def test_history_keeps_latest_value_even_if_null(spark, warehouse):
    raw_rows = [
        ("A", "1", "2024-01-01"),
        ("A", "2", "2024-01-02"),
        ("A", "3", None),
        ("B", "4", None),
    ]
    raw_rows += [
        ("D", "5", "2024-01-01"),
        ("D", None, "2024-01-02"),
        (None, "6", "2024-01-01"),
    ]
    staged_rows = [("A", "9"), ("C", "7"), ("D", "8"), (None, "6")]
    data = warehouse(
        raw_pnl=records("internal_mid value load_ts", *raw_rows, period="p"),
        stage_pnl=records("internal_mid value", *staged_rows, period="p"),
    )
    assert_rows(
        pnl_history(spark, data).drop("period"),
        *[
            ("A", "2.00"),
            ("B", "4.00"),
            ("C", "7.00"),
            ("D", None),
            (None, "6.00"),
            (None, "6.00"),
        ],
    )


def test_adds_version_for_reverted_value_but_not_unchanged_value(spark, warehouse):
    day = "2024-01-0{} 00:00:00".format
    raw_rows = [
        (None, day(1)),
        (None, day(2)),
        ("5", day(3)),
        ("1", day(3)),
        ("5", day(4)),
        (None, day(5)),
    ]
    data = warehouse(
        raw_pnl=records("value load_ts", *raw_rows, internal_mid="A", period="p")
    )
    assert_rows(
        pnl_version_history(spark, data).drop("internal_mid", "period"),
        (1, None, day(1), day(3)),
        (2, "5.00", day(3), day(5)),
        (3, None, day(5), None),
    )


def test_as_of_cutoff_is_exclusive(spark, warehouse):
    raw_rows = [
        ("10", "2023-11-30 23:59:59"),
        ("4", "2023-12-01"),
        (None, "2024-01-15"),
        ("7", "2024-02-01"),
    ]
    data = warehouse(
        raw_pnl=records("value load_ts", *raw_rows, internal_mid="A", period="2023-10")
    )
    assert_rows(
        pnl_as_of(spark, data).drop("period"),
        ("2023-12-01", 1, "10.00"),
        ("2024-01-01", 1, "4.00"),
        ("2024-02-01", 1, "0.00"),
    )


def test_missing_months_do_not_extend_trailing_year_window(spark, warehouse):
    staged_rows = [("2022-12", "1"), ("2023-01", "2"), ("2023-12", "4")]
    data = warehouse(stage_pnl=records("period value", *staged_rows, internal_mid="A"))
    assert_rows(
        pnl_trailing_year(spark, data).filter("period = '2023-12'"),
        ("A", "2023-12", "4.00", "6.00", 2, "1.00"),
    )
