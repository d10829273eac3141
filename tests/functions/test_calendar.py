from datetime import datetime

from pyspark.sql.functions import lit

from stagewright.functions.calendar import (
    to_month_index,
    hour_start,
    month_index_to_period,
    month_start,
    period_month,
    timestamp_ntz_literal,
)
from tests.support import assert_rows


def test_valid_periods_round_trip_through_month_index(frame):
    periods_df = frame("period STRING", ("2023-12",), ("2024-01",), ("0987-06",))
    month_index = period_month()
    assert_rows(
        periods_df.select(
            month_index_to_period(month_index),
            month_start(month_index),
            month_index - to_month_index(lit("2024-01-31")),
        ),
        ("2023-12", "2023-12-01", -1),
        ("2024-01", "2024-01-01", 0),
        ("0987-06", "0987-06-01", -12439),
    )


def test_malformed_periods_parse_to_null(frame):
    malformed = [
        None,
        "",
        "2023-13",
        "2023-00",
        "2023-1",
        "2023-01 ",
        "2023-01\n",
        "٢٠٢٣-01",
    ]
    periods_df = frame("period STRING", *[(period,) for period in malformed])
    assert_rows(periods_df.select(period_month()).distinct(), (None,))


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = timestamp_ntz_literal(datetime(2023, 3, 12, 2, 59, 59, 999999))
    assert_rows(
        spark.range(1).select(timestamp.alias("moment"), hour_start(timestamp)),
        ("2023-03-12 02:59:59.999999", "2023-03-12 02:00:00"),
    )
