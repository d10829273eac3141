"""Column expressions for billing periods (`YYYY-MM`) and timestamps without time zone (NTZ)."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    hour,
    lit,
    make_date,
    make_dt_interval,
    minute,
    second,
    substring,
    unix_date,
    when,
)

from stagewright.schemas import TIMESTAMP_NTZ

PERIOD_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_valid_period(period: str = "period") -> Column:
    """Check that a period is exactly `YYYY-MM` in ASCII digits, with a month from 01 to 12."""
    return col(period).rlike(PERIOD_PATTERN)


def period_month(period: str = "period") -> Column:
    """Convert a period to a month index so that periods can be subtracted; null if malformed."""
    year = substring(period, 1, 4).try_cast("int")
    month = substring(period, 6, 2).try_cast("int")
    return when(is_valid_period(period), year * 12 + month - 1)


def to_month_index(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to the month index used by `period_month`."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_index_to_period(month_index: Column) -> Column:
    """Format a month index as `YYYY-MM`. This is the inverse of `period_month`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a month index (see `period_month`)."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def day_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight, as an NTZ timestamp."""
    return timestamp.cast("date").cast(TIMESTAMP_NTZ)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour.

    Avoids `date_trunc`, which converts through the session time zone and shifts timestamps that
    fall in a daylight-saving gap.
    """
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def to_epoch_seconds_ntz(timestamp: Column) -> Column:
    """Convert an NTZ timestamp to whole epoch seconds, regardless of the session time zone."""
    hours = unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)
    return (hours * 60 + minute(timestamp)) * 60 + second(timestamp)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build an NTZ timestamp literal. Plain `lit` would interpret it in the local time zone."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)
