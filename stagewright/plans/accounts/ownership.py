"""Per-account lookups and aggregates for snapshots that may contain duplicate account ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from stagewright.functions.totals import total
from stagewright.operators.filters import filter_eligible, drop_null_keys

OUTLET_TYPES = ("OUT", "SING")


def get_account_attribute(accounts: DataFrame, column: str) -> DataFrame:
    """Return the minimum non-null `column` per account, so that joins cannot fan out amounts."""
    non_null = drop_null_keys(accounts, ["internal_mid", column])
    return non_null.groupBy("internal_mid").agg(F.min(column).alias(column))


def is_outlet() -> Column:
    """Check whether an account row is an outlet, a location that takes card payments."""
    return col("account_type").isin(*OUTLET_TYPES)


def is_live() -> Column:
    """Check whether an account row is open and `test_account` is explicitly false."""
    return (col("open_closed") == "Open") & ~col("test_account")


def get_live_outlets(accounts: DataFrame) -> DataFrame:
    """Return the distinct account ids with at least one row that is both live and an outlet."""
    live_outlets = filter_eligible(
        accounts, isnotnull("internal_mid"), is_outlet(), is_live()
    )
    return live_outlets.select("internal_mid").distinct()


def aggregate_fees_by_account(fees: DataFrame) -> DataFrame:
    """Return each account's fee count as `fee_rows` and fee sum as `fee_total`."""
    return fees.groupBy("internal_mid").agg(
        count("*").alias("fee_rows"), total("fee_value").alias("fee_total")
    )
