"""Null-safe sums and counts that default to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from stagewright.schemas import MONEY_TOTAL, LONG


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or zero if there are none."""
    return money_or_zero(F.sum(amount))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to long, replacing null with zero."""
    return coalesce(count, lit(0)).cast(LONG)
