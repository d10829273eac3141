"""Row filters for null keys, eligibility, validation errors and load dates."""

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def is_complete(columns: Sequence[str]) -> Column:
    """Check whether all of `columns` are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(is_complete(columns))


def filter_eligible(df: DataFrame, *conditions: Column) -> DataFrame:
    """Return rows that satisfy every condition. A null result excludes the row."""
    return df.filter(all_of(conditions))


def error_rows(df: DataFrame, errors_col: str = "validation_errors") -> DataFrame:
    """Return rows that failed validation. An empty error message still counts as a failure."""
    return df.filter(col(errors_col).isNotNull())


def filter_valid_rows(
    df: DataFrame, errors_col: str = "validation_errors"
) -> DataFrame:
    """Return rows that passed validation, the complement of `error_rows`."""
    return df.filter(col(errors_col).isNull())


def max_load_day(df: DataFrame, load_ts_col: str = "load_ts") -> Column:
    """Return the latest load date as a scalar subquery, or null if no row has a load timestamp."""
    return df.select(F.max(load_ts_col).cast("date")).scalar()


def filter_latest_load(df: DataFrame, load_ts_col: str = "load_ts") -> DataFrame:
    """Return rows from the latest load date, excluding those with a null load timestamp."""
    day_start = max_load_day(df, load_ts_col).cast(df.schema[load_ts_col].dataType)
    return df.filter(col(load_ts_col) >= day_start)


def filter_loaded_since(
    df: DataFrame, start_date: date | None, load_ts_col: str = "load_ts"
) -> DataFrame:
    """Return rows loaded on or after `start_date`, falling back to `filter_latest_load` if None."""
    if start_date is None:
        return filter_latest_load(df, load_ts_col)
    return df.filter(
        col(load_ts_col) >= lit(start_date).cast(df.schema[load_ts_col].dataType)
    )
