"""Compute counts from Parquet footer statistics without scanning rows."""

from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import count, greatest, lit

from stagewright.session import defaults

_AGGREGATE_PUSHDOWN_KEY = "spark.sql.parquet.aggregatePushdown"
# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown.
_PUSHDOWN_SETTINGS = {
    _AGGREGATE_PUSHDOWN_KEY: "true",
    "spark.sql.sources.useV1SourceList": "",
}

Result = TypeVar("Result")


def footer_count(column: str = "*") -> Column:
    """Build a count for `count_from_footers` that yields 0, not null, when all files are empty."""
    return greatest(count(column), lit(0))


def count_from_footers(spark: SparkSession, count_fn: Callable[[], Result]) -> Result:
    """Call `count_fn` with Parquet aggregate pushdown enabled.

    `count_fn` must open the files and count their rows or a column's non-null values.

    Spark resolves footer columns by position, so the read schema must match the write schema.
    Parquet omits statistics for columns with very long values. In that case the pushdown fails,
    and `count_fn` is retried with a full scan.
    """
    try:
        with defaults(spark, _PUSHDOWN_SETTINGS):
            return count_fn()
    except (Py4JJavaError, PySparkException) as exc:
        if _AGGREGATE_PUSHDOWN_KEY not in str(exc):
            raise
    return count_fn()
