"""Input sources: a directory of Parquet tables, and SQL queries over them."""

import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from stagewright.operators.filters import filter_loaded_since
from stagewright.operators.shaping import conform_to_schema
from stagewright.schemas import INPUT_SCHEMAS, LOAD_DATE, LONG
from stagewright.sources.storage import Storage, join_path

_SUFFIX = ".parquet"
# Schema inference is a tiny, latency-bound job, so several run concurrently.
_MAX_CONCURRENT_OPENS = 16


class SchemaMismatchError(ValueError):
    """Raised when an input table is missing or lacks a declared column."""


class Warehouse:
    """A directory in which each table is a file or subdirectory named `NAME.parquet`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.location, name + _SUFFIX)

    def is_in_place(self, name: str) -> bool:
        """Return whether the table can be read as Parquet directly from its `path`."""
        return True

    def plain_path(self, name: str) -> str | None:
        """Return the table's path, or None if it is partitioned or has streaming sink metadata."""
        path = self.path(name)
        layout_marker = Storage(self.spark, path).last_match(
            join_path(path, "{*=*,_spark_metadata}")
        )
        return None if layout_marker else path

    def read_table(self, name: str) -> DataFrame:
        """Read a full table, using its declared schema if it has one."""
        if name not in INPUT_SCHEMAS:
            return self.read_as_stored(name)
        schema = INPUT_SCHEMAS[name]
        # Restore the column order: Spark puts partition columns last, declared or not.
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def read_recent(self, name: str, start_date: date | None = None) -> DataFrame:
        """Read rows loaded on or after `start_date`, which defaults to the latest load date.

        Partitions are pruned if the table is partitioned by `load_date`, the date of `load_ts`.
        """
        raw_df = self.read_as_stored(name)
        if LOAD_DATE not in raw_df.columns:
            return filter_loaded_since(self.read_table(name), start_date)
        # Partition pruning needs a literal, which Spark can compute without decoding any rows.
        start_date = (
            start_date or raw_df.select(F.max(LOAD_DATE).cast("date")).first()[0]
        )
        return conform_to_schema(
            filter_loaded_since(raw_df, start_date, LOAD_DATE), INPUT_SCHEMAS[name]
        )

    def table_names(self, prefixes: str | Sequence[str] = "") -> list[str]:
        """Return the sorted table names that start with any of the prefixes (case-sensitive)."""
        prefixes = prefixes if isinstance(prefixes, str) else tuple(prefixes)
        return [name for name in self._all_names() if name.startswith(prefixes)]

    def scan_tables(self, prefixes: str | Sequence[str]) -> dict[str, DataFrame]:
        """Read every table whose name starts with any of the prefixes, inferring each schema."""
        names = self.table_names(prefixes)
        with ThreadPoolExecutor(_MAX_CONCURRENT_OPENS) as pool:
            thread_target = inheritable_thread_target(self.spark)
            futures = {
                name: pool.submit(thread_target(self.read_as_stored), name)
                for name in names
            }
        return {name: future.result() for name, future in futures.items()}

    def check_columns(self, names: Iterable[str]) -> None:
        """Validate that each table exists and has all declared columns with compatible types.

        Parquet columns are resolved by name, so a renamed column would otherwise be read as null.
        """
        existing_tables = self.table_names()
        errors = []
        for name in names:
            if name not in existing_tables:
                errors.append(f"{name} is missing")
                continue
            actual_types = {
                f.name.lower(): f.dataType for f in self.read_as_stored(name).schema
            }
            errors += [
                f"{name} lacks {field.name} {field.dataType.simpleString()}"
                for field in INPUT_SCHEMAS[name]
                if not _is_compatible_type(actual_types.get(field.name), field.dataType)
            ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a full table with its inferred schema, including any undeclared columns."""
        return self.spark.read.parquet(self.path(name))

    def _all_names(self) -> list[str]:
        entries = Storage(self.spark, self.location).names(self.location)
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]


def read_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the result of a parameterised Spark SQL query.

    The query may reference catalog tables directly, entries of `tables` as `{name}`, and
    `parameters` as `:name`. Parameters are bound as values, which prevents SQL injection. All other
    braces are treated as literal text.
    """
    if tables:
        names_pattern = "|".join(map(re.escape, tables))
        table_or_brace = rf"(\{{(?:{names_pattern})\}})|[{{}}]"
        query = re.sub(table_or_brace, lambda match: match[1] or 2 * match[0], query)
    return spark.sql(query, args=dict(parameters or {}), **(tables or {}))


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    """Return whether the types match or `actual` widens losslessly to an expected long.

    Spark may infer narrower integer types from partition directory names.
    """
    return actual == expected or (expected == LONG and isinstance(actual, IntegralType))
